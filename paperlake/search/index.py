"""A persisted vector index that probes a few cells per search instead of scanning all vectors.

Vectors are deduplicated by direction, with a table mapping each direction to its paper ids, so duplicates
add no search cost. The probe count is calibrated at write time, so poorly clustered data costs more probes
rather than lower recall.

Each update appends a segment with tombstones for the entries it supersedes. Segments are immutable and
become visible only once complete, so searches can run during an update. Searches read every segment: when
there are many, use ``compacted`` to merge them into a new index.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, lit, max_by, struct

from paperlake.functions.vectors import is_valid_vector
from paperlake.operators.frames import union_by_name
from paperlake.operators.matrices import normalize_rows
from paperlake.operators.ranking import top_per_group
from paperlake.operators.similarity import Matching, top_k_matches
from paperlake.operators.skew import Salting
from paperlake.runtime import cut_lineage, ship_package, create_local_dataframe
from paperlake.schemas import DOUBLE, BOOLEAN, INT, STRING, TIMESTAMP, build_schema
from paperlake.search.cells import CELL_SIZE, CellTree
from paperlake.search.exact import DEFAULT_TOP_K
from paperlake.sources import files
from paperlake.sources.tables import Table

_ENTRY_SCHEMA = build_schema(
    segment=STRING, direction=STRING, paper_id=STRING, embedded_at=TIMESTAMP
)
_TOMBSTONE_SCHEMA = build_schema(_ENTRY_SCHEMA, was_last=BOOLEAN)
_PROBES_MARKER_PREFIX = "_probes-"


@dataclass(frozen=True)
class VectorIndex:
    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return one live entry per indexed ``paper_id``, with the ``embedded_at`` of its current vector."""
        segments = self._segments()
        all_entries = union_by_name(
            [
                create_local_dataframe(self.spark, [], _ENTRY_SCHEMA),
                *(segment.entries.read() for segment in segments),
            ]
        )
        return all_entries.join(
            self._retired(segments), ["segment", "paper_id"], "left_anti"
        )

    def update(
        self,
        embeddings: DataFrame,
        dimension: int,
        recall: float = 0.98,
        cell_size: int = CELL_SIZE,
    ) -> int:
        """Upsert each paper's latest valid embedding and return the number of papers upserted.

        Papers whose indexed embedding is at least as recent are skipped. The first update builds the index.
        Searches are calibrated to reach approximately the given ``recall``.
        """
        latest = (
            embeddings.filter(is_valid_vector("embedding", dimension))
            .groupBy("paper_id")
            .agg(
                F.max("embedded_at").alias("embedded_at"),
                max_by("embedding", "embedded_at").alias("vector"),
            )
        )
        indexed = self.entries()
        joined = latest.join(
            indexed.select("paper_id", col("embedded_at").alias("indexed_at")),
            "paper_id",
            "left",
        )
        upserts = joined.filter(
            isnull("indexed_at") | (col("embedded_at") > col("indexed_at"))
        )
        upserts = cut_lineage(upserts.withColumn("direction", hash_direction("vector")))
        upsert_count, superseded_count = upserts.agg(
            F.count("*"), F.count("indexed_at")
        ).first()
        if not upsert_count:
            return 0

        segment = _Segment(self.spark, self.path, uuid.uuid4().hex)
        if superseded_count:
            segment.retired.create(_find_superseded_entries(indexed, upserts))
        segment.fill(upserts, upserts, recall, cell_size)
        return upsert_count

    def compacted(
        self, path: str, recall: float = 0.98, cell_size: int = CELL_SIZE
    ) -> VectorIndex:
        """Compact the live entries into a new single-segment index at ``path``, dropping tombstoned ones.

        The new index is built from the stored vectors alone. This index is not modified, so it can serve
        searches until they switch over. If interrupted, rerun with the same path.
        """
        target = VectorIndex(self.spark, path)
        if target._segments():
            raise ValueError(f"{path} already holds an index")
        if segments := self._segments():
            entries = cut_lineage(self.entries())
            all_vectors = union_by_name(
                segment.tree.levels[0] for segment in segments
            ).withColumnRenamed("id", "direction")
            live_vectors = all_vectors.join(
                entries.select("direction").distinct(), "direction"
            )
            _Segment(self.spark, path, uuid.uuid4().hex).fill(
                entries, live_vectors, recall, cell_size
            )
        return target

    def search(self, queries: DataFrame, count: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``count`` papers (or all, if fewer) for each of any number of ``id`` and ``vector`` rows.

        Output columns are ``query``, ``candidate``, its ``embedded_at``, exact cosine ``similarity`` and ``rank``.
        """
        if not (segments := self._segments()):
            query_id_type = queries.schema["id"].dataType
            hit_schema = build_schema(
                query=query_id_type,
                candidate=STRING,
                embedded_at=TIMESTAMP,
                similarity=DOUBLE,
                rank=INT,
            )
            return create_local_dataframe(self.spark, [], hit_schema)
        queries, orphaned_directions = cut_lineage(queries), self._retired(
            segments
        ).filter("was_last")
        directions = union_by_name(
            segment.nearest_directions(queries, count, orphaned_directions)
            for segment in segments
        )
        join_keys = ["segment", "direction"]
        matched_entries = self.entries().join(directions, join_keys, "left_semi")
        hits = directions.join(
            top_per_group(matched_entries, join_keys, ["paper_id"], count, "copy"),
            join_keys,
        )
        pairs = hits.select(
            "query", col("paper_id").alias("candidate"), "embedded_at", "similarity"
        )
        return top_k_matches(pairs, count)

    def _segments(self) -> list[_Segment]:
        segments = (
            _Segment(self.spark, self.path, name)
            for name in files.list_directory(self.spark, self.path)
        )
        return [segment for segment in segments if segment.probes]

    def _retired(self, segments: list[_Segment]) -> DataFrame:
        return union_by_name(
            [
                create_local_dataframe(self.spark, [], _TOMBSTONE_SCHEMA),
                *(segment.retired.read() for segment in segments),
            ]
        )


class _Segment:
    """The entries and vectors of one update, plus tombstones for the earlier entries they supersede."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self._spark = spark
        self._path = f"{root}/{name}"
        self.name = name
        self.entries = Table(spark, f"{self._path}/entries", _ENTRY_SCHEMA)
        self.retired = Table(spark, f"{self._path}/retired", _TOMBSTONE_SCHEMA)
        self.tree = CellTree(spark, f"{self._path}/cells")

    @cached_property
    def probes(self) -> int | None:
        """The number of cells to probe per search, or None while the segment is incomplete."""
        markers = (
            name
            for name in files.list_directory(self._spark, self._path)
            if name.startswith(_PROBES_MARKER_PREFIX)
        )
        return next(
            (int(name.removeprefix(_PROBES_MARKER_PREFIX)) for name in markers), None
        )

    def fill(
        self, entries: DataFrame, vectors: DataFrame, recall: float, cell_size: int
    ) -> None:
        """Write the entries and one ``vector`` per ``direction``, then mark the segment complete."""
        self.entries.create(
            entries.withColumn("segment", lit(self.name)).sortWithinPartitions(
                "direction"
            )
        )
        self.tree.build(deduplicate_by_direction(vectors), cell_size)
        self.complete(self.tree.probes_needed(DEFAULT_TOP_K, recall))

    def complete(self, probes: int) -> None:
        files.write_bytes(self._spark, f"{self._path}/{_PROBES_MARKER_PREFIX}{probes}")

    def nearest_directions(
        self, queries: DataFrame, count: int, orphaned_directions: DataFrame
    ) -> DataFrame:
        """Find the nearest directions with a live entry. Queries with too few matches are retried with more probes."""
        excluded_ids = orphaned_directions.filter(col("segment") == self.name).select(
            col("direction").alias("id")
        )
        expected_count = min(count, self.tree.size - excluded_ids.count())
        probes = self.probes * -(-count // DEFAULT_TOP_K)
        results = []
        while True:
            matches = cut_lineage(
                self.tree.nearest(queries, Matching(count), probes, excluded_ids)
            )
            completed_ids = matches.filter(col("rank") == expected_count).select(
                col("query").alias("id")
            )
            queries = cut_lineage(queries.join(completed_ids, "id", "left_anti"))
            if not expected_count or queries.isEmpty():
                segment_matches = union_by_name([*results, matches]).withColumn(
                    "segment", lit(self.name)
                )
                return segment_matches.select(
                    "query",
                    "segment",
                    col("candidate").alias("direction"),
                    "similarity",
                )
            results.append(
                matches.join(
                    queries.select(col("id").alias("query")), "query", "left_anti"
                )
            )
            probes *= 4


def _find_superseded_entries(entries: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the entries superseded by ``upserts``; ``was_last`` flags directions left without a paper."""
    flagged = entries.join(
        upserts.select("paper_id", lit(True).alias("goes")), "paper_id", "left"
    )
    flagged = flagged.withColumn("place", struct("segment", "direction"))
    counts = flagged.groupBy("place").agg(
        F.count("goes").alias("going"), F.count("*").alias("papers")
    )
    affected_directions = cut_lineage(
        counts.filter(col("going") > 0).withColumn(
            "was_last", col("going") == col("papers")
        )
    )
    return Salting(affected_directions, "place", "going").join(
        flagged.filter("goes"), affected_directions, by="paper_id"
    )


def hash_direction(vector_column: str) -> Column:
    """Hash the normalized vector, so that vectors with the same direction share a digest."""
    ship_package(SparkSession.active())

    @arrow_udf(STRING)
    def digest(vectors: pa.Array) -> pa.Array:
        quantized = np.rint(normalize_rows(vectors) * 1e12).astype(np.int64)
        return pa.array(
            [hashlib.blake2b(row, digest_size=16).hexdigest() for row in quantized],
            pa.string(),
        )

    return digest(vector_column)


def deduplicate_by_direction(vectors: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame with one ``vector`` per ``direction``, which is renamed to ``id``."""
    return cut_lineage(
        vectors.groupBy(col("direction").alias("id")).agg(
            F.max("vector").alias("vector")
        )
    )
