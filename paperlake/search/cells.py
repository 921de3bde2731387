"""A persisted tree of bounded-size cells for approximate nearest neighbour search.

One in ``cell_size`` vectors is sampled as a cell leader, and every vector is assigned to its nearest leader.
The leaders are clustered recursively until few remain (cluster pruning; Chierichetti et al., 2007). A search
probes the nearest few cells on each level, so its cost grows logarithmically with the number of vectors.
Only the top level is ever broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from paperlake.operators import kmeans
from paperlake.operators.similarity import (
    Matching,
    VectorSet,
    find_matches,
    match_within_cells,
    with_matches,
)
from paperlake.runtime import cut_lineage
from paperlake.schemas import STRING, VECTOR, build_schema
from paperlake.sources import files
from paperlake.sources.tables import Table

CELL_SIZE = 64
MIN_PROBES = 4

_CELL_ENTRY_SCHEMA = build_schema(cell=STRING, id=STRING, vector=VECTOR)
_TOP_CELLS = 8
_CALIBRATION_QUERY_COUNT = 256
_MAX_FILTER_CELLS = 5000


@dataclass(frozen=True)
class CellTree:
    """A hierarchical vector index whose level 0 holds all vectors.

    Each level is sorted by cell within files, so a search can skip the pages of unprobed cells.
    """

    spark: SparkSession
    path: str

    @cached_property
    def levels(self) -> list[DataFrame]:
        return [
            self._level(level).read()
            for level in range(len(files.list_directory(self.spark, self.path)))
        ]

    @cached_property
    def size(self) -> int:
        return self.levels[0].count()

    @cached_property
    def _top(self) -> VectorSet:
        return VectorSet(self.levels[-1].drop("cell"))

    def build(self, vectors: DataFrame, cell_size: int = CELL_SIZE) -> CellTree:
        """Build and write the tree from checkpointed ``id`` and ``vector`` rows.

        Each leader is assigned to its own cell, so no cell is empty.
        """

        def is_in_level(level: int) -> Column:
            return pmod(xxhash64("id"), lit(cell_size**level)) == 0

        possible_levels = range(int(math.log(2**62, cell_size)))
        top_level = 0
        level_sizes = vectors.agg(
            *(count_if(is_in_level(level)) for level in possible_levels)
        ).first()
        while (
            level_sizes[top_level] > _TOP_CELLS * cell_size
            and level_sizes[top_level + 1]
        ):
            top_level += 1
        self._level(top_level).create(
            vectors.filter(is_in_level(top_level)).withColumn("cell", lit(""))
        )
        top_leaders = VectorSet(self._level(top_level).read().drop("cell"))
        intermediate_levels = []
        for level in reversed(range(top_level)):
            routed = _route_queries(
                vectors.filter(is_in_level(level)),
                top_leaders,
                intermediate_levels,
                MIN_PROBES,
            )
            entries = routed.withColumn(
                "cell",
                when(is_in_level(level + 1), col("id")).otherwise(col("cells")[0]),
            )
            self._level(level).create(
                entries.hint("rebalance", "cell").sortWithinPartitions("cell")
            )
            intermediate_levels.append(self._level(level).read())
        return self

    def nearest(
        self,
        queries: DataFrame,
        match_config: Matching,
        probes: int,
        excluded_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Match checkpointed ``id`` and ``vector`` rows within their nearest cells, ignoring ``excluded_ids``."""
        candidates = (
            self.levels[0]
            if excluded_ids is None
            else self.levels[0].join(excluded_ids, "id", "left_anti")
        )
        query_cells = self.visits(queries.select("id", "vector"), probes).drop("place")
        cell_ids = (
            query_cells.select("cell")
            .distinct()
            .limit(_MAX_FILTER_CELLS + 1)
            .toArrow()["cell"]
            .to_pylist()
        )
        if 0 < len(cell_ids) <= _MAX_FILTER_CELLS:
            candidates = candidates.filter(
                f"cell IN ({', '.join(map(repr, cell_ids))})"
            )
        return match_within_cells(query_cells, candidates, match_config)

    def visits(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return one row per query and probed ``cell``, with the cell's zero-based rank in ``place``.

        Rows are checkpointed before being exploded, so the result is cheap to reuse and each vector is
        stored only once, regardless of the probe count.
        """
        if len(self.levels) == 1:
            return queries.select(
                lit(0).alias("place"), lit("").alias("cell"), *queries.columns
            )
        return _explode_probed_cells(
            _route_queries(queries, self._top, self.levels[-2:0:-1], probes)
        )

    def trial_searches(self, count: int) -> tuple[DataFrame, DataFrame]:
        """Return a fixed-size sample of vectors and their ``count`` exact nearest neighbours, to measure recall."""
        vectors = self.levels[0].drop("cell")
        sample = VectorSet(
            kmeans.sample_vectors(vectors, _CALIBRATION_QUERY_COUNT, seed=1)
        )
        return sample.rows, cut_lineage(
            find_matches(sample, vectors, Matching(count, admits=is_another_id))
        )

    def probes_needed(self, count: int, recall: float) -> int:
        """Estimate how many cells a search must probe to reach ``recall`` on its top ``count`` hits."""
        sample_queries, ground_truth = self.trial_searches(count)
        hits_with_cells = self.levels[0].join(
            broadcast(ground_truth), col("id") == col("candidate")
        )
        target_cells = cut_lineage(
            hits_with_cells.select(col("query").alias("id"), "cell")
        )
        max_probes = 16 * MIN_PROBES
        while True:
            ranked_cells = target_cells.join(
                self.visits(sample_queries, max_probes), ["id", "cell"], "left"
            ).select("place")
            cell_ranks = ranked_cells.fillna(max_probes).toArrow()["place"].to_pylist()
            if (
                required_probes := int(
                    np.quantile(cell_ranks or [0], recall, method="higher")
                )
                + 1
            ) <= max_probes:
                return max(required_probes, MIN_PROBES)
            max_probes *= 8

    def _level(self, level: int) -> Table:
        return Table(self.spark, f"{self.path}/level-{level}", _CELL_ENTRY_SCHEMA)


def _route_queries(
    queries: DataFrame,
    top_leaders: VectorSet,
    intermediate_levels: list[DataFrame],
    probes: int,
) -> DataFrame:
    """Add a ``cells`` column with each query's nearest leaders on the last given level, nearest first."""
    matched = with_matches(queries, "id", col("vector"), top_leaders, Matching(probes))
    routed = matched.select(*queries.columns, col("matches.candidate").alias("cells"))
    ranked_cells = sort_array(collect_list(struct("rank", "candidate")))[
        "candidate"
    ].alias("cells")
    for level in intermediate_levels:
        query_cells = _explode_probed_cells(
            routed.select("id", "vector", "cells")
        ).drop("place")
        nearest_leaders = match_within_cells(query_cells, level, Matching(probes))
        routed = queries.join(
            nearest_leaders.groupBy(col("query").alias("id")).agg(ranked_cells), "id"
        )
    return routed


def _explode_probed_cells(routed: DataFrame) -> DataFrame:
    return (
        cut_lineage(routed)
        .select(posexplode("cells").alias("place", "cell"), "*")
        .drop("cells")
    )


def is_another_id(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    self_indices = pc.index_in(queries["id"], candidates["id"]).fill_null(-1).to_numpy()
    return np.arange(len(candidates)) != self_indices[:, None]
