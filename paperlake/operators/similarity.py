"""Exact cosine similarity search between two vector sets, each with ``id`` and ``vector`` columns.

Scores are computed by matrix multiplication within tasks, and only pairs that may reach the final result
are emitted as rows. A set whose measured size fits the broadcast threshold is broadcast, which avoids
shuffling the other. Otherwise both are split into blocks and cogrouped into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from paperlake.functions.vectors import SCORE_SCALE, quantize_score
from paperlake.operators.frames import union_by_name
from paperlake.operators.matrices import row_slices, normalize_rows
from paperlake.operators.ranking import top_per_group
from paperlake.runtime import (
    BROADCAST_BYTES,
    broadcast_if_small,
    cut_lineage,
    estimate_broadcast_row_bytes,
    ship_package,
    spread,
)
from paperlake.schemas import DOUBLE, build_schema

BLOCK_BYTES = 32 << 20

_TILE_KEYS = ("cell", "query_block", "candidate_block")
_SLICE_BYTES = 12 << 20
_SPARSE_DENSITY_THRESHOLD = 0.01


class VectorSet:
    """The side of a similarity search expected to be small, sized once and reusable across searches."""

    def __init__(self, rows: DataFrame) -> None:
        ship_package(rows.sparkSession)
        self.rows = cut_lineage(rows)
        total_bytes = coalesce(F.sum(_estimate_row_bytes(rows)), lit(0))
        self.count, self.size_in_bytes = self.rows.agg(
            F.count("*"), total_bytes
        ).first()
        self.shared, self._scaled = None, {}
        if self.size_in_bytes <= BROADCAST_BYTES:
            table = self.rows.toArrow().sort_by("id").combine_chunks()
            self.shared = rows.sparkSession.sparkContext.broadcast(table)

    def as_candidates(self, epsilon: float) -> Broadcast:
        """Return a broadcast of the normalized set, so workers need not hold or normalize the raw vectors."""
        if epsilon not in self._scaled:
            candidates = _CandidateBlock(self.shared.value, epsilon)
            candidates.rows = candidates.rows.drop_columns("vector")
            self._scaled[epsilon] = self.rows.sparkSession.sparkContext.broadcast(
                candidates
            )
        return self._scaled[epsilon]


class _CandidateBlock:
    """A block of candidate vectors, normalized once and reused across queries.

    Sparse blocks, such as hashed keywords, are scored using only their nonzero components.
    """

    def __init__(self, rows: pa.Table, epsilon: float) -> None:
        unit_vectors = normalize_rows(rows["vector"], epsilon)
        self.rows = rows
        self.dimension = unit_vectors.shape[1]
        self._units, self._sparse = unit_vectors, []
        if (
            np.count_nonzero(unit_vectors)
            < _SPARSE_DENSITY_THRESHOLD * unit_vectors.size
        ):
            self._units = None
            nnz_per_row = np.count_nonzero(unit_vectors, axis=1)
            for nnz in np.unique(nnz_per_row):
                row_idx = np.flatnonzero(nnz_per_row == nnz)
                col_idx = np.nonzero(unit_vectors[row_idx])[1].reshape(
                    len(row_idx), nnz
                )
                self._sparse.append(
                    (row_idx, col_idx, unit_vectors[row_idx[:, None], col_idx])
                )

    def scores(self, unit_queries: np.ndarray) -> np.ndarray:
        if self._units is not None:
            return unit_queries @ self._units.T
        queries_t = np.ascontiguousarray(unit_queries.T)
        scores = np.empty((len(self.rows), len(unit_queries)))
        for row_idx, col_idx, weights in self._sparse:
            for chunk in row_slices(len(row_idx), col_idx.shape[1] * len(unit_queries)):
                scores[row_idx[chunk]] = np.einsum(
                    "ck,ckq->cq", weights[chunk], queries_t[col_idx[chunk]]
                )
        return scores.T


@dataclass(frozen=True)
class Matching:
    """Match criteria for each query: the top ``count`` candidates, or else all that reach ``threshold``.

    ``epsilon`` is added to each vector's norm. ``admits`` takes a query table and a candidate table and
    returns a boolean mask of eligible pairs. ``bar`` names a nullable query column holding a per-query
    minimum similarity, below which matches can be pruned.
    """

    count: int | None = None
    threshold: float = -1.0
    epsilon: float = 0.0
    admits: Callable[[pa.Table, pa.Table], np.ndarray] | None = None
    bar: str | None = None

    def __post_init__(self) -> None:
        if self.count is not None and self.count < 1:
            raise ValueError(f"at least one match must be asked for, not {self.count}")

    def pairs(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the matches between a query block and a candidate block."""
        candidates = candidates.sort_by("id")
        query_idx, candidate_idx, similarity = self.positions(
            queries, _CandidateBlock(candidates, self.epsilon)
        )
        return pa.table(
            {
                "query": queries["id"].take(query_idx),
                "candidate": candidates["id"].take(candidate_idx),
                "similarity": similarity,
            }
        )

    def positions(
        self, queries: pa.Table, candidates: _CandidateBlock
    ) -> tuple[np.ndarray, ...]:
        """Return match indices and scores, ordered by query, descending score, then candidate index."""
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(candidates.rows):
            min_scores = np.full(len(queries), self.threshold)
            if self.bar is not None:
                min_scores = np.fmax(min_scores, queries[self.bar].to_numpy())
            for chunk in row_slices(
                len(queries), max(len(candidates.rows), candidates.dimension)
            ):
                scores = candidates.scores(
                    normalize_rows(queries["vector"][chunk], self.epsilon)
                )
                if self.admits is not None:
                    scores[~self.admits(queries[chunk], candidates.rows)] = -np.inf
                row_idx, col_idx = self._select(scores, min_scores[chunk, None])
                matches.append(
                    (row_idx + chunk.start, col_idx, scores[row_idx, col_idx])
                )
        return tuple(map(np.concatenate, zip(*matches)))

    def _select(
        self, scores: np.ndarray, floor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_candidates = scores.shape[1]
        count = min(self.count or num_candidates, num_candidates)
        if count < num_candidates:
            floor = np.maximum(_top_k_lower_bound(count, scores), floor)
        row_idx, col_idx = np.divmod(
            np.flatnonzero(scores >= floor - 2 / SCORE_SCALE), num_candidates
        )
        quantized = np.rint(scores[row_idx, col_idx] * SCORE_SCALE)
        order = np.lexsort((col_idx, -quantized, row_idx))
        rank = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        selected = order[
            (rank < count) & (quantized[order] >= np.rint(self.threshold * SCORE_SCALE))
        ]
        return row_idx[selected], col_idx[selected]


def find_matches(
    queries: VectorSet, candidates: DataFrame, config: Matching
) -> DataFrame:
    """Match a small query set against any number of candidates in a single pass over the candidates.

    Returns ``query``, ``candidate`` and ``similarity`` columns, plus ``rank`` if ``config.count`` is set.
    """
    if queries.shared is None:
        return match_within_cells(
            _with_constant_cell(queries.rows),
            _with_constant_cell(cut_lineage(candidates)),
            config,
        )
    queries_bc = queries.shared

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_rows = max(len(batch) * _SLICE_BYTES // max(batch.nbytes, 1), 1)
            for start in range(0, len(batch), slice_rows):
                yield from config.pairs(
                    queries_bc.value, pa.table(batch.slice(start, slice_rows))
                ).to_batches()

    return _apply_top_k(
        candidates.mapInArrow(match_batches, _pair_schema(queries.rows, candidates)),
        config,
    )


def with_matches(
    rows: DataFrame, key: str, vector: Column, candidates: VectorSet, config: Matching
) -> DataFrame:
    """Add a ``matches`` column with each row's matches in a small candidate set.

    ``rows`` can be any size but must be unique by ``key``. Matches are (``candidate``, ``similarity``), best first.
    """
    if candidates.shared is None:
        queries = cut_lineage(rows.select(col(key).alias("id"), vector.alias("vector")))
        pairs = match_within_cells(
            _with_constant_cell(queries), _with_constant_cell(candidates.rows), config
        )
        ranked_match = struct("rank", struct("candidate", "similarity").alias("match"))
        matches_by_key = pairs.groupBy(col("query").alias(key)).agg(
            sort_array(collect_list(ranked_match))["match"].alias("matches")
        )
        return rows.join(matches_by_key, key, "left").withColumn(
            "matches", coalesce("matches", array())
        )
    return_type = ArrayType(
        build_schema(candidate=candidates.rows.schema["id"].dataType, similarity=DOUBLE)
    )
    return rows.withColumn(
        "matches", arrow_udf(build_matcher(candidates, config), return_type)(vector)
    )


def build_matcher(
    candidates: VectorSet, config: Matching
) -> Callable[[pa.Array], pa.Array]:
    """Build an executor-side function that lists each vector's matches. ``candidates`` must fit in a broadcast."""
    candidates_bc = candidates.as_candidates(config.epsilon)

    def match_vectors(vectors: pa.Array) -> pa.Array:
        candidate_block = candidates_bc.value
        query_idx, candidate_idx, similarity = config.positions(
            pa.table({"vector": vectors}), candidate_block
        )
        fields = [
            candidate_block.rows["id"].take(candidate_idx).combine_chunks(),
            pa.array(similarity),
        ]
        offsets = np.searchsorted(query_idx, np.arange(len(vectors) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["candidate", "similarity"])
        )

    return match_vectors


def match_within_cells(
    queries: DataFrame, candidates: DataFrame, config: Matching
) -> DataFrame:
    """Match each query against the candidates in the same ``cell``.

    Each side of a cell is split into blocks of about ``BLOCK_BYTES`` and every block pair forms its own
    group, so a skewed cell is distributed across many tasks. Both inputs are read twice.
    """
    ship_package(queries.sparkSession)
    sides = {"asked": queries, "offered": candidates}
    row_sizes = union_by_name(
        df.select("cell", (_estimate_row_bytes(df) / BLOCK_BYTES).alias(name))
        for name, df in sides.items()
    )
    block_counts = {"query_blocks": ceil("asked"), "candidate_blocks": ceil("offered")}
    default_counts = dict.fromkeys(block_counts, 1)
    cell_sizes = row_sizes.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in sides)
    )
    cell_stats = cut_lineage(
        cell_sizes.withColumns(block_counts).fillna(
            default_counts | dict.fromkeys(sides, 0)
        )
    )
    is_skewed = col("query_blocks") * col("candidate_blocks") > 1
    shuffle_size = col("asked") * col("candidate_blocks") + col("offered") * col(
        "query_blocks"
    )
    totals = F.sum(shuffle_size), F.sum(
        when(is_skewed, estimate_broadcast_row_bytes("cell"))
    )
    shuffled_blocks, broadcast_bytes = cell_stats.agg(*totals).first()
    skewed_cells = broadcast_if_small(
        cell_stats.filter(is_skewed).drop(*sides), broadcast_bytes or 0
    )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        tiled_df = (
            df.join(skewed_cells, "cell", "left")
            .fillna(default_counts)
            .select(
                *(col(name).alias(name) for name in df.columns),
                pmod(xxhash64("id"), f"{block_col}s").alias(block_col),
                explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
                    other_block_col
                ),
            )
        )
        return spread(tiled_df, *_TILE_KEYS, tasks=shuffled_blocks or 0).groupBy(
            *_TILE_KEYS
        )

    def match_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return config.pairs(query_block, candidate_block)

    query_tiles = group_by_tile(queries, "query_block", "candidate_block")
    candidate_tiles = group_by_tile(candidates, "candidate_block", "query_block")
    return _apply_top_k(
        query_tiles.cogroup(candidate_tiles).applyInArrow(
            match_tile, _pair_schema(queries, candidates)
        ),
        config,
    )


def top_k_matches(pairs: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` pairs per ``query`` with their ``rank``, breaking ties by lowest ``candidate``."""
    return top_per_group(
        pairs,
        ["query"],
        [quantize_score(col("similarity")).desc(), "candidate"],
        count,
        "rank",
    )


def _top_k_lower_bound(count: int, scores: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's ``count``-th highest score, computed from group maxima."""
    num_groups = max(8 * count, 128)
    if (group_size := scores.shape[1] // num_groups) > 1:
        scores = (
            scores[:, : group_size * num_groups]
            .reshape(len(scores), group_size, num_groups)
            .max(axis=1)
        )
    return np.partition(scores, -count, axis=1)[:, [-count]]


def _apply_top_k(pairs: DataFrame, config: Matching) -> DataFrame:
    return pairs if config.count is None else top_k_matches(pairs, config.count)


def _with_constant_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", lit(0))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    metadata_cols = [
        col(name).cast("string") for name in rows.columns if name != "vector"
    ]
    return (
        size("vector") * 8
        + octet_length(concat_ws("", *metadata_cols))
        + 8 * len(rows.columns)
    )


def _pair_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    return build_schema(
        query=queries.schema["id"].dataType,
        candidate=candidates.schema["id"].dataType,
        similarity=DOUBLE,
    )
