"""Near-duplicate embedding detection with an exact subspace similarity join.

Unit vectors with cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``. When they are
split into blocks of a few dimensions, the pigeonhole principle guarantees that some block contributes no more
than its proportional share of that distance. A range join per block therefore finds every true pair, and cosine
similarity is computed only for those candidates. A fixed random rotation is applied first to avoid blocks in
which all vectors happen to be equal.

Each range join is partitioned by a grid. A vector is assigned to one home cell and replicated to the
lower-numbered cells its search radius overlaps, so each pair in range is compared in exactly one cell. Skewed
cells are split into chunks, and each *tile* (a pair of chunks) is a unit of work. Instead of shuffling pairs,
each task emits per-vector link counts and a spanning forest that preserves connectivity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from paperlake.llm.batches import expand_ranges
from paperlake.llm.columns import is_finite
from paperlake.llm.components import union_components, with_component_ids
from paperlake.operators.matrices import (
    row_slices,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from paperlake.operators.skew import Salting
from paperlake.runtime import (
    broadcast_if_small,
    cut_lineage,
    ship_package,
    get_shuffle_partitions,
    spread,
)
from paperlake.schemas import VECTOR

# Rotated coordinates are quantized to integers at this scale so that all tasks compute identical distances.
_QUANTIZATION_SCALE = 1 << 20
_ROTATION_SEED = 0
_KEY_BYTES = 96

# Replication grows a typical cell to several times its home row count, so only split cells beyond this factor.
_SKEW_FACTOR = 4

_CELL_KEYS = ["scope", "dimension", "block", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low_chunk", "high_chunk"]
_CELL_ASSIGNMENT_SCHEMA = "scope long, dimension int, node long, block int, cell long, home boolean, point array<int>"


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_width: int = 8,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and a ``kept`` flag marking the component's canonical id.

    Rows are linked when their double-precision cosine similarity is at least ``min_cosine`` and they match on
    the ``within`` column, if given. ``n_links`` counts the other directly linked rows; ``component_id`` is the
    smallest id in the connected component. The join is exact, with no false positives or false negatives.

    A row has no links if its ``within`` value is null, or its vector is null, empty, zero or contains a null or
    non-finite element. Vectors of different lengths never match. Duplicate rows are counted separately and match
    each other. Rows with a null id are still matched, but ``component_id`` is null only if every id in the
    component is null. Other columns are ignored. Empty input returns no rows. Exact duplicates are collapsed
    into one weighted vector for the join.

    The grid targets ``cell_rows`` home rows per cell, and a task holds at most about eight times that many rows.
    Counting links in a large cluster of near-duplicates takes quadratic time, but is distributed across tasks.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    ship_package(df.sparkSession)
    label = col(within) if within else lit(0)
    vectors = df.select(
        col(id_column).alias("id"),
        label.alias("label"),
        col(vector_column).alias("vector"),
    )
    is_zero = (size("vector") == 0) | (
        (array_min("vector") == 0) & (array_max("vector") == 0)
    )
    is_valid = isnotnull("label") & is_finite(col("vector").cast(VECTOR)) & ~is_zero
    content_hash = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )

    grouped = vectors.filter(is_valid).groupBy("label", "vector")
    nodes = cut_lineage(
        grouped.agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        ).withColumns(
            {
                "node": monotonically_increasing_id(),
                "scope": xxhash64("label"),
                "dimension": size("vector"),
            }
        )
    )
    edges = cut_lineage(
        _build_similarity_edges(
            nodes, _SubspaceJoin(min_cosine, block_width), cell_rows
        )
    )
    link_counts = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    node_stats = link_counts.select(
        "node", "first_id", content_hash.alias("content"), n_links.alias("n_links")
    )
    components = with_component_ids(node_stats, edges)

    row_keys = vectors.filter(is_valid).select("id", content_hash.alias("content"))
    valid_rows = Salting(
        nodes.withColumn("content", content_hash), "content", "copies"
    ).join(row_keys, components, by="id")
    invalid_rows = vectors.filter(~is_valid).select("id", lit(0).cast("long"), "id")
    result = valid_rows.select("id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn(
        "kept", equal_null("id", "component_id")
    ).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _SubspaceJoin:
    """The block layout and the three executor-side steps: cell assignment, range join and verification."""

    min_cosine: float
    width: int

    def axes(self, dimension: int) -> list[np.ndarray]:
        return np.array_split(np.arange(dimension), max(dimension // self.width, 1))

    def budget(self, width: int, dimension: int) -> float:
        """Return a block's share of the squared distance threshold, padded for worst-case quantization error."""
        return (
            _QUANTIZATION_SCALE
            * math.sqrt((2 - 2 * self.min_cosine) * width / dimension)
            + math.sqrt(width)
            + 1
        ) ** 2

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per vector, block and assigned grid cell, covering both home cells and replicas."""
        for batch in batches:
            for dimension, cell_count in np.unique(
                np.c_[batch["dimension"], batch["parts"]], axis=0
            ).tolist():
                group = batch.filter(
                    pc.and_(
                        pc.equal(batch["dimension"], dimension),
                        pc.equal(batch["parts"], cell_count),
                    )
                )
                rotated = _rotate_and_quantize(group["vector"])
                keys = group.select(["scope", "dimension", "node"])
                for block, axes in enumerate(self.axes(dimension)):
                    points = rotated[:, axes]
                    boundaries = _grid_boundaries(len(axes), dimension, cell_count)
                    rows, cell, is_home = _assign_grid_cells(
                        points, boundaries, self.budget(len(axes), dimension)
                    )
                    point = to_vectors(points[rows]).cast(pa.list_(pa.int32()))
                    yield pa.record_batch(
                        [
                            *keys.take(rows).columns,
                            np.full(len(rows), block, np.int32),
                            cell,
                            is_home,
                            point,
                        ],
                        names=[*keys.column_names, "block", "cell", "home", "point"],
                    )

    def range_join(self, tile: pa.Table) -> pa.Table:
        """Return the tile's rows that belong to a candidate pair. Only these need their full vectors."""
        has_candidate = np.zeros(len(tile), bool)
        for left, right, _ in self._candidates(
            tile, to_matrix(tile["point"]).astype(float)
        ):
            has_candidate[left] = has_candidate[right] = True
        return tile.drop_columns("point").filter(has_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify candidates and return each matched ``node`` with its ``links`` count and component root (``other``).

        A pair that is in range in several blocks is counted only in the first, to avoid double counting.
        """
        tile = tile.sort_by("node")
        dimension = tile["dimension"][0].as_py()
        copies = tile["copies"].to_numpy()
        nodes = tile["node"].to_numpy()
        rotated = _rotate_and_quantize(tile["vector"])
        vectors = _rescale_vectors(to_matrix(tile["vector"]).astype(float))
        *earlier_blocks, current_block = (
            rotated[:, axes]
            for axes in self.axes(dimension)[: tile["block"][0].as_py() + 1]
        )
        norms = np.linalg.norm(vectors, axis=1)

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, pair_mask in self._candidates(tile, current_block):
            for points in earlier_blocks:
                if pair_mask.any():
                    pair_mask &= ~_within_squared_distance(
                        points[left],
                        points[right],
                        self.budget(points.shape[1], dimension),
                    )
            if pair_mask.any():
                pair_mask &= (
                    vectors[left]
                    @ vectors[right].T
                    / np.outer(norms[left], norms[right])
                    >= self.min_cosine
                )
                link_counts[left] += pair_mask @ copies[right]
                link_counts[right] += copies[left] @ pair_mask
                left_idx, right_idx = np.nonzero(
                    pair_mask & (roots[left, None] != roots[right])
                )
                roots = union_components(roots, left[left_idx], right[right_idx])
        return pa.table(
            {"node": nodes, "other": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _candidates(
        self, tile: pa.Table, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the in-range pairs assigned to this tile in batches of (left indices, right indices, pair mask)."""
        max_sq_distance = self.budget(points.shape[1], tile["dimension"][0].as_py())
        is_home = tile["home"].to_numpy()
        chunks = tile["chunk"].to_numpy()
        spans_two_chunks = tile["low_chunk"][0] != tile["high_chunk"][0]
        home_first_order = np.argsort(~is_home, kind="stable")
        for row_slice in row_slices(int(is_home.sum()), len(tile)):
            left = home_first_order[row_slice]
            right = home_first_order[row_slice.start :]
            pair_mask = np.triu(
                _within_squared_distance(points[left], points[right], max_sq_distance),
                1,
            )
            if spans_two_chunks:
                pair_mask &= chunks[left, None] != chunks[right]
            left_matched = pair_mask.any(axis=1)
            right_matched = pair_mask.any(axis=0)
            yield left[left_matched], right[right_matched], pair_mask[left_matched][
                :, right_matched
            ]


def _build_similarity_edges(
    nodes: DataFrame, subspace_join: _SubspaceJoin, cell_rows: int
) -> DataFrame:
    def apply_per_tile(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        tiles = spread(
            df, *_TILE_KEYS, tasks=get_shuffle_partitions(df.sparkSession)
        ).groupBy(*_TILE_KEYS)
        return tiles.applyInArrow(lambda tile: func(tile), schema)

    grid_input = _with_chunk_count(
        nodes.select("scope", "dimension", "node", "vector"),
        ["scope", "dimension"],
        cell_rows,
    )
    assignments = _with_chunk_count(
        cut_lineage(
            grid_input.mapInArrow(subspace_join.place, _CELL_ASSIGNMENT_SCHEMA)
        ),
        _CELL_KEYS,
        _SKEW_FACTOR * cell_rows,
    )
    tiled = (
        assignments.withColumn("chunk", pmod(xxhash64("node"), "parts"))
        .withColumn("partner", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {
                "low_chunk": least("chunk", "partner"),
                "high_chunk": greatest("chunk", "partner"),
            }
        )
        .select(*_TILE_KEYS, "node", "home", "chunk", "point")
    )
    candidates = apply_per_tile(
        tiled, subspace_join.range_join, tiled.drop("point").schema.simpleString()
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "vector", "copies"), "node"
    )
    return apply_per_tile(
        candidate_vectors, subspace_join.verify, "node long, other long, links long"
    )


def _with_chunk_count(df: DataFrame, keys: list[str], rows_per_chunk: int) -> DataFrame:
    """Add a ``parts`` column with the number of chunks of ``rows_per_chunk`` rows needed for each key."""
    chunk_counts = df.groupBy(*keys).agg(
        ceil(F.count("*") / rows_per_chunk).alias("parts")
    )
    large_groups = cut_lineage(chunk_counts.filter(col("parts") > 1))
    return df.join(
        broadcast_if_small(large_groups, large_groups.count() * _KEY_BYTES),
        keys,
        "left",
    ).fillna({"parts": 1})


@cache
def _rotation_matrix(dimension: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(_ROTATION_SEED).standard_normal((dimension, dimension))
    ).Q


def _rotate_and_quantize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    unit_vectors = normalize_rows(vectors.cast(pa.list_(pa.float64())))
    return np.rint(
        unit_vectors @ _rotation_matrix(unit_vectors.shape[1]) * _QUANTIZATION_SCALE
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to prevent overflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _within_squared_distance(
    left: np.ndarray, right: np.ndarray, max_sq_distance: float
) -> np.ndarray:
    return 2 * left @ right.T - np.square(right).sum(axis=1) >= np.square(left).sum(
        axis=1
    )[:, None] - math.ceil(max_sq_distance)


def _grid_boundaries(width: int, dimension: int, min_cells: int) -> list[np.ndarray]:
    """Return per-axis boundaries for at least ``min_cells`` cells, balanced for uniformly random unit vectors."""
    distribution = NormalDist(0, _QUANTIZATION_SCALE / math.sqrt(dimension))
    split_count = (min_cells - 1).bit_length()
    bins_per_axis = [
        1 << len(range(axis, split_count, width))
        for axis in range(min(width, split_count))
    ]
    return [np.rint(distribution.quantiles(count)) for count in bins_per_axis]


def _assign_grid_cells(
    points: np.ndarray, boundaries: list[np.ndarray], max_sq_distance: float
) -> tuple[np.ndarray, ...]:
    """Assign points to their home and replica cells, returning row indices, cell ids and a home-cell mask."""
    rows = np.arange(len(points))
    remaining_sq = np.full(len(points), max_sq_distance + 2)
    cells, home_cells = np.zeros((2, len(points)), np.int64)
    for axis, splits in enumerate(boundaries):
        home_cells = home_cells * (len(splits) + 1) + np.searchsorted(
            splits, points[:, axis]
        )
        coords = points[rows, axis]
        radius = np.sqrt(remaining_sq.clip(0))
        first_bin = np.searchsorted(splits, coords - radius)
        last_bin = np.searchsorted(splits, coords + radius)
        source_idx, bins = expand_ranges(first_bin, last_bin - first_bin + 1)
        bin_edges = np.r_[-np.inf, splits, np.inf]
        distances = coords[source_idx] - coords[source_idx].clip(
            bin_edges[bins], bin_edges[bins + 1]
        )
        rows = rows[source_idx]
        cells = cells[source_idx] * (len(splits) + 1) + bins
        remaining_sq = remaining_sq[source_idx] - distances**2
    keep_mask = cells <= home_cells[rows]
    return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]
