"""Exact top-k search by inner product, with one KD-tree per shard (Friedman, Bentley and Finkel, 1977).

Each query first searches a single shard. Its kth best score is then sent to all other shards as a threshold,
so their trees can prune nodes whose upper bound is lower and return only candidates for the top k.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType

from paperlake.llm.batches import find_run_starts
from paperlake.llm.columns import is_finite
from paperlake.operators.matrices import row_slices
from paperlake.operators.ranking import top_per_group
from paperlake.runtime import cut_lineage, ship_package, spread
from paperlake.schemas import DOUBLE, LONG, VECTOR, build_schema

_ROW_SENTINEL = np.iinfo(np.int64).max
_MAX_TASKS = 100_000


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    shard_rows: int = 32_768,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return up to ``count`` top vectors per query, as ``query_id``, ``rank``, the vector id and ``score``.

    Both DataFrames need an id and a vector column; other columns are ignored. Ties go to the smaller id. The
    score is an exact long if both contain integers (clamped on overflow), and a double otherwise. Rows with
    a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Short vectors are zero-padded. If either input is empty, so is the result.

    Each task processes one shard and one query block, each of about ``shard_rows`` rows and hash-partitioned
    by id, so duplicate vectors do not cause skew. Pruning is effective on clustered or low-dimensional
    vectors; on other data the search is still exact but costs as much as a full scan.
    """
    if count < 1 or leaf_rows < 2:
        raise ValueError("count must be at least 1 and leaf_rows at least 2")
    spark = vectors.sparkSession
    ship_package(spark)
    queries, vectors = (
        cut_lineage(_get_valid_vectors(df, id_column, vector_column))
        for df in (queries, vectors)
    )
    num_blocks = max(math.ceil(queries.count() / shard_rows), 1)
    num_shards = max(
        math.ceil(vectors.count() / shard_rows), spark.sparkContext.defaultParallelism
    )
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    hit_schema = build_schema(
        query=queries.schema["id"].dataType,
        id=vectors.schema["id"].dataType,
        score=LONG if is_integral else DOUBLE,
    )
    arrow_schema = to_arrow_schema(hit_schema)

    sharded_vectors = vectors.withColumn("shard", pmod(F.hash("id"), lit(num_shards)))
    sharded_vectors = sharded_vectors.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )

    def search_shards(routed_queries: DataFrame) -> DataFrame:
        query_groups, vector_groups = (
            spread(
                df, "shard", "block", tasks=min(2 * num_shards * num_blocks, _MAX_TASKS)
            ).groupBy("shard", "block")
            for df in (routed_queries, sharded_vectors)
        )
        return query_groups.cogroup(vector_groups).applyInArrow(
            lambda block, shard: _search_shard(
                block, shard, count, exclude_self, leaf_rows, arrow_schema
            ),
            hit_schema,
        )

    initial_shard = pmod(F.hash("id"), lit(num_shards))
    queries = queries.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    null_threshold = lit(None).cast(hit_schema["score"].dataType)
    initial_hits = cut_lineage(
        search_shards(
            queries.withColumns({"shard": initial_shard, "floor": null_threshold})
        )
    )

    kth_score = when(F.count("*") == count, F.min("score"))
    thresholds = initial_hits.groupBy(col("query").alias("id")).agg(
        kth_score.alias("floor")
    )
    all_shards = explode(sequence(lit(0), lit(num_shards - 1)))
    replicated_queries = queries.join(thresholds, "id", "left").withColumn(
        "shard", all_shards
    )
    remaining_hits = search_shards(
        replicated_queries.where(col("shard") != initial_shard)
    )

    top_k = top_per_group(
        initial_hits.unionByName(remaining_hits),
        ["query"],
        [desc("score"), "id"],
        count,
        "rank",
    )
    return top_k.select(
        col("query").alias("query_id"), "rank", col("id").alias(id_column), "score"
    )


class KdTree:
    """A balanced KD-tree over the rows of a matrix. Node ``n`` has children ``2n`` and ``2n + 1``.

    Each node is split at the median of its widest axis and stores the minimum bounding box of its rows.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int) -> None:
        self.leaves = 1 << (math.ceil(len(points) / leaf_rows) - 1).bit_length()
        self.scanned_leaves = 0
        self._low, self._high = np.zeros(
            (2, 2 * self.leaves, points.shape[1]), points.dtype
        )
        self._first_row = np.zeros(2 * self.leaves, np.int64)
        self._leaf_rows = np.full(
            (self.leaves, math.ceil(len(points) / self.leaves)), _ROW_SENTINEL
        )
        members = {1: np.arange(len(points))}
        for node in range(1, 2 * self.leaves):
            rows = members.pop(node)
            coords = points[rows]
            self._low[node], self._high[node], self._first_row[node] = (
                coords.min(0),
                coords.max(0),
                rows.min(),
            )
            if node < self.leaves:
                axis = np.argmax(self._high[node] - self._low[node])
                members[2 * node], members[2 * node + 1] = np.array_split(
                    rows[np.lexsort((rows, coords[:, axis]))], 2
                )
            else:
                self._leaf_rows[node - self.leaves, : len(rows)] = rows
        self._leaf_points = points.take(self._leaf_rows, axis=0, mode="clip")

    def search(
        self,
        queries: np.ndarray,
        count: int,
        min_scores: np.ndarray,
        excluded: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top rows and scores at or above its minimum score, omitting its ``excluded`` row.

        The search is best-first: each query keeps a frontier of nodes and expands the one with the highest
        upper bound until that bound falls below its kth score. Each step is vectorized across queries.
        Ties go to the lower row index, and unfilled slots contain ``_ROW_SENTINEL``.
        """
        rows = np.full((len(queries), count), _ROW_SENTINEL)
        scores = np.repeat(min_scores[:, None], count, axis=1)
        frontier = np.full((len(queries), 2 * self.leaves), -np.inf, queries.dtype)
        frontier[:, 1] = self._bounds(queries, 1)
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            kth_scores = scores[active, -1]
            frontier[active, nodes] = -np.inf
            still_active = (bounds >= kth_scores) & (bounds > -np.inf)
            can_improve = still_active & (
                (bounds > kth_scores) | (self._first_row[nodes] < rows[active, -1])
            )

            at_internal = can_improve & (nodes < self.leaves)
            at_leaf = can_improve & (nodes >= self.leaves)
            for children in (2 * nodes[at_internal], 2 * nodes[at_internal] + 1):
                frontier[active[at_internal], children] = self._bounds(
                    queries[active[at_internal]], children
                )
            if len(query_idx := active[at_leaf]):
                new_rows, new_scores = self._scan(
                    queries[query_idx],
                    nodes[at_leaf] - self.leaves,
                    excluded[query_idx],
                )
                has_candidate = new_scores.max(axis=1) >= kth_scores[at_leaf]
                to_update = query_idx[has_candidate]
                rows[to_update], scores[to_update] = _select_top_k(
                    np.c_[rows[to_update], new_rows[has_candidate]],
                    np.c_[scores[to_update], new_scores[has_candidate]],
                    count,
                )
            active = active[still_active]
        return rows, scores

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the upper bound on each query's inner product with any point in its node's bounding box."""
        return np.maximum(queries * self._low[nodes], queries * self._high[nodes]).sum(
            axis=1
        )

    def _scan(
        self, queries: np.ndarray, leaves: np.ndarray, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.scanned_leaves += len(leaves)
        rows = self._leaf_rows[leaves]
        rows[rows == excluded[:, None]] = _ROW_SENTINEL
        scores = np.empty(rows.shape, queries.dtype)
        order = np.argsort(leaves)
        for query_idx in np.split(order, find_run_starts(leaves[order])[1:]):
            scores[query_idx] = (
                queries[query_idx] @ self._leaf_points[leaves[query_idx[0]]].T
            )
        scores[rows == _ROW_SENTINEL] = -np.inf
        return rows, scores


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((rows, -scores))[:, :count]
    return np.take_along_axis(rows, order, 1), np.take_along_axis(scores, order, 1)


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
    valid_vectors = vectors.where(
        isnotnull("id") & is_finite(col("vector").cast(VECTOR))
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    count: int,
    exclude_self: bool,
    leaf_rows: int,
    schema: pa.Schema,
) -> pa.Table:
    if not len(block) or not len(shard):
        return schema.empty_table()
    shard = shard.sort_by("id")
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        ),
    )
    queries, points = (
        _pad_vectors(table["vector"], dim, np.float64) for table in (block, shard)
    )
    is_integral = pa.types.is_integer(schema.field("score").type)
    if is_integral and np.abs(queries).max() * np.abs(points).max() * dim >= 2**53:
        queries, points = (
            _pad_vectors(table["vector"], dim, np.longdouble)
            for table in (block, shard)
        )
    cutoffs = np.where(
        block["floor"].is_null(),
        -np.inf,
        block["floor"].fill_null(0).to_numpy().astype(queries.dtype),
    )
    excluded = np.where(
        exclude_self, pc.index_in(block["id"], shard["id"]).fill_null(-1), -1
    )

    tree, hits = KdTree(points, leaf_rows), []
    for batch in row_slices(len(block), 2 * tree.leaves + leaf_rows + count):
        rows, scores = tree.search(
            queries[batch], count, cutoffs[batch], excluded[batch]
        )
        valid = np.nonzero(rows != _ROW_SENTINEL)
        values = (
            scores[valid].clip(-_ROW_SENTINEL, _ROW_SENTINEL).astype(np.int64)
            if is_integral
            else scores[valid]
        )
        hits.append(
            pa.table(
                [
                    block["id"][batch].take(valid[0]),
                    shard["id"].take(rows[valid]),
                    values,
                ],
                schema=schema,
            )
        )
    return pa.concat_tables(hits)


def _pad_vectors(vectors: pa.ChunkedArray, dim: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
