"""Approximate k-nearest-neighbour graph construction at a near-constant cost per vector.

Each vector is first matched within its own cell. It then probes as many nearby cells as calibration shows
the target recall requires, keeping only candidates that improve on its current neighbours. Each probe
shuffles the vector, which costs far more than a comparison, so cells are large and probe counts are low.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from paperlake.operators.ranking import top_per_group
from paperlake.operators.similarity import Matching, match_within_cells, top_k_matches
from paperlake.operators.skew import Salting
from paperlake.runtime import cut_lineage, new_scratch_path
from paperlake.search.cells import CellTree, is_another_id
from paperlake.search.exact import DEFAULT_TOP_K
from paperlake.search.index import hash_direction

INITIAL_PROBES = 8
NEIGHBOURHOOD_SIZE = 1024


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int = DEFAULT_TOP_K,
    recall: float = 0.97,
    cell_size: int = NEIGHBOURHOOD_SIZE,
) -> DataFrame:
    """Find the ``count`` nearest neighbours (or all, if fewer) of each ``id`` and ``vector`` row, excluding itself.

    Output columns are ``query``, ``candidate``, exact cosine ``similarity`` and ``rank``. Vectors with the
    same direction are searched once, under their lowest id, and are each other's nearest neighbours.
    """
    spark = vectors.sparkSession
    hashed = _materialize(vectors.withColumn("direction", hash_direction("vector")))
    aggregations = (
        F.min("id").alias("first"),
        min_by("vector", "id").alias("vector"),
        F.count("*").alias("holders"),
    )
    directions = _materialize(hashed.groupBy("direction").agg(*aggregations))
    distinct_vectors = directions.select(
        col("first").cast("string").alias("id"), "vector"
    )
    tree = CellTree(spark, new_scratch_path(spark, "cells")).build(
        distinct_vectors, cell_size
    )
    id_columns = (
        col(name).cast(vectors.schema["id"].dataType) for name in ("query", "candidate")
    )
    graph = _build_neighbour_graph(tree, count, recall).select(
        *id_columns, "similarity"
    )

    duplicate_groups = directions.filter(col("holders") > 1).drop("vector")
    duplicates = Salting(duplicate_groups, "direction", "holders").join(
        hashed.select("direction", "id"), duplicate_groups, by="id"
    )
    return _expand_to_duplicates(
        graph, duplicate_groups, _materialize(duplicates.select("first", "id")), count
    )


def _build_neighbour_graph(tree: CellTree, count: int, recall: float) -> DataFrame:
    vectors = tree.levels[0]
    match_config = Matching(count, admits=is_another_id)
    same_cell_matches = _materialize(match_within_cells(vectors, vectors, match_config))
    if len(tree.levels) == 1:
        return same_cell_matches
    thresholds = (
        same_cell_matches.filter(col("rank") == count)
        .select("query", "similarity")
        .toDF("id", "bar")
    )
    all_queries = vectors.withColumnRenamed("cell", "home").join(
        thresholds, "id", "left"
    )

    def probe_other_cells(queries: DataFrame, probes: int) -> DataFrame:
        query_cells = (
            tree.visits(queries, probes)
            .filter(col("cell") != col("home"))
            .drop("home", "place")
        )
        return match_within_cells(
            query_cells, vectors, replace(match_config, bar="bar")
        )

    cross_cell_matches = probe_other_cells(
        all_queries, max(tree.probes_needed(count, recall), INITIAL_PROBES)
    )
    graph = _materialize(
        top_k_matches(same_cell_matches.unionByName(cross_cell_matches), count)
    )
    expected_count = min(count, tree.size - 1)
    if graph.count() == tree.size * expected_count:
        return graph
    # No cell is empty, so probing count + 1 cells is enough to fill any neighbour list.
    completed_ids = graph.filter(col("rank") == expected_count).select(
        col("query").alias("id")
    )
    cross_cell_matches = probe_other_cells(
        cut_lineage(all_queries.join(completed_ids, "id", "left_anti")), count + 1
    )
    pairs = (
        graph.unionByName(cross_cell_matches)
        .groupBy("query", "candidate")
        .agg(F.max("similarity").alias("similarity"))
    )
    return _materialize(top_k_matches(pairs, count))


def _expand_to_duplicates(
    graph: DataFrame, duplicate_groups: DataFrame, duplicates: DataFrame, count: int
) -> DataFrame:
    """Expand a graph over each direction's canonical (``first``) id to all ids that share the direction."""
    top_duplicates = top_per_group(
        duplicates, ["first"], ["id"], count + 1, "copy"
    ).select("first", "id")
    with_self_edges = graph.union(duplicate_groups.select("first", "first", lit(1.0)))
    expanded_edges = with_self_edges.join(
        top_duplicates.toDF("candidate", "holder"), "candidate", "left"
    )
    candidate_id = coalesce("holder", "candidate").alias("candidate")
    top_candidates = top_k_matches(
        expanded_edges.select("query", candidate_id, "similarity"), count + 1
    )

    singleton_matches = top_candidates.join(
        duplicate_groups.select(col("first").alias("query")), "query", "left_anti"
    )
    duplicate_candidates = Salting(duplicate_groups, "first", "holders").join(
        duplicates, top_candidates.withColumnRenamed("query", "first"), "id"
    )
    non_self_edges = duplicate_candidates.filter(col("id") != col("candidate"))
    duplicate_matches = top_k_matches(
        non_self_edges.select(col("id").alias("query"), "candidate", "similarity"),
        count,
    )
    return singleton_matches.filter(col("rank") <= count).unionByName(duplicate_matches)


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Compared with a checkpoint, the table is smaller, supports column pruning and has accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "neighbours")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
