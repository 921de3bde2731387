from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, row_number, when

from paperlake import schemas
from paperlake.operators import skew
from paperlake.operators.graph import connected_components, random_walk_scores
from paperlake.operators.ranking import with_row_number, top_per_group
from paperlake.operators.skew import Salting
from paperlake.runtime import session_defaults
from tests.brute_force import find_connected_components
from tests.comparison import assert_same_rows, values
from tests.rows import make_df


@pytest.fixture
def tiny_shards(spark, monkeypatch):
    monkeypatch.setattr(skew, "SHARD_ROWS", 20)


def test_ranking_matches_row_number_across_partitions_and_null_groups(spark):
    group_key = when(col("id") % 3 > 0, least(col("id") % 7, lit(2)))
    df = spark.range(5000).select(
        "id", group_key.alias("group"), F.hash("id").alias("value")
    )
    expected_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("group").orderBy("value", "id"))
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            with_row_number(df, ["group"], ["value", "id"], "rank"), expected_df
        )
        for limit in (3, 1500):
            top_df = top_per_group(df, ["group"], ["value", "id"], limit, "rank")
            assert_same_rows(top_df, expected_df.filter(col("rank") <= limit))


def test_salting_splits_hot_key_and_preserves_join_result(spark, tiny_shards):
    skewed_df = spark.range(600).select(
        "id", when(col("id") < 200, 0).otherwise(col("id")).alias("key")
    )
    counts_df = skewed_df.groupBy("key").count()
    salting = Salting(counts_df, "key", "count")
    shard_sizes_df = (
        salting.scatter(skewed_df, by="id").groupBy(*salting.join_keys).count()
    )
    assert max(values(shard_sizes_df, "count")) < 40
    lookup_df = counts_df.filter("key < 400")
    assert_same_rows(
        salting.join(skewed_df, lookup_df, by="id", how="left"),
        skewed_df.join(lookup_df, "key", "left"),
    )


def test_connected_components_of_long_chain_star_and_isolated_node(tiny_shards):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(300)]
    star = [("hub", f"s{i}") for i in range(150)]
    pairs = [*chain, *star, ("x", "y"), ("y", "x"), ("loner", "loner")]
    edges_df = make_df(
        schemas.build_schema(node=schemas.STRING, other=schemas.STRING),
        [dict(node=a, other=b) for a, b in pairs],
    )
    nodes_df = edges_df.select("node").union(edges_df.select("other")).distinct()
    assert values(
        connected_components(nodes_df, edges_df), "node", "component", "size"
    ) == find_connected_components(pairs)


def test_connected_components_does_not_stall_planner_over_many_iterations(spark):
    nodes_df = spark.range(30_000).toDF("node")
    edges_df = nodes_df.select("node", greatest(col("node") - 1, lit(0)).alias("other"))
    assert values(
        connected_components(nodes_df, edges_df).drop("node").distinct(),
        "component",
        "size",
    ) == [(0, 30_000)]


def test_random_walk_scores_with_high_degree_node_and_large_group(tiny_shards):
    groups = [["busy", f"m{i}"] for i in range(70)] + [
        [f"m{i}" for i in range(90)],
        ["alone"],
        [],
    ]
    degrees = Counter(name for group in groups for name in group)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(5):
        contributions = defaultdict(float)
        for group in groups:
            for name in group:
                contributions[name] += np.mean(
                    [scores[source] / degrees[source] for source in group]
                )
        scores = {
            name: 0.15 / len(degrees) + 0.85 * contributions[name] for name in degrees
        }

    actual_df = random_walk_scores(
        make_df(
            schemas.build_schema(names=schemas.STRING_ARRAY),
            [{"names": group} for group in groups],
        ),
        5,
        0.85,
    )
    assert_same_rows(
        actual_df,
        [
            {"name": name, "score": scores[name], "degree": degrees[name]}
            for name in degrees
        ],
    )
