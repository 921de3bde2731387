"""Connected components and random-walk centrality, using iterative joins and aggregations with checkpoints."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from paperlake.operators.skew import Salting
from paperlake.runtime import cut_lineage, materialised, spread

_STEPS_PER_CHECKPOINT = 4
_MEMBERSHIPS_PER_TASK = 5_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and that component's ``size``."""
    joined = nodes.join(component_roots(edges), "node", "left")
    node_roots = cut_lineage(
        joined.select("node", coalesce("root", "node").alias("root"))
    )
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return (
        Salting(components, "root", "size")
        .join(node_roots, components, by="node")
        .drop("root")
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root``, the representative node of its component.

    ``edges`` has the columns ``node`` and ``other``. The graph is contracted until no edges remain: every
    node merges into the neighbour that comes first in a fixed random order. Each iteration shrinks the graph
    by a constant factor, even on long chains, so the total cost is a small multiple of the first iteration's.
    """
    roots = edges.select("node", col("node").alias("root")).limit(0)
    for leaders, salting in reversed(_contract_graph(edges)):
        followers = leaders.select(
            col("node").alias("follower"), col("leader").alias("node")
        )
        roots = salting.join(followers, roots, by="follower", how="left").select(
            col("follower").alias("node"), coalesce("root", "node").alias("root")
        )
    return roots


def _contract_graph(edges: DataFrame) -> list[tuple[DataFrame, Salting]]:
    """Contract the graph, returning each iteration's ``node``-to-``leader`` mapping and its join salting.

    Each iteration's edges are materialised as a table. A checkpoint would keep the optimizer's size estimate,
    which is cubed by each iteration's joins until query planning alone takes minutes.
    """
    contractions = []
    with ExitStack() as stack:
        while not (
            edges := stack.enter_context(materialised(_simplify_edges(edges)))
        ).isEmpty():
            leaders = cut_lineage(_choose_leaders(edges))
            salting = Salting(leaders, "node", "degree")
            contractions.append((leaders.drop("degree"), salting))
            edges = _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, leaders, salting), leaders, salting
            )
    return contractions


def _relabel_and_reverse_edges(
    edges: DataFrame, leaders: DataFrame, salting: Salting
) -> DataFrame:
    """Replace each edge's ``node`` with its leader and swap the endpoints. Apply twice to relabel both."""
    return (
        salting.join(edges, leaders, by="other")
        .select("other", "leader")
        .toDF("node", "other")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    endpoints = ("node", "other")
    non_loops = edges.filter(col("node") != col("other"))
    return non_loops.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("other")
    ).distinct()


def _choose_leaders(edges: DataFrame) -> DataFrame:
    def priority(col_name: str) -> Column:
        return struct(xxhash64(col_name).alias("draw"), col(col_name).alias("name"))

    symmetric_edges = edges.union(edges.select("other", "node"))
    return symmetric_edges.groupBy("node").agg(
        least(F.min(priority("other")), priority("node"))["name"].alias("leader"),
        count("*").alias("degree"),
    )


def random_walk_scores(groups: DataFrame, num_steps: int, damping: float) -> DataFrame:
    """Compute the ``score`` and ``degree`` of each ``name``, given one row per group with its distinct ``names``.

    In each step, every member splits its score among its groups, and every group splits its total among
    its members. Propagating through the groups keeps the cost linear regardless of group size. Memberships
    get numeric ids and are cached partitioned by member and by group, so a step shuffles only partial sums.
    """
    indexed_groups = groups.withColumn("group", monotonically_increasing_id())
    exploded = cut_lineage(
        indexed_groups.select("group", explode("names").alias("name"))
    )
    degrees = exploded.groupBy("name").agg(count("*").alias("degree"))
    members = cut_lineage(degrees.withColumn("member", monotonically_increasing_id()))
    memberships = Salting(members, "name", "degree").join(exploded, members, by="group")
    memberships = cut_lineage(memberships.select("member", "group"))

    member_salting = Salting(members, "member", "degree")
    group_salting = Salting(exploded.groupBy("group").count(), "group", "count")
    by_member = _partition_and_cache(
        member_salting.scatter(memberships, by="group"), member_salting
    )
    by_group = _partition_and_cache(
        group_salting.scatter(memberships, by="member"), group_salting
    )

    uniform_score = 1 / max(members.count(), 1)
    scores = members.select("member", "degree", lit(uniform_score).alias("score"))
    share_agg = avg(col("score") / col("degree")).alias("share")
    member_aggs = [
        count("*").alias("degree"),
        ((1 - damping) * uniform_score + damping * F.sum("share")).alias("score"),
    ]
    try:
        for step in range(1, num_steps + 1):
            member_contribs = by_member.join(
                member_salting.replicate(scores).hint("merge"), member_salting.join_keys
            )
            shares = member_contribs.groupBy("group").agg(share_agg)
            group_contribs = by_group.join(
                group_salting.replicate(shares).hint("merge"), group_salting.join_keys
            )
            scores = group_contribs.groupBy("member").agg(*member_aggs)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                scores = cut_lineage(scores)
    finally:
        by_member.unpersist()
        by_group.unpersist()
    return scores.join(members.drop("degree"), "member").select(
        "name", "score", "degree"
    )


def _partition_and_cache(df: DataFrame, salting: Salting) -> DataFrame:
    """Partition and sort by join key, then cache. Blocks lost with an executor are rebuilt from the checkpoint."""
    num_tasks = df.count() / _MEMBERSHIPS_PER_TASK
    return (
        spread(df, *salting.join_keys, tasks=num_tasks)
        .sortWithinPartitions(*salting.join_keys)
        .persist()
    )
