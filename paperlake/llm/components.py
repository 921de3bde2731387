"""Connected components of near-duplicates: edges are reduced to spanning forests per task, then merged in Spark."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from paperlake.operators.graph import component_roots
from paperlake.operators.skew import Salting
from paperlake.runtime import cut_lineage


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which ``roots[i]`` is the lowest index in the component of ``i``.

    Pointing each index at its root preserves connectivity with one edge per index, however dense the graph is.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the connected component of each ``node``.

    ``edges`` has columns ``node`` and ``other``. Nothing is collected to the driver, and large components are salted.
    """
    joined = nodes.join(component_roots(edges), "node", "left")
    node_roots = cut_lineage(joined.withColumn("root", coalesce("root", "node")))
    components = cut_lineage(
        node_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), count("*").alias("nodes")
        )
    )
    return (
        Salting(components, "root", "nodes")
        .join(node_roots, components, by="node")
        .drop("root", "nodes")
    )
