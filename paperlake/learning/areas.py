"""Research areas: k-means clusters of paper embeddings, and per-cluster summaries."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    struct,
)

from paperlake.functions.vectors import quantize_score
from paperlake.operators.kmeans import Clustering, assign
from paperlake.operators.matrices import to_matrix, to_vectors
from paperlake.operators.ranking import top_per_group
from paperlake.runtime import cut_lineage
from paperlake.schemas import INT, VECTOR, build_schema
from paperlake.sources.tables import Table

NUM_CLUSTERS = 20

_CLUSTER_SCHEMA = build_schema(cluster_id=INT, anchor=VECTOR, centre=VECTOR)


def save_clusters(spark: SparkSession, clustering: Clustering, path: str) -> None:
    """Write the clusters to a new directory so that new papers can be assigned to them later."""
    Table(spark, path, _CLUSTER_SCHEMA).create(_clusters_to_df(spark, clustering))


def load_clusters(spark: SparkSession, path: str) -> Clustering:
    table = (
        spark.read.schema(_CLUSTER_SCHEMA).parquet(path).toArrow().sort_by("cluster_id")
    )
    return Clustering(to_matrix(table["anchor"]), to_matrix(table["centre"]))


def assign_clusters(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each paper's ``cluster_id`` and its ``distance`` from that cluster's centroid."""
    return assign(vectors, clustering).withColumnRenamed("id", "paper_id")


def summarize_clusters(
    vectors: DataFrame, tags: DataFrame, clustering: Clustering, num_keywords: int = 5
) -> DataFrame:
    """Assign papers to the nearest centroid and return each centroid's paper count, closest paper and top tags."""
    assignments = cut_lineage(
        assign_clusters(vectors, Clustering(clustering.centres, clustering.centres))
    )
    nearest_id = F.min(struct(quantize_score(col("distance")), "paper_id"))["paper_id"]
    sizes = assignments.groupBy("cluster_id").agg(
        count("*").alias("paper_count"), nearest_id.alias("typical_paper_id")
    )

    cluster_tags = assignments.join(tags, "paper_id").select(
        "cluster_id", explode("tags").alias("keyword")
    )
    tag_counts = cluster_tags.groupBy("cluster_id", "keyword").count()
    top_tags = top_per_group(
        tag_counts, ["cluster_id"], [desc("count"), "keyword"], num_keywords, "rank"
    )
    keywords = top_tags.groupBy("cluster_id").agg(
        sort_array(collect_list(struct("rank", "keyword")))["keyword"].alias(
            "top_keywords"
        )
    )
    centroids = _clusters_to_df(vectors.sparkSession, clustering).drop("anchor")
    summary = centroids.join(sizes, "cluster_id").join(keywords, "cluster_id", "left")
    return summary.withColumn("top_keywords", coalesce("top_keywords", array()))


def _clusters_to_df(spark: SparkSession, clustering: Clustering) -> DataFrame:
    ids = np.arange(len(clustering.centres), dtype=np.int32)
    return spark.createDataFrame(
        pa.table([ids, *map(to_vectors, clustering)], _CLUSTER_SCHEMA.names),
        _CLUSTER_SCHEMA,
    )
