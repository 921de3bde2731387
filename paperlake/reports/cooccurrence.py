"""Keyword co-occurrence and clustering reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, size, xxhash64

from paperlake.operators.graph import connected_components
from paperlake.runtime import cut_lineage, get_shuffle_partitions, spread

_MIN_SHARED_PAPERS = 2
_TAGS_PER_BLOCK = 32


def keyword_overlaps(tags: DataFrame) -> DataFrame:
    """Return keyword pairs that co-occur in at least two papers, with their Jaccard similarity."""
    overlaps = _compute_overlaps(cut_lineage(tags))
    jaccard = col("paper_count") / col("either_count")
    return overlaps.select(
        "keyword_a", "keyword_b", "paper_count", jaccard.alias("jaccard")
    )


def cluster_keywords(tags: DataFrame, inverse_min_jaccard: int = 10) -> DataFrame:
    """Cluster keywords into connected components of pairs with Jaccard similarity >= ``1 / inverse_min_jaccard``."""
    tags = cut_lineage(tags)
    edges = _compute_overlaps(tags).filter(
        col("paper_count") * inverse_min_jaccard >= col("either_count")
    )
    nodes = tags.select(explode("tags").alias("node")).distinct()
    components = connected_components(
        nodes, edges.select("keyword_a", "keyword_b").toDF("node", "other")
    )
    return components.toDF("keyword", "family", "family_size")


def _compute_overlaps(tags: DataFrame) -> DataFrame:
    pair_counts = (
        _tag_pairs(tags)
        .groupBy("keyword_a", "keyword_b")
        .agg(count("*").alias("paper_count"))
    )
    keyword_counts = (
        tags.select(explode("tags").alias("keyword")).groupBy("keyword").count()
    )
    return (
        pair_counts.filter(col("paper_count") >= _MIN_SHARED_PAPERS)
        .join(keyword_counts.toDF("keyword_a", "count_a"), "keyword_a")
        .join(keyword_counts.toDF("keyword_b", "count_b"), "keyword_b")
        .withColumn(
            "either_count", col("count_a") + col("count_b") - col("paper_count")
        )
    )


def _tag_pairs(tags: DataFrame) -> DataFrame:
    """Generate the keyword pairs within each paper, without a self-join.

    A tagging run writes only a few tags per paper, so the cost is linear in the number of papers. Long tag
    arrays are split into blocks and the block pairs are distributed across tasks, which bounds the number
    of keyword pairs generated per row.
    """
    fits_one_block = size("tags") <= _TAGS_PER_BLOCK
    single_blocks = tags.filter(fits_one_block).select(
        col("tags").alias("lower"), col("tags").alias("upper")
    )

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size("tags"), lit(_TAGS_PER_BLOCK)))

    block_starts = tags.filter(~fits_one_block).withColumn(
        "low", explode_block_starts(lit(1))
    )
    block_starts = block_starts.withColumn("high", explode_block_starts(col("low")))
    blocks = block_starts.select(
        F.slice("tags", "low", _TAGS_PER_BLOCK).alias("lower"),
        F.slice("tags", "high", _TAGS_PER_BLOCK).alias("upper"),
        xxhash64("paper_id", "low", "high").alias("place"),
    )
    return (
        single_blocks.unionByName(
            spread(
                blocks, "place", tasks=get_shuffle_partitions(tags.sparkSession)
            ).drop("place")
        )
        .select(explode("lower").alias("keyword_a"), "upper")
        .select("keyword_a", explode("upper").alias("keyword_b"))
        .filter(col("keyword_a") < col("keyword_b"))
    )
