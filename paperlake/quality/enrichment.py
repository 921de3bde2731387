"""Consistency checks across the keywords, embeddings and papers tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    max_by,
    sort_array,
    when,
)

from paperlake.functions.dates import utc_date
from paperlake.functions.vectors import is_valid_vector
from paperlake.operators.frames import union_by_name


def coverage(papers: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return one row with counts of papers, embedding rows and papers with at least one embedding."""
    combined = union_by_name(
        [
            papers.select("paper_id", lit(True).alias("is_paper")),
            embeddings.select("paper_id"),
        ]
    )
    counts_by_id = combined.groupBy("paper_id").agg(
        F.count("is_paper").alias("papers"),
        count_if(isnull("is_paper")).alias("embeddings"),
    )
    return counts_by_id.agg(
        F.sum("papers").alias("total_papers"),
        F.sum("embeddings").alias("total_embedded"),
        F.sum(when(col("embeddings") > 0, col("papers"))).alias("papers_embedded"),
    ).fillna(0)


def preview_embeddings(embeddings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` embedding rows by paper ID, replacing each vector with its dimension."""
    dimension = array_size("embedding").cast("long").alias("embedding_dim")
    preview = embeddings.select("paper_id", "keywords", dimension, "embedded_at")
    return preview.orderBy("paper_id", "embedded_at").limit(limit)


def papers_to_embed(
    papers: DataFrame, embeddings: DataFrame, model_dimensions: Mapping[str, int]
) -> DataFrame:
    """Return papers whose latest embedding is missing, invalid, from an old model or predates their last update.

    ``model_dimensions`` maps each current model version to its vector dimension. Unlisted versions are
    validated against the first entry's dimension.
    """
    expected_dimension = lit(next(iter(model_dimensions.values())))
    for version, dimension in model_dimensions.items():
        expected_dimension = when(col("model_version") == version, dimension).otherwise(
            expected_dimension
        )
    latest_embeddings = embeddings.groupBy("paper_id").agg(
        F.max("embedded_at").alias("embedded_at"),
        max_by(is_valid_vector("embedding", expected_dimension), "embedded_at").alias(
            "is_usable"
        ),
        max_by(col("model_version").isin(*model_dimensions), "embedded_at").alias(
            "is_current"
        ),
    )
    reason = (
        when(isnull("embedded_at"), "missing")
        .when(~col("is_usable"), "bad_vector")
        .when(~col("is_current"), "old_model")
        .when(col("date_updated") > utc_date("embedded_at"), "revised")
    )
    return (
        papers.join(latest_embeddings, "paper_id", "left")
        .select("paper_id", reason.alias("reason"), "embedded_at", "title", "abstract")
        .filter(col("reason").isNotNull())
    )


def audit_enrichment(
    papers: DataFrame, embeddings: DataFrame, keywords: DataFrame, dimension: int
) -> DataFrame:
    """Count failing rows per paper and problem type. Papers with no problems are omitted."""
    embedding_runs = embeddings.groupBy(
        "paper_id", col("embedded_at").alias("run")
    ).agg(
        F.count("*").alias("embedding_rows"),
        count_if(~is_valid_vector("embedding", dimension)).alias("bad_vectors"),
        F.max(sort_array(array_distinct(array_compact("keywords")))).alias("listed"),
    )
    keyword_runs = keywords.groupBy("paper_id", col("extracted_at").alias("run")).agg(
        F.count("*").alias("keyword_rows"),
        sort_array(collect_set("keyword")).alias("stored"),
    )
    runs = embedding_runs.join(keyword_runs, ["paper_id", "run"], "full").fillna(0)

    has_keyword_mismatch = coalesce("listed", array()) != coalesce("stored", array())
    embedding_count = F.sum("embedding_rows")
    problem_counts = {
        "keywords_without_embedding": _sum_where(
            col("embedding_rows") == 0, "keyword_rows"
        ),
        "keyword_mismatch": _sum_where(has_keyword_mismatch, "embedding_rows"),
        "bad_vector": F.sum("bad_vectors"),
        "repeated_embedding": when(embedding_count > 1, embedding_count),
    }
    counts_by_paper = runs.groupBy("paper_id").agg(
        (embedding_count + F.sum("keyword_rows")).alias("all_rows"),
        *(count.alias(name) for name, count in problem_counts.items()),
    )
    return (
        counts_by_paper.join(
            papers.select("paper_id", lit(True).alias("known")), "paper_id", "left"
        )
        .withColumn("unknown_paper", when(isnull("known"), col("all_rows")))
        .unpivot("paper_id", ["unknown_paper", *problem_counts], "problem", "row_count")
        .filter(col("row_count") > 0)
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)))
