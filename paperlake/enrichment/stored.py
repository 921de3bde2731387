"""Read the keyword and embedding tables, which may contain multiple runs and duplicate rows per paper."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    isnotnull,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from paperlake.functions.vectors import is_valid_vector
from paperlake.quality.rules import find_duplicate_values


def get_unembedded_papers(papers: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the id, title and abstract of papers that have no embedding row, valid or invalid."""
    embedded_ids = embeddings.select("paper_id").distinct()
    return papers.select("paper_id", "title", "abstract").join(
        embedded_ids, "paper_id", "left_anti"
    )


def get_latest_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the latest embedding row for each paper, even if its vector is invalid."""
    value_struct = struct(*(name for name in embeddings.columns if name != "paper_id"))
    latest = embeddings.groupBy("paper_id").agg(
        max_by(value_struct, "embedded_at").alias("row")
    )
    return latest.select("paper_id", "row.*")


def get_latest_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return the latest valid vector for each paper, as ``id`` and ``vector``.

    Checks for duplicate ids first to avoid shuffling vectors when ids are unique, e.g. after enrichment or compaction.
    """
    valid_embeddings = embeddings.filter(is_valid_vector("embedding", dimension))
    if find_duplicate_values(embeddings, "paper_id").isEmpty():
        return valid_embeddings.select("paper_id", "embedding").toDF("id", "vector")
    return (
        valid_embeddings.groupBy("paper_id")
        .agg(max_by("embedding", "embedded_at"))
        .toDF("id", "vector")
    )


def get_paper_tags(keywords: DataFrame) -> DataFrame:
    """Return the distinct keywords of each paper's latest run as ``tags``, in ascending order.

    ``collect_set`` deduplicates before the shuffle, so a group is never larger than one run's keywords.
    """
    runs = keywords.groupBy("paper_id", "extracted_at").agg(
        collect_set("keyword").alias("tags")
    )
    return runs.groupBy("paper_id").agg(
        sort_array(max_by("tags", "extracted_at")).alias("tags")
    )


def filter_keywords_by_run(keywords: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the deduplicated keyword rows that match an embedding row on paper id and run timestamp."""
    runs = embeddings.select("paper_id", col("embedded_at").alias("extracted_at"))
    deduplicated = keywords.dropDuplicates(["paper_id", "keyword", "extracted_at"])
    return deduplicated.join(runs, ["paper_id", "extracted_at"], "left_semi").select(
        *keywords.columns
    )


def with_scores(embeddings: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the keyword ``scores`` from the same run to each embedding row, in the order of its keywords.

    The only join key is ``paper_id``, so vectors that were just joined on it are not shuffled again.
    """
    score_map = map_from_entries(collect_set(struct("keyword", "score"))).alias(
        "score_of"
    )
    partitioned_keywords = keywords.filter(isnotnull("extracted_at")).repartition(
        "paper_id"
    )
    runs = partitioned_keywords.groupBy("paper_id", "extracted_at").agg(score_map)
    scores_by_run = map_from_entries(
        collect_list(struct("extracted_at", "score_of"))
    ).alias("runs")
    scores = transform(
        "keywords", lambda keyword: col("runs")[col("embedded_at")][keyword]
    ).alias("scores")
    joined = embeddings.join(
        runs.groupBy("paper_id").agg(scores_by_run), "paper_id", "left"
    )
    return joined.select(
        "paper_id", "keywords", scores, "embedding", "model_version", "embedded_at"
    )


def with_enrichment(
    papers: DataFrame, embeddings: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Join each paper to its latest embedding and that run's scored keywords. Drop papers missing either."""
    scored = array_sort(collect_set(struct("score", "keyword")), _compare_by_score_desc)
    runs = keywords.groupBy("paper_id", col("extracted_at").alias("embedded_at")).agg(
        scored.alias("scored")
    )
    embedded_papers = papers.join(
        get_latest_embeddings(embeddings.drop("keywords")), "paper_id"
    )
    return embedded_papers.join(runs, ["paper_id", "embedded_at"]).select(
        *papers.columns,
        col("scored.keyword").alias("keywords"),
        col("scored.score").alias("scores"),
        "embedding",
        "model_version",
        "embedded_at",
    )


def _compare_by_score_desc(left: Column, right: Column) -> Column:
    """Compare by score descending (nulls last), then by keyword. The sort keys swap scores to reverse their order."""
    left_key = struct(right["score"].alias("score"), left["keyword"].alias("keyword"))
    right_key = struct(left["score"].alias("score"), right["keyword"].alias("keyword"))
    return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)
