"""Category growth, cross-listing and drift reports. Window functions run on aggregates, never on paper rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from paperlake.functions.dates import month_index, month_start, year_of
from paperlake.functions.vectors import length
from paperlake.operators.ranking import previous_year_value


def _filter_categorised(papers: DataFrame) -> DataFrame:
    return papers.filter(col("primary_category").isNotNull())


def monthly_growth(papers: DataFrame) -> DataFrame:
    """Count submissions per category and month, zero-filling gaps, with trailing 12-month totals and growth."""
    window = Window.partitionBy("primary_category").orderBy("month")
    counts = (
        _filter_categorised(papers)
        .groupBy("primary_category", month_index("date_published").alias("month"))
        .count()
    )
    spans = counts.withColumn(
        "until", coalesce(lead("month").over(window) - 1, "month")
    )
    months = spans.select(
        "primary_category",
        "count",
        posexplode(sequence("month", "until")).alias("gap", "month"),
    )

    paper_count = when(col("gap") == 0, col("count")).otherwise(0)
    totals = months.withColumns(
        {
            "paper_count": paper_count,
            "trailing_count": F.sum(paper_count).over(window.rowsBetween(-11, 0)),
            "cumulative_count": F.sum(paper_count).over(window),
        }
    )
    return totals.select(
        "primary_category",
        month_start(col("month")).alias("month_start"),
        "paper_count",
        "trailing_count",
        "cumulative_count",
        try_divide("trailing_count", lag("trailing_count", 12).over(window)).alias(
            "growth_ratio"
        ),
    )


def cross_listings(papers: DataFrame) -> DataFrame:
    """Count cross-listed papers for each pair of primary and secondary category.

    Each paper is also counted under its primary category, so the same scan provides the denominator.
    """
    listed_categories = array_union(
        array("primary_category"), coalesce("all_categories", array())
    )
    counts = (
        _filter_categorised(papers)
        .select("primary_category", explode(listed_categories).alias("listed_category"))
        .groupBy("primary_category", "listed_category")
        .agg(count("*").alias("paper_count"))
    )
    category_total = F.max("paper_count").over(Window.partitionBy("primary_category"))
    shares = counts.withColumn("share", col("paper_count") / category_total)
    return shares.filter(col("listed_category") != col("primary_category"))


def embedding_drift(papers: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute embedding cohesion and year-over-year similarity per category and year.

    ``cohesion`` is the L2 norm of the centroid of the unit vectors. ``previous_similarity`` is the cosine
    similarity between that centroid and the previous year's.
    """
    group_cols = ["primary_category", "year"]
    paper_groups = _filter_categorised(papers).select(
        col("paper_id").alias("id"),
        "primary_category",
        year_of("date_published").alias("year"),
    )
    vectors_with_norms = vectors.withColumn("length", length("vector")).join(
        paper_groups, "id"
    )
    centroids = (
        vectors_with_norms.select(
            *group_cols, "length", posexplode("vector").alias("axis", "value")
        )
        .groupBy(*group_cols, "axis")
        .agg(count("*").alias("papers"), avg(col("value") / col("length")).alias("now"))
        .withColumn("before", previous_year_value("now", "primary_category", "axis"))
    )
    current, previous = col("now"), col("before")
    cohesion = sqrt(F.sum(current * current))
    similarity = try_divide(
        F.sum(current * previous), cohesion * sqrt(F.sum(previous * previous))
    )
    return centroids.groupBy(*group_cols).agg(
        F.max("papers").alias("paper_count"),
        cohesion.alias("cohesion"),
        similarity.alias("previous_similarity"),
    )
