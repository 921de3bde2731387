"""Reports on the keywords that papers are tagged with.

``tags`` has one row per paper with an array of its keywords, so the join to papers is one-to-one.
Keywords are always grouped with partial aggregation first, so a very frequent keyword does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from paperlake.functions.dates import month_index, month_start, year_of
from paperlake.operators.models import staged_papers
from paperlake.operators.ranking import (
    with_row_number,
    top_per_group,
    previous_year_value,
)
from paperlake.reports.dashboard import published_in_years, flag_rate
from paperlake.runtime import cut_lineage


def _explode_paper_tags(papers: DataFrame, tags: DataFrame) -> DataFrame:
    return papers.join(tags, "paper_id").select(
        "*", posexplode("tags").alias("position", "keyword")
    )


def _tag_shares(papers: DataFrame, tags: DataFrame, group_col: str) -> DataFrame:
    """Count papers per group and keyword, with their ``share`` of the group's tagged papers.

    ``first_tags`` counts each paper only under its first keyword, so summing it gives a distinct paper count.
    """
    counts = cut_lineage(
        _explode_paper_tags(papers, tags)
        .groupBy(group_col, "keyword")
        .agg(
            F.count("*").alias("paper_count"),
            count_if(col("position") == 0).alias("first_tags"),
        )
    )
    group_totals = counts.groupBy(group_col).agg(
        F.sum("first_tags").alias("population")
    )
    return counts.join(group_totals, group_col).withColumn(
        "share", col("paper_count") / col("population")
    )


def keyword_growth(papers: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute each keyword's yearly paper count, share and year-over-year growth, ranked by gain in count."""
    growth = _tag_shares(
        papers.withColumn("year", year_of("date_published")), tags, "year"
    ).select(
        "keyword",
        "year",
        "paper_count",
        "share",
        coalesce(previous_year_value("paper_count", "keyword"), lit(0)).alias(
            "previous_count"
        ),
        (col("share") / previous_year_value("share", "keyword")).alias("growth_ratio"),
    )
    ranked = with_row_number(
        growth,
        ["year"],
        [col("previous_count") - col("paper_count"), "keyword"],
        "gain_rank",
    )
    return ranked.withColumn("gain_rank", col("gain_rank").cast("int"))


def scorecards(papers: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the dashboard rates, survey count and latest survey for each keyword."""
    latest_survey = F.max(when(col("is_survey"), struct("date_published", "paper_id")))
    return (
        _explode_paper_tags(staged_papers(papers), tags)
        .groupBy("keyword")
        .agg(
            F.count("*").alias("paper_count"),
            flag_rate("has_code").alias("code_adoption_rate"),
            flag_rate("is_published").alias("published_rate"),
            count_if("is_survey").alias("survey_count"),
            latest_survey["paper_id"].alias("latest_survey_id"),
        )
    )


def top_keywords(papers: DataFrame, tags: DataFrame, count: int = 10) -> DataFrame:
    """Return each category's most frequent keywords. ``lift`` is in-category share divided by overall share."""
    categorised_papers = papers.filter(col("primary_category").isNotNull())
    shares = _tag_shares(categorised_papers, tags, "primary_category")
    keyword_totals = shares.groupBy("keyword").agg(
        F.sum("paper_count").alias("everywhere")
    )
    top_ranked = top_per_group(
        shares,
        ["primary_category"],
        [desc("paper_count"), "keyword"],
        count,
        "keyword_rank",
    )
    lift = col("share") / (col("everywhere") / shares.agg(F.sum("first_tags")).scalar())
    return top_ranked.join(keyword_totals, "keyword").select(
        "primary_category", "keyword_rank", "keyword", "paper_count", lift.alias("lift")
    )


def forecast_keyword_counts(
    papers: DataFrame, tags: DataFrame, year: int, history_years: int = 3
) -> DataFrame:
    """Forecast each keyword's monthly paper counts for ``year`` by linear regression on the preceding years.

    All keywords use the same months, so the least-squares fit needs only two sums and no rows for empty months.
    """
    history_months = 12 * history_years
    first_month = 12 * (year - history_years)
    mean_step = (history_months - 1) / 2
    step_sum_of_squares = history_months * (history_months**2 - 1) / 12

    recent_papers = published_in_years(papers, (year - history_years, year))
    step = col("step")
    regression_stats = (
        _explode_paper_tags(
            recent_papers.withColumn(
                "step", month_index("date_published") - first_month
            ),
            tags,
        )
        .groupBy("keyword")
        .agg(
            count_if(step < history_months).alias("total"),
            F.sum(when(step < history_months, step - mean_step)).alias("moment"),
            array(
                *(count_if(step == history_months + offset) for offset in range(12))
            ).alias("actual"),
        )
        .filter(col("total") > 0)
    )
    forecast_step = col("ahead") + history_months
    prediction = col("total") / history_months + col("moment") / step_sum_of_squares * (
        forecast_step - mean_step
    )
    return regression_stats.select(
        "*", posexplode("actual").alias("ahead", "actual_count")
    ).select(
        "keyword",
        month_start(forecast_step + first_month).alias("month_start"),
        F.round(greatest(prediction, lit(0.0)), 9).alias("forecast"),
        "actual_count",
    )


def score_quantiles(keywords: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate each keyword's score quantiles across all runs, with relative rank error up to ``1 / accuracy``."""
    finite_scores = keywords.filter(F.abs("score") < float("inf")).distinct()
    score_stats = finite_scores.groupBy("keyword").agg(
        F.count("*").alias("score_count"),
        percentile_approx("score", [0.1, 0.5, 0.9], accuracy).alias("at"),
    )
    quantile_cols = [
        col("at")[index].alias(name) for index, name in enumerate(("p10", "p50", "p90"))
    ]
    return score_stats.select("keyword", "score_count", *quantile_cols)
