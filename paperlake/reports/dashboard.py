"""Dashboard metrics computed from fact rows. Papers without a category name are grouped under null."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    try_divide,
)

from paperlake.functions.dates import utc_midnight
from paperlake.operators.ranking import previous_year_value
from paperlake.schemas import DATE
from paperlake.scope import MonthRange, to_yyyymm
from paperlake.sources.tables import MonthlyTable

TREND_YEARS = (2015, 2026)


def flag_rate(flag_col: str) -> Column:
    """Return the fraction of a group's rows where ``flag_col`` is true, or null if there are no rows."""
    return try_divide(count_if(flag_col), count("*"))


def published_between(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter papers or fact rows to an inclusive date range, with predicate pushdown to the Parquet scan."""
    bounds = [lit(start_date), lit(end_date + timedelta(days=1))]
    if df.schema["date_published"].dataType != DATE:
        bounds = [utc_midnight(bound) for bound in bounds]
    return df.filter(
        (col("date_published") >= bounds[0]) & (col("date_published") < bounds[1])
    )


def read_date_range(table: MonthlyTable, start_date: date, end_date: date) -> DataFrame:
    """Read the rows in an inclusive date range, scanning only the matching monthly partitions."""
    return published_between(
        table.read(MonthRange(to_yyyymm(start_date), to_yyyymm(end_date))),
        start_date,
        end_date,
    )


def published_in_years(
    df: DataFrame, years: tuple[int, int] = TREND_YEARS
) -> DataFrame:
    return published_between(df, date(years[0], 1, 1), date(years[1], 12, 31))


def category_shares(facts: DataFrame) -> DataFrame:
    """Compute each category's paper count and share of the total."""
    counts = facts.groupBy("category").agg(count("*").alias("paper_count"))
    return counts.withColumn(
        "share", col("paper_count") / counts.agg(F.sum("paper_count")).scalar()
    )


def yearly_counts(facts: DataFrame) -> DataFrame:
    """Count papers per year and category."""
    return facts.groupBy("year", "category").agg(count("*").alias("paper_count"))


def scorecards(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute total papers, code adoption rate and published rate, overall or per group."""
    return facts.groupBy(*group_cols).agg(
        count("*").alias("total_papers"),
        flag_rate("has_code").alias("code_adoption_rate"),
        flag_rate("is_published").alias("published_rate"),
    )


def code_adoption(facts: DataFrame) -> DataFrame:
    """Compute the share of papers with code per category and year, along with the previous year's share."""
    yearly_rates = facts.groupBy("category", "year").agg(
        count("*").alias("paper_count"),
        count_if("has_code").alias("code_papers"),
        flag_rate("has_code").alias("code_adoption_rate"),
    )
    return yearly_rates.withColumn(
        "previous_rate", previous_year_value("code_adoption_rate", "category")
    )


def rollup_scorecards(facts: DataFrame) -> DataFrame:
    """Roll up scorecards by subject group, category and year; ``level`` identifies each row's grain.

    The facts are pre-aggregated once, so the rollup runs only on those counts.
    """
    group_cols = ("subject_group", "category", "year")
    rate_flags = {
        "code_adoption_rate": "has_code",
        "published_rate": "is_published",
        "survey_rate": "is_survey",
    }
    base_counts = facts.groupBy(*group_cols).agg(
        count("*").alias("papers"),
        *(count_if(flag).alias(flag) for flag in rate_flags.values()),
    )
    level = get(lit(["year", "category", "group", "total"]), bit_count(grouping_id()))
    totals = base_counts.rollup(*group_cols).agg(
        level.alias("level"),
        F.sum("papers").alias("paper_count"),
        *(
            (F.sum(flag) / F.sum("papers")).alias(name)
            for name, flag in rate_flags.items()
        ),
    )
    return totals.select("level", *group_cols, "paper_count", *rate_flags)
