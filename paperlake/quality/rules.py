"""Not-null and uniqueness tests for the warehouse models."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from paperlake.operators.frames import union_by_name


class ModelRules(NamedTuple):
    unique: str
    not_null: tuple[str, ...]


MODEL_RULES = {
    "category_taxonomy": ModelRules("category_id", ("category_id",)),
    "stg_papers": ModelRules("paper_id", ("paper_id", "primary_category")),
    "int_papers_categories": ModelRules("paper_id", ("paper_id", "primary_category")),
    "fct_papers": ModelRules("paper_id", ("paper_id", "primary_category")),
    "fct_papers_embeddings": ModelRules("paper_id", ("paper_id",)),
}


def null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the failing column in ``column_name``."""
    return union_by_name(
        df.filter(col(name).isNull()).select(lit(name).alias("column_name"), "*")
        for name in columns
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their ``row_count``."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per declared test, including passing tests. Each model is scanned once."""
    results = union_by_name(
        _check_model(name, df, MODEL_RULES[name]) for name, df in models.items()
    )
    return results.withColumn("passed", col("failures") == 0)


def assert_models_valid(models: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if any test declared on ``models`` fails."""
    if failed_tests := check_models(models).filter(~col("passed")).collect():
        summary = ", ".join(
            f"{test.test_name} on {test.model_name}.{test.column_name}"
            for test in failed_tests
        )
        raise ValueError(f"data tests failed: {summary}")


def _check_model(model_name: str, df: DataFrame, rules: ModelRules) -> DataFrame:
    counts_by_key = df.groupBy(col(rules.unique).alias("value")).agg(
        count("*").alias("copies"),
        *(
            count_if(col(column).isNull()).alias(f"null_{column}")
            for column in rules.not_null
        ),
    )
    is_duplicate = col("value").isNotNull() & (col("copies") > 1)
    results = [_check_result_struct(rules.unique, "unique", count_if(is_duplicate))]
    results += [
        _check_result_struct(column, "not_null", F.sum(f"null_{column}"))
        for column in rules.not_null
    ]
    totals = counts_by_key.agg(array(*results).alias("outcomes"))
    return totals.select(lit(model_name).alias("model_name"), inline("outcomes"))


def _check_result_struct(column: str, test_name: str, failure_count: Column) -> Column:
    return struct(
        lit(column).alias("column_name"),
        lit(test_name).alias("test_name"),
        coalesce(failure_count, lit(0)).alias("failures"),
    )
