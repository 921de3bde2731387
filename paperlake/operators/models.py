"""The warehouse models: a staging view, a view with categories, and the two marts built on it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paperlake.functions.dates import utc_midnight
from paperlake.functions.papers import is_published
from paperlake.schemas import ENCODER_INPUT, PAPER, PAPER_FACT

_MART_COLUMN_RENAMES = {
    "category_name": "category",
    "category_group": "subject_group",
    "submission_year": "year",
    "submission_month": "month",
}


def staged_papers(papers: DataFrame) -> DataFrame:
    """Cast papers to the declared schema and insert ``is_published`` after ``journal_ref``."""
    columns = [col(field.name).cast(field.dataType) for field in PAPER]
    columns.insert(
        PAPER.names.index("journal_ref") + 1, is_published().alias("is_published")
    )
    return papers.select(*columns)


def with_categories(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the group and name of each row's primary category; both are null if it is unknown.

    No join hint is needed: Spark broadcasts the taxonomy because its files are below the broadcast threshold.
    """
    lookup = taxonomy.select(
        col("category_id").alias("primary_category"), "category_group", "category_name"
    )
    return df.join(lookup, "primary_category", "left").select(
        *df.columns, "category_group", "category_name"
    )


def categorised_papers(papers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    return with_categories(staged_papers(papers), taxonomy)


def paper_facts(papers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build the dashboard mart: one row per paper, without the abstract."""
    facts = categorised_papers(papers, taxonomy).withColumnsRenamed(
        _MART_COLUMN_RENAMES
    )
    return facts.withColumn("date_published", utc_midnight("date_published")).select(
        *PAPER_FACT.names
    )


def encoder_input(papers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build the encoder input mart: the text, category and date of every paper, without embeddings."""
    return (
        categorised_papers(papers, taxonomy)
        .withColumnsRenamed(_MART_COLUMN_RENAMES)
        .select(*ENCODER_INPUT.names)
    )
