"""Build the keyword vocabulary for tagging papers from a raw list of task titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, min_by

from paperlake.enrichment.encoders import Encoder, embedding_of, spread_texts
from paperlake.functions.text import strip
from paperlake.functions.vectors import is_valid_vector
from paperlake.operators.ranking import with_row_number
from paperlake.operators.similarity import VectorSet

# Missing-value markers used by spreadsheets and CSV tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _with_keyword(titles: DataFrame) -> DataFrame:
    valid_titles = titles.filter(~col("title").isin(*MISSING_MARKERS))
    return valid_titles.withColumn("keyword", lower(strip("title")))


def extract_vocabulary_terms(titles: DataFrame) -> DataFrame:
    """Return distinct stripped, lowercased titles as ``keyword``. A whitespace-only title yields an empty string."""
    return _with_keyword(titles).select("keyword").distinct()


def build_sorted_vocabulary(titles: DataFrame) -> DataFrame:
    """Return the terms with a zero-based index assigned in ascending order."""
    terms = with_row_number(extract_vocabulary_terms(titles), [], ["keyword"], "place")
    return terms.select(
        "keyword", (col("place") - 1).cast("int").alias("keyword_index")
    )


def get_stored_term_vectors(titles: DataFrame, dimension: int) -> VectorSet:
    """Return the first valid stored vector for each term, ordered by ``task_id``."""
    valid_terms = _with_keyword(titles).filter(is_valid_vector("embedding", dimension))
    first_vector = min_by("embedding", "task_id").alias("vector")
    return VectorSet(valid_terms.groupBy(col("keyword").alias("id")).agg(first_vector))


class EncodedVocabulary:
    """Term embeddings, computed once, and their encoder. Papers must be embedded with the same encoder."""

    def __init__(self, titles: DataFrame, encoder: Encoder) -> None:
        terms = spread_texts(
            _with_keyword(titles).select(col("keyword").alias("id")), "id"
        ).distinct()
        self.encoder = encoder
        self.terms = VectorSet(
            terms.withColumn("vector", embedding_of(col("id"), encoder))
        )
