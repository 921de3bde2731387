"""Read and parse query feed responses that a fetcher has landed as files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_xml,
    lit,
    ltrim,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from paperlake.functions.dates import parse_iso_timestamp
from paperlake.functions.text import ASCII_WHITE_SPACE, null_if_empty, strip
from paperlake.operators.frames import with_pushdown_barrier
from paperlake.runtime import cut_lineage
from paperlake.schemas import FEED_RESULT, STRING, build_schema
from paperlake.sources.tables import Table

# Spark's XML parser accepts any root element and ignores trailing content, so both ends of a
# response are validated here. Only whitespace, comments and declarations may surround the root.
_PI_OR_COMMENT_PATTERN = r"<\?.*?\?>|<!--.*?-->"
_OUTSIDE_ROOT_PATTERN = rf"(?:\s++|{_PI_OR_COMMENT_PATTERN}|<!DOCTYPE[^>]*+>)*+"
_INSIDE_ROOT_PATTERN = (
    rf"(?:[^<]++|{_PI_OR_COMMENT_PATTERN}|<!\[CDATA\[.*?]]>|<(?!/feed[\s>]))*+"
)
_SINGLE_FEED_PATTERN = rf"(?s)\A{_OUTSIDE_ROOT_PATTERN}<feed(?=[\s/>])(?>[^>]*/>|{_INSIDE_ROOT_PATTERN}</feed\s*>){_OUTSIDE_ROOT_PATTERN}\z"

_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "ignoreSurroundingSpaces": "false",
}


def read_feed_pages(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read one XML response per file, using its path as ``page_id`` and modification time as ``fetched_at``."""
    reader = spark.readStream if as_stream else spark.read
    return reader.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("page_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def read_feed_results(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read pre-parsed feed results from Parquet or JSON Lines."""
    return (
        spark.read.format(file_format)
        .schema(FEED_RESULT)
        .option("mode", "FAILFAST")
        .load(path)
    )


def parse_feed_pages(
    pages_df: DataFrame, broken_path: str | None = None, prefix: str = "x"
) -> DataFrame:
    """Parse responses into one row per entry with an id, preserving all input columns except ``body``.

    A response that is not well-formed XML with a ``feed`` root yields no rows, even if some entries are
    complete. If ``broken_path`` is set, such responses are quarantined there as Parquet so they can be
    refetched. ``prefix`` is the namespace prefix of the feed's Atom extension elements.
    """
    parsed_df = _with_parsed_feed(pages_df, prefix)
    if broken_path is not None:
        parsed_df = cut_lineage(
            parsed_df.withColumn("body", when(~_is_valid_feed(), col("body")))
        )
        quarantine_pages(parsed_df.filter(~_is_valid_feed()).drop("feed"), broken_path)

    passthrough_columns = [name for name in pages_df.columns if name != "body"]
    entries_df = parsed_df.filter(_is_valid_feed()).select(
        *passthrough_columns, explode("feed.entry").alias("entry")
    )
    results_df = entries_df.select(
        *passthrough_columns, *_build_result_columns(col("entry"), prefix)
    )
    return results_df.filter(col("entry_id").isNotNull())


def find_malformed_pages(pages_df: DataFrame, prefix: str = "x") -> DataFrame:
    """Return the responses that ``parse_feed_pages`` rejects. Also supports streaming DataFrames."""
    return _with_parsed_feed(pages_df, prefix).filter(~_is_valid_feed()).drop("feed")


def quarantine_pages(malformed_df: DataFrame, path: str) -> None:
    """Append responses to the Parquet directory ``path``, skipping any whose ``page_id`` is already there."""
    if not malformed_df.isEmpty():
        existing_df = Table(malformed_df.sparkSession, path, malformed_df.schema).read()
        malformed_df.join(existing_df, "page_id", "left_anti").write.mode(
            "append"
        ).parquet(path)


def _with_parsed_feed(pages_df: DataFrame, prefix: str) -> DataFrame:
    body = ltrim("body", lit("\ufeff"))
    feed = when(
        body.rlike(_SINGLE_FEED_PATTERN),
        from_xml(body, _build_feed_schema(prefix), _XML_OPTIONS),
    )
    return with_pushdown_barrier(pages_df, "feed", feed)


def _is_valid_feed() -> Column:
    return col("feed").isNotNull() & col("feed.fault").isNull()


def _build_feed_schema(prefix: str) -> StructType:
    term_schema = build_schema(_term=STRING)
    extensions = {
        "doi": STRING,
        "journal_ref": STRING,
        "comment": STRING,
        "primary_category": term_schema,
    }
    entry_schema = build_schema(
        id=STRING,
        title=STRING,
        summary=STRING,
        published=STRING,
        updated=STRING,
        author=ArrayType(build_schema(name=STRING)),
        category=ArrayType(term_schema),
        **{f"{prefix}:{name}": data_type for name, data_type in extensions.items()},
    )
    return build_schema(entry=ArrayType(entry_schema), fault=STRING)


def _content(element: Column) -> Column:
    return null_if_empty(strip(element, ASCII_WHITE_SPACE))


def _build_result_columns(entry: Column, prefix: str) -> list[Column]:
    authors = transform(
        entry["author"], lambda author: struct(_content(author["name"]).alias("name"))
    )
    return [
        _content(entry["id"]).alias("entry_id"),
        _content(entry["title"]).alias("title"),
        _content(entry["summary"]).alias("summary"),
        coalesce(authors, array()).alias("authors"),
        entry[f"{prefix}:primary_category"]["_term"].alias("primary_category"),
        coalesce(entry["category"]["_term"], array()).alias("categories"),
        parse_iso_timestamp(_content(entry["published"])).alias("published"),
        parse_iso_timestamp(_content(entry["updated"])).alias("updated"),
        *(
            _content(entry[f"{prefix}:{name}"]).alias(name)
            for name in ("doi", "journal_ref", "comment")
        ),
    ]
