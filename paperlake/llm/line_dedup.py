"""Removing lines that many documents share, such as menus and disclaimers, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
)

from paperlake.functions.text import ASCII_WHITE_SPACE, empty_if_null, strip
from paperlake.llm.columns import ascii_lower, document_key, pack_rows, unpack_rows
from paperlake.operators.skew import Salting
from paperlake.runtime import cut_lineage


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row, with the lines that are found in at least ``min_documents`` documents taken out of its text.

    Texts are split at ``\\n``. Lines are compared with ASCII white space stripped from both ends and A to Z
    lower-cased; a line that then has fewer than ``min_length`` code points always stays. The remaining
    lines keep their order and spelling. ``n_lines`` counts the lines before and ``n_dropped`` those taken
    out; input columns of these names are replaced and all others are kept.

    A null or empty text is one empty line and comes back empty, as does a text that loses every line. Rows
    with the same id (null too) and text count as one document, and each of them is returned. Only hashes
    and positions are shuffled per line; a text is shuffled once, and reassembled in linear time.
    """
    key = document_key(id_column, text_column)
    occurrences = cut_lineage(
        _hash_lines(documents.select(key, col(text_column).alias("text")), min_length)
    )
    counts = occurrences.groupBy("hash").agg(
        count_distinct("document").alias("holders"), count("*").alias("lines")
    )
    common = cut_lineage(counts.filter(col("holders") >= min_documents))
    doomed = Salting(common, "hash", "lines").join(occurrences, common, by="document")
    positions = doomed.groupBy("document").agg(collect_set("position").alias("dropped"))

    marked = (
        pack_rows(documents, key)
        .join(positions, "document", "left")
        .select(
            "row",
            _split_lines(col("row")[text_column]).alias("lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped"),
        )
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unpack_rows(
        marked,
        {
            text_column: array_join(
                transform(kept, lambda position: col("lines")[position]), "\n"
            ),
            "n_lines": size("lines").cast("long"),
            "n_dropped": size("dropped").cast("long"),
        },
    )


def _split_lines(text: Column) -> Column:
    return split(empty_if_null(text), "\n")


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Hashes have 128 bits, since 64 would collide among the trillion lines of a web crawl."""
    lines = texts.select(
        "document", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    stripped = strip("line", ASCII_WHITE_SPACE)
    long_enough = lines.filter(length(stripped) >= min_length)
    return long_enough.select(
        "document", "position", unhex(md5(ascii_lower(stripped))).alias("hash")
    )
