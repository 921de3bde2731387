"""Column expressions for paper ids, author names and flags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
)

from paperlake.functions.text import empty_if_null, strip

# Patterns for a GitHub mention, a GitHub repository link, and "survey" as a whole word.
_CODE_HOST = r"(?i)github\.com"
_REPOSITORY_LINK = _CODE_HOST + r"(?:\.example)?/([a-z0-9-]+/[a-z0-9_.-]*[a-z0-9_-])"
_SURVEY_WORD = r"(?i)(?:^|[^\p{L}\p{N}_])survey(?![\p{L}\p{N}_])"
_VERSION_SUFFIX = r"v([0-9]+)\z"


def _short_id(entry_id: Column | str) -> Column:
    return substring_index(entry_id, "/abs/", -1)


def parse_paper_id(entry_id: Column | str = "entry_id") -> Column:
    """Extract the paper id from a feed entry URL, without the version suffix."""
    return regexp_replace(_short_id(entry_id), _VERSION_SUFFIX, "")


def parse_entry_version(entry_id: Column | str = "entry_id") -> Column:
    """Extract the version from a feed entry URL, defaulting to 1."""
    digits = regexp_extract(_short_id(entry_id), _VERSION_SUFFIX, 1)
    return coalesce(digits.try_cast("long"), lit(1))


def intersect_categories(
    categories: Sequence[str], categories_col: Column | str = "categories"
) -> Column:
    """Return the distinct ``categories`` that a paper is listed in."""
    return array_intersect(lit(list(categories)).cast("array<string>"), categories_col)


def has_any_category(
    categories: Sequence[str], categories_col: Column | str = "categories"
) -> Column:
    return size(intersect_categories(categories, categories_col)) > 0


def format_author_name(parts: Column, given_name_first: bool = False) -> Column:
    """Format an author name from ``[family, given, suffix]``, omitting the suffix."""
    family = empty_if_null(get(parts, 0))
    given = empty_if_null(get(parts, 1))
    return strip(
        concat_ws(" ", *((given, family) if given_name_first else (family, given)))
    )


def distinct_authors(authors: Column | str = "authors") -> Column:
    """Return a paper's distinct, non-empty author names."""
    return array_except(authors, array(lit(""), lit(None)))


def has_code(
    comment: Column | str = "comment", abstract: Column | str = "abstract"
) -> Column:
    """Return whether the comment or abstract mentions github.com. Never null."""
    return empty_if_null(comment).rlike(_CODE_HOST) | empty_if_null(abstract).rlike(
        _CODE_HOST
    )


def extract_repository_links(text: Column | str) -> Column:
    """Extract ``owner/repository`` from every GitHub link in the text, preserving case."""
    return regexp_extract_all(empty_if_null(text), lit(_REPOSITORY_LINK), 1)


def is_survey(title: Column | str = "title") -> Column:
    """Return whether the title contains "survey" as a whole word. Never null."""
    return empty_if_null(title).rlike(_SURVEY_WORD)


def is_published() -> Column:
    """Return whether the paper has a DOI or journal reference. An empty DOI counts as present."""
    return col("doi").isNotNull() | col("journal_ref").isNotNull()


def build_encoder_text(separator: str, keywords: Column | None = None) -> Column:
    """Concatenate the title, abstract and optional keywords into the encoder input. Nulls become empty strings."""
    parts = [empty_if_null("title"), empty_if_null("abstract")]
    if keywords is not None:
        parts.append(empty_if_null(array_join(keywords, " ")))
    return concat_ws(separator, *parts)
