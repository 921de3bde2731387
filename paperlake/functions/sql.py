"""DuckDB equivalents of the column expressions, used in the reference queries that tests compare results against."""

TRACKED_CATEGORIES_SQL = "['cs.CV', 'cs.RO', 'cs.LG']"

_WHITESPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
_RFC2822_TIMESTAMP = (
    r"(?:[A-Za-z]{3}, )?(\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) (GMT|[+-]\d{4})"
)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def lower(text: str) -> str:
    """Lowercase with the Unicode rules for dotted I and final sigma, which DuckDB's per-character mapping misses."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{_WHITESPACE}]+')"


def tokenize(text: str) -> str:
    return f"[lower(piece) FOR piece IN regexp_extract_all(coalesce({text}, ''), '[A-Za-z0-9]+')]"


def parse_date_prefix(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^\d\d\d\d-\d\d-\d\d') AS DATE)"


def parse_rfc2822_timestamp(text: str) -> str:
    return f"try_strptime(regexp_extract({text}, '^{_RFC2822_TIMESTAMP}$', 1), '%d %b %Y %H:%M:%S')"


def to_utc(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))"


def utc_midnight(date_col: str) -> str:
    return f"to_timestamp(epoch({date_col}))"


def has_code(abstract: str = "abstract") -> str:
    return f"regexp_matches(concat(comment, ' ', {abstract}), '(?i)github[.]com')"


def is_valid_vector(vector: str) -> str:
    finite_count, nonzero_count = (
        f"len([x FOR x IN {vector} IF {predicate}])"
        for predicate in ("isfinite(x)", "x <> 0")
    )
    return f"coalesce(len({vector}) = 128 AND {finite_count} = 128 AND {nonzero_count} > 0, false)"


IS_PUBLISHED = "(doi IS NOT NULL OR journal_ref IS NOT NULL)"
IS_SURVEY = r"regexp_matches(concat(' ', title, ' '), '[^\pL\pN_][Ss][Uu][Rr][Vv][Ee][Yy][^\pL\pN_]')"
