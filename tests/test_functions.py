import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from paperlake import schemas
from paperlake.functions import dates, papers, text, vectors
from paperlake.scope import MonthRange, SubmissionWindow
from tests.comparison import collect_rows
from tests.rows import parse_utc, make_df, make_text_df

pytestmark = pytest.mark.usefixtures("spark")


def sample():
    return col("text")


def evaluate(expression, inputs):
    return [
        row["value"]
        for row in collect_rows(make_text_df(*inputs).select(expression.alias("value")))
    ]


def assert_evaluates_to(expression, cases: dict):
    assert dict(zip(cases, evaluate(expression, cases))) == cases


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "aZ9_-éİ\N{KELVIN SIGN}\u200b😀"),
        min_size=20,
        max_size=40,
    )
)
def test_text_functions_match_python(samples):
    assert evaluate(text.unwrap_lines(sample()), samples) == [
        item.replace("\n", " ").strip() for item in samples
    ]
    assert evaluate(text.words(sample()), samples) == [item.split() for item in samples]
    tokens = [
        [token.lower() for token in re.findall("[A-Za-z0-9]+", item)]
        for item in samples
    ]
    assert evaluate(text.tokenize(sample()), samples) == tokens


def test_whitespace_characters_match_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_bigrams_handle_null_and_short_text():
    assert_evaluates_to(
        text.make_bigrams(text.tokenize(sample())),
        {None: [], "one": [], "A b, c": ["a b", "b c"]},
    )


def test_rfc2822_to_iso_preserves_offset_and_returns_null_for_invalid_input():
    assert_evaluates_to(
        dates.rfc2822_to_iso(sample()),
        {
            "Tue, 8 Mar 2022 09:05:00 GMT": "2022-03-08T09:05:00+00:00",
            "Fri, 31 Jan 2022 23:30:00 -0500": "2022-01-31T23:30:00-05:00",
            "8 Mar 2022 09:05:00 -0000": "2022-03-08T09:05:00",
            "29 Feb 2024 00:00:59 +0530": "2024-02-29T00:00:59+05:30",
            "13 Mar 2022 02:30:00 GMT": "2022-03-13T02:30:00+00:00",
            "29 Feb 2023 00:00:00 GMT": None,
            "8 Mar 2022 24:00:00 GMT": None,
            "8 Mar 22 09:05:00 GMT": None,
            "8 Mar 2022 09:05:00": None,
            "8 Mar 2022 09:05:00 GMT\n": None,
            "": None,
            None: None,
        },
    )


def test_parse_date_prefix_ignores_time_and_offset():
    cases = {
        "2022-01-31T23:30:00-05:00": date(2022, 1, 31),
        "2022-02-30": None,
        "2022": None,
        "2022-1-5": None,
    }
    assert_evaluates_to(dates.parse_date_prefix(sample()), cases)


def test_timestamps_are_parsed_and_formatted_in_utc():
    assert_evaluates_to(
        dates.format_utc_timestamp(dates.parse_iso_timestamp(sample())),
        {
            "2026-03-08T02:30:00Z": "2026-03-08T02:30:00+00:00",
            "2026-03-08T09:05:00.9": "2026-03-08T09:05:00+00:00",
            "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59+00:00",
            "2026-03-31T23:30:00-05:00": "2026-04-01T04:30:00+00:00",
            "2026": None,
        },
    )
    assert_evaluates_to(
        dates.utc_midnight(dates.utc_date(dates.parse_iso_timestamp(sample()))),
        {"1969-12-31T00:30:00Z": parse_utc("1969-12-31")},
    )


def test_parses_paper_id_and_version_from_entry_url():
    assert_evaluates_to(
        concat_ws(
            " ", papers.parse_paper_id(sample()), papers.parse_entry_version(sample())
        ),
        {
            "http://preprints.example/abs/2301.00010v12": "2301.00010 12",
            "http://preprints.example/abs/solv-int/9901001": "solv-int/9901001 1",
            "a/abs/b/abs/v2v03": "v2 3",
            "2301.1V2": "2301.1V2 1",
        },
    )


def test_is_survey_matches_whole_word_only():
    positives = ["A Survey", "survey-based", "(SURVEY)", "😀survey\n"]
    negatives = [
        "Surveys",
        "survey_x",
        "ésurvey",
        "survey²",
        "𝐀survey",
        "survey𝐀",
        "ſurvey",
        None,
    ]
    assert_evaluates_to(
        papers.is_survey(sample()),
        {**dict.fromkeys(positives, True), **dict.fromkeys(negatives, False)},
    )


def test_detects_code_mentions_and_extracts_repository_links():
    assert_evaluates_to(
        papers.has_code(sample(), lit(None)),
        {"on GitHub.com": True, "lab.github.io": False, None: False},
    )
    assert_evaluates_to(
        papers.extract_repository_links(sample()),
        {
            "GITHUB.COM.EXAMPLE/Lab-1/a.b_c... and github.com.example/x/y/z": [
                "Lab-1/a.b_c",
                "x/y",
            ],
            None: [],
        },
    )


def test_valid_vectors_are_complete_finite_and_nonzero():
    valid = [[1.0, 0.0], [-1e-300, 0.0], [1e308, -1e308]]
    invalid = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, math.nan],
        [1.0, None],
        [-math.inf, 1.0],
        [None, None],
    ]
    df = make_df(
        schemas.build_schema(vector=schemas.VECTOR),
        [{"vector": vector} for vector in valid + invalid],
    )
    assert [
        row[0] for row in df.select(vectors.is_valid_vector("vector", 2)).collect()
    ] == [True] * 3 + [False] * 8


def test_month_range_and_submission_window_bounds():
    period = MonthRange.parse("2021-11:2022-02")
    assert [month in period for month in (202110, 202112, 202202, 202203)] == [
        False,
        True,
        True,
        False,
    ]
    assert MonthRange.parse("2022-03") == MonthRange(202203, 202203)
    with pytest.raises(ValueError):
        MonthRange(202202, 202201)
    window = SubmissionWindow.parse(
        "2026-03-01T00:00:59.000000000Z", "2026-03-15T23:59:00+09:00"
    )
    assert window == SubmissionWindow.month_to_date(date(2026, 3, 15))
