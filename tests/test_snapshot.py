import zipfile

import pytest
from pyspark.errors import PySparkException

from paperlake.operators.normalize import (
    assign_snapshot_partitions,
    normalize_snapshot_entries,
)
from paperlake.quality.ingestion import count_line_outcomes
from paperlake.scope import MonthRange
from paperlake.sources.snapshot import prefilter_lines, parse_entries, read_snapshot
from tests.comparison import assert_same_rows, collect_rows, values
from tests.rows import make_snapshot_line, make_text_df

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic test data, intentionally malformed.
BAD_LINES = [
    "",
    " \t",
    "{bad",
    "null",
    '[{"id": "in-a-list"}]',
    '{"id": "glued"}{"id": "together"}',
    '{"id": "trailing"} junk',
    '{"id": "closes-the-envelope"}, "seal": 1} junk',
    "{'id': 'single-quotes'}",
    '{"id": 704.001}',
    '{"id": null}',
    '{"title": "no id"}',
    '{"id": "a", "title": ["list"]}',
    '{"id": "b", "doi": false}',
    '{"id": "c", "authors_parsed": "text"}',
    '{"id": "d", "authors_parsed": ["flat"]}',
    '{"id": "e", "authors_parsed": [["Doe", 7]]}',
    '{"id": "f", "versions": {"version": "v1"}}',
    '{"id": "g", "versions": [{"version": 1}]}',
]
GOOD_LINES = [
    '{"id": "0704.0010"}',
    '\u00a0 {"id": "padded", "title": null, "unknown": {"n": 1}}\r',
    '{"id": "nulls", "authors_parsed": [null, [null]], "versions": [null, {"size": 3}]}',
    '{"id": "breaks", "title": "a\u2028b\\nc \\u00e9"}',
    '{"id": "0704.0010"}',
]


def make_lines_df(*lines):
    return make_text_df(*lines).toDF("line")


def test_skips_malformed_lines_without_affecting_valid_lines(spark, tmp_path):
    path = tmp_path / "snapshot.json"
    path.write_text("\n".join(BAD_LINES + GOOD_LINES + BAD_LINES))
    assert values(read_snapshot(spark, str(path)), "paper_id", "title") == [
        ("0704.0010", None),
        ("0704.0010", None),
        ("breaks", "a\u2028b\nc é"),
        ("nulls", None),
        ("padded", None),
    ]


def test_reads_only_first_json_member_of_each_archive(spark, tmp_path):
    bulk_lines = [make_snapshot_line(str(i), abstract="x" * 900) for i in range(2000)]
    for filename, lines in {
        "one part.zip": BAD_LINES + GOOD_LINES,
        "two.zip": bulk_lines,
    }.items():
        with zipfile.ZipFile(tmp_path / filename, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("a.txt", make_snapshot_line("from-text"))
            archive.writestr("c.json", "\n".join(lines))
            archive.writestr("b.json", make_snapshot_line("from-second"))
    assert_same_rows(
        read_snapshot(spark, f"{tmp_path}/*.zip"),
        parse_entries(make_lines_df(*GOOD_LINES, *bulk_lines)),
    )


def test_archive_without_json_member_raises(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "wrong.zip", "w") as archive:
        archive.writestr("a.txt", "")
    with pytest.raises(PySparkException, match="no member ending"):
        read_snapshot(spark, str(tmp_path / "wrong.zip")).collect()


def test_normalizes_snapshot_entry_to_lake_record():
    line = make_snapshot_line(
        "2201.00010",
        title=" A\n  B ",
        categories=" cs.CV\u00a0cs.LG ",
        authors_parsed=[["Doe", "Jane", "Jr"], ["Team"], [None, "Kim"], None],
        versions=[
            {"version": "v7", "created": "Mon, 31 Jan 2022 23:30:00 -0500"},
            None,
        ],
        update_date="",
        comments="8 pages",
        doi="",
    )
    entries = parse_entries(make_lines_df(line))
    assert collect_rows(normalize_snapshot_entries(entries)) == [
        {
            "paper_id": "2201.00010",
            "title": "A   B",
            "abstract": "",
            "authors": ["Doe Jane", "Team", "Kim", ""],
            "primary_category": "cs.CV",
            "all_categories": ["cs.CV", "cs.LG"],
            "published": "2022-01-31T23:30:00-05:00",
            "updated": "2022-01-31",
            "version": 2,
            "doi": "",
            "journal_ref": None,
            "comment": "8 pages",
        }
    ]
    assert (
        normalize_snapshot_entries(entries, given_name_first=True).first().authors[0]
        == "Jane Doe"
    )


def test_prefilter_keeps_all_in_scope_entries():
    raw_df = make_lines_df(
        make_snapshot_line("plain"),
        make_snapshot_line("escaped-category").replace("cs.CV", "cs\\u002eCV"),
        make_snapshot_line("escaped-year").replace("2022", "202\\u0032"),
        make_snapshot_line("other-category", categories="math.OC"),
        make_snapshot_line(
            "other-year", "1 Jan 2020 00:00:00 GMT", update_date="2022-01-01"
        ),
    )
    filtered_df = parse_entries(
        prefilter_lines(raw_df, ["cs.RO", "cs.CV"], MonthRange(202111, 202202))
    )
    assert values(filtered_df, "paper_id") == [
        "escaped-category",
        "escaped-year",
        "plain",
    ]


def test_line_outcome_counts_reconcile_with_backfill():
    raw_df = make_lines_df(
        " ",
        "{bad",
        make_snapshot_line("cross-listed", categories="math.OC cs.CV"),
        make_snapshot_line("uncategorised", categories=None, versions=[]),
        make_snapshot_line("no-versions", versions=[]),
        make_snapshot_line("too-early", "31 Oct 2021 23:30:00 -0500"),
        make_snapshot_line("kept", "1 Nov 2021 00:30:00 +0900"),
    )
    period = MonthRange(202111, 202202)
    backfill_df = assign_snapshot_partitions(
        normalize_snapshot_entries(parse_entries(raw_df)), ["cs.CV"], period
    )
    assert values(backfill_df, "lake_category", "yyyymm", "paper_id") == [
        ("cs.CV", 202111, "kept")
    ]
    expected_counts = {
        "blank": 1,
        "malformed": 1,
        "other_category": 2,
        "no_date": 1,
        "outside_period": 1,
        "kept": 1,
    }
    assert dict(count_line_outcomes(raw_df, period).collect()) == expected_counts
    assert dict(
        count_line_outcomes(raw_df.limit(0), period).collect()
    ) == dict.fromkeys(expected_counts, 0)
