from datetime import datetime
from xml.etree import ElementTree

import pytest

from paperlake.operators.normalize import (
    earliest_submissions,
    normalize_feed_results,
    assign_feed_partitions,
)
from paperlake.scope import TRACKED_CATEGORIES, SubmissionWindow
from paperlake.sources import queries
from paperlake.sources.exports import TABLE_SCHEMAS, Export
from paperlake.sources.feed import parse_feed_pages
from tests.comparison import assert_same_rows, values
from tests.rows import make_df, make_feed_result, results

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic feed responses; the malformed ones are intentionally corrupted.
ENTRY = "<entry><id>a</id></entry>"
MALFORMED_BODIES = [
    "",
    "Too many requests.",
    f"<html>{ENTRY}</html>",
    f"<feedback>{ENTRY}</feedback>",
    f"<feed>{ENTRY}<entry><id>cut",
    f"<feed>{ENTRY}</feed> trailing text",
    f"<feed>{ENTRY}</feed><feed>{ENTRY}</feed>",
    f"<feed>{ENTRY}<entry><id>b</title></entry></feed>",
    f"<feed>{ENTRY}<entry><id>b &nbsp; c</id></entry></feed>",
    f"<feed>{ENTRY}<title>a & b</title></feed>",
]
VALID_BODIES = [
    "<feed/>",
    f'\ufeff<?xml version="1.0"?>\n<!-- hello --><feed>{ENTRY}{ENTRY}</feed >\n<!-- bye -->',
    f"<feed><id>own</id><wrapper>{ENTRY}</wrapper><entry/><entry><id> </id></entry></feed>",
    "<feed><entry><id>a</id><title><![CDATA[ends with </feed>]]></title></entry><!-- </feed> --></feed>",
    """<feed xmlns="urn:example:feed" xmlns:x="urn:example:preprint"><title>Results</title><entry>
        <id> b </id><title type="text"> R &amp; D&#233;\n two\u00a0</title><summary/>
        <author/><author><name> Ada </name><x:affiliation>U</x:affiliation></author><author><name/></author>
        <category term="cs.CV"/><link href="h"/><category/><category term="cs.CV"/><x:doi></x:doi>
        <x:comment>null</x:comment><x:primary_category term="cs.CV" scheme="s"/><doi>not ours</doi>
        <published>2026-03-08T09:05:00Z</published><updated>soon</updated><source><id>inner</id></source>
    </entry></feed>""",
]


def parse_with_stdlib(page_id: int, body: str) -> list[dict]:
    def get_text(parent, name):
        return parent.findtext(name, "").strip(" \t\r\n") or None

    def parse_timestamp(entry, name):
        try:
            return datetime.fromisoformat(get_text(entry, name))
        except (TypeError, ValueError):
            return None

    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return []
    namespace = "{urn:example:preprint}"
    return [
        {
            "page_id": page_id,
            "entry_id": get_text(entry, "{*}id"),
            "title": get_text(entry, "{*}title"),
            "summary": get_text(entry, "{*}summary"),
            "authors": [
                {"name": get_text(author, "{*}name")}
                for author in entry.findall("{*}author")
            ],
            "primary_category": next(
                (
                    elem.get("term")
                    for elem in entry.findall(f"{namespace}primary_category")
                ),
                None,
            ),
            "categories": [
                category.get("term") for category in entry.findall("{*}category")
            ],
            "published": parse_timestamp(entry, "{*}published"),
            "updated": parse_timestamp(entry, "{*}updated"),
            **{
                name: get_text(entry, namespace + name)
                for name in ("doi", "journal_ref", "comment")
            },
        }
        for entry in root.findall("{*}entry")
        if root.tag.rpartition("}")[2] == "feed" and get_text(entry, "{*}id")
    ]


def expected_results(pages_df) -> list[dict]:
    return [
        row
        for page in pages_df.collect()
        for row in parse_with_stdlib(page.page_id, page.body)
    ]


def test_feed_scan_matches_stdlib_parser(spark, export_dir):
    pages_df = Export(spark, export_dir).table("feed_pages")
    assert_same_rows(queries.feed_scan(spark, export_dir), expected_results(pages_df))


def test_parses_valid_responses_and_quarantines_malformed_ones(spark, tmp_path):
    rows = [
        {"page_id": page_id, "body": body}
        for page_id, body in enumerate(MALFORMED_BODIES + VALID_BODIES)
    ]
    pages_df = make_df(TABLE_SCHEMAS["feed_pages"], rows).drop("fetched_at")
    expected = expected_results(pages_df)
    assert len(expected) == 4
    assert_same_rows(parse_feed_pages(pages_df, str(tmp_path / "broken")), expected)
    assert values(spark.read.parquet(str(tmp_path / "broken")), "body") == sorted(
        MALFORMED_BODIES
    )


def test_parses_response_with_thousands_of_entries():
    pages_df = make_df(
        TABLE_SCHEMAS["feed_pages"], [{"body": f"<feed>{ENTRY * 20_000}</feed>"}]
    )
    assert parse_feed_pages(pages_df).count() == 20_000


def test_normalization_preserves_text_and_null_author_names():
    feed_df = results(
        make_feed_result(
            "a",
            "2026-03-31T23:59:59.9",
            title=" A\nB",
            authors=[{"name": "Ada"}, None, {"name": None}],
        )
    )
    assert values(
        normalize_feed_results(feed_df),
        "title",
        "abstract",
        "authors",
        "published",
        "updated",
    ) == [
        (" A\nB", None, ["Ada", None, None], "2026-03-31T23:59:59+00:00", "2026-03-31")
    ]


WINDOW = SubmissionWindow.parse("2026-02-01T00:00", "2026-03-15T23:59")


def make_fetched_results():
    return results(
        make_feed_result("before", "2026-01-31T23:59:59"),
        make_feed_result("b", "2026-02-01"),
        make_feed_result(
            "av1",
            "2026-02-01",
            primary_category="math.OC",
            categories=["math.OC", "cs.CV", "cs.RO", "cs.CV"],
        ),
        make_feed_result("av2", "2026-02-03"),
        make_feed_result("last", "2026-03-15T23:59:59"),
        make_feed_result("after", "2026-03-16"),
        make_feed_result("lower-case", "2026-02-02", categories=["cs.cv", None]),
        make_feed_result("unlisted", "2026-02-02", categories=None),
    )


def test_results_are_partitioned_by_queried_category_and_start_month():
    records_df = assign_feed_partitions(
        make_fetched_results(), WINDOW, TRACKED_CATEGORIES
    )
    assert set(values(records_df, "yyyymm")) == {202602}
    assert values(records_df, "lake_category", "paper_id") == [
        ("cs.CV", "a"),
        ("cs.CV", "a"),
        ("cs.CV", "b"),
        ("cs.CV", "last"),
        ("cs.RO", "a"),
    ]


def test_limit_counts_papers_per_category_and_zero_disables_it():
    limited_df = assign_feed_partitions(
        make_fetched_results(), WINDOW, TRACKED_CATEGORIES, limit=1
    )
    assert values(limited_df, "lake_category", "paper_id") == [
        ("cs.CV", "a"),
        ("cs.CV", "a"),
        ("cs.RO", "a"),
    ]
    unlimited_df = earliest_submissions(
        make_fetched_results(), WINDOW, ["cs.CV"], limit=0
    )
    assert values(unlimited_df, "submission_rank", "paper_id") == [
        (1, "a"),
        (2, "b"),
        (3, "last"),
    ]
