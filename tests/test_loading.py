from datetime import date, timedelta

import pytest

from paperlake.operators.versions import latest_papers
from paperlake.plans import flows
from paperlake.plans.landing import land_feed
from paperlake.plans.loading import load_lake, load_month
from paperlake.plans.marts import build_marts
from paperlake.scope import TRACKED_CATEGORIES, SubmissionWindow
from paperlake.sources.lake import Lake
from tests.comparison import values
from tests.rows import Stop, make_lake_records_df, make_feed_result, results, taxonomy
from tests.stops import inject_write_failure


def test_deduplication_breaks_ties_by_version_partition_and_content_with_nulls_lowest(
    spark,
):
    dropped_and_retained = {
        "date": ({"updated": None, "version": 9}, {}),
        "version": ({"version": None, "yyyymm": 202212}, {}),
        "month": ({"lake_category": "cs.RO"}, {"yyyymm": 202202}),
        "category": ({"title": "z"}, {"lake_category": "cs.LG"}),
        "code-point": ({"title": "\uffff"}, {"title": "😀"}),
        "null-item": ({"authors": [None, "z"]}, {"authors": [""]}),
        "prefix": ({"authors": ["a"]}, {"authors": ["a", None]}),
    }
    rows = [
        {"paper_id": paper_id, "comment": comment, **fields}
        for paper_id, pair in dropped_and_retained.items()
        for comment, fields in zip(("z loses", "wins"), pair)
    ]
    for input_rows in (rows, rows[::-1] * 2):
        assert values(latest_papers(make_lake_records_df(*input_rows)), "comment") == [
            "wins"
        ] * len(dropped_and_retained)


def test_bulk_load_keeps_latest_update_and_monthly_load_keeps_latest_partition(
    warehouse,
):
    warehouse.lake.write(
        make_lake_records_df(
            {"paper_id": "a", "yyyymm": 202201, "updated": "2022-06-01"},
            {"paper_id": "a", "yyyymm": 202202, "updated": "2022-03-01"},
            {"paper_id": "a", "yyyymm": 202203, "published": "unknown"},
        )
    )
    load_lake(warehouse)
    assert values(warehouse.papers.read(), "date_updated") == [date(2022, 6, 1)]
    load_lake(warehouse, monthly=True)
    assert values(warehouse.papers.read(), "date_updated") == [date(2022, 3, 1)]
    assert values(warehouse.rejected.read(), "yyyymm", "reason") == [
        (202203, "unreadable_published")
    ]


def test_load_month_accepts_undated_records_and_rejects_null_ids(warehouse):
    warehouse.lake.write(
        make_lake_records_df(
            {"paper_id": "undated", "published": "", "updated": "n/a"},
            {"paper_id": None},
        )
    )
    assert load_month(warehouse, date(2022, 2, 1)) == 0
    assert load_month(warehouse, date(2022, 1, 31), as_of=date(2026, 4, 15)) == 1
    assert values(warehouse.papers.read(), "date_published", "date_updated") == [
        (date(2026, 4, 15), None)
    ]
    assert values(warehouse.rejected.read(), "reason") == ["no_paper_id"]


def test_reloading_corrected_partition_clears_its_rejected_records(warehouse):
    invalid_row = {"paper_id": "a", "published": "unknown"}
    warehouse.lake.write(
        make_lake_records_df(
            invalid_row, invalid_row, {**invalid_row, "yyyymm": 202202}
        )
    )
    load_lake(warehouse)
    assert values(warehouse.rejected.read(), "yyyymm") == [202201, 202201, 202202]
    warehouse.lake.write(make_lake_records_df({"paper_id": "a"}), force=True)
    load_month(warehouse, date(2022, 1, 1))
    assert values(warehouse.papers.read(), "paper_id") == ["a"]
    assert values(warehouse.rejected.read(), "yyyymm") == [202202]


def test_marts_include_all_partitions_after_failed_load(warehouse, monkeypatch):
    warehouse.papers.overwrite(
        latest_papers(make_lake_records_df({"paper_id": "a"}, {"paper_id": "b"}))
    )
    warehouse.lake.write(make_lake_records_df({"paper_id": "a", "version": 2}))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_write_failure(patch, "in the middle of the swap", warehouse.papers.path)
        load_lake(warehouse)
    build_marts(warehouse, taxonomy())
    assert values(warehouse.facts.read(), "paper_id", "version") == [("a", 2), ("b", 1)]


def test_land_feed_writes_to_output_path_instead_of_lake(spark, warehouse, tmp_path):
    window = SubmissionWindow.month_to_date(date(2026, 3, 2))
    output_path = str(tmp_path / "output")
    for paper_id in ("first", "second"):
        land_feed(
            warehouse.lake,
            results(make_feed_result(paper_id, "2026-03-01")),
            window,
            output_path=output_path,
        )
    assert values(Lake(spark, output_path).read(), "paper_id") == ["second"]
    assert warehouse.lake.read().isEmpty()


FIRST, LAST = date(2026, 2, 26), date(2026, 3, 5)


def make_missed_results():
    return results(
        make_feed_result("february", "2026-02-10"),
        make_feed_result("both", "2026-02-28T23:59:59", title="from the feed"),
        make_feed_result("fetched-too-late", "2026-02-28", fetched="2026-03-01"),
        make_feed_result("marchv1", "2026-03-01", fetched="2026-03-03"),
        make_feed_result("marchv2", "2026-03-01", fetched="2026-03-04"),
        make_feed_result("marchv3", "2026-03-01", fetched="2026-03-06"),
    )


def test_catch_up_skips_redundant_runs(spark):
    run_dates = flows.effective_run_dates(
        make_missed_results(), FIRST, LAST, TRACKED_CATEGORIES
    )
    assert run_dates == [date(2026, 2, 28), date(2026, 3, 2), LAST]
    with pytest.raises(ValueError):
        flows.effective_run_dates(
            make_missed_results(), FIRST, FIRST - timedelta(days=1), TRACKED_CATEGORIES
        )


def test_interrupted_catch_up_resumes_from_unfinished_dates(warehouse, monkeypatch):
    existing_rows = (
        {"paper_id": paper_id, "yyyymm": 202603, "title": "from the old file"}
        for paper_id in ("old", "both")
    )
    warehouse.lake.write(make_lake_records_df(*existing_rows))
    attempted_dates = []

    def load_month_failing_once(warehouse, run_date, *args, **kwargs):
        attempted_dates.append(run_date)
        if attempted_dates.count(LAST) == 1:
            raise Stop
        return load_month(warehouse, run_date, *args, **kwargs)

    monkeypatch.setattr(flows, "load_month", load_month_failing_once)
    with pytest.raises(Stop):
        flows.catch_up(warehouse, make_missed_results(), taxonomy(), FIRST, LAST)
    flows.catch_up(warehouse, make_missed_results(), taxonomy(), FIRST, LAST)

    assert attempted_dates == [date(2026, 2, 28), date(2026, 3, 2), LAST, LAST]
    assert values(warehouse.facts.read(), "paper_id", "version", "title") == [
        ("both", 1, "from the old file"),
        ("february", 1, None),
        ("march", 2, None),
        ("old", 1, "from the old file"),
    ]
    assert values(warehouse.lake.read(), "paper_id") == [
        "both",
        "february",
        "march",
        "march",
    ]
    assert warehouse.encoder_input.read().count() == 4


def test_rerunning_completed_catch_up_reprocesses_dates(warehouse):
    flows.catch_up(warehouse, results(), taxonomy(), LAST, LAST)
    flows.catch_up(
        warehouse,
        results(make_feed_result("restored", "2026-03-01")),
        taxonomy(),
        LAST,
        LAST,
    )
    assert values(warehouse.facts.read(), "paper_id") == ["restored"]


def test_daily_refresh_limit_keeps_earliest_papers_per_category(warehouse):
    robotics_result = make_feed_result("robot", "2026-03-03", categories=["cs.RO"])
    feed_df = results(
        make_feed_result("late", "2026-03-02"),
        make_feed_result("early", "2026-03-01"),
        robotics_result,
    )
    flows.refresh(warehouse, feed_df, taxonomy(), LAST, limit=1)
    assert values(warehouse.facts.read(), "paper_id") == ["early", "robot"]
    assert (
        len(
            flows.effective_run_dates(feed_df, FIRST, LAST, TRACKED_CATEGORIES, limit=1)
        )
        == (LAST - FIRST).days + 1
    )
