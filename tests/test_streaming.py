"""Test each stream with out-of-order rows, a crash after writing a batch, and a restart from its checkpoint."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from paperlake import schemas
from paperlake.sources.exports import TABLE_SCHEMAS
from paperlake.streaming import discovery, ingestion, monitors, queries
from paperlake.streaming.micro_batches import StreamRunner, read_file_stream
from tests.comparison import values
from tests.rows import parse_utc, make_df, papers, make_feed_result, results, stop


class CrashingStreamRunner(StreamRunner):
    def start(self, stream_df, write_batch):
        return super().start(stream_df, lambda batch_df: stop(write_batch(batch_df)))


@pytest.fixture
def live(spark, tmp_path):
    return monitors.LiveTables(spark, str(tmp_path / "live"))


@pytest.fixture
def deliver(spark, tmp_path):
    def run_with_restart(start_query, first_batch, second_batch):
        landing_dir = str(tmp_path / "landing")
        checkpoint_dir = str(tmp_path / "checkpoint")
        first_batch.write.parquet(landing_dir)
        stream_df = read_file_stream(spark, landing_dir, first_batch.schema)
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query(
                stream_df, CrashingStreamRunner(checkpoint_dir)
            ).awaitTermination()
        second_batch.write.mode("append").parquet(landing_dir)
        start_query(stream_df, StreamRunner(checkpoint_dir)).awaitTermination()

    return run_with_restart


def make_feed_batches():
    code_url = "github.com.example/lab/code"
    revised = make_feed_result(
        "av2",
        "2026-03-01",
        fetched="2026-03-09",
        comment=code_url,
        categories=["cs.CV", "cs.RO", None],
    )
    first_batch = results(
        revised, make_feed_result("b", "2026-03-01T23:59", primary_category="cs.RO")
    )
    second_batch = results(
        revised,
        {**revised, "fetched_at": parse_utc("2026-03-05")},
        make_feed_result("av1", "2026-03-01", fetched="2026-03-02"),
        make_feed_result(
            "b", "2026-03-01T23:59", fetched="2026-04-01", primary_category=None, doi=""
        ),
        make_feed_result("ancient", "2009-05-01", fetched="2026-04-01"),
        make_feed_result("untracked", "2026-03-02", categories=["math.OC"]),
    )
    return first_batch, second_batch


def test_upserts_keep_latest_fetched_row(warehouse, deliver):
    warehouse.papers.overwrite(
        papers({"paper_id": "a", "version": 9}, {"paper_id": "stored"})
    )
    deliver(
        lambda df, runner: ingestion.start_upserts(df, warehouse.papers, runner),
        *make_feed_batches()
    )
    assert values(warehouse.papers.read(), "paper_id", "version", "doi") == [
        ("a", 2, None),
        ("ancient", 1, None),
        ("b", 1, ""),
        ("stored", 1, None),
    ]


def test_upserts_break_cross_batch_ties_by_content_without_text_in_state(
    spark, warehouse, deliver, tmp_path
):
    def make_batch(**titles):
        return results(
            *(
                make_feed_result(paper_id, "2026-03-01", title=title)
                for paper_id, title in titles.items()
            )
        )

    deliver(
        lambda df, runner: ingestion.start_upserts(df, warehouse.papers, runner),
        make_batch(first="wins", second="loses"),
        make_batch(first="loses", second="wins"),
    )
    assert values(warehouse.papers.read(), "title") == ["wins", "wins"]
    state_schema = (
        spark.read.format("statestore")
        .load(str(tmp_path / "checkpoint"))
        .schema.simpleString()
    )
    assert (
        "fetched_at" in state_schema
        and "title" not in state_schema
        and "abstract" not in state_schema
    )


def test_scorecards_count_paper_once_when_its_month_changes(live, deliver):
    batches = results(make_feed_result("a", "2026-02-01")), results(
        make_feed_result("a", "2026-03-01", doi="")
    )
    deliver(lambda df, runner: monitors.start_scorecards(df, live, runner), *batches)
    assert live.scorecards().collect() == [("cs.CV", 1, 0.0, 1.0)]


def test_landing_writes_each_distinct_record_once(warehouse, deliver):
    deliver(
        lambda df, runner: ingestion.start_landing(df, warehouse.lake, runner),
        *make_feed_batches()
    )
    assert values(
        warehouse.lake.read(), "lake_category", "yyyymm", "paper_id", "version", "doi"
    ) == [
        ("cs.CV", 200905, "ancient", 1, None),
        ("cs.CV", 202603, "a", 1, None),
        ("cs.CV", 202603, "a", 2, None),
        ("cs.CV", 202603, "b", 1, None),
        ("cs.CV", 202603, "b", 1, ""),
        ("cs.RO", 202603, "a", 2, None),
    ]


def test_daily_counts_ignore_refetches(live, deliver):
    deliver(
        lambda df, runner: monitors.start_daily_counts(df, live, runner),
        *make_feed_batches()
    )
    assert values(
        live.daily_counts.read(), "submission_date", "listed_category", "paper_count"
    ) == [
        (date(2009, 5, 1), "cs.CV", 1),
        (date(2026, 3, 1), "cs.CV", 2),
        (date(2026, 3, 1), "cs.RO", 1),
        (date(2026, 3, 2), "math.OC", 1),
    ]


def test_scorecards_omit_categories_with_no_remaining_papers(live, deliver):
    deliver(
        lambda df, runner: monitors.start_scorecards(df, live, runner),
        *make_feed_batches()
    )
    scorecards = live.scorecards()
    assert values(scorecards, *scorecards.columns) == [
        (None, 1, 0.0, 1.0),
        ("cs.CV", 2, 0.5, 0.0),
    ]


def test_revision_tracking_handles_out_of_order_rows(live, deliver):
    deliver(
        lambda df, runner: monitors.start_revision_tracking(df, live, runner),
        *make_feed_batches()
    )
    revisions = live.revisions.read()
    assert revisions.count() == 4
    assert values(revisions.filter("paper_id IN ('a', 'b')"), *revisions.columns) == [
        (
            "a",
            parse_utc("2026-03-02"),
            parse_utc("2026-03-09"),
            [1, 2],
            parse_utc("2026-03-05"),
            None,
        ),
        (
            "b",
            parse_utc("2026-03-01T23:59"),
            parse_utc("2026-04-01"),
            [1],
            None,
            parse_utc("2026-04-01"),
        ),
    ]


def test_alerts_keep_earliest_match_time_and_max_similarity(live, deliver):
    def make_embeddings_df(*rows):
        records = [
            dict(paper_id=paper_id, embedding=vector, embedded_at=parse_utc(day))
            for paper_id, vector, day in rows
        ]
        return make_df(schemas.PAPER_EMBEDDING, records)

    requests = make_df(
        TABLE_SCHEMAS["search_requests"],
        [{"query_id": 1, "embedding": [2.0, 0.0]}, {"query_id": 2}],
    )
    deliver(
        lambda df, runner: discovery.start_alerts(
            df, requests, live, runner, dimension=2
        ),
        make_embeddings_df(
            ("a", [5.0, 0.0], "2026-03-01"), ("far", [1.0, 1.0], "2026-03-01")
        ),
        make_embeddings_df(
            ("a", [4.0, 1.0], "2026-02-01"),
            ("a", [0.0, 1.0], "2026-01-01"),
            ("bad", None, "2026-01-01"),
        ),
    )
    alerts = live.alerts.read()
    assert values(alerts, *alerts.columns) == [(1, "a", parse_utc("2026-02-01"), 1.0)]
