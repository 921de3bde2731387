"""End-to-end tests for the incremental fact refresh and warehouse bootstrap flows."""

from datetime import date

import pyarrow.parquet as pq
from paperlake.operators.models import paper_facts
from paperlake.plans import flows, queries, sql
from paperlake.plans.marts import build_marts
from paperlake.sources.exports import TABLE_SCHEMAS, Export
from paperlake.sources.feed import parse_feed_pages
from tests.comparison import assert_matches_sql, assert_same_rows, values
from tests.rows import parse_utc, papers, make_feed_result, results, taxonomy


def test_fact_refresh_matches_full_build_and_skips_unchanged_partitions(
    warehouse, tmp_path
):
    def list_fact_files(month="*"):
        return set(tmp_path.glob(f"warehouse/fct_papers/yyyymm={month}/*.parquet"))

    warehouse.papers.overwrite(
        papers(
            {"paper_id": "moved"},
            {"paper_id": "calm", "date_published": date(2020, 5, 1)},
        )
    )
    build_marts(warehouse, taxonomy())
    unaffected_files = list_fact_files(202005)
    feed_df = results(
        make_feed_result("movedv2", "2026-03-01"), make_feed_result("new", "2026-03-02")
    )
    flows.refresh_facts(warehouse, feed_df, date(2026, 3, 15))
    assert values(warehouse.facts.read(), "paper_id", "year") == [
        ("calm", 2020),
        ("moved", 2026),
        ("new", 2026),
    ]
    assert_same_rows(
        warehouse.facts.read(), paper_facts(warehouse.papers.read(), taxonomy())
    )
    assert unaffected_files and unaffected_files == list_fact_files(202005)

    files_before_rerun = list_fact_files()
    for run_date in (date(2026, 3, 15), date(2026, 4, 1)):
        flows.refresh_facts(warehouse, feed_df, run_date)
    assert list_fact_files() == files_before_rerun


def test_bootstrap_loads_papers_from_both_raw_sources(
    spark, small_export_dir, tmp_path
):
    export = Export(spark, small_export_dir)
    pq.write_table(
        parse_feed_pages(export.table("feed_pages")).toArrow(),
        tmp_path / "feed_results.parquet",
    )
    for name in TABLE_SCHEMAS.keys() - {"feed_results"}:
        (tmp_path / f"{name}.parquet").symlink_to(export.path_of(name))
    assert_matches_sql(
        queries.warehouse_bootstrap(spark, small_export_dir),
        sql.FACTS_AFTER_BOOTSTRAP,
        str(tmp_path),
    )
