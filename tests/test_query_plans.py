"""Tests for physical plan properties that determine job performance on large inputs."""

import re
from datetime import date

import pytest
from paperlake.operators import queries as operators
from paperlake.operators.models import paper_facts
from paperlake.quality import queries as quality
from paperlake.reports import dashboard
from paperlake.reports import queries as reports
from paperlake.search import queries as search
from tests.rows import papers, taxonomy


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_dashboard_query_prunes_columns_and_pushes_down_date_filter(
    spark, export_dir, plan_of
):
    plan = plan_of(reports.publication_trend(spark, export_dir))
    assert "ReadSchema: struct<primary_category:string,date_published:date>" in plan
    assert "GreaterThanOrEqual(date_published,2015-01-01)" in plan
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin") == 1
        and count_plan_nodes(plan, "Exchange") == 1
    )


def test_date_range_prunes_fact_table_partitions(warehouse, plan_of):
    warehouse.facts.overwrite(paper_facts(papers({"paper_id": "a"}), taxonomy()))
    plan = plan_of(
        dashboard.read_date_range(warehouse.facts, date(2021, 11, 5), date(2022, 2, 1))
    )
    assert re.search(r"PartitionFilters: .*>= 202111.*<= 202202", plan)


def test_snapshot_is_parsed_once_without_python_udfs(spark, export_dir, plan_of):
    plan = plan_of(reports.snapshot_publication_trend(spark, export_dir))
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_deduplication_and_group_limit_reduce_rows_before_shuffle(
    spark, export_dir, plan_of
):
    assert "partial_max" in plan_of(operators.dedup_latest(spark, export_dir))
    assert "row_number(), 50, Partial" in plan_of(
        operators.feed_limit(spark, export_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        search.vector_topk,
        quality.embedding_coverage,
        reports.category_distribution,
        reports.keyword_cooccurrence,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cartesian_product_or_nested_loop_join(
    spark, export_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(query(spark, export_dir))
    )
