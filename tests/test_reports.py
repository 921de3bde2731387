import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from paperlake import schemas
from paperlake.enrichment.sql import PAPER_TAGS
from paperlake.enrichment.stored import get_paper_tags
from paperlake.operators import skew
from paperlake.operators.models import paper_facts
from paperlake.reports import (
    authors,
    categories,
    cooccurrence,
    dashboard,
    queries,
    topics,
    wording,
)
from paperlake.reports.sql import TOP_TFIDF_TERMS, KEYWORD_OVERLAPS
from tests.brute_force import find_connected_components
from tests.comparison import assert_matches_sql, run_sql, values
from tests.rows import parse_utc, make_df, papers, taxonomy

pytestmark = pytest.mark.usefixtures("spark")


def test_dashboard_handles_empty_date_range():
    facts = paper_facts(
        papers({"paper_id": "a", "date_published": date(2022, 1, 1)}), taxonomy()
    )
    assert (
        dashboard.published_between(facts, date(2022, 1, 1), date(2022, 1, 1)).count()
        == 1
    )
    empty_df = dashboard.published_between(facts, date(2021, 1, 1), date(2021, 12, 31))
    assert tuple(dashboard.scorecards(empty_df).first()) == (0, None, None)
    assert dashboard.category_shares(empty_df).isEmpty()


def test_monthly_growth_fills_missing_months():
    days = [date(2020, 12, 31), date(2020, 12, 1), date(2021, 12, 5), date(2022, 1, 1)]
    growth = categories.monthly_growth(
        papers(*({"date_published": day} for day in days))
    )
    months = values(
        growth,
        "month_start",
        "paper_count",
        "trailing_count",
        "cumulative_count",
        "growth_ratio",
    )
    assert len(months) == 14
    assert months[-3:] == [
        (date(2021, 11, 1), 0, 2, 2, None),
        (date(2021, 12, 1), 1, 1, 3, 0.5),
        (date(2022, 1, 1), 1, 2, 4, 1.0),
    ]


def test_keyword_overlaps_count_all_pairs_in_long_tag_lists():
    tag_lists = [
        [f"k{n:03d}" for n in span]
        for span in (range(100), range(30, 63), range(60, 68), range(60, 92), [5])
    ]
    tags = make_df(
        schemas.build_schema(paper_id=schemas.STRING, tags=schemas.STRING_ARRAY),
        [
            {"paper_id": str(i), "tags": keywords}
            for i, keywords in enumerate(tag_lists)
        ],
    )
    counts = Counter(
        pair for keywords in tag_lists for pair in combinations(keywords, 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count > 1)
    assert (
        values(
            cooccurrence.keyword_overlaps(tags), "keyword_a", "keyword_b", "paper_count"
        )
        == expected
    )


def test_tfidf_keywords_match_sql_with_salted_join(spark, export_dir, monkeypatch):
    monkeypatch.setattr(wording, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "SHARD_ROWS", 100)
    assert_matches_sql(
        queries.tfidf_keywords(spark, export_dir), TOP_TFIDF_TERMS, export_dir
    )


def test_keyword_families_match_brute_force(spark, export_dir):
    edges = run_sql(
        f"SELECT [keyword_a, keyword_b] FROM ({KEYWORD_OVERLAPS}) WHERE jaccard >= 0.1",
        export_dir,
    )
    singletons = run_sql(f"SELECT [keyword] FROM ({PAPER_TAGS})", export_dir)
    actual = values(
        queries.keyword_families(spark, export_dir), "keyword", "family", "family_size"
    )
    assert actual == find_connected_components(
        edges[0].to_pylist() + singletons[0].to_pylist()
    )


def test_coauthor_components_match_brute_force(spark, export_dir):
    author_lists = run_sql(
        "SELECT [name FOR name IN authors IF name <> ''] FROM papers", export_dir
    )[0].to_pylist()
    actual = values(
        queries.coauthor_components(spark, export_dir),
        "author",
        "community",
        "community_size",
    )
    assert actual == find_connected_components(author_lists)


def test_author_communities_ignore_null_and_empty_names():
    author_lists = [
        ["b", "", None, "b"],
        ["", None, "B"],
        ["c", "b"],
        ["c", "😀", "\uffff"],
        [],
        None,
    ]
    actual = authors.author_communities(
        papers(*({"authors": names} for names in author_lists))
    )
    assert values(actual, *actual.columns) == find_connected_components(
        [list(filter(None, names or [])) for names in author_lists]
    )


def test_keyword_clusters_require_two_shared_papers_in_latest_run():
    runs = [
        ("1", 2025, "ax"),
        ("1", 2026, "aab"),
        ("2", 2026, "abc"),
        ("3", 2026, "bc"),
        ("4", 2026, "ax"),
    ]
    rows = [
        {
            "paper_id": paper_id,
            "extracted_at": parse_utc(f"{year}-01-01"),
            "keyword": keyword,
        }
        for paper_id, year, keywords in runs
        for keyword in keywords
    ]
    actual = cooccurrence.cluster_keywords(
        get_paper_tags(make_df(schemas.PAPER_KEYWORD, rows))
    )
    assert values(actual, *actual.columns) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
    ]


def test_quantiles_exclude_duplicates_and_non_finite_scores():
    rows = [
        {"keyword": "k", "score": score}
        for score in (0.5, 0.5, 0.5, -0.25, 0.75, None, math.nan, -math.inf)
    ]
    actual = topics.score_quantiles(
        make_df(schemas.PAPER_KEYWORD, [*rows, {"keyword": "unscored"}])
    )
    assert values(actual, *actual.columns) == [("k", 3, -0.25, 0.5, 0.75)]


def test_approx_author_counts_are_within_tolerance(spark, export_dir):
    author_lists = defaultdict(list)
    for paper in run_sql("SELECT * FROM papers", export_dir).to_pylist():
        category = paper["primary_category"]
        year = paper["date_published"].year
        for group_key in (
            ("year", category, year),
            ("category", category, None),
            ("total", None, None),
        ):
            author_lists[group_key].append(paper["authors"] or [])
    actual = queries.approx_active_authors(spark, export_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(author_lists.keys())
    for row in actual:
        exact_count = len(set().union(*author_lists[row[:3]]) - {None, ""})
        assert row.paper_count == len(author_lists[row[:3]])
        assert row.author_estimate == pytest.approx(exact_count, rel=0.03, abs=1)


def test_papers_without_authors_only_increase_paper_count():
    actual = authors.active_authors(
        papers({"authors": None}, {"authors": []}, {"authors": ["", None]})
    )
    assert values(actual, "paper_count", "author_estimate") == [(3, 0)] * 3


def test_score_quantiles_are_within_one_percent_rank_error(spark, export_dir):
    sorted_scores_sql = """SELECT keyword, list(score ORDER BY score) AS scores
        FROM (SELECT DISTINCT * FROM paper_keywords WHERE isfinite(score)) GROUP BY keyword"""
    scores_by_keyword = {
        row["keyword"]: row["scores"]
        for row in run_sql(sorted_scores_sql, export_dir).to_pylist()
    }
    actual = queries.keyword_score_quantiles(spark, export_dir).collect()
    assert sorted(row.keyword for row in actual) == sorted(scores_by_keyword)
    for row in actual:
        scores = scores_by_keyword[row.keyword]
        assert row.score_count == len(scores)
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            min_rank = max(math.floor((quantile - 0.01) * len(scores)), 1)
            assert (
                estimate
                in scores[min_rank - 1 : math.ceil((quantile + 0.01) * len(scores))]
            )


def test_term_count_partitions_scale_with_text_size(spark, checkpoints, monkeypatch):
    monkeypatch.setattr("paperlake.runtime._TEXT_BYTES_PER_TASK", 1400, raising=False)
    num_papers = 800 * spark.sparkContext.defaultParallelism
    papers_df = spark.range(num_papers).selectExpr(
        "id AS paper_id", "'a b' AS title", "'c d' AS abstract"
    )
    assert wording.top_tfidf_terms(papers_df).count() == 4 * num_papers
    partition_sizes = (
        checkpoints[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(values(partition_sizes, "count")) < 1200
