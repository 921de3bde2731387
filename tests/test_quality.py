import pytest

from paperlake import schemas
from paperlake.quality.enrichment import audit_enrichment, coverage
from paperlake.quality.ingestion import lake_gaps, load_counts
from paperlake.quality.profile import profile_tables
from paperlake.quality.rules import check_models
from tests.comparison import values
from tests.rows import parse_utc, make_lake_records_df, make_df, papers

pytestmark = pytest.mark.usefixtures("spark")


def test_invalid_rows_fail_only_the_relevant_checks():
    invalid_df = papers(
        *({"paper_id": paper_id} for paper_id in ("a", "a", "a", "A", "", None, None))
    )
    results_df = check_models(
        {"stg_papers": invalid_df, "fct_papers_embeddings": papers()}
    )
    assert values(results_df, *results_df.columns) == [
        ("fct_papers_embeddings", "paper_id", "not_null", 0, True),
        ("fct_papers_embeddings", "paper_id", "unique", 0, True),
        ("stg_papers", "paper_id", "not_null", 2, False),
        ("stg_papers", "paper_id", "unique", 1, False),
        ("stg_papers", "primary_category", "not_null", 0, True),
    ]


def test_empty_tables_are_still_reported():
    embeddings_df = make_df(schemas.PAPER_EMBEDDING, [])
    assert tuple(coverage(papers(), embeddings_df).first()) == (0, 0, 0)
    assert [tuple(row) for row in load_counts(make_lake_records_df()).collect()] == [
        ("bulk", 0, 0, 0, 0)
    ]
    profile_df = profile_tables(
        {"vectors": embeddings_df.select("embedding", "embedded_at")}
    )
    assert values(profile_df, *profile_df.columns) == [
        ("vectors", "embedded_at", "TIMESTAMP", "NULLABLE", 0),
        ("vectors", "embedding", "FLOAT", "REPEATED", 0),
    ]


def test_paper_in_wrong_month_partition_is_reported_as_gap():
    expected_df = make_lake_records_df(
        {"paper_id": "a"}, {"paper_id": "a"}, {"paper_id": "b", "yyyymm": 202203}
    )
    stored_df = make_lake_records_df(
        {"paper_id": None}, {"paper_id": "a", "yyyymm": 202202}
    )
    gaps_df = lake_gaps(expected_df, stored_df).drop("lake_category")
    assert values(gaps_df, *gaps_df.columns) == [
        (202201, 1, 0, 1, "partial"),
        (202202, 0, 1, 0, "complete"),
        (202203, 1, 0, 1, "absent"),
    ]


def test_enrichment_audit_counts_rows_per_violation():
    run_timestamp = parse_utc("2026-01-01")
    embeddings = [
        {"paper_id": "sound", "keywords": ["k", None, "k"]},
        {"paper_id": "untagged", "keywords": None},
        {"paper_id": "stray", "keywords": ["other"], "embedding": [0.0]},
        {"paper_id": "stray", "keywords": ["other"], "embedding": [0.0]},
    ]
    keywords = [
        {"paper_id": "sound"},
        {"paper_id": "stray"},
        {"paper_id": "stray", "extracted_at": parse_utc("2026-02-01")},
    ]
    violations_df = audit_enrichment(
        papers({"paper_id": "sound"}, {"paper_id": "untagged"}),
        make_df(
            schemas.PAPER_EMBEDDING,
            embeddings,
            embedding=[1.0],
            embedded_at=run_timestamp,
        ),
        make_df(
            schemas.PAPER_KEYWORD, keywords, keyword="k", extracted_at=run_timestamp
        ),
        dimension=1,
    )
    assert values(violations_df, *violations_df.columns) == [
        ("stray", "bad_vector", 2),
        ("stray", "keyword_mismatch", 2),
        ("stray", "keywords_without_embedding", 1),
        ("stray", "repeated_embedding", 2),
        ("stray", "unknown_paper", 4),
    ]
