from paperlake.llm import queries, sql
from paperlake.llm.line_dedup import drop_common_lines
from paperlake.operators import skew
from tests.comparison import values
from tests.llm.helpers import assert_matches_sql, make_df, get_executed_plan


def test_query_matches_sql_without_python_udfs(spark, export_dir):
    result_df = queries.common_line_removal(spark, export_dir)
    assert_matches_sql(result_df, sql.LINES_KEPT_PER_DOCUMENT, export_dir)
    assert "Python" not in get_executed_plan(result_df)


def test_drops_lines_by_distinct_document_count_with_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "SHARD_ROWS", 2)
    rows = [
        (1, "Menu\nfirst\n\nÉté\n \t", "a"),
        (2, " MENU\t\r\ntwice\n\nété\nmenu", "b"),
        (2, "same id\nMenu", "c"),
        (3, "twice\nÉté\ntwice\ntwice\n", "d"),
        (3, "twice\nÉté\ntwice\ntwice\n", "e"),
        (None, "menu", "f"),
        (4, None, "g"),
        (5, "", None),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, row string").selectExpr(
        "*", "'x' n_lines", "row lines"
    )
    result_df = drop_common_lines(docs_df, min_documents=3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "n_lines",
        "lines",
        "n_dropped",
    ]
    assert values(result_df, "lines", "doc_id", "text", "n_lines", "n_dropped") == [
        (None, 5, "", 1, 0),
        ("a", 1, "first\n\nÉté\n \t", 5, 1),
        ("b", 2, "twice\n\nété", 5, 2),
        ("c", 2, "same id", 2, 1),
        ("d", 3, "twice\nÉté\ntwice\ntwice\n", 5, 0),
        ("e", 3, "twice\nÉté\ntwice\ntwice\n", 5, 0),
        ("f", None, "", 1, 1),
        ("g", 4, "", 1, 0),
    ]


def test_preserves_line_order_in_long_text(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [(1, "\nshared\n".join(unique_lines)), (2, "shared")]
    assert values(drop_common_lines(make_df(spark, rows), 2), "text", "n_dropped") == [
        ("", 1),
        ("\n".join(unique_lines), 99_999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_df(spark, [])).count() == 0
