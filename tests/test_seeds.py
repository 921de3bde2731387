import pytest

from paperlake.enrichment.vocabulary import build_sorted_vocabulary
from paperlake.plans.marts import load_taxonomy
from paperlake.schemas import TAXONOMY
from paperlake.sources.seeds import read_keyword_titles, read_taxonomy, write_csv
from tests.comparison import assert_same_rows, values
from tests.rows import make_df, taxonomy


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    edge_cases = [
        "",
        " padded ",
        'a, "b"',
        "ends in \\",
        '\\"',
        "line\nfeed",
        "both\r\nkinds",
        "#é\u2028",
        "null",
    ]
    rows = [
        {"category_id": value, "description": value or None, "category_name": "n"}
        for value in edge_cases
    ]
    taxonomy_df = make_df(TAXONOMY, rows)
    write_csv(taxonomy_df.select(*reversed(TAXONOMY.names)), str(tmp_path / "seed"))
    assert_same_rows(read_taxonomy(spark, str(tmp_path / "seed")), taxonomy_df)


def test_read_taxonomy_handles_short_headers_and_empty_values(spark, tmp_path):
    (tmp_path / "seed.csv").write_bytes(
        b'name,category_id,description,group\r\nVision,007,"",\r\n'
    )
    assert values(
        read_taxonomy(spark, str(tmp_path / "seed.csv")), *TAXONOMY.names
    ) == [("007", None, "Vision", None)]


def test_invalid_taxonomy_does_not_overwrite_existing_table(warehouse):
    load_taxonomy(warehouse, taxonomy())
    with pytest.raises(ValueError, match="unique on .* not_null on"):
        load_taxonomy(
            warehouse,
            make_df(TAXONOMY, [{"category_id": "a"}, {"category_id": "a"}, {}]),
        )
    assert_same_rows(warehouse.taxonomy.read(), taxonomy())


def test_vocabulary_drops_null_markers_before_normalizing(spark, tmp_path):
    titles = [
        " Pose ",
        "pose",
        "NA",
        " NA",
        "",
        '""',
        "\u00a0",
        '"Two,  Words"',
        "École",
        "zebra",
    ]
    (tmp_path / "tasks.csv").write_text(
        "area,title\n" + "".join(f"x,{title}\n" for title in titles)
    )
    vocabulary = build_sorted_vocabulary(
        read_keyword_titles(spark, str(tmp_path / "tasks.csv"))
    )
    assert values(vocabulary, "keyword_index", "keyword") == list(
        enumerate(["", "na", "pose", "two,  words", "zebra", "école"])
    )
