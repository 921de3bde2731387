import json

import pytest
from pyspark.errors import PySparkException

from paperlake.scope import MonthRange
from paperlake.sources.lake import Lake
from tests.comparison import assert_same_rows, values
from tests.rows import Stop, make_lake_records_df
from tests.stops import list_hidden_data_files, inject_write_failure


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "my lake,1"


@pytest.fixture
def lake(spark, folder):
    return Lake(spark, str(folder))


def put(path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def test_write_read_round_trip_preserves_records(lake, folder):
    records_df = make_lake_records_df(
        {
            "paper_id": "0704.0010",
            "title": "é\u2028😀\r\n\t\\",
            "abstract": "",
            "authors": [],
            "doi": " ",
        },
        {
            "paper_id": None,
            "authors": ["b", None, "a"],
            "version": None,
            "yyyymm": 202202,
        },
        {"paper_id": "twice", "lake_category": "cs.RO"},
        {"paper_id": "twice", "lake_category": "cs.RO"},
    )
    lake.write(records_df)
    assert_same_rows(lake.read(), records_df)
    (part_file,) = folder.glob("lake_category=cs.CV/yyyymm=202201/*.json")
    assert '"comment":null' in part_file.read_text() and "é" in part_file.read_text()
    assert not list_hidden_data_files(lake.path)


def test_read_skips_out_of_scope_paths(lake, folder):
    put(
        folder / "cs.CV/202201.ndjson",
        '{"paper_id": "a", "primary_category": "math.OC"}',
        "",
        "  ",
    )
    ignored_paths = "202201.ndjson cs.CV/2022.ndjson cs.CV/202201.json cs.CV/202201.ndjson.tmp cs.cv/202201.ndjson"
    for path in [
        *ignored_paths.split(),
        "cs.CV/202301.ndjson",
        "lake_category=math.OC/yyyymm=202201/part.json",
    ]:
        put(folder / path, "{made-up corruption")
    assert values(
        lake.read(period=MonthRange(202201, 202212)),
        "lake_category",
        "yyyymm",
        "paper_id",
    ) == [("cs.CV", 202201, "a")]
    assert lake.read(period=MonthRange(201001, 201001)).isEmpty()
    assert lake.months() == [202201, 202301]


# Synthetic records, intentionally malformed.
@pytest.mark.parametrize(
    "line", ["{bad", '{"paper_id": "a"}{"paper_id": "b"}', '{"paper_id": 704.0010}']
)
def test_malformed_line_raises_error_with_file_name(lake, folder, line):
    put(folder / "cs.CV/202201.ndjson", '{"paper_id": "fine"}', line)
    with pytest.raises(PySparkException, match="202201.ndjson"):
        lake.read().filter("paper_id IS NOT NULL").count()


def test_read_supports_legacy_id_alias(spark, folder):
    put(folder / "cs.CV/202201.ndjson", '{"preprint_id": "old"}', '{"paper_id": "new"}')
    assert values(
        Lake(spark, str(folder), id_alias="preprint_id").read(), "paper_id"
    ) == ["new", "old"]


def test_existing_partitions_are_skipped_unless_forced(lake, folder):
    put(folder / "cs.CV/202201.ndjson", json.dumps({"paper_id": "single-file"}))
    lake.write(
        make_lake_records_df(
            {"paper_id": "old", "yyyymm": 202202},
            {"paper_id": "untouched", "yyyymm": 202112},
        )
    )
    incoming_df = make_lake_records_df(
        *(
            {"paper_id": f"new-{month}", "yyyymm": 202200 + month}
            for month in (1, 2, 3, 3)
        )
    )

    report_df = lake.write(incoming_df)
    assert values(report_df, "yyyymm", "record_count", "action") == [
        (202201, 1, "skipped"),
        (202202, 1, "skipped"),
        (202203, 2, "written"),
    ]
    assert values(lake.read(), "paper_id") == [
        "new-3",
        "new-3",
        "old",
        "single-file",
        "untouched",
    ]

    lake.write(incoming_df, force=True)
    lake.write(make_lake_records_df(), force=True)
    assert values(lake.read(), "paper_id") == [
        "new-1",
        "new-2",
        "new-3",
        "new-3",
        "untouched",
    ]


def test_partially_written_partition_is_not_treated_as_existing(
    lake, folder, monkeypatch
):
    records_df = make_lake_records_df({"paper_id": "a"}, {"paper_id": "b"})
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_write_failure(patch, "in the middle of the swap", lake.path)
        lake.write(records_df)
    put(folder / "lake_category=cs.CV/yyyymm=202201/part-0.json", '{"paper_id": "a"}')
    lake.write(records_df)
    assert_same_rows(lake.read(), records_df)


def test_append_preserves_single_file_partition_and_can_skip_existing_records(
    lake, folder
):
    put(folder / "cs.CV/202201.ndjson", '{"paper_id": "single-file"}')
    lake.append(make_lake_records_df({"paper_id": "a"}))
    lake.append(
        make_lake_records_df({"paper_id": "a"}, {"paper_id": "b"}), skip_stored=True
    )
    assert values(lake.read(), "paper_id") == ["a", "b", "single-file"]


def test_write_rejects_category_that_is_not_a_valid_directory_name(lake, folder):
    with pytest.raises(ValueError, match="cannot be filed"):
        lake.write(
            make_lake_records_df({"paper_id": "a", "lake_category": "../elsewhere"}),
            force=True,
        )
    assert not list(folder.parent.iterdir())
