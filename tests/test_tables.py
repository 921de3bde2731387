from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, raise_error, rand, sha2, when

from paperlake import runtime
from paperlake.plans.loading import upsert_papers
from paperlake.plans.warehouse import Warehouse
from paperlake.sources import files, tables
from paperlake.sources.partitions import PartitionedDirectory
from tests.comparison import assert_same_rows, values
from tests.rows import Stop, papers, stop
from tests.stops import FAILURE_POINTS, list_hidden_data_files, inject_write_failure

JANUARY, FEBRUARY, MARCH, APRIL = (date(2022, month, 1) for month in (1, 2, 3, 4))


def list_data_files(table, month: int | str = "*") -> list[Path]:
    return sorted(Path(table.path).glob(f"yyyymm={month}/*.parquet"))


def test_missing_table_reads_as_empty_and_empty_merge_creates_it(warehouse):
    assert warehouse.papers.read().isEmpty() and warehouse.taxonomy.read().isEmpty()
    assert warehouse.papers.merge(papers()) == 0
    assert pq.read_table(warehouse.papers.path).column_names == [
        *warehouse.papers.schema.names,
        "yyyymm",
    ]
    assert (
        warehouse.spark.read.parquet(warehouse.papers.path).drop("yyyymm").schema
        == warehouse.papers.schema
    )
    assert warehouse.papers.read().schema == warehouse.papers.schema


def test_merge_replaces_whole_rows_and_preserves_files_in_other_partitions(warehouse):
    table = warehouse.papers
    unchanged = {"paper_id": "b", "date_published": FEBRUARY}
    table.overwrite(
        papers({"paper_id": "a", "doi": "10.0000/a", "version": 3}, unchanged)
    )
    files_before = list_data_files(table, 202202)

    batch = [
        {"paper_id": "a", "version": 1},
        {"paper_id": "c", "date_published": FEBRUARY},
    ]
    assert table.merge(papers(*batch)) == 2
    assert_same_rows(table.read(), papers(*batch, unchanged))
    assert set(files_before) < set(list_data_files(table, 202202))
    assert not list_hidden_data_files(table.path)


def test_merge_writes_changed_partition_once_and_skips_unchanged_rows(
    warehouse, monkeypatch
):
    table = warehouse.papers
    original_save = PartitionedDirectory._save
    writes = []
    unchanged = {"paper_id": "same", "date_published": FEBRUARY}
    changed = {"paper_id": "changed", "abstract": "text"}
    table.overwrite(papers(unchanged, {"paper_id": "changed", "title": "text"}))

    def spy_save(directory, df, mode, **options):
        writes.append((mode, values(df, "paper_id")))
        original_save(directory, df, mode, **options)

    monkeypatch.setattr(PartitionedDirectory, "_save", spy_save)
    batch_df = papers(unchanged, changed, {**unchanged, "paper_id": "new"})
    table.merge(batch_df)
    merged_files = list_data_files(table)
    table.merge(batch_df)
    assert (
        writes == [("append", ["new"]), ("overwrite", ["changed"])]
        and list_data_files(table) == merged_files
    )
    assert_same_rows(table.read(), batch_df)


def test_amendments_do_not_rewrite_partitions_until_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLD", 3)
    table = warehouse.papers
    unchanged = {"paper_id": "bystander"}
    table.overwrite(papers(unchanged, {"paper_id": "a", "date_published": FEBRUARY}))
    files_before = list_data_files(table)
    version_dates = enumerate([MARCH, APRIL, MARCH])
    versions = [
        {"paper_id": "a", "version": number, "date_published": day}
        for number, day in version_dates
    ]
    for version in versions[:2]:
        table.amend(papers(version))
    assert list_data_files(table) == files_before
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_hidden_data_files(table.path)
        )
        == 2
    )
    assert_same_rows(
        Warehouse(spark, warehouse.root).papers.read(), papers(unchanged, versions[1])
    )

    table.amend(papers(versions[2]))
    assert not list_hidden_data_files(table.path)
    assert_same_rows(
        spark.read.parquet(table.path).drop("yyyymm"), papers(unchanged, versions[2])
    )


def test_merge_moves_only_row_out_of_partition_without_broadcast(
    warehouse, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    warehouse.papers.overwrite(papers({"paper_id": "a", "date_published": JANUARY}))
    warehouse.papers.merge(papers({"paper_id": "a", "date_published": MARCH}))
    assert values(warehouse.papers.read_with_month(), "paper_id", "yyyymm") == [
        ("a", 202203)
    ]


def test_overwrite_splits_only_large_partitions_and_sorts_each_file(warehouse):
    categories = ["cs.RO", "cs.CV", "cs.LG"] * 5
    days = [JANUARY] + [FEBRUARY] * 9
    df = papers(
        *(
            {"primary_category": name, "date_published": day}
            for name in categories
            for day in days
        )
    )
    random_text = concat(*(sha2(rand(seed).cast("string"), 512) for seed in range(16)))
    padding = when(F.month("date_published") == 2, random_text)
    with runtime.session_settings(
        warehouse.spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        warehouse.papers.overwrite(
            df.withColumn("abstract", padding)
            .repartition(4)
            .transform(runtime.cut_lineage)
        )
    (only_file,) = list_data_files(warehouse.papers, 202201)
    assert pq.read_table(only_file)["primary_category"].to_pylist() == sorted(
        categories
    )
    splits = [
        pq.read_table(file)["primary_category"].to_pylist()
        for file in list_data_files(warehouse.papers, 202202)
    ]
    assert len(splits) == 4 and all(split == sorted(split) for split in splits)


def test_overwrite_rejects_null_partition_key(warehouse):
    with pytest.raises(ValueError, match="lack a yyyymm"):
        warehouse.papers.overwrite(papers({"paper_id": "a", "date_published": None}))


def test_conditional_upsert_keeps_newer_stored_rows(warehouse):
    stored = {
        "older": (MARCH, 1),
        "lower": (MARCH, 2),
        "undated": (MARCH, 1),
        "equal": (None, None),
        "up": (None, 9),
    }
    incoming = {
        "older": (JANUARY, 5),
        "lower": (MARCH, 1),
        "undated": (None, 2),
        "equal": (None, None),
    }
    incoming |= {"up": (JANUARY, None), "new": (None, None)}

    def make_papers(title, revisions):
        rows = (
            {"paper_id": key, "date_updated": day, "version": version}
            for key, (day, version) in revisions.items()
        )
        return papers(*({**row, "title": title} for row in rows))

    warehouse.papers.overwrite(make_papers("stored", stored))
    upsert_papers(
        warehouse.papers, make_papers("incoming", incoming), only_if_newer=True
    )
    result_df = warehouse.papers.read()
    assert values(result_df.filter("title = 'incoming'"), "paper_id") == [
        "equal",
        "new",
        "up",
    ]
    assert values(result_df.filter("title = 'stored'"), "paper_id") == [
        "lower",
        "older",
        "undated",
    ]


@pytest.mark.parametrize("only_if_newer", [False, True])
@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    warehouse, monkeypatch, moment, only_if_newer
):
    table = warehouse.papers
    unchanged = {"paper_id": "bystander", "date_published": JANUARY}
    table.overwrite(
        papers(
            unchanged,
            {"paper_id": "changed"},
            {"paper_id": "moved", "date_published": FEBRUARY},
        )
    )
    batch = [
        {"paper_id": "changed", "version": 2},
        {"paper_id": "moved", "date_published": APRIL},
    ]

    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_write_failure(patch, moment, table.path)
        upsert_papers(table, papers(*batch), only_if_newer=only_if_newer)
    if moment == "in the middle of the swap":
        original_move = files.move
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(files, "move", lambda *paths: stop(original_move(*paths)))
            table.open_for_writing()
    upsert_papers(table, papers(*batch), only_if_newer=only_if_newer)
    assert_same_rows(table.read(), papers(unchanged, *batch))
    assert not list_hidden_data_files(table.path)

    table.merge(papers({"paper_id": "later"}))
    table.open_for_writing()
    assert table.read().count() == 4


_BATCH_STRATEGY = st.dictionaries(
    st.sampled_from("abcd"), st.sampled_from([JANUARY, FEBRUARY, MARCH]), min_size=1
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(_BATCH_STRATEGY, min_size=2, max_size=3))
def test_merge_matches_dict_update_semantics(spark, batches):
    table = Warehouse.in_scratch(spark).papers
    expected = {}
    for batch in batches:
        table.merge(
            papers(
                *(
                    {"paper_id": key, "date_published": day}
                    for key, day in batch.items()
                )
            )
        )
        expected |= batch
    assert values(table.read(), "paper_id", "date_published") == sorted(
        expected.items()
    )


def test_merge_does_not_commit_leftover_task_output_from_killed_append(warehouse):
    table = warehouse.papers
    batch_df = papers({"paper_id": "a"})
    batch_df.write.parquet(
        f"{table.path}/_temporary/0/task_202201100800_0001_m_000000/yyyymm=202201"
    )
    table.merge(batch_df)
    assert_same_rows(table.read(), batch_df)


def test_amendments_with_disjoint_keys_are_compacted_without_checkpointing(
    warehouse, checkpoints
):
    table = warehouse.papers
    updates = [{"paper_id": paper_id, "version": 2} for paper_id in "ab"]
    table.overwrite(papers({"paper_id": "a"}, {"paper_id": "b"}))
    for update in updates:
        table.amend(papers(update))
    table.fold()
    assert not checkpoints and not list_hidden_data_files(table.path)
    assert_same_rows(table.read(), papers(*updates))


def test_batch_is_not_split_when_matched_keys_exceed_broadcast_threshold(
    warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0, raising=False)
    table = warehouse.papers
    batch = [{"paper_id": "a", "version": 2}, {"paper_id": "new"}]
    table.overwrite(
        papers({"paper_id": "a"}, {"paper_id": "bystander"}, {"paper_id": None})
    )
    assert table.put(papers(*batch)) == 2
    assert values(table.amendments.read(), "paper_id") == ["a", "new"]
    batch.append({"paper_id": None})
    assert_same_rows(table.read(), papers({"paper_id": "bystander"}, *batch))
    table.fold()
    assert_same_rows(table.read(), papers({"paper_id": "bystander"}, *batch))


def test_merge_skips_full_row_comparison_for_newer_rows(warehouse, monkeypatch):
    table = warehouse.papers
    newer_row = {"paper_id": "a", "date_published": JANUARY.replace(day=2)}
    table.overwrite(papers({"paper_id": "a", "date_published": JANUARY}))
    monkeypatch.setattr(
        F, "to_json", lambda row: raise_error(row["paper_id"]).cast("string")
    )
    table.merge(papers(newer_row))
    assert_same_rows(table.read(), papers(newer_row))
