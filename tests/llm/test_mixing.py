import random
from collections import Counter
from itertools import accumulate

import pytest

from paperlake.llm import queries
from paperlake.llm.mixing import assign_cyclic_weights, mix_sources
from paperlake.runtime import session_settings
from tests.comparison import collect_rows, values
from tests.llm.helpers import WORD_PATTERN, make_df, read_table_rows

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                source
                for source, weight in weights.items()
                if weight * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_query_meets_source_targets_with_whole_documents(spark, export_dir):
    documents = {row["doc_id"]: row for row in read_table_rows(export_dir, "documents")}
    sizes = {
        doc_id: len(WORD_PATTERN.findall(row["text"] or ""))
        for doc_id, row in documents.items()
    }
    source_sizes = Counter()
    max_sizes = Counter()
    sampled_words = Counter()
    for doc_id, row in documents.items():
        source_sizes[row["source"]] += sizes[doc_id]
        max_sizes[row["source"]] = max(max_sizes[row["source"]], sizes[doc_id])
    targets = compute_redistributed_targets(source_sizes)

    report_rows = collect_rows(queries.source_mix(spark, export_dir))
    assert sorted(row["doc_id"] for row in report_rows) == sorted(documents)
    for row in report_rows:
        source = documents[row["doc_id"]]["source"]
        assert (row["size"], row["source_size"]) == (
            sizes[row["doc_id"]],
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in [row["size"] * epochs for epochs in range(4)]
        sampled_words[source] += row["taken"]
    for source, target in targets.items():
        assert (
            -max_sizes[source]
            <= sampled_words[source] - target
            <= max_sizes.total() * target / source_sizes.total()
        )
        assert sampled_words[source] == pytest.approx(target, rel=0.05)
    assert abs(sampled_words.total() - source_sizes.total()) <= max(sizes.values()) / 2


def test_every_prefix_matches_target_proportions_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["mid"] * 280 + [None] * 20
    rows = [
        (doc_id, "word " * rng.randint(5, 15), source)
        for doc_id, source in enumerate(sources)
    ]

    def collect_mix(docs_df, seed=0):
        mixed_df = mix_sources(
            docs_df, assign_cyclic_weights(docs_df, [1.0, 2.0, 3.0]), seed=seed
        ).rows()
        return values(mixed_df, "word_offset", "doc_id", "epoch", "source", "text")

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_rows = collect_mix(make_df(spark, rows[::-1], SCHEMA).repartition(5))
    assert (
        mixed_rows
        == collect_mix(make_df(spark, rows, SCHEMA))
        != collect_mix(make_df(spark, rows, SCHEMA), seed=1)
    )

    sizes = [len(text.split()) for *_, text in mixed_rows]
    assert [offset for offset, *_ in mixed_rows] == [0, *accumulate(sizes[:-1])]
    targets = compute_redistributed_targets(
        Counter(source for _, text, source in rows for _ in text.split())
    )
    counts = Counter()
    for (*_, source, _), size in zip(mixed_rows, sizes):
        counts[source] += size
        assert all(
            abs(counts[name] - counts.total() * target / sum(sizes)) <= 30
            for name, target in targets.items()
        )


@pytest.mark.parametrize("seed", range(2))
def test_document_exceeding_target_is_skipped_for_shorter_ones(spark, seed):
    lengths = {"books": [5000] * 20 + [10] * 60, "web": [10] * 200}
    rows = [
        ("word " * length, source) for source in lengths for length in lengths[source]
    ]
    docs_df = make_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    budget_fraction = 2000 / sum(map(sum, lengths.values()))
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, [1.0]), budget_fraction, seed=seed
    ).rows()
    mixed_rows = values(mixed_df, "word_offset", "source", "doc_id")
    assert [offset for offset, *_ in mixed_rows] == list(range(0, 2000, 10))
    assert Counter(source for _, source, _ in mixed_rows) == {"books": 100, "web": 100}
    assert max(Counter(doc_id for *_, doc_id in mixed_rows).values()) == 2


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "kept"),
        (1, "a b", "kept"),
        (None, "c\td", "kept"),
        (2, None, "kept"),
        (3, " ", "blank"),
        (4, "word " * 200_000, "unweighted"),
    ]
    docs_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "'x' size", "'y' epoch", "'z' weight"
    )
    weights_df = make_df(
        spark,
        [("kept", 1.0), ("kept", 2.0), ("blank", 1.0), ("unweighted", None)],
        WEIGHTS_SCHEMA,
    )
    mix = mix_sources(docs_df, weights_df)
    assert values(
        mix.account(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 2, 4, 12.0, 6),
        (1, 2, 4, 12.0, 6),
        (2, 0, 4, 12.0, 0),
        (3, 0, 0, 0.0, 0),
        (4, 200_000, 200_000, 0.0, 0),
    ]
    expected = [(doc_id, epoch, "x") for doc_id in (None, 1) for epoch in range(3)]
    assert values(mix.rows(), "doc_id", "epoch", "size") == expected


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, [], SCHEMA)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1.0]))
    assert mix.rows().count() == mix.account().count() == 0
