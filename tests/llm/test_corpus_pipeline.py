"""End-to-end pipeline tests on a synthetic corpus with injected toxic words, duplicates and boilerplate lines."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from paperlake.llm.corpus import get_tokenizer_path
from tests.comparison import collect_rows
from tests.llm.helpers import make_df, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our letter"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(300)}
    texts |= {
        doc_id: f"{texts[doc_id]} stupid {generate_text(rng, 20)} idiot"
        for doc_id in range(60)
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in range(50, 90)}
    long_text = generate_text(rng, 30_000)
    texts |= {
        300: texts[100],
        301: long_text,
        302: f"{long_text} more",
        303: None,
        304: "",
    }
    sources = ["web", "web", "books", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 4], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    make_df(spark, [*rows, rows[150]], SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 300, 2)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return corpus_dir, texts


def test_each_stage_and_full_pipeline_produce_expected_output(spark, corpus, tmp_path):
    corpus_dir, texts = corpus
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").selectExpr(
        "*", "'a' score", "'b' row", "'c' epoch"
    )
    input_schema = docs_df.schema.simpleString()
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.simpleString() == input_schema
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(collect_rows(docs_df))
    non_toxic_ids, cleaned_ids, deduplicated_ids, mixed_ids, tokenized_ids = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert non_toxic_ids == cleaned_ids == Counter([*range(60, 305), 150])
    expected_texts = {
        doc_id: text and text.removesuffix(f"\n{FOOTER}")
        for doc_id, text in texts.items()
    }
    for row in stage_outputs[1]:
        assert row["text"] == expected_texts[row["doc_id"]] and (
            row["n_chars"] or 0
        ) == len(row["text"] or "")
    assert deduplicated_ids == Counter([*range(60, 300), 301, 303])
    assert (
        mixed_ids == tokenized_ids
        and mixed_ids.keys() < deduplicated_ids.keys()
        and 1 < max(mixed_ids.values()) <= 3
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(), add_bos=True, add_eos=True
    )
    output_rows = collect_rows(corpus_pipeline.run(spark, corpus_dir))
    assert Counter(row["doc_id"] for row in output_rows) == tokenized_ids
    for row in output_rows:
        assert row["ids"] == reference_tokenizer.encode(
            expected_texts[row["doc_id"]]
        ) and row["n_tokens"] == len(row["ids"])
        assert row["lossless"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
