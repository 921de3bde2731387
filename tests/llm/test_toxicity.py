"""All texts in this module are synthetic: generated words, with mild insults inserted into the toxic examples."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paperlake.llm import queries, toxicity
from paperlake.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from paperlake.llm.toxicity import score_toxicity, train_toxicity
from paperlake.llm.toxicity_fit import fit
from tests.comparison import collect_rows, values
from tests.llm.helpers import make_df, get_executed_plan, generate_text, read_table_rows

INSULTS = ["idiot", "stupid", "worthless", "moron"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_words(rng, extra_words, length=60):
    words = generate_text(rng, length).split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    rows = [
        (
            doc_id,
            generate_text_with_words(
                rng, rng.sample(INSULTS, is_toxic * rng.randint(1, 3))
            ),
        )
        for doc_id, is_toxic in labels
    ]
    edge_case_rows = [(600, None), (601, ""), (None, "idiot"), rows[0]]
    edge_case_labels = [(600, 1), (601, 0), (None, 0), (1, None), (0, 0)]
    docs_df = make_df(spark, rows + edge_case_rows).selectExpr("*", "1 toxic", "2 id")
    return train_toxicity(
        docs_df, make_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_query_predicts_held_out_labels(spark, export_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(export_dir, "labels")
    }
    results = collect_rows(queries.toxicity_scores(spark, export_dir))
    doc_ids = sorted(row["doc_id"] for row in read_table_rows(export_dir, "documents"))
    assert sorted(row["doc_id"] for row in results) == doc_ids
    for row in results:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    clean_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row in results
                if row["held_out"] and labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.7 and (clean_scores >= 0.7).mean() < 0.02


def test_nystrom_features_approximate_brute_force_subsequence_kernel():
    kernel = SubsequenceKernel()
    words = ["idiot", "idxiot", "idiiot", "idiom", "banana", "été", "ab"]

    def compute_weights(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return {
            subseq: weight / math.hypot(*weights.values())
            for subseq, weight in weights.items()
        }

    def compute_similarity(a, b):
        cosine = sum(
            weight * compute_weights(b).get(subseq, 0)
            for subseq, weight in compute_weights(a).items()
        )
        return sum(cosine**degree for degree in kernel.degrees)

    landmarks = LandmarkIndex(kernel, words)
    rows, columns, similarities = landmarks.compare(pa.array(words))
    kernel_matrix = np.zeros((len(words), len(landmarks)))
    kernel_matrix[rows, columns] = similarities
    features = kernel_matrix @ landmarks.whitening()
    expected = [[compute_similarity(a, b) for b in words] for a in words]
    np.testing.assert_allclose(features @ features.T, expected, atol=0.02)


@pytest.mark.parametrize(
    "insults",
    [
        ["idiot", "STUPID!!"],
        ["idiiot", "stuupid"],
        ["idxiot", "worthqless"],
        ["i.d.i.o.t", "stu-pid"],
        ["m o r o n", "i d i o t"],
        ["m0r0n", "worthles"],
        ["id iot", "mor on"],
        ["STU PID", "m0 r0n"],
    ],
)
def test_detects_obfuscated_insults(model, insults):
    rng = random.Random(1)
    toxic_score, clean_score = model.score(
        pa.array(
            [
                generate_text_with_words(rng, insults),
                generate_text_with_words(rng, ["student", "morning"]),
            ]
        )
    )
    assert toxic_score >= 0.7 and clean_score < 0.3


def test_ordinary_words_are_not_joined_into_an_insult():
    rng = random.Random(3)
    is_toxic = np.arange(600) % 4 == 0
    texts = [
        generate_text_with_words(
            rng, rng.sample(INSULTS, 2) if label else ["mor", "on"]
        )
        for label in is_toxic
    ]
    model = fit(pa.array(texts), is_toxic, SubsequenceKernel(), 64)
    split_insult_score, clean_score = model.score(
        pa.array(["id iot stu pid", "mor on. mor on"])
    )
    assert split_insult_score >= 0.7 and clean_score < 0.3


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["ba i d i", "o t ba", "m o r o n", "a b c", "ba id", "iot ba"]
    assert model.score(pa.array(texts)).tolist() == [
        model.score(pa.array([text]))[0] for text in texts
    ]


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    long_text = generate_text(random.Random(2), 200_000)
    clean_texts = [
        None,
        "",
        "1 2 ?!",
        "x" * 100_000,
        "x " * 50_000,
        long_text,
        long_text.replace(".", ""),
    ]
    toxic_texts = ["stupid idiot", "stupid idiot", f"{long_text} stupid idiot"]
    rows = [
        *((None, text) for text in clean_texts),
        *((1, text) for text in toxic_texts),
    ]
    docs_df = make_df(spark, rows).selectExpr("*", "'x' score")
    scored_df = score_toxicity(docs_df, model)
    assert "Exchange" not in get_executed_plan(scored_df)
    predictions = [
        (doc_id, score >= 0.7) for doc_id, score in values(scored_df, "doc_id", "score")
    ]
    assert predictions == [(None, False)] * len(clean_texts) + [(1, True)] * len(
        toxic_texts
    )
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 0)], 0, 0.3), ([(1, 0), (2, 1)], 0, 0.6)],
)
def test_uninformative_labels_yield_no_toxic_predictions(spark, labels, low, high):
    model = train_toxicity(
        make_df(spark, [(1, ""), (2, None)]), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        low <= score <= high for score in model.score(pa.array(["", "any words"]))
    )


def test_training_sample_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda texts, is_toxic, *_: (texts.to_pylist(), is_toxic.tolist()),
    )
    docs_df = make_df(spark, [(doc_id, f"{doc_id:0100d}") for doc_id in range(400)])
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )
    texts, is_toxic = train_toxicity(docs_df, labels_df, max_documents=40)
    assert (len(texts), sum(is_toxic)) == (40, 10)
    assert train_toxicity(
        docs_df.repartition(3), labels_df.repartition(5), max_documents=40
    ) == (texts, is_toxic)
    assert sum(map(len, train_toxicity(docs_df, labels_df, max_bytes=2000)[0])) == 2000
