"""Topic modelling of titles and abstracts with latent Dirichlet allocation (LDA; Blei, Ng and Jordan, 2003).

Each training pass reads every paper, whereas MLlib's optimizer samples mini-batches with replacement and would
miss some. Words are hashed into a fixed number of buckets, which bounds the model size without dropping words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from paperlake.functions.dates import year_of
from paperlake.functions.text import tokenize
from paperlake.operators.matrices import row_slices, sum_over_tasks, to_vectors
from paperlake.runtime import cut_lineage, ship_package

NUM_TOPICS = 20
NUM_WORD_BUCKETS = 1 << 18

_MAX_DOC_FREQUENCY = 0.25
_NUM_LABEL_WORDS = 5
_NUM_PASSES = 12
_INFERENCE_ITERATIONS = 10
_SEEDS_PER_TOPIC = 20
_WORD_PRIOR = 0.01


@dataclass(frozen=True)
class TopicModel:
    """Sorted vocabulary hash buckets (``slots``), each with its most frequent word and per-topic probabilities."""

    slots: np.ndarray
    words: list[str]
    probabilities: np.ndarray

    def labels(self) -> list[list[str]]:
        top_word_ids = np.argsort(-self.probabilities, axis=0, kind="stable")[
            :_NUM_LABEL_WORDS
        ]
        return [
            [self.words[word_id] for word_id in word_ids] for word_ids in top_word_ids.T
        ]

    def save(self, path: str) -> None:
        table = pa.table(
            {
                "slot": self.slots,
                "word": self.words,
                "probabilities": to_vectors(self.probabilities),
            }
        )
        SparkSession.active().createDataFrame(table).write.parquet(path)


def tokenize_papers(papers: DataFrame) -> DataFrame:
    """Return each paper's year, tokens and token hash buckets, checkpointed for reuse across training passes."""
    words = tokenize(concat_ws(" ", "title", "abstract"))
    tokenized = papers.select(
        "paper_id", year_of("date_published").alias("year"), words.alias("words")
    )
    return cut_lineage(tokenized.withColumn("slots", transform("words", _hash_bucket)))


def fit_topic_model(
    documents: DataFrame, num_topics: int = NUM_TOPICS
) -> TopicModel | None:
    """Fit LDA on the output of ``tokenize_papers``. Return None if no word is within the document frequency bounds."""
    doc_freqs = (
        documents.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = doc_freqs.groupBy(_hash_bucket(col("word")).alias("slot")).agg(
        F.max(struct("count", "word")).alias("top")
    )
    in_freq_range = col("top.count").between(
        2, max(documents.count() * _MAX_DOC_FREQUENCY, 2)
    )
    vocabulary = (
        top_words.filter(in_freq_range)
        .select("slot", "top.word")
        .toArrow()
        .sort_by("slot")
    )
    if not len(vocabulary):
        return None
    buckets = vocabulary["slot"].to_numpy()
    sc = documents.sparkSession.sparkContext
    seed_docs = documents.orderBy(xxhash64("paper_id"), "paper_id").limit(
        num_topics * _SEEDS_PER_TOPIC
    )
    probabilities = _initialize_topics(
        seed_docs.select("slots").toArrow()["slots"], buckets, num_topics
    )
    hashed_docs = cut_lineage(documents.select("slots"))
    for _ in range(_NUM_PASSES):
        broadcast_probs = sc.broadcast(probabilities)
        counts = sum_over_tasks(
            hashed_docs,
            lambda batch: _infer(batch["slots"], buckets, broadcast_probs.value)[1],
            probabilities.shape,
        )
        broadcast_probs.unpersist()
        probabilities = _normalize_topic_counts(counts)
    return TopicModel(buckets, vocabulary["word"].to_pylist(), probabilities)


def infer_topic_mixtures(documents: DataFrame, model: TopicModel | None) -> DataFrame:
    """Return each paper's topic mixture, its dominant topic and that topic's top words.

    A paper with no in-vocabulary words gets a uniform mixture and a null dominant topic.
    """
    if model is None:
        labels, mixture = [[]], array(lit(0.0))
    else:
        ship_package(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (model.slots, model.probabilities)
        )

        @arrow_udf("array<double>")
        def infer_mixture(hashed_docs: pa.Array) -> pa.Array:
            return to_vectors(_infer(hashed_docs, *broadcast_model.value)[0])

        labels = model.labels()
        mixture = infer_mixture("slots")

    max_share = array_max("shares")
    dominant_topic = when(
        max_share > 0, array_position("shares", max_share).cast("int") - 1
    )
    uniform = array_repeat(lit(1 / len(labels)), len(labels))
    return documents.withColumn("shares", mixture).select(
        "paper_id",
        "year",
        dominant_topic.alias("topic_id"),
        get(lit(labels).cast("array<array<string>>"), dominant_topic).alias(
            "topic_words"
        ),
        when(max_share > 0, col("shares")).otherwise(uniform).alias("topic_mixture"),
    )


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(NUM_WORD_BUCKETS))


def _normalize_topic_counts(counts: np.ndarray) -> np.ndarray:
    return (counts + _WORD_PRIOR) / (counts + _WORD_PRIOR).sum(axis=0)


def _lookup_vocabulary_tokens(
    docs: pa.Array | pa.ChunkedArray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and vocabulary index of each in-vocabulary token."""
    bucket_to_word_id = np.full(NUM_WORD_BUCKETS, -1)
    bucket_to_word_id[buckets] = np.arange(len(buckets))
    word_ids = bucket_to_word_id[pc.list_flatten(docs).to_numpy()]
    return (
        pc.list_parent_indices(docs).to_numpy()[word_ids >= 0],
        word_ids[word_ids >= 0],
    )


def _initialize_topics(
    seeds: pa.ChunkedArray, buckets: np.ndarray, num_topics: int
) -> np.ndarray:
    """Initialize each topic from the seed paper with the highest smoothed share of words unused by earlier topics."""
    doc_ids, word_ids = _lookup_vocabulary_tokens(seeds, buckets)
    counts = np.zeros((len(buckets), num_topics))
    for topic in range(num_topics):
        is_new = ~counts.any(axis=1)[word_ids]
        novelty = np.bincount(doc_ids, is_new, len(seeds)) / (
            np.bincount(doc_ids, minlength=len(seeds)) + _NUM_LABEL_WORDS
        )
        np.add.at(counts[:, topic], word_ids[doc_ids == novelty.argmax()], 1)
    return _normalize_topic_counts(counts + counts.mean())


def _infer(
    docs: pa.Array, buckets: np.ndarray, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step, returning per-document topic mixtures and expected word-topic counts.

    Documents with the same number of distinct words are batched, so an iteration takes two matrix products per batch.
    """
    doc_ids, word_ids = _lookup_vocabulary_tokens(docs, buckets)
    pair_keys, counts = np.unique(doc_ids * len(buckets) + word_ids, return_counts=True)
    doc_ids, word_ids = np.divmod(pair_keys, len(buckets))
    nonempty_docs, starts, lengths = np.unique(
        doc_ids, return_index=True, return_counts=True
    )
    num_topics = probabilities.shape[1]
    ratios = np.empty(len(word_ids))
    mixtures, weights = np.zeros((2, len(docs), num_topics))
    for length in np.unique(lengths):
        group = np.flatnonzero(lengths == length)
        for batch in row_slices(len(group), length * num_topics):
            rows = nonempty_docs[group[batch]]
            offsets = starts[group[batch], None] + np.arange(length)
            mixtures[rows], weights[rows], ratios[offsets] = _fit_topic_weights(
                probabilities[word_ids[offsets]], counts[offsets]
            )
    sums = [
        np.bincount(word_ids, ratios * topic.repeat(lengths), len(buckets))
        for topic in weights[nonempty_docs].T
    ]
    return mixtures, probabilities * np.transpose(sums)


def _fit_topic_weights(
    word_probs: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return topic mixtures, topic weights and word ratios for ``word_probs`` of shape (documents, words, topics).

    A word's expected count in a topic is the product of its probability, the topic weight and the word ratio.
    """
    num_docs, _, num_topics = word_probs.shape
    next_weights = np.ones((num_docs, num_topics))
    for _ in range(_INFERENCE_ITERATIONS):
        weights = next_weights
        ratios = word_counts / (word_probs @ weights[:, :, None])[:, :, 0]
        gamma = weights * (ratios[:, None, :] @ word_probs)[:, 0, :] + 1 / num_topics
        # Approximate exp(digamma(gamma)), which the variational update requires.
        next_weights = gamma**2 / (gamma + 0.5)
    return gamma / gamma.sum(axis=1, keepdims=True), weights, ratios
