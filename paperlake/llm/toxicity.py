"""Text toxicity scoring with a string-kernel support vector machine (SVM).

The sentence kernel sums a gap-weighted subsequence kernel over the words of two sentences, so toxic words
are still detected when letters are inserted, deleted or separated. A Nystroem approximation reduces the
kernel to a few hundred features. The SVM is trained on a bounded sample of labelled texts, then scores
every sentence of every text map-side, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from paperlake.llm.batches import sanitize_utf8, apply_text_udf
from paperlake.llm.string_kernel import SubsequenceKernel
from paperlake.llm.toxicity_fit import ToxicityModel, fit
from paperlake.operators.frames import union_by_name
from paperlake.runtime import cut_lineage, create_local_dataframe
from paperlake.schemas import LONG, build_schema

DEFAULT_KERNEL = SubsequenceKernel()

# Each distinct word is compared with the landmarks once per slice, so larger slices avoid repeated work.
_SLICE_BYTES = 4 << 20

# Fraction of the sample's document and byte limits allocated to each label.
_LABEL_SHARES = {True: 0.25, False: 0.75}


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
    landmark_count: int = 384,
    kernel: SubsequenceKernel = DEFAULT_KERNEL,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the sentences or documents that ``labels`` marks as toxic or non-toxic.

    The model is fitted on a stratified sample of at most ``max_documents`` untruncated texts and ``max_bytes``
    of text, with a quarter of each limit allocated to toxic examples. Sampling uses a hash of the id, so it
    is deterministic. Features are derived only from the text.

    Rows with a null id or label are ignored. Duplicate rows count once, and an id with conflicting labels is
    treated as toxic. If either class is missing from the sample, every text gets the same score (0.5 if both
    are missing).
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = union_by_name(
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(int(max_documents * share))
        for label, share in _LABEL_SHARES.items()
    )
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sample_key = xxhash64("id", "text").alias("lot")
    labelled = texts.join(broadcast(sampled_labels), "id").select(
        sample_key, "toxic", sanitize_utf8("text").alias("text")
    )
    sample = (
        _limit_sample_size(cut_lineage(labelled.distinct()), max_documents, max_bytes)
        .toArrow()
        .sort_by("lot")
    )
    return fit(
        sample["text"].combine_chunks(),
        np.array(sample["toxic"], bool),
        kernel,
        landmark_count,
    )


def score_toxicity(
    df: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add or replace the ``output`` column with the probability that each row's full text is toxic.

    The score is based on the most toxic sentences, regardless of their position or the text's length. Text
    that is null, empty or has no words scores the same as text with no toxic terms. Identical texts get the
    same score, duplicate rows are preserved, and empty input returns no rows.
    """
    # Model size is fixed by the landmarks. Broadcasting lets tasks reuse the model and its word cache.
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return apply_text_udf(
        df, text_column, output, score_batch, pa.float64(), _SLICE_BYTES
    )


def _limit_sample_size(
    candidates: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Greedily select candidates in sample key (``lot``) order, skipping any that exceed their label's remaining bytes."""
    remaining_bytes = {
        label: max_bytes * share for label, share in _LABEL_SHARES.items()
    }
    selected_keys = []
    sizes = (
        candidates.select("lot", "toxic", octet_length("text"))
        .orderBy("lot")
        .limit(max_documents)
    )
    for sample_key, label, size in sizes.collect():
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append((sample_key,))
    selected_keys_df = create_local_dataframe(
        candidates.sparkSession, selected_keys, build_schema(lot=LONG)
    )
    return candidates.join(broadcast(selected_keys_df), "lot", "left_semi")
