"""Reader for a corpus directory (one ``<table>.parquet`` per table), and settings shared by the built-in jobs."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from paperlake.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from paperlake.llm.toxicity import train_toxicity
from paperlake.llm.toxicity_fit import ToxicityModel
from paperlake.runtime import spread
from paperlake.sources import files

TOXICITY_THRESHOLD = 0.7
COMMON_LINE_MIN_DOCUMENTS = 10
SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHT_CYCLE = [1.0, 2.0, 3.0]
MAX_EPOCHS = 3
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Corpus:
    """A directory of tables: ``documents``, ``labels`` for a subset of them, ``embeddings`` and raw web ``pages``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def table_on_all_cores(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning only if it is too small for one task per core."""
        df = self.table(name)
        size_bytes = files.size_in_bytes(self.spark, f"{self.path}/{name}.parquet")
        is_small = (
            size_bytes < _MIN_SPLIT_BYTES * self.spark.sparkContext.defaultParallelism
        )
        return spread(df, df.columns[0]) if is_small else df

    def toxicity_model(self) -> ToxicityModel:
        """Train a toxicity model on the labelled documents outside the holdout set."""
        return train_toxicity(
            self.table("documents"), self.table("labels").filter(~is_held_out("doc_id"))
        )


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the evaluation holdout set: one third of ids, selected by hash."""
    return crc32(col(id_column).cast("string")) % 3 == 1


def build_standard_mix(documents: DataFrame) -> Mix:
    """Build a mix targeting the input's total word count, with source weights cycling through 1, 2 and 3."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE),
        1.0,
        MAX_EPOCHS,
    )


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer model path in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{TOKENIZER_MODEL_FILE}"
