"""Build a tokenized training mix from raw documents: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage consumes the full output of the previous one. Stage outputs are checkpointed as Parquet in the shared
directory and read back, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from paperlake.functions.text import empty_if_null
from paperlake.llm import corpus
from paperlake.llm.columns import unpack_rows
from paperlake.llm.corpus import Corpus
from paperlake.llm.line_dedup import drop_common_lines
from paperlake.llm.piece_encoding import round_trip
from paperlake.llm.simhash import drop_near_duplicates
from paperlake.llm.toxicity import score_toxicity
from paperlake.runtime import build_session, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity below 0.7, using a model trained on the corpus labels. Null text counts as empty."""
    scored = score_toxicity(
        _pack_row(docs, "text"), Corpus(spark, sf_dir).toxicity_model()
    )
    return unpack_rows(scored.filter(col("score") < corpus.TOXICITY_THRESHOLD), {})


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents. Documents without such lines are unchanged."""
    cleaned = drop_common_lines(
        _pack_row(docs, "doc_id", "text"), corpus.COMMON_LINE_MIN_DOCUMENTS
    )
    updates = {"text": col("text"), "n_chars": length("text")}
    is_changed = col("n_dropped") > 0
    fields = {
        name: when(is_changed, value).otherwise(col("row")[name])
        for name, value in updates.items()
    }
    return unpack_rows(cleaned, fields)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, corpus.SHINGLE_SIZE, corpus.MAX_HAMMING_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the standard mix. Drop documents with no words."""
    return unpack_rows(
        corpus.build_standard_mix(_pack_row(docs, "doc_id", "text", "source")).rows(),
        {},
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's metadata, token ``ids``, token count and whether decoding reproduces its text exactly."""
    return round_trip(docs, corpus.get_tokenizer_path(), output="result").select(
        "doc_id",
        "lang",
        "source",
        "result.ids",
        size("result.ids").cast("long").alias("n_tokens"),
        (col("result.decoded") == empty_if_null("text")).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Every stage returns an empty DataFrame for empty input."""
    docs = Corpus(spark, sf_dir).table_on_all_cores("documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _pack_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct of all columns, so operator outputs cannot overwrite the originals."""
    return docs.select(*input_cols, struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
