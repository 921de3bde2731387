"""Predefined queries that run each corpus operator over a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    floor,
    format_string,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from paperlake.llm import corpus
from paperlake.llm.columns import is_finite
from paperlake.llm.corpus import Corpus
from paperlake.llm.html_extraction import extract_main_text
from paperlake.llm.kd_search import top_inner_products
from paperlake.llm.licenses import scan_licenses
from paperlake.llm.line_dedup import drop_common_lines
from paperlake.llm.piece_encoding import round_trip
from paperlake.llm.pii import replace_personal_data
from paperlake.llm.simhash import near_duplicate_groups
from paperlake.llm.subspace_join import near_duplicate_vectors
from paperlake.llm.toxicity import score_toxicity
from paperlake.schemas import VECTOR

# Spark redacts config values in its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.paperlake.surrogates.secret"
_DEMO_SURROGATE_KEY = "a public key, for trying the job out"


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label at a 0.7 threshold, and holdout flag."""
    tables = Corpus(spark, sf_dir)
    scored = score_toxicity(
        tables.table_on_all_cores("documents"), tables.toxicity_model()
    )
    predicted = (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int")
    is_held_out = corpus.is_held_out("doc_id")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector, after quantizing to steps of 1/256."""
    vector = col("embedding").cast(VECTOR)
    quantized = transform(vector, lambda component: floor(256 * component))
    finite_embeddings = (
        Corpus(spark, sf_dir).table("embeddings").filter(is_finite(vector))
    )
    vectors = finite_embeddings.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, count=5)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    documents = Corpus(spark, sf_dir).table_on_all_cores("documents")
    groups = near_duplicate_groups(
        documents, corpus.SHINGLE_SIZE, corpus.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return total and dropped line counts and a hash of each cleaned text."""
    documents = (
        Corpus(spark, sf_dir).table_on_all_cores("documents").select("doc_id", "text")
    )
    cleaned = drop_common_lines(documents, corpus.COMMON_LINE_MIN_DOCUMENTS)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document, and every match with its coverage and span."""
    scanned = scan_licenses(
        Corpus(spark, sf_dir).table_on_all_cores("documents"), output="matches"
    )
    return scanned.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their kinds and spans.

    The key is read from the session's ``SURROGATE_KEY_SETTING``. Set it for real data: the default is public.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY).encode()
    documents = (
        Corpus(spark, sf_dir).table_on_all_cores("documents").select("doc_id", "text")
    )
    pseudonymized = replace_personal_data(documents, key)
    return pseudonymized.select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    documents = Corpus(spark, sf_dir).table_on_all_cores("documents")
    results = round_trip(documents, corpus.get_tokenizer_path(), packed=True)
    return results.select("doc_id", "round_trip.*").select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(Corpus(spark, sf_dir).table_on_all_cores("pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (same label, cosine similarity >= 0.98), group and keep flag."""
    return near_duplicate_vectors(
        Corpus(spark, sf_dir).table("embeddings"), min_cosine=0.98, within="label"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count in the standard mix."""
    return corpus.build_standard_mix(Corpus(spark, sf_dir).table("documents")).account()
