"""Topic extraction from paper text, without a model or a predefined vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    log,
)

from paperlake.functions.text import make_bigrams, tokenize
from paperlake.functions.vectors import quantize_score
from paperlake.operators.ranking import top_per_group
from paperlake.operators.skew import Salting
from paperlake.runtime import (
    BROADCAST_BYTES,
    cut_lineage,
    estimate_broadcast_row_bytes,
    repartition_by_text_size,
)


def title_phrases(
    papers: DataFrame, terms: DataFrame, inverse_min_support: int = 500
) -> DataFrame:
    """Return bigrams in at least ``1 / inverse_min_support`` of titles, flagging those found in a vocabulary term.

    Counts are exact: frequent bigrams are partially aggregated before the shuffle and rare ones partition evenly.
    """
    total_papers = papers.agg(F.count("*")).scalar()
    counts = (
        _extract_bigrams(papers, "title")
        .groupBy("phrase")
        .agg(F.count("*").alias("paper_estimate"))
    )
    vocabulary_bigrams = (
        _extract_bigrams(terms, "keyword")
        .distinct()
        .withColumn("in_vocabulary", lit(True))
    )
    frequent_bigrams = counts.filter(
        col("paper_estimate") * inverse_min_support >= total_papers
    )
    return frequent_bigrams.join(vocabulary_bigrams, "phrase", "left").fillna(
        {"in_vocabulary": False}
    )


def _extract_bigrams(df: DataFrame, text_col: str) -> DataFrame:
    bigrams = array_distinct(make_bigrams(col("tokens")))
    return df.select(tokenize(text_col).alias("tokens")).select(
        explode(bigrams).alias("phrase")
    )


def top_tfidf_terms(papers: DataFrame, count: int = 8) -> DataFrame:
    """Return each paper's top ``count`` tokens by TF-IDF over its full title and abstract.

    The IDF table is broadcast if it is small enough. Otherwise the join is salted to avoid skew from stop
    words, which occur in nearly every paper.
    """
    texts = papers.select("paper_id", concat_ws(" ", "title", "abstract").alias("text"))
    tokens = repartition_by_text_size(texts, "paper_id", "text").select(
        "paper_id", explode(tokenize("text")).alias("token")
    )
    term_freqs = cut_lineage(
        tokens.groupBy("paper_id", "token").agg(F.count("*").alias("occurrences"))
    )
    doc_freqs = cut_lineage(
        term_freqs.groupBy("token").agg(F.count("*").alias("holders"))
    )
    idf = doc_freqs.select(
        "token", log(papers.count() / col("holders")).alias("rarity")
    )

    if (
        doc_freqs.agg(F.sum(estimate_broadcast_row_bytes("token"))).first()[0] or 0
    ) <= BROADCAST_BYTES:
        scored = term_freqs.join(broadcast(idf), "token")
    else:
        scored = Salting(doc_freqs, "token", "holders").join(
            term_freqs, idf, by="paper_id"
        )
    scored = scored.withColumn("score", col("occurrences") * col("rarity"))
    order_by = [quantize_score(col("score")).desc(), "token"]
    top_terms = top_per_group(scored, ["paper_id"], order_by, count, "keyword_rank")
    return top_terms.select("paper_id", "keyword_rank", "token", "score")
