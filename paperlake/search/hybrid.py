"""Hybrid BM25 and vector search, which also finds rare terms and papers without embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    concat_ws,
    explode,
    explode_outer,
    log1p,
    size,
    zeroifnull,
)

from paperlake.enrichment.stored import get_latest_vectors
from paperlake.functions.text import tokenize
from paperlake.functions.vectors import quantize_score
from paperlake.operators.ranking import top_per_group
from paperlake.operators.similarity import Matching, VectorSet, find_matches
from paperlake.operators.skew import Salting
from paperlake.runtime import (
    BROADCAST_BYTES,
    broadcast_if_small,
    cut_lineage,
    estimate_broadcast_row_bytes,
    spread,
    repartition_by_text_size,
)
from paperlake.search.exact import BYTES_PER_HIT, DEFAULT_TOP_K, get_request_vectors

# Standard parameters for BM25 (Robertson and Zaragoza, 2009) and reciprocal rank fusion (Cormack et al., 2009).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_RRF_RANK_OFFSET = 60

_GAINS_PER_TASK = 1_000_000


def search_hybrid(
    requests: DataFrame,
    embeddings: DataFrame,
    papers: DataFrame,
    dimension: int,
    count: int = DEFAULT_TOP_K,
    depth: int = 100,
) -> DataFrame:
    """Return each request's top papers by reciprocal rank fusion of the top ``depth`` text and vector hits.

    A request with no tokens or no valid vector falls back to the other ranking.
    """
    candidates = get_latest_vectors(embeddings, dimension).join(
        papers.select(col("paper_id").alias("id")), "id", "left_semi"
    )
    vector_matches = find_matches(
        VectorSet(get_request_vectors(requests, dimension)), candidates, Matching(depth)
    )
    vector_hits = vector_matches.select("query", "candidate", "rank").toDF(
        "query_id", "paper_id", "vector_rank"
    )
    text_hits = _top_k_per_query(
        compute_bm25_scores(requests, papers), depth, "text_rank"
    ).drop("score")

    text_score, vector_score = (
        zeroifnull(1 / (_RRF_RANK_OFFSET + col(rank)))
        for rank in ("text_rank", "vector_rank")
    )
    fused = text_hits.join(vector_hits, ["query_id", "paper_id"], "full").withColumn(
        "score", text_score + vector_score
    )
    hits = broadcast_if_small(
        _top_k_per_query(fused, count, "hit_rank"),
        requests.count() * count * BYTES_PER_HIT,
    )
    hits_with_metadata = papers.join(hits, "paper_id")
    return hits_with_metadata.select(
        "query_id", "hit_rank", "paper_id", "title", "text_rank", "vector_rank", "score"
    )


def compute_bm25_scores(requests: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute each request's BM25 ``score`` for every paper whose title or abstract shares a token with it.

    Postings are built only for query terms. Term weights are broadcast if small enough; otherwise the join
    is salted, because stop words occur in nearly every paper and cause skew. Partitions are sized by text
    volume for tokenization and by the number of term scores for aggregation.
    """
    terms = cut_lineage(
        requests.select(
            "query_id", explode(array_distinct(tokenize("query_text"))).alias("token")
        )
    )
    term_bytes = terms.agg(F.sum(estimate_broadcast_row_bytes("token"))).first()[0] or 0
    docs = papers.select("paper_id", concat_ws(" ", "title", "abstract").alias("text"))
    tokenized = repartition_by_text_size(docs, "paper_id", "text").select(
        "paper_id", tokenize("text").alias("tokens")
    )
    docs_with_length = tokenized.withColumn("length", size("tokens"))
    doc_count, avg_doc_length = docs.agg(
        F.count("*"), avg(size(tokenize("text")))
    ).first()

    doc_tokens = docs_with_length.select(
        "paper_id", "length", explode_outer("tokens").alias("token")
    )
    matched_tokens = doc_tokens.join(
        broadcast_if_small(terms, term_bytes), "token", "left_semi"
    )
    postings = cut_lineage(
        matched_tokens.groupBy("paper_id", "length", "token").agg(
            F.count("*").alias("occurrences")
        )
    )
    doc_frequencies = cut_lineage(
        postings.groupBy("token").agg(F.count("*").alias("holders"))
    )
    idf = log1p((doc_count - col("holders") + 0.5) / (col("holders") + 0.5))
    term_weights = terms.join(doc_frequencies, "token").select(
        "query_id", "token", idf.alias("rarity")
    )
    task_count = (
        terms.join(doc_frequencies, "token").agg(F.sum("holders")).first()[0] or 0
    ) / _GAINS_PER_TASK
    if term_bytes <= BROADCAST_BYTES:
        weighted_postings = spread(postings, "paper_id", tasks=task_count).join(
            broadcast(term_weights), "token"
        )
    else:
        salted = Salting(doc_frequencies, "token", "holders").join(
            postings, term_weights, by="paper_id"
        )
        weighted_postings = spread(salted, "query_id", "paper_id", tasks=task_count)

    length_norm = _SATURATION * (
        1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * col("length") / (avg_doc_length or 1.0)
    )
    term_score = (
        col("rarity")
        * col("occurrences")
        * (_SATURATION + 1)
        / (col("occurrences") + length_norm)
    )
    return weighted_postings.groupBy("query_id", "paper_id").agg(
        F.sum(term_score).alias("score")
    )


def _top_k_per_query(scores: DataFrame, count: int, rank: str) -> DataFrame:
    return top_per_group(
        scores,
        ["query_id"],
        [quantize_score(col("score")).desc(), "paper_id"],
        count,
        rank,
    )
