"""Build cited text from search hits: context for a language model, or an extractive answer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    format_string,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
)

from paperlake.functions.text import null_if_empty, empty_if_null, strip, tokenize
from paperlake.operators.ranking import top_per_group

_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?]) "


def build_cited_context(hits: DataFrame, max_length: int = 4000) -> DataFrame:
    """Concatenate each request's top-ranked passages that fit in ``max_length`` characters.

    The first hit is always included. Passages are never truncated or skipped to make room for later ones.
    """
    passage = format_string(
        "[%s] %s\n%s", "paper_id", empty_if_null("title"), empty_if_null("abstract")
    )
    rank_window = Window.partitionBy("query_id").orderBy("hit_rank")
    fits = (F.sum(length("passage")).over(rank_window) <= max_length) | (
        row_number().over(rank_window) == 1
    )
    included_hits = (
        hits.withColumn("passage", passage).withColumn("fits", fits).filter("fits")
    )
    passages = sort_array(collect_list(struct("hit_rank", "paper_id", "passage")))
    return included_hits.groupBy("query_id").agg(
        passages["paper_id"].alias("paper_ids"),
        array_join(passages["passage"], "\n\n").alias("context"),
    )


def build_extractive_answers(
    requests: DataFrame, hits: DataFrame, sentence_count: int = 3
) -> DataFrame:
    """Answer each request with sentences quoted from its hits, each followed by its paper id.

    Each hit contributes the sentence of its abstract (falling back to its title) with the highest token
    overlap with the request. These are deduplicated and the top ones quoted, so an answer contains only
    source text. A request without hits has a null answer.
    """
    source_text = coalesce(null_if_empty(strip("abstract")), strip("title"))
    sentences = array_remove(
        split(regexp_replace(source_text, r"\s+", " "), _SENTENCE_BOUNDARY_PATTERN), ""
    )
    query_tokens = requests.select(
        "query_id", array_distinct(tokenize("query_text")).alias("asked")
    )
    candidates = (
        hits.join(query_tokens, "query_id")
        .select("*", posexplode(sentences).alias("position", "sentence"))
        .withColumn(
            "relevance",
            _word_set_cosine(col("asked"), array_distinct(tokenize("sentence"))),
        )
    )
    sort_key = struct(
        (-col("relevance")).alias("miss"),
        "hit_rank",
        "position",
        "paper_id",
        "sentence",
    )
    best_per_hit = candidates.groupBy("query_id", "paper_id").agg(
        F.min(sort_key).alias("offer")
    )
    deduplicated = best_per_hit.groupBy("query_id", "offer.sentence").agg(
        F.min("offer").alias("offer")
    )
    top_sentences = top_per_group(
        deduplicated, ["query_id"], ["offer"], sentence_count, "place"
    )

    quotes = sort_array(collect_list("offer"))
    cited_quotes = transform(
        quotes,
        lambda quote: format_string("%s [%s]", quote["sentence"], quote["paper_id"]),
    )
    answers = top_sentences.groupBy("query_id").agg(
        array_join(cited_quotes, " ").alias("answer"),
        quotes["paper_id"].alias("paper_ids"),
    )
    requests_with_answers = requests.select("query_id", "query_text").join(
        answers, "query_id", "left"
    )
    return requests_with_answers.withColumn("paper_ids", coalesce("paper_ids", array()))


def _word_set_cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two word sets, or 0 if either is empty."""
    overlap = size(array_intersect(left, right))
    return coalesce(try_divide(overlap, sqrt(size(left)) * sqrt(size(right))), lit(0.0))
