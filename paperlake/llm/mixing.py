"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's
cumulative word count, including the document, divided by the source's target. Sorting all queues by finish
time interleaves them so that the target proportions hold throughout the mix, which ends when the word
budget is reached. Only ids and sizes are sorted, and no source has to fit in one task.

A long document that overshoots its source's target would block the queue until the end of the mix. It is
deferred behind later documents that still fit, so small sources also meet their targets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from paperlake.functions.text import empty_if_null
from paperlake.llm.columns import WORD, document_key, pack_rows, unpack_rows
from paperlake.operators.frames import union_by_name
from paperlake.operators.ranking import with_row_number
from paperlake.operators.skew import Salting
from paperlake.runtime import cut_lineage

_SAMPLING_ORDER = ["gives_way", "epoch", "draw", "document"]

# Each round leaves only a fraction of the previous shortfall, so more rounds would gain little.
_TOP_UP_ROUNDS = 3


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``, exposing the sampled rows and per-document sampling statistics."""

    _rows: DataFrame
    _sized: DataFrame
    _schedule: DataFrame
    _id_column: str

    def rows(self) -> DataFrame:
        """Return each input row once per time it was sampled, with its ``epoch`` and ``word_offset``.

        ``word_offset`` is the number of words before a row in the mix, so sorting by it gives the training order.
        Input columns with these two names are replaced.
        """
        draws = self._schedule.groupBy("document").agg(
            collect_list(struct("epoch", "word_offset")).alias("takes")
        )
        sampled = (
            self._rows.join(draws, "document")
            .dropDuplicates(["document"])
            .select("row", inline("takes"))
        )
        return unpack_rows(
            sampled, {"epoch": col("epoch"), "word_offset": col("word_offset")}
        )

    def account(self) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, ``target`` and sampled word count (``taken``)."""
        sampled_words = self._schedule.groupBy("document").agg(
            F.sum("size").alias("taken")
        )
        return self._sized.join(sampled_words, "document", "left").select(
            col("document.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    tolerance: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Sample ``budget_share`` of the corpus's words, allocated to sources by their ``weight`` in ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Whole documents are sampled, each at most ``max_epochs`` times. A source whose shortfall exceeds the fraction
    ``tolerance`` of its target is topped up with shorter documents, from its next epoch if necessary. Any
    remaining shortfall is less than one document and is filled by the other sources. The result is
    deterministic for a given seed regardless of partitioning; ties are broken by hash.

    Words are delimited by ASCII whitespace. Null is treated as a regular source. Documents with no words
    (including null text) or whose source has no positive weight are never sampled. A source listed more than
    once uses its maximum weight. Rows with the same id (including null), text and source count as one
    document. Empty input gives an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be at least 1"
        )
    doc_key = document_key(id_column, text_column, source_column)
    source_key = _source_join_key(source_column)
    word_count = regexp_count(empty_if_null(text_column), lit(WORD)).cast("long")
    doc_sizes = cut_lineage(
        documents.select(doc_key, source_key, word_count.alias("size")).distinct()
    )

    valid_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(source_key)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    source_totals = doc_sizes.groupBy("queue").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = cut_lineage(
        source_totals.join(valid_weights, "queue", "left").fillna({"weight": 0.0})
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = sources.select(
        "queue",
        "source_size",
        _compute_target_size(sources, budget, max_epochs).alias("target"),
    )
    salting = Salting(sources, "queue", "documents")
    docs_with_targets = cut_lineage(salting.join(doc_sizes, targets, by="document"))

    candidates = (
        docs_with_targets.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "document"))
    )
    queues = _fill_quotas(candidates, salting, tolerance)
    timed = queues.select(
        "document",
        "size",
        "epoch",
        "draw",
        (col("running") / col("target")).alias("finish"),
    )
    interleaved = _with_running_total(
        timed.withColumn("mix", lit(0)), "mix", ["finish", "draw", "document"]
    )
    midpoint_within_budget = col("running") - col("size") / 2 <= budget
    schedule = interleaved.filter(midpoint_within_budget).withColumn(
        "word_offset", col("running") - col("size")
    )
    return Mix(pack_rows(documents, doc_key), docs_with_targets, schedule, id_column)


def assign_cyclic_weights(
    documents: DataFrame, cycle: list[float], source_column: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = documents.select(col(source_column).alias("name")).distinct()
    ranked_sources = with_row_number(sources, [], [asc_nulls_last("name")], "place")
    weight = lit(cycle)[((col("place") - 1) % len(cycle)).cast("int")]
    return ranked_sources.select(
        col("name").alias(source_column), weight.alias("weight")
    )


def _source_join_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_column).alias("source")).alias("queue")


def _compute_target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    max_size = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= max_size)
        aggregates = F.sum(when(is_capped, max_size)), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if (
            not uncapped_weight
            or (new_rate := (budget - (capped_words or 0)) / uncapped_weight)
            <= words_per_weight
        ):
            return least(col("weight") * words_per_weight, max_size.cast("double"))
        words_per_weight = new_rate


def _fill_quotas(df: DataFrame, salting: Salting, tolerance: float) -> DataFrame:
    """Add each queue's cumulative word count as ``running``, re-sorting only the queues that need a top-up."""
    size = col("size")
    gap = col("gap")
    exceeds_target = col("running") > col("target")
    shortfall = (col("target") - F.sum(when(exceeds_target, 0).otherwise(size))).alias(
        "gap"
    )
    min_remaining_size = F.min(when(exceeds_target, size)).alias("shortest")
    needs_top_up = (gap > tolerance * col("target")) & (col("shortest") <= gap)

    completed = []
    queues = _with_running_total(
        df.withColumn("gives_way", lit(False)), "queue", _SAMPLING_ORDER
    )
    for _ in range(_TOP_UP_ROUNDS):
        queues = cut_lineage(queues)
        gaps = cut_lineage(
            queues.groupBy("queue", "target")
            .agg(shortfall, min_remaining_size)
            .filter(needs_top_up)
        )
        if gaps.isEmpty():
            break
        with_gaps = salting.join(
            queues, gaps.select("queue", "gap"), by="document", how="left"
        )
        completed.append(with_gaps.filter(gap.isNull()).drop("gap"))
        reordered = with_gaps.filter(gap.isNotNull()).withColumn(
            "gives_way", exceeds_target & (size > gap)
        )
        queues = _with_running_total(
            reordered.drop("gap", "running"), "queue", _SAMPLING_ORDER
        )
    return union_by_name([*completed, queues])


def _with_running_total(
    df: DataFrame, group_key: str, order_by: list[str]
) -> DataFrame:
    """Add ``running``: the cumulative sum of ``size`` within each group, including the current row.

    Rows are range-partitioned, so a large group spans many partitions. Each partition is summed
    independently and offset by the group's total in the preceding partitions.
    """
    partitioned = cut_lineage(
        df.repartitionByRange(group_key, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(group_key, "slice").agg(F.sum("size").alias("total"))
    offset = F.sum("total").over(Window.partitionBy(group_key).orderBy("slice")) - col(
        "total"
    )
    window = (
        Window.partitionBy(group_key, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = partitioned.join(
        totals.select(group_key, "slice", offset.alias("before")), [group_key, "slice"]
    )
    return with_offsets.select(
        *df.columns, (col("before") + F.sum("size").over(window)).alias("running")
    )
