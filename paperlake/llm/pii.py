"""Pseudonymize PII with keyed surrogates that preserve readability and referential integrity.

A surrogate is a keyed function of an entity and an attempt number, so any task can compute it. The first
pass finds the distinct entities in the corpus, and Spark checks their surrogates for collisions. Only the
few entities that need a retry are joined back to the documents, which the second pass then rewrites.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from paperlake.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    sanitize_utf8,
    apply_text_udf,
)
from paperlake.llm.columns import document_key, pack_rows, unpack_rows
from paperlake.llm.pii_detection import Mention, find_mentions
from paperlake.llm.pii_surrogates import SurrogateGenerator, format_surrogate
from paperlake.operators.frames import union_by_name
from paperlake.operators.skew import Salting
from paperlake.runtime import broadcast_if_small, cut_lineage, materialised

# Inclusive range of attempt numbers to try in each pass over the unresolved entities.
_ATTEMPT_RANGES = [
    (0, 0),
    (1, 3),
    (4, 11),
    *((first, first + 7) for first in range(12, 60, 8)),
]
_RETRY_BYTES = 128

_ENTITY_KEY = ["kind", "value"]
_SURROGATE_COLUMNS = ["kind", "surrogate"]
_ENTITIES_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "value": pa.string(), "tag": pa.binary()})
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "surrogates",
) -> DataFrame:
    """Replace PII in each row's full text with surrogates and record their spans in ``output``.

    Detects names, street, email and IP addresses, phone, card, bank account and social security numbers, and
    credentials. Surrogates preserve the original's type, format, script and gender, and check digits stay
    valid. All mentions of an entity in the corpus map to the same surrogate regardless of formatting, and
    distinct entities get distinct surrogates. No surrogate equals a real value, except for common given names.
    Collisions are resolved by lowest attempt number, then lowest tag. Results are deterministic for a given
    ``key`` and corpus; across corpora, only the surrogates of colliding entities can differ.

    ``output`` lists each surrogate's ``kind`` and [``start``, ``end``) span in the new text, as zero-based code
    point offsets, and overwrites any input column of that name. Null, empty and PII-free texts are unchanged.
    Ids may be null, duplicate rows are preserved, and empty input gives empty output.
    Detected values are stored in the shared directory only while this function runs.
    """
    if not key:
        raise ValueError("the key must not be empty")
    generator = SurrogateGenerator(key)
    doc_key = document_key(id_column, text_column)

    def extract_entities(texts: pa.Array) -> pa.Array:
        entity_sets = (
            {(mention.kind, mention.value) for mention in mentions}
            for mentions in find_mentions(texts)
        )
        return pa.array(
            [
                [(*entity, generator.tag(*entity)) for entity in entity_set]
                for entity_set in entity_sets
            ],
            _ENTITIES_TYPE,
        )

    texts = documents.select(doc_key, col(text_column).alias("text"))
    detected = apply_text_udf(
        texts, "text", "entities", extract_entities, _ENTITIES_TYPE
    )
    with materialised(
        detected.select("document", inline_outer("entities"))
    ) as exploded:
        doc_entities = exploded.where(isnotnull("kind"))
        with materialised(
            doc_entities.groupBy(*_ENTITY_KEY, "tag").agg(count("*").alias("holders"))
        ) as entities:
            retried = _resolve_collisions(entities, generator)
        affected_docs = Salting(retried, "tag", "holders").join(
            doc_entities.select("document", "tag"), retried, by="document"
        )
        retries_agg = collect_set(struct("tag", "attempt")).alias("retries")
        retries = cut_lineage(affected_docs.groupBy("document").agg(retries_agg))
    retry_count = retries.agg(F.sum(size("retries"))).first()[0] or 0

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for originals, attempts in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(originals).to_numpy(), SLICE_BYTES
            ):
                rows = zip(
                    originals[batch_slice].to_pylist(),
                    find_mentions(originals[batch_slice]),
                    attempts[batch_slice].to_pylist(),
                )
                yield pa.array(
                    [_replace_mentions(*row, generator) for row in rows],
                    _REWRITE_RESULT_TYPE,
                )

    original_text = col("row")[text_column]
    retries = broadcast_if_small(retries, retry_count * _RETRY_BYTES)
    joined = pack_rows(documents, doc_key).join(retries, "document", "left")
    results = joined.select(
        "row", rewrite_texts(sanitize_utf8(original_text), "retries").alias("result")
    )
    return unpack_rows(
        results,
        {
            text_column: coalesce("result.text", original_text),
            output: col("result.spans"),
        },
    )


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator
) -> DataFrame:
    """Return the ``tag``, ``holders`` count and accepted ``attempt`` of each entity whose first attempt collides."""

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(map(generator.propose, *columns), pa.string())

    real_values = entities.select("kind", col("value").alias("surrogate"))
    pending, resolved_dfs = entities, []
    with ExitStack() as stack:
        for first, last in _ATTEMPT_RANGES:
            attempts = pending.withColumn(
                "attempt", explode(sequence(lit(first), lit(last)))
            )
            reserved = union_by_name(
                [real_values, *(df.select(*_SURROGATE_COLUMNS) for df in resolved_dfs)]
            )
            candidates = attempts.withColumn(
                "surrogate", generate_candidates(*_ENTITY_KEY, "attempt")
            ).join(reserved, _SURROGATE_COLUMNS, "left_anti")
            deduplicated = candidates.groupBy(*_SURROGATE_COLUMNS).agg(
                F.min(struct("attempt", "tag", "holders")).alias("winner")
            )
            earliest_attempt = F.min(
                struct("winner.attempt", "winner.holders", *_SURROGATE_COLUMNS)
            ).alias("choice")
            assignments = (
                deduplicated.groupBy("winner.tag")
                .agg(earliest_attempt)
                .select("tag", "choice.*")
            )
            resolved_dfs.append(stack.enter_context(materialised(assignments)))
            pending = stack.enter_context(
                materialised(pending.join(resolved_dfs[-1], "tag", "left_anti"))
            )
            if pending.isEmpty():
                return cut_lineage(
                    union_by_name(resolved_dfs)
                    .where(col("attempt") > 0)
                    .select("tag", "holders", "attempt")
                )
        raise RuntimeError(f"no surrogate is left for {pending.count()} entities")


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    retries: list[dict] | None,
    generator: SurrogateGenerator,
) -> tuple:
    """Return the rewritten text and surrogate spans. Unchanged text is returned as None to avoid serializing it."""
    attempt_by_tag = {retry["tag"]: retry["attempt"] for retry in retries or ()}
    segments = []
    spans = []
    input_pos = 0
    output_pos = 0
    for start, end, kind, value in mentions:
        surrogate = generator.propose(
            kind, value, attempt_by_tag.get(generator.tag(kind, value), 0)
        )
        segments += [
            text[input_pos:start],
            format_surrogate(text[start:end], kind, value, surrogate),
        ]
        spans.append(
            (
                kind,
                output_pos + start - input_pos,
                output_pos + start - input_pos + len(segments[-1]),
            )
        )
        input_pos, output_pos = end, spans[-1][2]
    return "".join([*segments, text[input_pos:]]) if mentions else None, spans
