"""Near-duplicate text detection with SimHash (Charikar, 2002) and meet-in-the-middle fingerprint matching.

Two fingerprints within a given Hamming distance always have a value within half that distance (rounded up)
of both. Each distinct fingerprint therefore generates every variant in its Hamming ball of that radius, and
fingerprints that share a variant become candidate pairs.

Hamming balls are large: 2,081 variants for a maximum distance of four. Variants are bucketed by their low
bits, and all of a fingerprint's variants in one bucket are shuffled as a single row, which the receiving
task expands. This shuffles only a few dozen rows per fingerprint. Oversized buckets are split on additional
bits so that a large cluster of near-duplicates cannot overload one task.
"""

import math
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from paperlake.functions.text import empty_if_null
from paperlake.llm.batches import find_run_starts
from paperlake.llm.columns import (
    WORD,
    ascii_lower,
    document_key,
    pack_rows,
    unpack_rows,
)
from paperlake.llm.components import union_components, with_component_ids
from paperlake.operators.frames import union_by_name
from paperlake.operators.skew import Salting
from paperlake.runtime import (
    broadcast_if_small,
    cut_lineage,
    ship_package,
    get_shuffle_partitions,
    spread,
)

FINGERPRINT_BITS = 64
MAX_BUCKET_VARIANTS = 2_000_000

_BITS_PER_SPLIT = 8
_BUCKET_KEY_BYTES = 48


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, 64-bit ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. A fingerprint bit is set if it is set in more than half of
    the XXH64 hashes of the full text's shingles, so ties resolve to zero. Text is tokenized on ASCII whitespace
    and only A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    or blank text has fingerprint zero and is matched like any other.

    Rows with the same id and text are deduplicated. Rows with a null id are still matched, but ``component_id``
    is null only if every id in the component is null. Other columns are ignored. Empty input returns no rows.
    """
    grouped = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    return grouped.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from ``near_duplicate_groups``, choosing one with the smallest id."""
    grouped = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    canonical_keys = grouped.filter(struct("id", "content") == col("keeper")).select(
        col("keeper").alias("document")
    )
    packed = pack_rows(documents, document_key(id_column, text_column))
    return unpack_rows(
        packed.join(canonical_keys, "document", "left_semi").dropDuplicates(
            ["document"]
        ),
        {},
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Build (``node``, ``other``) edges with the same connected components as all pairs within ``max_distance`` bits.

    The input ``node`` column must hold distinct fingerprints. Each task emits a spanning forest of its
    verified pairs instead of every pair.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    spark = fingerprints.sparkSession
    ship_package(spark)
    radius = math.ceil(max_distance / 2)

    def find_collisions(bucketed: DataFrame, bits: int) -> DataFrame:
        buckets = spread(
            bucketed, "bucket", tasks=get_shuffle_partitions(spark)
        ).groupBy("bucket")
        return buckets.applyInArrow(
            lambda bucket: _find_bucket_collisions(bucket, bits, max_distance),
            "node long, other long",
        )

    target_buckets = (
        2
        * fingerprints.count()
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        // max_bucket_variants
    )
    bits = min(max(target_buckets.bit_length(), _BITS_PER_SPLIT), FINGERPRINT_BITS)
    bucketed = _split_buckets(
        fingerprints.select("node", lit(0).cast("long").alias("bucket")),
        0,
        bits,
        radius,
    )
    edge_dfs = []
    while bits < FINGERPRINT_BITS:
        variant_count = lit(
            [
                _hamming_ball_size(FINGERPRINT_BITS - bits, radius - flips)
                for flips in range(radius + 1)
            ]
        )[_flipped_bit_count(bits)]
        bucket_sizes = bucketed.groupBy("bucket").agg(
            F.sum(variant_count).alias("variants")
        )
        oversized = cut_lineage(
            bucket_sizes.filter(col("variants") > max_bucket_variants).select("bucket")
        )
        if not (oversized_count := oversized.count()):
            break
        join_oversized = partial(
            bucketed.join,
            broadcast_if_small(oversized, oversized_count * _BUCKET_KEY_BYTES),
            "bucket",
        )
        edge_dfs.append(find_collisions(join_oversized("left_anti"), bits))
        new_bits = min(bits + _BITS_PER_SPLIT, FINGERPRINT_BITS)
        bucketed, bits = (
            _split_buckets(
                cut_lineage(join_oversized("left_semi")), bits, new_bits, radius
            ),
            new_bits,
        )
    return union_by_name([*edge_dfs, find_collisions(bucketed, bits)])


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Assign documents to components. Equal fingerprints collapse to one node, so their variants are generated once."""
    fingerprints = cut_lineage(
        _compute_fingerprints(documents, shingle_words, id_column, text_column)
    )
    nulls_last = struct(isnull("id").alias("nameless"), "id", "content")
    nodes = cut_lineage(
        fingerprints.groupBy("node").agg(
            F.min(nulls_last).alias("first_id"), count("*").alias("copies")
        )
    )
    components = with_component_ids(nodes, build_fingerprint_edges(nodes, max_distance))
    canonical_keys = components.select(
        "node", col("component_id").dropFields("nameless").alias("keeper")
    )
    joined = Salting(nodes, "node", "copies").join(
        fingerprints, canonical_keys, by="id"
    )
    return joined.withColumn("component_id", col("keeper.id"))


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Compute SimHash fingerprints with map-side aggregation. Each sum packs two per-bit counters into 32-bit halves."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    words = regexp_extract_all(ascii_lower(empty_if_null(text_column)), lit(WORD), 0)
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    shingle = concat_ws(" ", F.slice("words", "start", shingle_words))
    hashes = (
        documents.select(document_key(id_column, text_column), words.alias("words"))
        .select("document.*", "words", explode(starts).alias("start"))
        .select(
            "id",
            "content",
            when(size("words") > 0, xxhash64(shingle)).otherwise(0).alias("hash"),
        )
    )
    half = FINGERPRINT_BITS // 2
    packed_sums = [
        expr(f"sum(shiftright(hash, {bit}) & {1 << half | 1}) AS ones_{bit}")
        for bit in range(half)
    ]
    majority_bits = (
        f"shiftleft(bigint(2 * (shiftright(ones_{bit % half}, {bit & half}) & {(1 << half) - 1}) > shingles), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    bit_counts = hashes.groupBy("id", "content").agg(
        count("*").alias("shingles"), *packed_sums
    )
    return bit_counts.select(
        "id", "content", expr(" | ".join(majority_bits)).alias("node")
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


@cache
def _bit_flip_masks(low: int, high: int, flips: int) -> np.ndarray:
    """Return all signed 64-bit masks with exactly ``flips`` bits set in positions ``[low, high)``."""
    masks = [
        sum(1 << bit for bit in positions)
        for positions in combinations(range(low, high), flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _low_bits_mask(bits: int) -> int:
    return -1 if bits == FINGERPRINT_BITS else (1 << bits) - 1


def _flipped_bit_count(bits: int) -> Column:
    """Return the Hamming distance between a fingerprint's low ``bits`` and its bucket key."""
    return bit_count(
        col("node").bitwiseAND(_low_bits_mask(bits)).bitwiseXOR(col("bucket"))
    )


def _split_buckets(
    bucketed: DataFrame, bits: int, new_bits: int, radius: int
) -> DataFrame:
    """Split buckets by widening the ``bucket`` key from the variants' low ``bits`` to their low ``new_bits``."""
    for low in range(bits, new_bits, _BITS_PER_SPLIT):
        high = min(low + _BITS_PER_SPLIT, new_bits)
        masks = lit(
            np.concatenate(
                [_bit_flip_masks(low, high, flips) for flips in range(radius + 1)]
            )
        )
        mask_count = lit(
            [
                _hamming_ball_size(high - low, radius - flips)
                for flips in range(radius + 1)
            ]
        )[_flipped_bit_count(low)]
        key_extension = (
            col("node")
            .bitwiseAND(_low_bits_mask(high) ^ _low_bits_mask(low))
            .bitwiseXOR(col("mask"))
        )
        exploded = bucketed.withColumn("mask", explode(F.slice(masks, 1, mask_count)))
        bucketed = exploded.select(
            "node", col("bucket").bitwiseOR(key_extension).alias("bucket")
        )
    return bucketed


def _find_bucket_collisions(
    bucket_rows: pa.Table, bits: int, max_distance: int
) -> pa.Table:
    """Expand a bucket's variants and pair the fingerprints sharing each variant with the one nearest to it.

    If any two of them are within ``max_distance``, the nearest is within that distance of all of them, so
    connectivity is preserved.
    """
    fingerprints = np.sort(bucket_rows["node"].to_numpy())
    key_distances = _hamming_distance(
        fingerprints & _low_bits_mask(bits), bucket_rows["bucket"][0].as_py()
    )
    variants, source_rows = [], []
    for distance in range(math.ceil(max_distance / 2) + 1):
        for flips in range(distance + 1):
            rows = np.flatnonzero(key_distances == distance - flips)
            masks = _bit_flip_masks(bits, FINGERPRINT_BITS, flips)
            variants.append(
                (fingerprints[rows, None] & ~_low_bits_mask(bits) ^ masks).ravel()
            )
            source_rows.append(np.repeat(rows, len(masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)

    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    colliding = order[np.r_[is_duplicate, False] | np.r_[False, is_duplicate]]
    run_starts = find_run_starts(variants[colliding])
    nearest = np.repeat(
        np.minimum.reduceat(colliding, run_starts),
        np.diff(run_starts, append=len(colliding)),
    )
    left, right = np.divmod(
        np.unique(source_rows[nearest] * len(fingerprints) + source_rows[colliding]),
        len(fingerprints),
    )

    is_match = (
        _hamming_distance(fingerprints[left], fingerprints[right]) <= max_distance
    )
    roots = fingerprints[
        union_components(np.arange(len(fingerprints)), left[is_match], right[is_match])
    ]
    return pa.table({"node": fingerprints, "other": roots}).filter(
        fingerprints != roots
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
