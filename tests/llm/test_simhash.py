import random

import numpy as np
import pytest
import xxhash

from paperlake.llm import queries
from paperlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.comparison import values
from tests.llm.helpers import (
    ASCII_LOWER,
    WORD_PATTERN,
    make_df,
    generate_text,
    brute_force_components,
    read_table_rows,
)


def reference_simhash(text):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_hamming_components(fingerprints, radius=4):
    return brute_force_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )


def test_query_matches_brute_force(spark, export_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(export_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in find_hamming_components(fingerprints).items()
    ]
    groups_df = queries.simhash_groups(spark, export_dir)
    assert values(groups_df, "doc_id", "fingerprint", "component_id") == sorted(
        expected
    )


@pytest.mark.parametrize(
    "radius, bucket_variants", [(0, 1000), (3, 2_000_000), (4, 20_000), (2, 40)]
)
def test_edges_connect_exactly_the_fingerprints_within_hamming_radius(
    spark, radius, bucket_variants
):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(12)] + [0] * 10 + [2**64 - 1]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for center in centers
        for _ in range(12)
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = build_fingerprint_edges(
        make_df(spark, signed_rows, "node long"), radius, bucket_variants
    )
    edges = {
        frozenset((src % 2**64, dst % 2**64))
        for src, dst in values(edges_df, "node", "other")
    }
    components = brute_force_components(fingerprints, lambda a, b: {a, b} in edges)
    assert components == find_hamming_components(
        {value: value for value in fingerprints}, radius
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    long_text = generate_text(random.Random(1), 100_000)
    rows = [
        (1, None, "a"),
        (2, " \t\n", "b"),
        (3, "Two Words", "c"),
        (3, "Two Words", "c"),
        (None, "two\vwords", "d"),
        (4, "Été one two three four", "e"),
        (4, "same id and another text", None),
        (None, "no id and no copy", "f"),
        (6, long_text, "g"),
        (5, long_text + " end", "h"),
    ]
    docs_df = make_df(
        spark, rows, "doc_id long, text string, document string"
    ).selectExpr("*", "1 node", "2 row")
    actual = values(
        near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    expected_groups = [1, 1, 3, 3, 3, 4, 4, None, 5, 5]
    assert len(actual) == len(rows) - 1
    assert {
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    } == {
        (doc_id, reference_simhash(text), group)
        for (doc_id, text, _), group in zip(rows, expected_groups)
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "document") == [None, "a", "c", "e", "f", "h"]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).count() == 0
