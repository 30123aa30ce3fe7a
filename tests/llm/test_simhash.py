"""Test SimHash grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

from newsloom.llm import simhash
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    reference_connected_components,
    generate_edge_case_documents,
    min_non_null,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_hamming_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected_groups() -> list[tuple]:
    rows = [
        (row[0], reference_simhash(row[1])) for row in generate_edge_case_documents()
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    groups = reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 4)
    )
    assert max(map(len, groups.values())) > 1
    return [
        (
            doc_id,
            fingerprint,
            min_non_null(
                other_id for other_id, other in rows if other in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in rows
    ]


def test_fingerprints_and_groups_match_brute_force(spark, expected_groups):
    groups = simhash.group_documents(
        create_df_with_conflicting_columns(
            spark, DOCUMENTS_SCHEMA, generate_edge_case_documents()
        )
    )
    assert_same_rows(
        collect_sorted_rows(groups.select("doc_id", "fingerprint", "component_id")),
        expected_groups,
    )


def test_deduplication_keeps_one_full_row_per_group(spark, expected_groups):
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, generate_edge_case_documents()
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            generate_edge_case_documents(), expected_groups
        )
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [row[:5] for row in collect_sorted_rows(deduplicated_df)], expected
    )


@pytest.mark.parametrize(
    "max_distance, bucket_bytes, tile_rows",
    [(4, 2, 8), (4, 3, 256), (3, 1, 30), (3, 4, 16), (7, 2, 99)],
)
def test_bucketing_and_tiling_preserve_connected_components(
    spark, max_distance, bucket_bytes, tile_rows
):
    rng = random.Random(6)
    fingerprints = set()
    # Generate pairs at and just beyond the maximum Hamming distance, with each flipped bit in a different byte.
    for distance in (max_distance, max_distance + 1):
        for positions in combinations(range(8), distance):
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base
                ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
            }
    centre = rng.getrandbits(64)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        for _ in range(300)
    }
    fingerprints = set(map(signed, fingerprints))

    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_sorted_rows(
        simhash.find_spanning_edges(
            fingerprints_df, max_distance, bucket_bytes, tile_rows
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, max_distance)
    )


def test_bucket_key_length_grows_with_corpus_size():
    sizes = [0, 10**3, 10**7, 10**8, 10**11]
    assert [simhash.choose_bucket_bytes(size) for size in sizes] == [2, 2, 2, 3, 3]
    assert [simhash.choose_bucket_bytes(size, max_distance=3) for size in sizes] == [
        2,
        2,
        2,
        3,
        4,
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.group_documents(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    )
