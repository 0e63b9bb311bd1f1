import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfmill.llm import queries
from shelfmill.llm.simhash import (
    MAX_DISTANCE,
    Ring,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_texts,
)
from tests import brute_force
from tests.llm.corpus import (
    SKEW_CONF,
    documents,
    keeps_clashes,
    build_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, create_df, read_table_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints: list[int]) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    components = brute_force.components(
        [
            (a, b)
            for a, b in pairs
            if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
        ]
    )
    return [components.get(i, i) for i in range(len(fingerprints))]


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    ids_by_group = defaultdict(set)
    members = list(
        zip(
            (doc_id for doc_id, _ in rows),
            fingerprints,
            cluster_fingerprints(fingerprints),
        )
    )
    for doc_id, _, group in members:
        ids_by_group[group] |= {doc_id} - {None}
    return [
        (doc_id, f"{bits:016x}", min(ids_by_group[group], default=None))
        for doc_id, bits, group in members
    ]


def is_candidate_pair(ring: Ring, xor_diffs: np.ndarray) -> np.ndarray:
    is_match = np.zeros(len(xor_diffs), bool)
    for start, mask in ring.keys:
        collision_indices = np.flatnonzero(xor_diffs & mask == 0)
        is_match[
            collision_indices[
                ring.close_pairs(
                    xor_diffs[collision_indices], np.full(len(collision_indices), start)
                )
            ]
        ] = True
    return is_match


def test_finds_all_pairs_within_hamming_distance_four():
    bits = [1 << position for position in range(64)]
    xor_diffs = np.array(
        [
            sum(flipped_bits)
            for count in range(5)
            for flipped_bits in combinations(bits, count)
        ],
        np.uint64,
    )
    assert is_candidate_pair(Ring(4), xor_diffs).all()


@pytest.mark.parametrize("distance", range(MAX_DISTANCE + 1))
def test_matching_is_exact_at_each_distance_threshold(distance):
    rng = random.Random(0)
    xor_diffs = [
        sum(1 << bit for bit in rng.sample(range(64), distance + i % 2))
        for i in range(600)
    ]
    assert (
        is_candidate_pair(Ring(distance), np.array(xor_diffs, np.uint64)).tolist()
        == [True, False] * 300
    )


@pytest.mark.parametrize("width", [36, 20, 12, 5])
def test_smaller_bit_widths_have_no_false_negatives(width):
    bits = [1 << position for position in range(width)]
    xor_diffs = np.array(
        [
            sum(flipped_bits)
            for count in range(5)
            for flipped_bits in combinations(bits, count)
        ],
        np.uint64,
    )
    assert is_candidate_pair(Ring(4, width), xor_diffs).all()


def test_splits_skewed_bucket_without_losing_matches(spark, monkeypatch):
    rng, ring = random.Random(0), Ring(4)
    non_key_bits = [
        1 << position for position in range(64) if not ring.keys[0][1] >> position & 1
    ]
    non_subkey_bits = [
        bit
        for position, bit in enumerate(non_key_bits)
        if not Ring(4, 36).keys[0][1] >> position & 1
    ]
    fingerprints = set()
    for bits in [non_key_bits] * 350 + [non_subkey_bits] * 60:
        base_fingerprint = sum(bit for bit in bits if rng.random() < 0.5)
        fingerprints |= {
            base_fingerprint,
            base_fingerprint ^ sum(rng.sample(bits, rng.choice([4, 4, 5]))),
        }
    nodes = sorted(bits - 2**63 for bits in fingerprints)

    def link_with_size_check(ring, tiles, original_link=Ring.link):
        if (tiles.stops - tiles.starts).max() > 100:
            raise ValueError("a crowd was compared pair by pair")
        return original_link(ring, tiles)

    monkeypatch.setattr(Ring, "link", link_with_size_check)
    grouped_df = group_fingerprints(
        create_df(spark, zip(nodes), "node bigint"), crowd_rows=100
    )
    assert dict(grouped_df.collect()) == {
        node: nodes[group] for node, group in zip(nodes, cluster_fingerprints(nodes))
    }


def test_groups_transitive_matches_and_dense_clusters_across_tiles(spark, configure):
    configure(SKEW_CONF)
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(10) for _ in range(100)]
    for _ in range(200):
        parent, flipped_bits = rng.choice(fingerprints[-3:]), rng.sample(
            range(64), rng.choice([3, 4, 4, 5])
        )
        fingerprints.append(parent ^ sum(1 << bit for bit in flipped_bits))
    nodes = sorted({bits - 2**63 for bits in fingerprints})
    grouped_df = group_fingerprints(
        create_df(spark, zip(nodes), "node bigint"), block_rows=16
    )
    assert dict(grouped_df.collect()) == {
        node: nodes[group] for node, group in zip(nodes, cluster_fingerprints(nodes))
    }


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    rng = random.Random(0)
    original = generate_text(rng, 900)
    long_text = generate_text(rng, 120_000)
    texts = [
        original.upper(),
        *(f"{original} {generate_text(rng, 3)}" for _ in range(20)),
        long_text,
        f"{long_text} end",
    ]
    rows = [*enumerate(texts), *build_edge_case_rows(), (None, original)]
    expected = brute_force_deduplicate(rows)
    assert collect_multiset(
        find_near_duplicate_texts(documents(spark, rows))
    ) == Counter(expected)
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*{group_id for *_, group_id in expected}, -51]
    )
    assert {row[:2] for row in deduplicated_rows} <= set(rows) and all(
        map(keeps_clashes, deduplicated_rows)
    )


def test_query_matches_brute_force_on_sample_documents(spark, folders):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(folders["medium"], "documents")
    ]
    assert collect_multiset(
        queries.simhash_duplicates(spark, folders["medium"])
    ) == Counter(brute_force_deduplicate(rows))
