import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support.tables import create_df
from waystone.llm import queries
from waystone.llm.ball_hashing import link_fingerprints
from waystone.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "radius, variants_per_cell", [(0, 10**6), (3, 10**6), (4, 10**6), (4, 9000), (2, 1)]
)
def test_connected_components_match_brute_force(spark, radius, variants_per_cell):
    rng, fingerprints = random.Random(radius), set()
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        for _ in range(25):
            bits = rng.choice([range(64), range(52, 64), range(8)])
            value ^= sum(
                1 << bit for bit in rng.sample(bits, rng.randint(1, radius + 1))
            )
            fingerprints.add(value - (value >> 63 << 64))
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = link_fingerprints(fingerprints_df, radius, variants_per_cell).collect()
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, radius
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    group_ids = [1, 1, 1, 4, 5, 6, 6, 6, None, 1, -7, 6]
    expected = [
        (row[0], f"{reference_fingerprint(row[1]):016x}", group_id)
        for row, group_id in zip(EDGE_CASE_ROWS, group_ids)
    ]
    assert Counter(
        map(tuple, near_duplicate_groups(odd_documents).collect())
    ) == Counter(expected)
    assert near_duplicate_groups(no_documents).count() == 0


def test_deduplication_keeps_one_row_per_group(any_spark):
    documents_df = create_documents_df(any_spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        EDGE_CASE_ROWS[index] for index in (0, 3, 4, 5, 7, 8, 10)
    )


def test_sample_groups_match_reference(spark, sample_dir, sample_rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in sample_rows}
    groups = reference_groups(set(fingerprints.values()), 4)
    min_id_by_group = {
        groups[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_id_by_group[groups[value]])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == expected
    assert max(map(len, groups.values())) > 1
