import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from reeltide.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.builders import make_df, collect_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    generate_words,
)


def compute_simhash(text):
    tokens = split_lowercase_words(text)
    shingles = (
        [tokens[k : k + 3] for k in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [*EDGE_CASE_TEXTS, (0, generate_text(20_000, 0))]
    for index in range(1, 60):
        tokens = generate_words(400, index % 6)
        tokens[index] = "changed"
        rows.append(
            (index, " ".join(tokens).upper() if index % 7 == 0 else " ".join(tokens))
        )
    fingerprints = [compute_simhash(text) for _, text in rows]
    components = groups(fingerprints, find_near_duplicate_pairs(set(fingerprints), 3))
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and i is not None
        ]
        expected.append((doc_id, f"{fingerprint:016x}", min(ids, default=None)))
    assert max(map(len, components.values())) > 3
    actual = collect_rows(find_near_duplicate_groups(make_documents_df(spark, rows)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    [(spark_hash,)] = collect_rows(spark.range(1).select(xxhash64(lit("né lo mi"))))
    assert compute_simhash("Né  lo\nMI") == spark_hash % 2**64


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_spanning_edges_preserve_connectivity_across_chains_and_tiles(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(250):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(fingerprint - 2**63)
            fingerprint ^= sum(
                1 << k for k in rng.sample(range(64), distance + rng.randint(0, 1))
            )
    dense_cluster = {rng.getrandbits(14 + 2 * distance) for _ in range(200)}
    fingerprints |= dense_cluster
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_rows(
        find_spanning_edges(
            fingerprints_df, SimHashSettings(max_distance=distance, block_size=16)
        )
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_group_yields_spanning_edges_instead_of_all_pairs(spark):
    edges_df = find_spanning_edges(spark.range(1024).toDF("fingerprint"))
    assert (
        1023 <= edges_df.count() < len(find_near_duplicate_pairs(range(1024), 3)) / 20
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(500, 1)
    rows = [(5, text), (3, text), (3, text), (None, text), (8, None)]
    rows += [(9, ""), (None, generate_text(30, 2)), (None, generate_text(30, 2))]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, generate_text(30, 2)),
        (3, text),
        (8, None),
    ]


def test_rejects_max_distance_too_large_for_segment_index():
    with pytest.raises(ValueError):
        SimHashSettings(max_distance=8)
