"""Test SimHash fingerprints and their connected components against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starcast.llm.popcount_join import Grids, segment_popcounts, find_spanning_edges
from starcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    assert_passthrough_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    with_passthrough_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in set_bits))


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def generate_clustered_fingerprints(rng) -> list[int]:
    """Generate random walks and a cluster with Hamming distances on both sides of the threshold."""
    fingerprints = set()
    for current in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        for _ in range(8):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 7)))
            fingerprints.add(current)
    fingerprints.update(
        current ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(40)
    )
    return sorted(map(signed, fingerprints))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "É a",
        "é a",
        "a\x0bb\x0cc\rd\xa0e",
        generate_text(rng, 60_000),
    ]
    for _ in range(6):
        words = generate_text(rng, 500).split()
        for _ in range(6):
            words[rng.randrange(500)] = "edited"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 30
    return [
        *enumerate(texts),
        (3, "One"),
        (3, "same id"),
        (None, texts[12]),
        (None, "no id"),
    ]


def expected_groups(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    doc_fingerprints = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, fp in doc_fingerprints
                    if fp in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_all_pairs_comparison(spark, rows, as_if_huge):
    expected = expected_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert sort_rows(
        near_duplicate_groups(make_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_keeps_only_lowest_id_row_per_group(spark, rows):
    result = drop_near_duplicates(
        with_passthrough_columns(make_documents_df(spark, rows))
    ).collect()
    expected = {
        row
        for row, (doc_id, _, min_doc_id) in zip(rows, expected_groups(rows))
        if doc_id == min_doc_id
    }
    assert sort_rows(row[:2] for row in result) == sort_rows(expected)
    assert_passthrough_preserved(result)


@pytest.mark.parametrize(
    ("distance", "grids"),
    [
        (4, None),
        (4, Grids(2)),
        (4, Grids(5)),
        (6, None),
        (4, Grids(5, 2)),
        (4, Grids(3, 2)),
    ],
)
def test_range_join_components_match_brute_force(spark, as_if_huge, distance, grids):
    fingerprints = generate_clustered_fingerprints(random.Random(distance))
    fingerprints_df = create_small_dataframe(
        spark, "fingerprint long", zip(fingerprints)
    )
    edges = set(
        map(tuple, find_spanning_edges(fingerprints_df, distance, grids).collect())
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_grids_for_large_table_have_low_collision_probability():
    small_table_grids, large_table_grids = (
        Grids.cheapest(n_points, 4) for n_points in (10**5, 10**10)
    )
    assert (
        small_table_grids.cells_in_range(4) < 100
        and large_table_grids.chance_to_meet(4) < 2e-6
    )
    with pytest.raises(ValueError):
        Grids(1)


def test_embedding_contains_popcount_of_each_segment(spark):
    fingerprints_df = create_small_dataframe(
        spark, "f long", zip(generate_clustered_fingerprints(random.Random(1)))
    )
    for fingerprint, popcounts in fingerprints_df.select(
        "f", segment_popcounts(fingerprints_df.f)
    ).collect():
        assert all(
            (fingerprint >> offset & 3).bit_count() == popcounts >> offset & 3
            for offset in range(0, 64, 2)
        )
