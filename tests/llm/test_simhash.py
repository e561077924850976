"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.pigeonring import Ring, find_spanning_edges
from riskloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
    split_words,
    write_documents,
)

ALL_BITS = (1 << 64) - 1


def compute_reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def brute_force_dedup(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = find_connected_components(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        members = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if roots[other_fingerprint] == roots[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", None if None in members else min(members)


def test_sample_matches_brute_force(spark, sample_dir):
    expected = sort_rows(
        brute_force_dedup(
            [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
        )
    )
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, sample_dir), "*")
        == expected
    )


def test_groups_near_duplicates_transitively(spark, tmp_path):
    words = generate_text(9, 3_000).split()
    rows = [
        (100 - step, " ".join(words[4 * step : 4 * step + 2_000])) for step in range(60)
    ]
    data_dir = write_documents(
        tmp_path, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    expected = sort_rows(brute_force_dedup(rows))
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, data_dir), "*")
        == expected
    )
    assert any(
        a[2] == b[2] and (int(a[1], 16) ^ int(b[1], 16)).bit_count() > 3
        for a, b in combinations(expected, 2)
    )


def test_handles_edge_case_rows(spark, as_if_large):
    actual = collect_sorted_tuples(
        find_near_duplicates(create_df(spark, make_edge_case_rows())), "*"
    )
    hex_rows = [
        (doc_id, f"{fingerprint & ALL_BITS:016x}", component)
        for doc_id, fingerprint, component in actual
    ]
    assert sort_rows(hex_rows) == sort_rows(brute_force_dedup(make_edge_case_rows()))


@pytest.mark.parametrize("distance", range(5))
def test_some_start_segment_masks_out_differences_at_every_chain_length(distance):
    ring = Ring(distance)
    lengths = range(1, ring.segments + 1)
    chains = [
        [ring.key_masks(start, length) for length in lengths]
        for start in range(ring.segments)
    ]
    for cells in combinations(ring.cells(0, ring.segments), distance):
        assert any(
            all(any(not mask & sum(cells) for mask in masks) for masks in chain)
            for chain in chains
        )
    assert sum(ring.cells(0, ring.segments)) == ALL_BITS


@pytest.mark.parametrize(
    ("distance", "crowded_bucket"), [(3, 1_000), (3, 2), (1, 2), (4, 5)]
)
def test_spanning_edges_preserve_components_in_dense_clusters(
    spark, distance, crowded_bucket
):
    rng, unsigned_values = random.Random(distance), set()
    for centre in (0, ALL_BITS, *(rng.getrandbits(64) for _ in range(6))):
        flippable_bits = rng.sample(range(64), 18)
        unsigned_values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(9)))
            for _ in range(50)
        }
    fingerprints = [value - (value >> 63 << 64) for value in unsigned_values]
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_tuples(
        find_spanning_edges(fingerprints_df, distance, crowded_bucket), "*"
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, as_if_large
):
    path = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (2_000, 2_000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_df(spark, edges, "node long, parent long").select("node", "parent")
    )
    assert collect_sorted_tuples(actual_df, "*") == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_keeps_first_row_per_group(spark):
    text = generate_text(7, 4_000)
    docs = create_df(
        spark,
        [
            (5, text),
            (5, text),
            (6, text + " more"),
            (7, generate_text(8, 50)),
            (8, None),
            (9, " "),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(5,), (7,), (8,)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [])).count() == 0
