"""Test that multi-index hashing finds the same fingerprint groups as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from panelcast.llm import queries
from panelcast.llm.components import connected_components
from panelcast.llm.near_duplicates import (
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from panelcast.session import GROUP_ROWS_SETTING, create_local_table
from tests.llm.corpora import (
    documents,
    perturb_text,
    generate_text,
    count_rows,
    read_rows,
)
from tests.support import settings


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def close_groups(fingerprints, max_distance: int) -> set[frozenset]:
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


def test_duplicate_groups_match_all_pairs_comparison(spark, corpus_dir):
    input_rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    rows = [(doc_id, compute_reference_simhash(text)) for doc_id, text in input_rows]
    expected = Counter()
    for group in close_groups({fingerprint for _, fingerprint in rows}, 3):
        members = [row for row in rows if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        )
    assert count_rows(queries.near_duplicates(spark, corpus_dir)) == expected


@pytest.mark.parametrize("distance, cell_entries", [(3, 2048), (3, 2), (4, 20), (1, 2)])
def test_splitting_oversized_cells_preserves_connectivity(
    spark, distance, cell_entries
):
    rng, unsigned_fingerprints = random.Random(distance), set()
    for bit_range in (range(64), range(32), range(48, 64), range(24, 40)):
        for _ in range(12):
            value = rng.getrandbits(64)
            for _ in range(8):
                unsigned_fingerprints.add(value)
                value ^= sum(
                    1 << bit for bit in rng.sample(bit_range, rng.randint(1, 5))
                )
    unsigned_fingerprints |= {rng.getrandbits(18) for _ in range(100)}
    fingerprints = [(value + 2**63) % 2**64 - 2**63 for value in unsigned_fingerprints]
    fingerprints_df = create_local_table(spark, zip(fingerprints), "fingerprint long")
    fingerprint_by_node = dict(
        fingerprints_df.select(xxhash64("fingerprint"), "fingerprint").collect()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = build_fingerprint_edges(
            fingerprints_df, distance, cell_entries
        ).collect()
    actual = find_connected_components(
        fingerprints,
        [
            (fingerprint_by_node[left], fingerprint_by_node[right])
            for left, right in edges
        ],
    )
    assert actual == close_groups(fingerprints, distance)


@pytest.mark.parametrize("edges_per_task", ["2", "100"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, edges_per_task
):
    nodes = random.Random(0).sample(range(-(10**9), 10**9), 400)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[51:390]),
    ]
    with settings(spark, {GROUP_ROWS_SETTING: edges_per_task}):
        edges_df = create_local_table(
            spark, [*edges, edges[0], (7, 7)], "left long, right long"
        )
        component_ids = dict(connected_components(edges_df).collect())
    assert len(set(component_ids.values())) == 2
    assert find_connected_components(
        nodes, component_ids.items()
    ) == find_connected_components(nodes, edges)


def test_keeps_one_document_per_near_duplicate_group(spark):
    original = generate_text(0, 3000)
    texts = [
        generate_text(1),
        *(perturb_text(original, seed) for seed in range(60)),
        original,
        generate_text(2),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert {row.doc_id for row in groups_df.where("kept").collect()} == {0, 1, 62}
