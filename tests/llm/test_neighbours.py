"""Test exact probing in Hamming space and search recall against brute-force k-NN."""

from collections import defaultdict

import numpy as np
import pytest

from panelcast.llm import queries
from panelcast.llm.binary_codes import Coder, MultiIndexHashTables, normalize_vectors
from panelcast.llm.neighbours import VectorIndex
from panelcast.session import create_local_table
from tests.llm.corpora import read_rows


def brute_force_knn(rows: list[tuple], k: int = 20) -> dict[int, list[tuple]]:
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    neighbours = {}
    for query_id, query in zip(ids, vectors):
        if query_id % 20 == 0:
            scored = sorted(zip(-(vectors * query).sum(axis=1), ids))
            neighbours[query_id] = [
                (vec_id, -score) for score, vec_id in scored if vec_id != query_id
            ][:k]
    return neighbours


def group_by_query(result_df) -> dict[int, list[tuple]]:
    neighbours = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(actual: dict, expected: dict) -> float:
    assert {query_id: len(rows) for query_id, rows in actual.items()} == dict.fromkeys(
        expected, 20
    )
    return np.mean(
        [
            len(set(actual[query_id]) & set(rows)) / 20
            for query_id, rows in expected.items()
        ]
    )


@pytest.mark.parametrize("count, margin", [(1, 0), (5, 1), (20, 3), (1000, 0)])
def test_probing_returns_all_codes_within_hamming_radius(count, margin):
    codes = np.random.default_rng(0).integers(0, 64, (600, 4), dtype=np.int16)
    tables = MultiIndexHashTables(codes[:500], substring_bits=6)
    for code in codes[490:510]:
        distances = np.bitwise_count(codes[:500] ^ code).sum(axis=1)
        radius = np.sort(distances)[:count][-1] + margin
        assert list(tables.around(code, count, margin)) == list(
            np.flatnonzero(distances <= radius)
        )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = (
        rng.normal(size=(6, 16)).repeat(50, axis=0) + rng.normal(size=(300, 16)) / 4
    )
    learned_rotation = Coder.fit(
        sample, substrings=4, substring_bits=4, seed=0
    ).directions
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(16))
    margins = [
        np.abs(normalize_vectors(sample) @ rotation).mean()
        for rotation in (learned_rotation, random_rotation)
    ]
    assert margins[0] > 1.1 * margins[1]


def test_recall_on_stored_embeddings(spark, medium_dir):
    expected = brute_force_knn(
        read_rows(medium_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        recall(group_by_query(queries.nearest_neighbours(spark, medium_dir)), expected)
        >= 0.95
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_recall_across_multiple_shards_and_blocks(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] + vectors[:1000] / 10
    vectors = normalize_vectors(vectors) * rng.lognormal(
        0, spread_of_lengths, (3000, 1)
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_local_table(
        spark, rows, "vec_id long, embedding array<double>"
    )
    index = VectorIndex.build(embeddings_df, shard_rows=1500)
    actual = group_by_query(
        index.search(embeddings_df.where("vec_id % 20 = 0"), block_rows=60)
    )
    assert index.rows.count() == len(rows)
    assert recall(actual, brute_force_knn(rows)) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, odd_dir):
    input_rows = read_rows(odd_dir, "embeddings", "vec_id", "embedding")
    valid_rows = [row for row in input_rows if row[0] is not None and row[0] < 40]
    assert group_by_query(
        queries.nearest_neighbours(spark, odd_dir)
    ) == brute_force_knn(valid_rows)


def test_empty_input_returns_no_neighbours(spark, empty_dir):
    assert queries.nearest_neighbours(spark, empty_dir).collect() == []
