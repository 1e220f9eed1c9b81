"""Tests for exact nearest-neighbour search and k-NN toxicity classification."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.block_max import BlockMaxIndex
from panelcast.llm.term_selection import select_discriminative_terms
from panelcast.llm.terms import count_terms
from panelcast.llm.toxicity import score_toxicity
from panelcast.session import create_local_table
from tests.llm.corpora import documents, perturb_text, generate_text, read_rows


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(1, 4, (320, 30)) * (rng.random((320, 30)) < 0.1) / 4
    rows, terms = np.nonzero(vectors[:300])
    index = BlockMaxIndex(rows, terms, vectors[rows, terms], block_rows=8)
    for query in vectors[290:]:
        scores = vectors[:300] @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable") if scores[row] > 0
        ][:k]
        neighbours, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (list(neighbours), list(similarities)) == (
            expected,
            list(scores[expected]),
        )


def test_terms_ignore_case_and_punctuation():
    result = count_terms(pa.array(["«Été», ÉTÉS!no", "", "—"]))
    terms = result.vocabulary.take(result.terms).to_pylist()
    assert dict(zip(terms, result.counts)) == {
        "été": 1,
        "étés": 1,
        "no": 1,
        "été*": 2,
        "étés*": 1,
    }
    assert not len(count_terms(pa.array([""])).terms)


def test_later_selection_passes_find_rare_toxic_term(spark):
    # "Grobnik" and "zwalp" are made-up insults.
    insults = ["grobnik"] * 60 + ["zwalp"] * 2 + [""] * 120
    rows = [
        (int(bool(word)), f"{generate_text(seed)} {word}")
        for seed, word in enumerate(insults)
    ]
    examples_df = create_local_table(spark, rows, "label int, text string")
    single_pass, multi_pass = (
        set(select_discriminative_terms(examples_df, 100, passes).to_pylist())
        for passes in (1, 3)
    )
    assert "grobnik" in single_pass and "zwalp" in multi_pass - single_pass


def test_predicts_held_out_labels(spark, large_dir):
    labels = dict(read_rows(large_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, large_dir).where("held_out").collect()
    toxic, non_toxic = (
        [row for row in scored_rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean([row.predicted for row in toxic]) >= 0.7
    assert np.mean([row.predicted for row in non_toxic]) <= 0.03


def test_scores_every_row(spark, corpus_dir):
    scored_rows = queries.toxicity_scores(spark, corpus_dir).collect()
    doc_ids = read_rows(corpus_dir, "documents", "doc_id")
    assert Counter(row[:1] for row in scored_rows) == Counter(doc_ids)
    for row in scored_rows:
        assert 0 < row.score < 1 and row.predicted == (row.score >= 0.5)
        hash_bucket = zlib.crc32(str(row.doc_id).encode()) % 5
        assert row.held_out == (row.doc_id is not None and hash_bucket == 0)


def test_detects_single_insult_in_long_text_without_near_duplicate_bias(spark):
    # "Grobnik" is a made-up insult.
    toxic = [f"{generate_text(seed)} grobnik{'s' * (seed % 2)}" for seed in range(20)]
    near_duplicates = [
        perturb_text(f"{generate_text(50, 300)} harbour", seed) + " grobnik"
        for seed in range(60)
    ]
    non_toxic = [
        generate_text(seed) + " harbour" * (seed % 20 == 0) for seed in range(100, 300)
    ]
    query_texts = [
        generate_text(1000, 5000) + " GROBNIKING!",
        generate_text(1001) + " harbour",
        None,
        toxic[0],
    ]
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(280)]
    docs_df = documents(spark, [*toxic, *near_duplicates, *non_toxic, *query_texts])
    scored = score_toxicity(
        docs_df, create_local_table(spark, labels, "doc_id long, label int")
    )
    scored = sorted(scored.collect())
    assert [row.score > 0.5 for row in scored[280:]] == [True, False, False, True]
    assert [neighbour.label for neighbour in scored[280].evidence] == [1, 1, 1]
    assert scored[282].evidence == []
    assert scored[283].score == scored[0].score
