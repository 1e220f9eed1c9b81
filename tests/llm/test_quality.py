"""Tests for the quality classifier and for site-level score shrinkage by sample size."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from panelcast.llm import queries
from panelcast.llm.boosting import BoostedTrees, Tree
from panelcast.llm.quality import fit_quality_classifier, score_quality
from panelcast.llm.urls import extract_host, extract_section
from panelcast.session import create_local_table
from panelcast.sources.tables import read_table_by_name
from tests.llm.corpora import read_rows

BAD, UNCLEAR, GOOD = "a", "a b", "a b c"
# Predicts probabilities 0.1, 0.5 and 0.9 for BAD, UNCLEAR and GOOD, based on word count.
LENGTH_BASED_MODEL = BoostedTrees(
    0.0,
    (Tree(np.zeros(3, int), np.array([1.5, 0, 2.5]), np.log([1 / 9, 1 / 9, 1, 9])),),
)


def score_ambiguous_pages(spark, texts_by_site: dict[str, list[str]]) -> dict:
    pages = [
        (f"http://{site}page", text)
        for site, texts in texts_by_site.items()
        for text in texts
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs_df = create_local_table(spark, rows, "doc_id long, url string, text string")
    scored_df = score_quality(
        docs_df,
        LENGTH_BASED_MODEL,
        extract_host(col("url")),
        extract_section(col("url")),
    )
    return {
        row.host + row.path: row
        for row in scored_df.where("text_score = 0.5").collect()
    }


def test_predicts_held_out_labels(spark, medium_dir):
    docs_df = read_table_by_name(spark, medium_dir, "documents")
    labels_df = read_table_by_name(spark, medium_dir, "labels").withColumn(
        "label", col("quality")
    )
    classifier = fit_quality_classifier(docs_df, labels_df.where("doc_id % 3 > 0"))
    scored_df = score_quality(docs_df, classifier, col("source"), col("lang"))
    held_out_df = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("label").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.15


def test_sparse_sites_shrink_toward_host_and_corpus_priors(spark, tight_limits):
    scored = score_ambiguous_pages(
        spark,
        {
            "good/a/": [GOOD] * 200 + [UNCLEAR],
            "good/b/": [GOOD] * 40 + [BAD] * 10 + [UNCLEAR],
            "good/new/": [UNCLEAR],
            "bad/a/": [BAD] * 200 + [UNCLEAR],
            "bad/b/": [BAD] * 41 + [GOOD] * 10,
            "sparse/a/": [GOOD, UNCLEAR],
            "new/a/": [UNCLEAR],
        },
    )
    expected_order = [
        "bad/a/",
        "new/a/",
        "sparse/a/",
        "good/b/",
        "good/new/",
        "good/a/",
    ]
    assert sorted(scored, key=lambda site: scored[site].score) == expected_order
    assert scored["new/a/"].score == pytest.approx(0.5)
    assert scored["good/new/"].path_posterior == pytest.approx(
        scored["good/new/"].host_posterior
    )
    assert scored["good/a/"].score == pytest.approx(0.9, abs=0.01)
    assert scored["good/a/"].keep and not scored["bad/a/"].keep


def test_sampling_noise_between_sites_does_not_change_scores(spark):
    texts_by_site = {f"host{i}/a/": [GOOD, BAD] * 10 + [UNCLEAR] for i in range(6)}
    texts_by_site["host0/a/"] += [GOOD]
    for row in score_ambiguous_pages(spark, texts_by_site).values():
        assert row.score == pytest.approx(0.5, abs=1e-4)


def test_scores_every_row_and_rejects_blank_texts(spark, corpus_dir):
    input_rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    scored_rows = queries.quality_scores(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert all(
        0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in scored_rows
    )
    blank_ids = {
        doc_id for doc_id, text in input_rows if not (text or "").encode().split()
    }
    assert all(row.score == 0 for row in scored_rows if row.doc_id in blank_ids)
