"""Tests for rule-based URL filtering with a boosted-tree fallback. All URLs are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import col, when

from panelcast.llm import queries, queries_sql
from panelcast.llm.boosting import BoostedTrees
from panelcast.llm.url_filter import UrlModel, classify_urls, label_by_host_words
from panelcast.session import create_local_table
from tests.llm.corpora import generate_text, count_rows, count_sql_rows


def test_longest_matching_rule_takes_precedence(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    expected = count_sql_rows(corpus_dir, "pages", queries_sql.URL_RULE_VERDICTS_SQL)
    assert count_rows(rule_verdicts_df.drop("block_score")) == expected
    for row in verdicts_df.where("rule IS NULL").collect():
        assert row.verdict == ("block" if row.block_score > 0.5 else "allow")


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.5) != (features[:, 2] > 0)).astype(int)
    model = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_classifies_unseen_hosts_by_url_features(spark):
    rng = random.Random(0)

    def generate_url(page_id: int) -> str:
        name = generate_text(page_id, 1).strip(".")
        if page_id % 4:
            return f"https://{name}.{rng.choice(['com', 'org'])}/{name}/{page_id}.html"
        return rng.choice(
            [
                f"https://{rng.getrandbits(48):x}.com/{name}/{page_id}.html",
                f"https://{name}.top/{name}/{page_id}.html",
                f"https://{name}.org/{name}/{page_id}.exe",
                f"https://{name}.com/{name}?a=1&b=2&c={page_id}",
            ]
        )

    rows = [
        (page_id, generate_url(page_id), int(page_id % 4 == 0))
        for page_id in range(1500)
    ]
    pages_df = create_local_table(spark, rows, "page_id long, url string, label int")
    model = UrlModel.fit(pages_df.where("page_id < 1000"))
    predictions = classify_urls(pages_df.where("page_id >= 1000"), model).collect()
    assert (
        np.mean(
            [(row.verdict == "block") == (row.page_id % 4 == 0) for row in predictions]
        )
        > 0.97
    )


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = [
        "http://free-bets.example.com/",
        "http://alphabets.example.com/casino",
        None,
    ]
    labels_df = label_by_host_words(create_local_table(spark, zip(urls), "url string"))
    assert [row.label for row in labels_df.collect()] == [1, 0, 0]
