"""Document quality scoring from text features and host and path priors.

A classifier predicts the probability that each text is high quality. These probabilities are
aggregated by site and fed into a hierarchical beta-binomial model: each path is shrunk toward its
host, and each host toward the corpus mean, with strengths estimated from the between-group
variance. The final score is the classifier's probability with the corpus-wide prior replaced by the
path posterior.
"""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, xxhash64

from panelcast.llm.arrays import matrix_to_lists, lists_to_matrix
from panelcast.llm.boosting import BoostedTrees
from panelcast.llm.labelled import sample_labelled_texts
from panelcast.llm.texts import (
    byte_counts,
    compact_partitions,
    map_texts,
    text_hash,
    to_utf8_bytes,
)
from panelcast.operators.skew import Lookup
from panelcast.session import stage

_SENTENCE_PUNCTUATION = ".,;:?'\""
# Each character class yields one feature: the fraction of the text's bytes in that class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION),
    "\n",
)
_NUM_WORD_FEATURES = 7
_NUM_FEATURES = _NUM_WORD_FEATURES + len(_CHARACTER_CLASSES)
# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e6
_MIN_PROBABILITY = 1e-6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-independent features per text. Column 0 is the word count."""
    counts = byte_counts(texts)
    class_counts = [
        counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]
    ratios = np.column_stack(class_counts) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    return np.hstack(
        [
            np.array([_extract_word_features(text) for text in to_utf8_bytes(texts)]),
            ratios,
        ]
    )


def _extract_word_features(text: bytes) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * _NUM_WORD_FEATURES
    frequencies = Counter(words)
    lines = [line for line in text.splitlines() if line]
    return (
        len(words),
        len(text) / len(words),
        len(words) / len(lines),
        np.log1p(len(frequencies)) / np.log1p(len(words)),
        max(frequencies.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(map(len, set(lines))) / sum(map(len, lines)),
    )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> BoostedTrees:
    """Fit a classifier on up to ``max_examples`` documents, with ``label`` 1 (good) or 0 (bad).

    With no labels, every text gets probability 0.5, so only empty texts are rejected.
    """
    examples = sample_labelled_texts(docs, labels, max_examples)
    sample_key = xxhash64("doc_id", text_hash()).alias("draw")

    def featurize(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_lists(extract_text_features(texts))]

    features_df = map_texts(
        examples, featurize, "features array<double>", carry=["label", sample_key]
    )
    sample = features_df.orderBy("draw").limit(max_examples).toArrow()
    return BoostedTrees.fit(
        lists_to_matrix(sample["features"], _NUM_FEATURES), sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    classifier: BoostedTrees,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each input row and set ``keep`` where ``score`` is at least ``threshold``.

    Returns ``doc_id``, ``text_hash``, ``host``, ``path``, the classifier's ``text_score``,
    ``host_posterior``, ``path_posterior``, ``score`` and ``keep``. For web pages, derive the two
    levels with ``urls.extract_host`` and ``urls.extract_section``. A null host or path forms its
    own group.

    Posteriors are leave-one-out, to avoid counting a row's own text score twice. Null texts and
    texts with no words score 0. Texts are not truncated, duplicate rows each count, and other
    columns are ignored.
    """

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        features = extract_text_features(texts)
        return [np.where(features[:, 0] > 0, classifier.probabilities(features), 0.0)]

    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    carry = ["doc_id", text_hash(), site.alias("site")]
    scored_df = stage(
        compact_partitions(map_texts(docs, score_texts, "text_score double", carry))
    )

    text_score = col("text_score")
    doc_count = (col("text_score") > 0).cast("long")
    aggs = F.sum(doc_count).alias("path_n"), F.sum(text_score).alias("path_sum")
    path_stats = scored_df.groupBy("site").agg(
        *aggs, F.sum(text_score * text_score).alias("squares")
    )
    path_stats = stage(path_stats.withColumn("host_key", struct("site.host")))
    aggs = F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")
    host_lookup = Lookup.of(path_stats.groupBy("host_key").agg(*aggs))
    site_lookup = Lookup.of(
        host_lookup.attach(path_stats, ["host_key"]).drop("host_key")
    )
    global_mean, host_strength, path_strength = _estimate_priors(site_lookup.table)

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = greatest(col(f"{level}_sum") - text_score, lit(0.0))
        return (leave_one_out_sum + strength * prior) / (
            col(f"{level}_n") - doc_count + strength
        )

    host_posterior = posterior_mean("host", lit(global_mean), host_strength)
    path_posterior = posterior_mean("path", host_posterior, path_strength)
    good_weight = text_score * path_posterior / global_mean
    bad_weight = (1 - text_score) * (1 - path_posterior) / (1 - global_mean)
    # Round so that floating-point summation order cannot flip the keep decision.
    score = F.round(good_weight / (good_weight + bad_weight), 9)
    return site_lookup.attach(scored_df, ["site"]).select(
        "doc_id",
        "text_hash",
        "site.*",
        "text_score",
        host_posterior.alias("host_posterior"),
        path_posterior.alias("path_posterior"),
        score.alias("score"),
        (score >= threshold).alias("keep"),
    )


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Return the global mean text score and the host and path prior strengths, in documents.

    A nested ANOVA splits the score variance into document, path and host components. A level's
    prior strength is the variance below that level divided by the level's own variance.
    """
    moments_df = site_stats.where("path_n > 0").selectExpr(
        "sum(path_n) AS n",
        "count(*) AS paths",
        "round(sum(path_n / host_n)) AS hosts",
        "sum(path_sum) AS total",
        "sum(squares) AS by_document",
        "sum(path_sum * path_sum / path_n) AS by_path",
        "sum(path_sum * host_sum / host_n) AS by_host",
        "sum(pow(path_n, 2) / host_n) AS path_sizes_in_hosts",
        "sum(pow(path_n, 2)) AS path_sizes",
        "sum(double(path_n) * host_n) AS host_sizes",
    )
    stats = moments_df.first()
    if not stats.n:
        return 0.5, _STRONGEST, _STRONGEST

    def variance_component(excess: float, weight: float) -> float:
        return max(excess, 0.0) / weight if weight > 1e-6 else 0.0

    def prior_strength(within: float, between: float) -> float:
        return (
            min(max(within / between, _WEAKEST), _STRONGEST)
            if between > 1e-12
            else _STRONGEST
        )

    doc_var = variance_component(
        stats.by_document - stats.by_path, stats.n - stats.paths
    )
    between_paths = (
        stats.by_path - stats.by_host - (stats.paths - stats.hosts) * doc_var
    )
    path_var = variance_component(between_paths, stats.n - stats.path_sizes_in_hosts)
    between_hosts = (
        stats.by_host - stats.total**2 / stats.n - (stats.hosts - 1) * doc_var
    )
    between_hosts -= (stats.path_sizes_in_hosts - stats.path_sizes / stats.n) * path_var
    host_var = variance_component(between_hosts, stats.n - stats.host_sizes / stats.n)
    global_mean = min(
        max(stats.total / stats.n, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY
    )
    return (
        global_mean,
        prior_strength(doc_var + path_var, host_var),
        prior_strength(doc_var, path_var),
    )
