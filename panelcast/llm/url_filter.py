"""Allow or block pages by URL using rules, falling back to boosted trees when no rule matches."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.arrays import lists_to_matrix
from panelcast.llm.boosting import BoostedTrees
from panelcast.llm.labelled import sample_labels
from panelcast.llm.texts import byte_counts
from panelcast.llm.urls import extract_host, extract_query_string, extract_path
from panelcast.operators.skew import Lookup

ALLOW, BLOCK = "allow", "block"
# Words in a host name that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "bet",
    "bets",
    "betting",
    "casino",
    "poker",
    "slots",
    "adult",
    "escort",
    "porn",
    "xxx",
    "pharma",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "tracker",
    "malware",
    "phishing",
    "spam",
    "warez",
)
_SUFFIXES = ("top_domain", "domain", "extension")
_FOLDS = 5
# Pseudo-count for smoothing a suffix's block rate toward the global rate.
_PRIOR_URLS = 10


@dataclass(frozen=True)
class Rule:
    """A rule matching ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")


def match_longest_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    host = concat(lit("."), extract_host(url))
    path = extract_path(url)
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        is_match = host.endswith(f".{rule.host}") & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        best_match = best_match.when(
            is_match, struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return best_match


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate seed labels for an unlabelled crawl: 1 if the host contains any of ``words``."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    return pages.select(
        "url", extract_host(col("url")).rlike(pattern).cast("int").alias("label")
    )


@dataclass(frozen=True)
class SuffixStatistics:
    """Total and blocked counts of labelled URLs per domain and file extension.

    Features use out-of-fold target encoding: URLs are hashed into folds, and each URL is encoded
    from the other folds only. This prevents label leakage in both training and scoring.
    """

    counts: Lookup
    total: int
    block_rate: float

    @classmethod
    def of(cls, labelled: DataFrame) -> "SuffixStatistics":
        label = col("label").try_cast("int")
        suffixes = array(*_extract_suffixes(col("url")))
        suffix_labels = labelled.where(label.isin(0, 1)).select(
            explode(suffixes).alias("suffix"),
            _assign_fold().alias("fold"),
            label.alias("label"),
        )

        def sum_out_of_fold(value: Column) -> Column:
            out_of_fold = (
                when(col("fold") != fold, value).otherwise(0) for fold in range(_FOLDS)
            )
            return array(*map(F.sum, out_of_fold))

        counts = suffix_labels.groupBy("suffix").agg(
            count("*").alias("urls"),
            F.sum("label").alias("blocked_urls"),
            sum_out_of_fold(lit(1)).alias("seen"),
            sum_out_of_fold(col("label")).alias("blocked"),
        )
        counts = Lookup.of(counts)
        url_count, blocked_count = counts.table.select(
            F.sum("urls"), F.sum("blocked_urls")
        ).first()
        total, block_rate = (
            (url_count // len(_SUFFIXES), blocked_count / url_count)
            if url_count
            else (1, 0.0)
        )
        return cls(counts.select("suffix", "seen", "blocked"), total, block_rate)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column derived from ``url``, with all features except entropies."""
        seen, blocked = (
            coalesce(get(name, _assign_fold()), lit(0)) for name in ("seen", "blocked")
        )
        smoothed_rate = (blocked + _PRIOR_URLS * self.block_rate) / (seen + _PRIOR_URLS)
        extended_features = concat("features", array(seen / self.total, smoothed_rate))
        features_df = df.withColumn("features", _extract_lexical_features(col("url")))
        for suffix in _extract_suffixes(col("url")):
            keyed_df, join_keys_df = (
                table.withColumn("suffix", suffix) for table in (features_df, df)
            )
            joined_df = self.counts.attach(
                keyed_df, ["suffix"], "left", keys_from=join_keys_df
            )
            features_df = joined_df.select(
                *df.columns, extended_features.alias("features")
            )
        return features_df


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    suffixes: SuffixStatistics

    @classmethod
    def fit(cls, labelled: DataFrame, max_examples: int = 20_000) -> "UrlModel":
        """Train on rows with a ``url`` and a ``label``, 1 for "block" and 0 for "allow".

        Suffix statistics use all rows, while the trees are trained on at most ``max_examples``.
        """
        suffix_stats = SuffixStatistics.of(labelled)
        sample = suffix_stats.describe(sample_labels(labelled, "url", max_examples))
        table = (
            sample.withColumn("host", extract_host(col("url"))).toArrow().sort_by("url")
        )
        return cls(
            BoostedTrees.fit(_build_feature_matrix(table), table["label"].to_numpy()),
            suffix_stats,
        )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest rule matching ``url`` sets the verdict. If none matches, a page is blocked when the
    model's score exceeds 0.5, which never happens for a model trained without labels. A null, empty
    or malformed URL has an empty host and path and falls back to the model. URLs are never
    truncated, duplicate rows are preserved, and other columns are ignored.
    """
    url, trees = col("url"), model.trees
    derived_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "fit": match_longest_rule(url, rules),
    }
    parsed_df = pages.select(
        "page_id", coalesce(url, lit("")).alias("url")
    ).withColumns(derived_cols)
    passthrough_cols = ["page_id", *derived_cols]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(trees.probabilities(_build_feature_matrix(batch)))
            yield batch.select(passthrough_cols).append_column("block_score", scores)

    schema = parsed_df.select(passthrough_cols).schema.add("block_score", "double")
    scored_df = model.suffixes.describe(parsed_df).mapInArrow(score_batches, schema)
    model_verdict = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_score"
    )


def _assign_fold() -> Column:
    return pmod(xxhash64("url"), lit(_FOLDS)).cast("int")


def _extract_suffixes(url: Column) -> list[Column]:
    """Extract the top-level domain, second-level domain and file extension, prefixed by type."""
    host, path = extract_host(url), extract_path(url)
    extension = lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1))
    values = (substring_index(host, ".", -1), substring_index(host, ".", -2), extension)
    return [concat(lit(f"{kind}:"), value) for kind, value in zip(_SUFFIXES, values)]


def _extract_lexical_features(url: Column) -> Column:
    """Compute lengths, digit ratios, depth, and parameter, label and special character counts."""
    host = extract_host(url)
    path = extract_path(url)
    query = extract_query_string(url)

    def count_matches(part: Column, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def digit_ratio(part: Column) -> Column:
        return count_matches(part, "[0-9]") / greatest(length(part), lit(1))

    features = [
        *map(length, (url, host, path, query)),
        *map(digit_ratio, (url, host, path)),
        count_matches(path, "[^/]+"),
        count_matches(query, "[^&]+"),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(url, "[^A-Za-z0-9/.:]"),
        array_max(transform(split(host, r"\."), length)),
    ]
    return array(*[feature.cast("double") for feature in features])


def _build_feature_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    features = batch["features"]
    num_features = len(features[0]) if len(features) else 1
    entropies = [_entropy(byte_counts(batch[name])) for name in ("url", "host")]
    return np.column_stack([lists_to_matrix(features, num_features), *entropies])


def _entropy(counts: np.ndarray) -> np.ndarray:
    """Compute the Shannon entropy, in bits per byte, of each row of byte counts."""
    row, byte = np.nonzero(counts)
    probabilities = counts[row, byte] / counts.sum(axis=1)[row]
    return np.bincount(row, -probabilities * np.log2(probabilities), len(counts))
