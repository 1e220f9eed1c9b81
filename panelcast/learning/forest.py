"""Train a forest of oblivious regression trees per group, in the stored model format.

MLlib would need separate jobs for every segment and fold. Here one pass over the data adds a level
to every tree of every group: tasks count and sum the target by leaf, feature and quantile bin, and
each tree takes the best split among a random subset of the features. Bins are computed per group
and are independent of partitioning.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from panelcast.learning.histogram import (
    WIDTH,
    compute_cut_points,
    histogram_of,
    merge_histograms,
)
from panelcast.learning.iteration import iterate_until_converged
from panelcast.model import MODEL_TYPE, model_record, to_numeric_matrix
from panelcast.operators.blocks import merge_summaries, summarize_blocks
from panelcast.spec import NUMERIC_INPUTS

# Quantiles for candidate split thresholds. Sales are long-tailed, so the tail gets finer bins.
_QUANTILES = np.concatenate([np.linspace(0.0, 0.9, 19), np.linspace(0.92, 0.995, 8)])
_BINS = len(_QUANTILES) + 1
# Splits whose gains are within this relative tolerance are tied, and the first is chosen.
_GAIN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Forest:
    """Forest hyperparameters. The ``prior_rows`` pseudo-count shrinks a leaf toward its parent."""

    trees: int = 16
    depth: int = 5
    inputs_per_split: int = 8
    prior_rows: float = 5.0
    seed: int = 0

    def fit(self, blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fit ``qty`` per group of cached ``blocks``, returning ``train_rows`` and ``model``."""
        block_stats = summarize_blocks(
            blocks, keys, _compute_block_stats, _merge_block_stats
        )
        initial_states = merge_summaries(
            block_stats, keys, self._stumps, "state string", _merge_block_stats
        )
        fitted = iterate_until_converged(
            blocks, initial_states, keys, self._histograms, self._add_level, self.depth
        )
        state = from_json("state", f"train_rows bigint, model {MODEL_TYPE}")
        return fitted.table.select(*keys, state.alias("state")).select(*keys, "state.*")

    def _stumps(self, stats: np.ndarray, _group: dict) -> Iterator[dict]:
        row_count = stats[0, 0]
        mean = stats[0, 1] / stats[0, 0]
        root = {"splits": [], "leaves": [mean / self.trees]}
        state = {
            "train_rows": int(row_count),
            "edges": [
                compute_cut_points(histogram, _QUANTILES).tolist()
                for histogram in stats[1:]
            ],
            "model": model_record(0.0, trees=[root] * self.trees),
        }
        yield {"state": json.dumps(state)}

    def _candidates(self, state: dict) -> np.ndarray:
        """Sample candidate features for each tree's next split, seeded so all tasks agree."""
        level = len(state["model"]["trees"][0]["splits"])
        draws = np.random.default_rng([self.seed, level]).random(
            (self.trees, len(NUMERIC_INPUTS))
        )
        return draws.argsort(axis=1)[:, : self.inputs_per_split]

    def _histograms(self, rows: pa.RecordBatch, state: dict) -> np.ndarray:
        """Compute row counts and target sums by tree, candidate feature, leaf and bin."""
        features = to_numeric_matrix(rows, NUMERIC_INPUTS)
        sales = rows["qty"].to_numpy()
        features[np.isnan(features)] = -np.inf
        bins = [
            np.searchsorted(edges, features[:, i])
            for i, edges in enumerate(state["edges"])
        ]
        trees = state["model"]["trees"]
        candidates = self._candidates(state)
        cell_count = len(trees[0]["leaves"]) * _BINS
        histograms = np.empty((2, *candidates.shape, cell_count))
        for tree_idx, tree in enumerate(trees):
            leaf_offsets = np.zeros(len(sales), dtype=np.intp)
            for level, split in enumerate(tree["splits"]):
                is_above = (
                    features[:, NUMERIC_INPUTS.index(split["feature"])]
                    > split["threshold"]
                )
                leaf_offsets += is_above * (_BINS << level)
            for candidate_idx, feature_idx in enumerate(candidates[tree_idx]):
                cells = leaf_offsets + bins[feature_idx]
                histograms[0, tree_idx, candidate_idx] = np.bincount(
                    cells, minlength=cell_count
                )
                histograms[1, tree_idx, candidate_idx] = np.bincount(
                    cells, sales, cell_count
                )
        return histograms.reshape(2, *candidates.shape, -1, _BINS)

    def _add_level(self, state: dict, histograms: np.ndarray) -> tuple[dict, bool]:
        trees = state["model"]["trees"]
        candidates = self._candidates(state)
        for tree_idx, tree in enumerate(trees):
            parents = np.array(tree["leaves"]) * self.trees
            left_stats = histograms[:, tree_idx].cumsum(axis=-1)
            # Axes: split side, candidate feature, leaf, bin edge.
            counts, sums = np.stack(
                [left_stats, left_stats[..., -1:] - left_stats], axis=1
            )[..., :-1]
            residuals = sums - counts * parents[:, None]
            deltas = residuals / (counts + self.prior_rows)
            gains = (deltas * residuals).sum(axis=(0, 2))
            candidate_idx, edge = np.argwhere(
                gains >= (1 - _GAIN_TOLERANCE) * gains.max()
            )[0]
            feature_idx = candidates[tree_idx, candidate_idx]
            split = {
                "feature": NUMERIC_INPUTS[feature_idx],
                "threshold": state["edges"][feature_idx][edge],
            }
            tree["splits"].append(split)
            tree["leaves"] = (
                ((parents + deltas[:, candidate_idx, :, edge]) / self.trees)
                .ravel()
                .tolist()
            )
        return state, len(trees[0]["splits"]) == self.depth


def _compute_block_stats(rows: pa.RecordBatch, _context: dict) -> np.ndarray:
    """Return the row count and qty sum in row 0, followed by one histogram row per feature."""
    totals = np.pad([len(rows), rows["qty"].to_numpy().sum()], (0, WIDTH - 2))
    return np.vstack(
        [totals, *map(histogram_of, to_numeric_matrix(rows, NUMERIC_INPUTS).T)]
    )


def _merge_block_stats(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.vstack(
        [first[0] + second[0], *map(merge_histograms, first[1:], second[1:])]
    )
