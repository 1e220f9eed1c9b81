"""A mergeable histogram with adaptive resolution.

Up to ``BUCKETS`` distinct values are counted exactly. Beyond that, adjacent values are bucketed
together by ignoring as few low-order bits as possible. The result depends only on the values, not
on partitioning or merge order.

A histogram is a flat array of bucket upper bounds, bucket counts and the number of ignored bits.
"""

import numpy as np

BUCKETS = 512
WIDTH = 2 * BUCKETS + 1


def histogram_of(values: np.ndarray) -> np.ndarray:
    """Build a histogram of the non-NaN values."""
    return _pack_histogram(
        *np.unique(values[~np.isnan(values)] + 0.0, return_counts=True), 0
    )


def merge_histograms(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    bounds, counts = np.hstack(
        [_get_nonempty_buckets(first), _get_nonempty_buckets(second)]
    )
    order = np.argsort(bounds)
    return _pack_histogram(
        bounds[order], counts[order], int(max(first[-1], second[-1]))
    )


def compute_cut_points(histogram: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return the bucket upper bound at each quantile, or all bounds (padded) if they fit."""
    bounds, counts = _get_nonempty_buckets(histogram)
    if len(bounds) <= len(quantiles):
        return np.pad(
            bounds,
            (0, len(quantiles) - len(bounds)),
            constant_values=bounds.max(initial=0.0),
        )
    return bounds[
        np.searchsorted(counts.cumsum(), np.maximum(quantiles * counts.sum(), 1))
    ]


def _get_nonempty_buckets(histogram: np.ndarray) -> np.ndarray:
    buckets = histogram[:-1].reshape(2, BUCKETS)
    return buckets[:, buckets[1] > 0]


def _pack_histogram(
    sorted_values: np.ndarray, counts: np.ndarray, ignored_bits: int
) -> np.ndarray:
    # Adjacent values stay in separate buckets unless their highest differing bit is ignored.
    bits = sorted_values.view(np.uint64)
    bit_diffs = bits[1:] ^ bits[:-1]
    if len(bit_diffs) >= BUCKETS:
        merge_threshold = np.partition(bit_diffs, -BUCKETS)[-BUCKETS]
        ignored_bits = max(ignored_bits, int(merge_threshold).bit_length())
    ends = np.flatnonzero(np.append(bit_diffs >> ignored_bits, 1)[: len(sorted_values)])
    buckets = np.zeros((2, BUCKETS))
    buckets[:, : len(ends)] = sorted_values[ends], np.diff(
        counts.cumsum()[ends], prepend=0
    )
    return np.append(buckets, ignored_bits)
