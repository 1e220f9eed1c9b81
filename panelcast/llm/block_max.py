"""Exact cosine search of sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from panelcast.llm.arrays import concat_ranges

# Rounding error in a block's upper bound must not prune a tie with the k-th result.
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive rows, with the maximum weight of each block.

    The maxima give an upper bound on the score of any row in a block. Blocks are scanned by
    descending bound until no remaining block can change the result. Weights must be positive.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, block_rows: int
    ):
        self.block_rows = block_rows
        self.blocks = int(rows.max(initial=0)) // block_rows + 1
        order = np.lexsort((rows, terms))
        block_ids, self.places = np.divmod(rows[order], block_rows)
        self.weights = weights[order]
        keys = terms[order].astype(np.int64) * self.blocks + block_ids
        self.keys, self.starts, self.sizes = np.unique(
            keys, return_index=True, return_counts=True
        )
        self.maxima = np.maximum.reduceat(self.weights, self.starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their positive dot products. Ties favor the earlier row."""
        starts, stops = np.searchsorted(
            self.keys, np.add.outer([0, 1], terms) * self.blocks
        )
        list_ids = concat_ranges(starts, stops - starts)
        block_ids = self.keys[list_ids] % self.blocks
        query_weights = np.repeat(weights, stops - starts)
        upper_bounds = np.bincount(block_ids, query_weights * self.maxima[list_ids])

        rows, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]:
            if len(rows) == k and upper_bounds[block] + _SCORE_TOLERANCE < scores[-1]:
                break
            in_block = block_ids == block
            sizes = self.sizes[list_ids[in_block]]
            postings = concat_ranges(self.starts[list_ids[in_block]], sizes)
            products = (
                np.repeat(query_weights[in_block], sizes) * self.weights[postings]
            )
            block_scores = np.bincount(self.places[postings], products)
            matched_offsets = np.flatnonzero(block_scores)
            rows = np.concatenate([rows, block * self.block_rows + matched_offsets])
            scores = np.concatenate([scores, block_scores[matched_offsets]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores
