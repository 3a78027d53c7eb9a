"""Exact nearest neighbours over sparse non-negative vectors, using a block-max inverted index."""

from __future__ import annotations

import numpy as np

from lanewise.llm.arrays import RaggedArray, concat_ranges

# Round scores so that floating-point summation order does not affect tie-breaking.
_DECIMAL_PLACES = 12


class BlockMaxIndex:
    """Posting lists segmented every ``block_size`` vectors, with each segment's maximum weight.

    The maxima give an upper bound on the score of any vector in a block (Ding and Suel, 2011). A
    search scans blocks by descending upper bound, and stops once no remaining block can contribute
    to the top k.
    """

    def __init__(
        self,
        terms: RaggedArray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ):
        self._blocks = -(-len(terms) // block_size)
        term_order = np.argsort(terms.values, kind="stable")
        self._vectors = terms.owners[term_order]
        self._weights = weights[term_order]
        term_ids = terms.values[term_order]
        block_ids = self._vectors // block_size
        starts = np.flatnonzero(
            np.diff(term_ids * self._blocks + block_ids, prepend=-1)
        )
        segments = RaggedArray(self._weights, np.append(starts, len(term_ids)))
        self._piece_starts = starts
        self._piece_sizes = segments.sizes
        self._piece_blocks = block_ids[starts]
        self._piece_maxima = segments.reduce(np.maximum)
        self._first_pieces = np.searchsorted(term_ids[starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors by dot product, highest first.

        Ties are broken by lowest index. Vectors that share no term with the query are excluded.
        """
        counts = self._first_pieces[terms + 1] - self._first_pieces[terms]
        segments = concat_ranges(self._first_pieces[terms], counts)
        query_weights = np.repeat(weights, counts)
        block_ids = self._piece_blocks[segments]
        upper_bounds = np.bincount(
            block_ids, query_weights * self._piece_maxima[segments], self._blocks
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[block_ids]

        top_ids = np.empty(0, int)
        scores = np.empty(0)
        n_scanned = 0
        while n_scanned < self._blocks:
            if (
                len(top_ids) == k
                and upper_bounds[block_order[n_scanned]] + 10.0**-_DECIMAL_PLACES
                < scores[-1]
            ):
                break
            in_batch = (block_ranks >= n_scanned) & (block_ranks < 2 * n_scanned + k)
            vector_ids, dot_products = self._products(
                segments[in_batch], query_weights[in_batch]
            )
            top_ids = np.append(top_ids, vector_ids)
            scores = np.append(scores, dot_products)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            n_scanned = 2 * n_scanned + k
        return top_ids, scores

    def _products(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._piece_sizes[segments]
        postings = concat_ranges(self._piece_starts[segments], sizes)
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        dot_products = np.bincount(
            inverse, self._weights[postings] * np.repeat(query_weights, sizes)
        )
        return vector_ids, dot_products.round(_DECIMAL_PLACES)
