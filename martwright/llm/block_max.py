"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Examples are partitioned into blocks by ID. Each term stores its postings and its maximum weight per
block (Ding and Suel, 2011). These give an upper bound on the scores in a block, so a search scans
blocks in descending bound order and stops when no remaining block can enter the top k.
"""

import numpy as np

from martwright.llm.words import run_start_mask, concat_ranges

# Round scores before comparing them so that floating-point summation order cannot break ties.
_DECIMAL_PLACES = 9


class BlockMaxIndex:
    """Inverted index over the non-zero ``weights`` of a sparse example-by-term matrix."""

    def __init__(
        self,
        example_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 32,
    ):
        order = np.lexsort((example_ids, term_ids))
        self._examples = example_ids[order]
        self._weights = weights[order]
        term_ids = term_ids[order]
        block_ids = self._examples // block_size
        # A run contains the postings for one term within one block.
        starts = np.flatnonzero(run_start_mask(term_ids) | run_start_mask(block_ids))
        self._run_starts = starts
        self._run_lengths = np.diff(starts, append=len(term_ids))
        self._run_blocks = block_ids[starts]
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_runs = np.searchsorted(term_ids[starts], np.arange(term_count + 1))

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` examples by positive dot product.

        Results are sorted by descending score, with ties broken by the lower ID.
        """
        run_counts = self._first_runs[term_ids + 1] - self._first_runs[term_ids]
        runs = concat_ranges(self._first_runs[term_ids], run_counts)
        query_weights = np.repeat(weights, run_counts)
        block_ids = self._run_blocks[runs]
        upper_bounds = np.bincount(block_ids, query_weights * self._run_maxima[runs])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 8
        while len(pending_blocks):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[block_ids]
            lengths = self._run_lengths[runs[run_mask]]
            postings = concat_ranges(self._run_starts[runs[run_mask]], lengths)
            products = (
                np.repeat(query_weights[run_mask], lengths) * self._weights[postings]
            )
            candidate_ids, inverse = np.unique(
                self._examples[postings], return_inverse=True
            )
            top_ids = np.concatenate([top_ids, candidate_ids])
            scores = np.concatenate(
                [scores, np.bincount(inverse, products).round(_DECIMAL_PLACES)]
            )
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMAL_PLACES
                ]
        return top_ids, scores
