"""Block-max WAND retrieval from the posting lists of one shard."""

import math

import numpy as np

from newsloom.llm.batches import lengths_to_offsets, concat_ranges

_BLOCK_DOCS = 32
_FIRST_WINDOW_DOCS = 4 * _BLOCK_DOCS
_WINDOW_GROWTH = 10
# Limit on the tail's upper bound, as a fraction of the threshold. A longer tail saves scans but adds pivots.
_TAIL_SHARE = 0.35


class BlockMaxWand:
    """Exact top-k retrieval over (term, document, score) postings, sorted in that order, with integer scores.

    Cursors advance one window of documents at a time so that each step is vectorized. The tail
    consists of the longest posting lists whose maximum scores sum to less than the threshold.
    These cannot produce a hit on their own and are never scanned. The rest are the lead lists.

    A document is a pivot if its lead score plus the tail's upper bound reaches the threshold. The
    tail is probed only for pivots that also pass this test with their block's maximum scores. After
    each window, the threshold is raised to the k-th best score. Ties are broken by `tie_order`.
    """

    def __init__(
        self,
        terms: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
        tie_order: np.ndarray,
    ) -> None:
        self._tie_order = tie_order
        self._n_docs = len(tie_order)
        self._postings = _PostingLists(terms, docs, scores, self._n_docs)
        self._list_lengths = np.bincount(terms)
        self._list_maxima = np.maximum.reduceat(
            scores, lengths_to_offsets(self._list_lengths)[:-1]
        )
        blocks = docs // _BLOCK_DOCS
        offsets = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._block_maxima = _PostingLists(
            terms[offsets],
            blocks[offsets],
            np.maximum.reduceat(scores, offsets),
            _count_blocks(self._n_docs),
        )
        self.fully_scored = 0

    def top(
        self, terms: np.ndarray, k: int, threshold: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents that score at least `threshold`, and their scores."""
        terms = terms[np.argsort(-self._list_lengths[terms])]
        tail_bounds = self._list_maxima[terms].cumsum()
        docs, scores = np.empty(0, np.int64), np.empty(0)
        low = 0
        window_size = self._n_docs if threshold else _FIRST_WINDOW_DOCS
        while low < self._n_docs:
            high = min(low + window_size, self._n_docs)
            hits, hit_scores = self._reaching(
                terms, tail_bounds, low, high, max(threshold, 1.0)
            )
            if len(hits):
                docs = np.concatenate([docs, hits])
                scores = np.concatenate([scores, hit_scores])
                top_indices = np.lexsort([self._tie_order[docs], -scores])[:k]
                docs = docs[top_indices]
                scores = scores[top_indices]
                threshold = scores[-1] if len(docs) == k else threshold
            low = high
            window_size = window_size * _WINDOW_GROWTH
        return docs, scores

    def _reaching(
        self,
        terms: np.ndarray,
        tail_bounds: np.ndarray,
        low: int,
        high: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents in the window [low, high) that score at least `threshold`, and their scores."""
        n_tail = tail_bounds.searchsorted(threshold * _TAIL_SHARE)
        tail_terms = terms[:n_tail]
        tail_bound = tail_bounds[n_tail - 1] if n_tail else 0.0
        lead_scores = self._postings.scan(terms[n_tail:], low, high)
        pivots = np.flatnonzero(lead_scores >= threshold - tail_bound)
        if not len(pivots):
            return pivots, lead_scores[pivots]
        block_bounds = self._block_maxima.scan(
            tail_terms, _count_blocks(low), _count_blocks(high)
        )
        pivots = pivots[
            lead_scores[pivots] + block_bounds[pivots // _BLOCK_DOCS] >= threshold
        ]
        self.fully_scored += len(pivots)
        scores = lead_scores[pivots] + self._postings.probe(tail_terms, pivots + low)
        return pivots[scores >= threshold] + low, scores[scores >= threshold]


class _PostingLists:
    """Scored postings sorted by term, then by `places`, which holds document or block indices."""

    def __init__(
        self, terms: np.ndarray, places: np.ndarray, scores: np.ndarray, n_places: int
    ) -> None:
        self._keys = terms.astype(np.int64) * n_places + places
        self._starts = lengths_to_offsets(np.bincount(terms))
        self._places = places
        self._scores = scores
        self._n_places = n_places

    def scan(self, terms: np.ndarray, low: int, high: int) -> np.ndarray:
        """Sum the scores of `terms` for each document or block in [low, high)."""
        if high - low == self._n_places:
            starts = self._starts[terms]
            stops = self._starts[terms + 1]
        else:
            starts, stops = (
                self._keys.searchsorted(terms * self._n_places + bound)
                for bound in (low, high)
            )
        indices = concat_ranges(starts, stops)
        return np.bincount(
            self._places.take(indices), self._scores.take(indices), high
        )[low:]

    def probe(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Sum the scores of `terms` at each of `places`, using binary search to skip other postings."""
        lookup_keys = terms[:, None] * self._n_places + places
        indices = self._keys[:-1].searchsorted(lookup_keys)
        return (
            self._scores.take(indices) * (self._keys.take(indices) == lookup_keys)
        ).sum(axis=0)


def _count_blocks(n_docs: int) -> int:
    return math.ceil(n_docs / _BLOCK_DOCS)
