"""Vectorized block-max WAND (Ding and Suel 2011) over one shard of an inverted index.

WAND sums the score upper bounds of the posting lists whose cursors lag behind, and skips to the
pivot: the first document at which that sum reaches the current k-th best score. The block maxima at
the pivot must also reach that threshold before the cursors are advanced and the document is scored.

Advancing one cursor at a time would cost microseconds per posting in Python. Instead, lists whose
combined bounds cannot reach the threshold are treated as lagging for the whole query, the others
are merged into one leading list, and pivots are found and scored in batches. Pruning is safe: no
document that could be in the top k is skipped.
"""

from typing import NamedTuple

import numpy as np

DOCS_PER_BLOCK = 16

# Lists that cover at least 1 in this many documents are stored densely, so a seek is an array lookup.
_LONG_LIST_GAP = 8
# The upper bounds of lagging lists are loose. Letting them sum to the full threshold makes every
# document a pivot, which costs more than merging a few more lists.
_LAGGING_FRACTION = 0.6


class Hits(NamedTuple):
    """A shard's top documents, their scores, and the number of candidates that were scored."""

    docs: np.ndarray
    scores: np.ndarray
    n_scored: int


class PostingLists:
    """A shard's concatenated posting lists: ``sizes`` per term, ``docs`` and ``scores`` per posting.

    Scores are integer-valued, so sums and bounds are exact regardless of summation order. Ties are
    broken in favour of the document with the lower ``tie_order``.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
        tie_order: np.ndarray,
    ):
        self._sizes = sizes
        self._docs = docs
        self._scores = scores
        self._tie_order = tie_order
        self._ends = np.cumsum(sizes)
        n_blocks = -(-len(tie_order) // DOCS_PER_BLOCK)
        self._n_slots = n_blocks * DOCS_PER_BLOCK

        bounds = np.maximum.reduceat(scores, self._ends - sizes)
        dense_terms = np.flatnonzero(
            (sizes * _LONG_LIST_GAP >= len(tie_order)) & (bounds > 0)
        )
        dense_terms = dense_terms[np.argsort(bounds[dense_terms])]
        self._bounds = bounds[dense_terms]
        self._row_of = np.full(len(sizes), -1)
        self._row_of[dense_terms] = np.arange(len(dense_terms))
        self._by_doc = np.zeros((len(dense_terms), self._n_slots))
        for dense_row, end, size in zip(
            self._by_doc, self._ends[dense_terms], sizes[dense_terms]
        ):
            dense_row[docs[end - size : end]] = scores[end - size : end]
        self._block_max = self._by_doc.reshape(-1, n_blocks, DOCS_PER_BLOCK).max(axis=2)

    def top(self, terms: np.ndarray, k: int, min_score: float = 0) -> Hits:
        """Return the top ``k`` documents by total score over the distinct ``terms``, best first.

        Documents below ``min_score``, the k-th best score found elsewhere, may be pruned.
        """
        rows = self._row_of[terms]
        posting_idx = self._postings_of(terms[rows < 0])
        rows = np.sort(rows[rows >= 0])
        lead_scores = np.asarray(
            np.bincount(
                self._docs[posting_idx], self._scores[posting_idx], self._n_slots
            ),
            float,
        )

        threshold = max(min_score, 1)
        if not min_score and k <= self._n_slots:
            # Any k documents give a valid initial threshold; the top k on rare terms give a high one.
            seed_docs = np.argpartition(-lead_scores, k - 1)[:k]
            threshold = max(
                (lead_scores[seed_docs] + self._seek(rows, seed_docs)).min(), 1
            )
        n_lagging = np.cumsum(self._bounds[rows]).searchsorted(
            _LAGGING_FRACTION * threshold
        )
        lagging = rows[:n_lagging]
        for row in rows[n_lagging:].tolist():
            lead_scores += self._by_doc[row]

        pivots = np.flatnonzero(lead_scores >= threshold - self._bounds[lagging].sum())
        upper_bounds = (
            lead_scores[pivots]
            + self._block_max[lagging].sum(axis=0)[pivots // DOCS_PER_BLOCK]
        )
        docs = pivots[:0]
        scores = lead_scores[:0]
        n_scored = 0
        batch_size = 4 * k
        while len(candidates := np.flatnonzero(upper_bounds >= threshold)):
            batch = pivots[candidates[:batch_size]]
            remaining = candidates[batch_size:]
            docs = np.concatenate([docs, batch])
            scores = np.concatenate(
                [scores, lead_scores[batch] + self._seek(lagging, batch)]
            )
            top_k = np.lexsort((self._tie_order[docs], -scores))[:k]
            docs, scores = docs[top_k], scores[top_k]
            if len(docs) == k:
                threshold = max(threshold, scores[-1])
            pivots = pivots[remaining]
            upper_bounds = upper_bounds[remaining]
            n_scored = n_scored + len(batch)
            batch_size = 2 * batch_size
        return Hits(docs, scores, n_scored)

    def _postings_of(self, terms: np.ndarray) -> np.ndarray:
        sizes = self._sizes[terms]
        posting_idx = np.repeat(self._ends[terms] - np.cumsum(sizes), sizes)
        posting_idx += np.arange(len(posting_idx))
        return posting_idx

    def _seek(self, rows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return each document's score summed over the dense posting lists in ``rows``."""
        return self._by_doc.take(rows[:, None] * self._n_slots + docs).sum(axis=0)
