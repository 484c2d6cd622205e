"""MaxScore (Turtle and Flood, 1995) for inner products of integer vectors, on one shard.

Each dimension is a term whose posting list stores the rows' components as impacts. Once a query has
``k`` results, their lowest score becomes the threshold. The terms with the smallest score bounds
are *non-essential* as long as their combined bound stays below that threshold. Only the essential
terms' lists are traversed. Non-essential lists are probed in descending order of bound, and only
for rows that can still reach the threshold.

Impacts may be negative, so a term's bound is its maximum contribution, floored at zero. Dense
vectors never have all their components at an extreme, so the combined bound of several terms is
also capped by the Cauchy-Schwarz bound.
"""

from math import ceil, inf

import numpy as np

MAX_SCORE = 2**63 - 1

# Bounds are computed in doubles and then widened by this factor. Scores are exact integers.
_ROUNDING_FACTOR = 1 + 1e-9
# Pruning rows that cannot reach the threshold costs more than probing a dense list for them.
_PROBES_PER_PRUNE = 4


def _narrowest_int_type(max_magnitude: float) -> type:
    """Return the narrowest integer type that holds ``max_magnitude`` with one bit of headroom."""
    return (
        np.int32
        if max_magnitude < 2.0**30
        else np.int64 if max_magnitude < 2.0**62 else object
    )


class Postings:
    """Posting list for one dimension: its nonzero rows and their impacts.

    If at least half the rows are nonzero, the list is stored densely, without row indices.
    """

    def __init__(self, column: np.ndarray):
        rows = np.flatnonzero(column)
        self.is_dense = 2 * len(rows) >= len(column)
        self.rows = slice(None) if self.is_dense else rows
        if (dtype := _narrowest_int_type(np.abs(column).max())) is object:
            self.impacts = np.array([int(value) for value in column[self.rows]], object)
        else:
            self.impacts = column[self.rows].astype(dtype)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the impacts for the given rows. The posting list must not be empty."""
        if self.is_dense:
            return self.impacts.take(rows)
        positions = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return self.impacts[positions] * (self.rows[positions] == rows)


class IndexShard:
    """An inverted index over an integer-valued matrix with one row per id.

    ``n_read`` counts the postings that searches have traversed or probed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self.n_read = ids, 0
        self._postings = [Postings(column) for column in vectors.T]
        self._lowest = vectors.min(axis=0, initial=0)
        self._highest = vectors.max(axis=0, initial=0)
        with np.errstate(over="ignore"):
            self._longest = np.linalg.norm(vectors, axis=1).max()

    def search(
        self, query: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all rows that score at least ``threshold``."""
        terms, bounds, dtype = self._rank_terms(query[: len(self._postings)])
        weighted_postings = [(int(query[term]), self._postings[term]) for term in terms]
        n_nonessential = int(bounds.searchsorted(threshold))

        scores = np.zeros(len(self._ids), dtype)
        for weight, postings in weighted_postings[n_nonessential:]:
            scores[postings.rows] += weight * postings.impacts.astype(dtype, copy=False)
            self.n_read += len(postings.impacts)

        rows = np.arange(len(scores))
        for n_probed, position in enumerate(reversed(range(n_nonessential))):
            weight, postings = weighted_postings[position]
            if n_probed % _PROBES_PER_PRUNE == 0 or not postings.is_dense:
                competitive = np.flatnonzero(
                    scores >= threshold - ceil(bounds[position])
                )
                rows = rows.take(competitive)
                scores = scores.take(competitive)
            if not len(rows):
                break
            scores += weight * postings.probe(rows).astype(dtype, copy=False)
            self.n_read += len(rows)

        hits = np.flatnonzero(scores >= threshold)
        scores = (
            scores[hits].clip(-MAX_SCORE, MAX_SCORE)
            if dtype is object
            else scores[hits]
        )
        return self._ids[rows[hits]], scores.astype(np.int64)

    def _rank_terms(self, query: np.ndarray) -> tuple[list[int], np.ndarray, type]:
        """Return the terms by ascending bound, their cumulative bounds and the score dtype."""
        with np.errstate(over="ignore", invalid="ignore"):
            extremes = (
                query * self._lowest[: len(query)],
                query * self._highest[: len(query)],
            )
            term_bounds = np.maximum(*extremes)
            score_ranges = np.abs(extremes[1] - extremes[0])
            terms = np.flatnonzero(score_ranges)
            terms = terms[term_bounds[terms].argsort()]
            norm_bounds = np.sqrt(np.cumsum(query[terms] ** 2)) * self._longest
            bounds = (
                np.fmin(np.cumsum(term_bounds[terms]), norm_bounds) * _ROUNDING_FACTOR
            )
            return terms.tolist(), bounds, _narrowest_int_type(score_ranges.sum())


class TopK:
    """Tracks the top ``k`` rows for one query across visited shards, by descending score."""

    def __init__(self, query: np.ndarray, k: int, query_id: int | None = None):
        self._query = query
        self._k = k
        self._own_id = query_id
        self.ids = self.scores = np.empty(0, np.int64)

    def visit(self, shard: IndexShard) -> None:
        """Merge a shard's results. A row tied with the k-th result displaces it if its id is lower."""
        has_threshold = len(self.ids) == self._k and self.scores[-1] > -MAX_SCORE
        ids, scores = shard.search(
            self._query, int(self.scores[-1]) if has_threshold else -inf
        )
        if (is_not_self := ids != self._own_id).any():
            ids = np.concatenate([self.ids, ids[is_not_self]])
            scores = np.concatenate([self.scores, scores[is_not_self]])
            top_indices = np.lexsort((ids, -scores))[: self._k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]


def prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop duplicate vectors that cannot rank in any query's top ``k``. Input must not be empty.

    Identical vectors tie for every query. Within a run of them with ascending ids, only the first
    ``k + 1`` ids are needed (one may be the query's own), and only the first ``k`` rows per id.
    """

    def offset_from_start(counts: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        return counts - np.maximum.accumulate(counts * is_start)

    is_run_start = np.append(
        True, (vectors[1:] != vectors[:-1]).any(axis=1) | (ids[1:] < ids[:-1])
    )
    is_id_start = is_run_start | np.append(True, ids[1:] != ids[:-1])
    n_smaller_ids = offset_from_start(np.cumsum(is_id_start), is_run_start)
    keep_mask = (n_smaller_ids <= k) & (
        offset_from_start(np.arange(len(ids)), is_id_start) < k
    )
    return ids[keep_mask], vectors[keep_mask]
