"""Exact maximum inner product search over the annuli of one shard of a pivot-distance index.

An annulus contains vectors whose distances to a pivot lie between two radii. By the triangle
inequality, a query's distance to the annulus is a lower bound on its distance to those vectors.
Since q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, this gives an upper bound on their scores.
"""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance used to loosen the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6


class AnnulusBounds(NamedTuple):
    """The pivot index, inner and outer radius, and maximum vector norm of each annulus."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def gaps(self, radii: np.ndarray) -> np.ndarray:
        """Return query-to-annulus distances, given the query-to-pivot distances `radii`."""
        return np.maximum(np.maximum(self.inner - radii, radii - self.outer), 0)

    def score_bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query, annulus) pair."""
        query_norms = compute_norms(queries)[:, None]
        error_margin = _TOLERANCE * (
            query_norms + self.norm + compute_norms(pivots)[self.pivot]
        )
        min_distances = np.maximum(
            self.gaps(compute_distances(queries, pivots)[:, self.pivot]) - error_margin,
            0,
        )
        triangle_bounds = (
            (1 + _TOLERANCE) * (query_norms**2 + self.norm**2) - min_distances**2
        ) / 2
        return np.minimum(triangle_bounds, (1 + _TOLERANCE) * query_norms * self.norm)


class Shard:
    """Vectors sorted by pivot and radius, split into annuli of at most `annulus_rows` rows."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        annulus_rows: int,
    ):
        pivot_ids, radii = find_nearest_pivots(vectors, pivots)
        order = np.lexsort((radii, pivot_ids))
        rank_in_pivot = np.arange(len(order)) - np.searchsorted(
            pivot_ids[order], pivot_ids[order]
        )
        starts = np.flatnonzero(rank_in_pivot % annulus_rows == 0)
        self._pivots = pivots
        self._rings = AnnulusBounds(
            pivot_ids[order][starts],
            radii[order][starts],
            np.maximum.reduceat(radii[order], starts),
            np.maximum.reduceat(compute_norms(vectors)[order], starts),
        )
        id_sorted_groups = (
            rows[np.argsort(ids[rows])] for rows in np.split(order, starts[1:])
        )
        self._annuli = [(ids[rows], vectors[rows]) for rows in id_sorted_groups]
        self.scores_computed = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k IDs and scores in this shard, exact at or above its threshold.

        Each query visits annuli by descending upper bound and stops once none can reach its k-th
        score. Queries advance together in rounds of growing size to batch matrix multiplications.
        """
        bounds = self._rings.score_bounds(queries, self._pivots)
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), NO_SCORE)
        thresholds = thresholds.copy()
        rank_range = range(1)
        while (
            pending := (ranks >= rank_range.start) & (bounds >= thresholds[:, None])
        ).any():
            pending &= ranks < rank_range.stop
            for annulus in np.flatnonzero(pending.any(axis=0)):
                rows = np.flatnonzero(
                    pending[:, annulus] & (bounds[:, annulus] >= thresholds)
                )
                candidate_scores = self._scores(annulus, query_ids[rows], queries[rows])
                meets_threshold = (
                    candidate_scores.max(axis=1, initial=NO_SCORE) >= thresholds[rows]
                )
                rows = rows[meets_threshold]
                candidate_ids = self._annuli[annulus][0]
                ids[rows], scores[rows] = _merge(
                    ids[rows],
                    scores[rows],
                    candidate_ids,
                    candidate_scores[meets_threshold],
                )
                thresholds[rows] = np.maximum(thresholds[rows], scores[rows, -1])
            rank_range = range(rank_range.stop, 4 * rank_range.stop)
        return ids, scores

    def _scores(
        self, annulus: int, query_ids: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        ids, vectors = self._annuli[annulus]
        # float64 matmul is much faster than int64, and exact as long as every sum is below 2**53.
        fits_float64 = (
            compute_norms(queries).max(initial=0) * self._rings.norm[annulus] < 2**52
        )
        dtype = np.float64 if fits_float64 else np.int64
        scores = (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)
        scores[query_ids[:, None] == ids] = NO_SCORE
        self.scores_computed += scores.size
        return scores


def compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector."""
    return np.linalg.norm(vectors, axis=1)


def compute_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    squared_distances = (
        compute_norms(vectors)[:, None] ** 2
        - 2 * (vectors @ pivots.T)
        + compute_norms(pivots) ** 2
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    pivot_ids = np.empty(len(vectors), np.int32)
    radii = np.empty(len(vectors))
    for start in range(0, len(vectors), 1024):
        rows = slice(start, start + 1024)
        distances = compute_distances(vectors[rows].astype(float), pivots)
        pivot_ids[rows], radii[rows] = distances.argmin(axis=1), distances.min(axis=1)
    return pivot_ids, radii


def _merge(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    sorted_ids: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge an annulus's scores into the running top-k, breaking ties by lowest ID."""
    rows = np.arange(len(scores))
    k = best_ids.shape[1]
    id_columns = [best_ids]
    score_columns = [best_scores]
    for _ in range(min(k, len(sorted_ids))):
        top_indices = scores.argmax(axis=1)
        id_columns.append(sorted_ids[top_indices])
        score_columns.append(scores[rows, top_indices])
        scores[rows, top_indices] = NO_SCORE
    ids = np.column_stack(id_columns)
    scores = np.column_stack(score_columns)
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
