"""Weighted MinHash signatures and weighted Jaccard similarity.

Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010.
"""

import numpy as np

from wakeline.llm.arrays import GOLDEN_RATIO_64, mix64

_ELEMENT_BATCH_SIZE = 256


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a signature whose per-sample collision probability is the weighted Jaccard similarity."""
    seeds = mix64(np.arange(num_samples, dtype=np.uint64))[:, None]
    sample_indices = np.arange(num_samples)
    min_ranks = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(keys), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        rate, log_scale, phase = _draw_random_variates(mix64(seeds ^ keys[batch]))
        level = np.floor(np.log(weights[batch], dtype=np.float32) / rate + phase)
        rank = log_scale - rate * (level - phase + 1)
        min_indices = rank.argmin(axis=1)
        selected_levels = (
            level[sample_indices, min_indices].astype(np.int64).view(np.uint64)
        )
        is_new_min = rank[sample_indices, min_indices] < min_ranks
        min_ranks[is_new_min] = rank[sample_indices, min_indices][is_new_min]
        signature[is_new_min] = (
            keys[batch][min_indices] + selected_levels * np.uint64(GOLDEN_RATIO_64)
        )[is_new_min]
    return mix64(signature ^ seeds[:, 0])


def _draw_random_variates(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive a Gamma(2, 1) variate, the log of another, and a uniform variate from each hash.

    A Gamma(2, 1) variate is the sum of two exponential variates. The ratio of either one to the sum
    is uniform and independent of the sum, which avoids a fifth draw.
    """
    hash_parts = hashes.view(np.uint16).reshape(*hashes.shape, 4)
    exp1, exp2, exp3, exp4 = (
        -np.log((hash_parts[..., i].astype(np.float32) + 0.5) / 65536) for i in range(4)
    )
    rate = exp1 + exp2
    return rate, np.log(exp3 + exp4), exp1 / rate


class WeightedSets:
    """Non-empty sets stored contiguously, with one row of ``weights`` per weighting scheme.

    ``totals`` also has one row per scheme. A total may exceed the sum of the stored weights, as it
    can include omitted elements that occur in only one set.
    """

    def __init__(
        self,
        keys: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        totals: np.ndarray,
    ):
        unique_keys, self._index = np.unique(keys, return_inverse=True)
        self._size = len(unique_keys)
        self._weights = weights
        self._bounds = bounds
        self._totals = totals
        self._sums = np.add.reduceat(weights, bounds[:-1], axis=1, dtype=np.float64)

    def similar_to(
        self, query_index: int, candidate_mask: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Flag candidates with Jaccard similarity to the query >= ``threshold`` under any weighting."""
        query_slice = slice(*self._bounds[query_index : query_index + 2])
        is_match = np.zeros_like(candidate_mask)
        for weights, sums, totals in zip(
            self._weights, self._sums, self._totals, strict=True
        ):
            pair_totals = totals + totals[query_index]
            max_intersection = np.minimum(sums, sums[query_index])
            if (
                candidate_mask
                & ~is_match
                & (max_intersection / (pair_totals - max_intersection) >= threshold)
            ).any():
                query_weights = np.zeros(self._size, weights.dtype)
                query_weights[self._index[query_slice]] = weights[query_slice]
                min_weights = np.minimum(query_weights[self._index], weights)
                intersection = np.add.reduceat(
                    min_weights, self._bounds[:-1], dtype=np.float64
                )
                is_match |= candidate_mask & (
                    intersection / (pair_totals - intersection) >= threshold
                )
        return is_match
