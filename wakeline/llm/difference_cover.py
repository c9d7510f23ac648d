"""Suffix array construction using the difference cover {1, 2} modulo 3 (the DC3 algorithm).

Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006.
"""

import numpy as np

_KEY_BITS = 63
_DIRECT_SORT_SYMBOLS = 64


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Symbols must be positive."""
    size = len(symbols)
    if size <= _DIRECT_SORT_SYMBOLS:
        symbol_list = symbols.tolist()
        return np.array(
            sorted(range(size), key=lambda start: symbol_list[start:]), np.int64
        )
    text = np.zeros(size + 5, np.int64)
    text[:size] = symbols
    return _merge_nonsample_suffixes(text, size, _sort_sample_suffixes(text, size))


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on ties."""
    # The first residue class always ends in a padded triple, which separates the two when recursing.
    residue_classes = ((1, size + 1), (2, size))
    sample = np.concatenate(
        [np.arange(start, stop, 3) for start, stop in residue_classes]
    )
    first, second, third = (
        np.concatenate(
            [
                text[start + offset : stop + offset : 3]
                for start, stop in residue_classes
            ]
        )
        for offset in range(3)
    )
    order, triples = _sort(_pair_sort_key(_pair_sort_key(first, second), third))
    is_new_triple = np.concatenate([[True], triples[1:] != triples[:-1]])
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = is_new_triple.cumsum()
        order = suffix_array(triple_ranks)
    # Skip the empty suffix, which sorts first if it was sampled.
    return sample[order[int(size % 3 == 1) :]]


def _merge_nonsample_suffixes(
    text: np.ndarray, size: int, sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted sample.

    A non-sample suffix and a sample suffix both reach sample positions after one or two symbols,
    so they can be compared using only those symbols and the ranks of the suffixes that follow.
    """
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    pair_keys = _pair_sort_key(text[: size + 1], rank[1 : size + 2])
    triple_keys = _pair_sort_key(text[:size], pair_keys[1:])

    order, nonsample_keys = _sort(pair_keys[:size:3])
    nonsample = 3 * order
    is_mod1 = np.zeros(size, bool)
    is_mod1[1::3] = True
    is_mod1 = is_mod1[sample]
    merge_indices = np.arange(len(nonsample))
    merge_indices += np.searchsorted(
        pair_keys[sample.compress(is_mod1)], nonsample_keys
    )
    merge_indices += np.searchsorted(
        triple_keys[sample.compress(~is_mod1)], triple_keys[nonsample]
    )

    merged = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    is_sampled[merge_indices] = False
    merged[merge_indices] = nonsample
    merged[np.flatnonzero(is_sampled)] = sample
    return merged


def _pair_sort_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack each ``(high, low)`` pair into one integer that preserves the sort order."""
    if _max_bit_length(high) + _max_bit_length(low) > _KEY_BITS:
        high, low = (np.unique(part, return_inverse=True)[1] for part in (high, low))
    return high << _max_bit_length(low) | low


def _sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Sorting packed keys is much faster than argsort."""
    index_bits = len(keys).bit_length()
    if _max_bit_length(keys) + index_bits > _KEY_BITS:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max()).bit_length()
