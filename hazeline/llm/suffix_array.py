"""Suffix array construction with DC3, the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazeline.llm.arrays import run_start_mask

_COMPARE_BATCH_BYTES = 2**19


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key's 1-based dense rank."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order]))
    return order, ranks


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive symbols. Zero is reserved as the end sentinel."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(int(symbols.max()), size) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = _dense_rank(pairs)[1]

    # Sort the sample positions by their triples, and recurse on the ranks if there are ties.
    # Positions 1 mod 3 extend up to the sentinel, so that a unique rank separates the two halves.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, triple_ranks = _dense_rank(pairs[sample] * base + text[sample + 2])
    if triple_ranks[order[-1]] < len(sample):
        order = _build_suffix_array(triple_ranks)
    is_mod1 = order < (size + 2) // 3
    sample = sample[order]
    if size % 3 == 1:
        sample, is_mod1 = sample[1:], is_mod1[1:]
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # To compare a non-sample suffix with a sample suffix, advance both by one or two symbols.
    # Both then start at sample positions, whose ranks are known.
    def mod1_sort_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * base + rank[positions + 1]

    def mod2_sort_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * base + rank[positions + 2]

    non_sample = 3 * np.argsort(mod1_sort_key(np.arange(0, size, 3)))
    merge_indices = np.arange(len(non_sample))
    merge_indices += np.searchsorted(
        mod1_sort_key(sample.compress(is_mod1)), mod1_sort_key(non_sample)
    )
    merge_indices += np.searchsorted(
        mod2_sort_key(sample.compress(~is_mod1)), mod2_sort_key(non_sample)
    )
    merged = np.full(size, -1)
    merged[merge_indices] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    return _build_suffix_array(data.astype(np.int64) + 1)


def equals_predecessor(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the sorted suffixes whose first ``length`` bytes match those of the previous suffix."""
    prefixes = sliding_window_view(data, length)
    is_equal = ~run_start_mask(
        *(data[suffixes + probe] for probe in (0, length // 2, length - 1))
    )
    candidates = np.flatnonzero(is_equal)
    for batch in np.array_split(
        candidates, len(candidates) * length // _COMPARE_BATCH_BYTES + 1
    ):
        is_equal[batch] = (
            prefixes[suffixes[batch]] == prefixes[suffixes[batch - 1]]
        ).all(axis=1)
    return is_equal
