"""Minimizers (Roberts et al., 2004): assign each byte window a key that adjacent windows usually share.

A window's key is the minimum hash of its fixed-length substrings. It depends only on the window's
bytes, so identical windows have the same key regardless of position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hazeline.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64,
    mix64,
    find_runs,
)

_WINDOW_BATCH_SIZE = 2**15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with the same ``key``. ``anchors`` counts each run's distinct minimizer positions."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    anchors: np.ndarray


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    )
    while width < length:
        step = min(width, length - width)
        left = hashes[:-step] * GOLDEN_RATIO_64
        hashes = (left ^ (left >> 29)) + hashes[step:]
        width += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window. Compares high bits only; ties go to the leftmost."""
    index_mask = np.uint64(2**24 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & index_mask).view(np.int64)


def iter_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, num_candidates: int
) -> Iterator[MinimizerRuns]:
    """Yield runs covering every ``length``-byte window that lies within a single text, as delimited by ``offsets``.

    Each window selects its key from ``num_candidates`` substrings. Fewer candidates mean longer
    substrings, which give more selective keys but shorter runs.
    """
    for batch_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_substrings(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1],
            length - num_candidates + 1,
        )
        positions = _sliding_argmin(hashes, num_candidates)
        is_run_start = run_start_mask(positions)
        text_ends = np.concatenate([offsets, offsets - length + 1]) - batch_start
        is_run_start[text_ends[(text_ends >= 0) & (text_ends < len(is_run_start))]] = (
            True
        )
        starts = np.flatnonzero(is_run_start)
        window_counts = np.diff(starts, append=len(is_run_start))
        keys = hashes[positions[starts]].view(np.int64)
        rows = np.searchsorted(offsets, starts + batch_start, "right") - 1
        in_bounds = starts + batch_start + length <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds] + batch_start
        window_counts = window_counts[in_bounds]
        keys = keys[in_bounds]
        run_starts, anchor_counts = find_runs(rows, keys)
        rows = rows[run_starts]
        yield MinimizerRuns(
            rows,
            starts[run_starts] - offsets[rows],
            np.add.reduceat(window_counts, run_starts),
            keys[run_starts],
            anchor_counts,
        )
