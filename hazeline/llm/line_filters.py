"""Posting lists and candidate pair filters for the line similarity join.

A candidate pair must have compatible sizes (length filter), enough words remaining after the shared
word (positional filter), and bitmaps within the allowed Hamming distance (Sandes et al., 2020).

Posting list entries are small and numerous. To reduce Spark's per-row overhead, lists are hashed into
buckets, and each batch's entries for a bucket are packed into a single row for the shuffle.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.llm.arrays import (
    flatten_bytes,
    mix64,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from hazeline.llm.line_signatures import OUTLINE_DTYPE, LINE_KEY, LINE_KEY_SCHEMA
from hazeline.session import get_shuffle_partitions

EARLIER_LINE_KEY = [f"earlier_{name}" for name in LINE_KEY]
# Role bit flags: the entry is indexed, it probes the index, and it probes only some partitions of its posting list.
LISTED, ASKING, PARTIAL = 1, 2, 4

_ENTRY_DTYPE = np.dtype(
    [
        ("part", "<i8"),
        ("position", "<i4"),
        ("role", "u1"),
        ("outline", f"V{OUTLINE_DTYPE.itemsize}"),
    ]
)
_CANDIDATE_SCHEMA = (
    f"{LINE_KEY_SCHEMA}, earlier_doc long, earlier_digest long, earlier_line int"
)
_ENTRIES_PER_BUCKET = 2**17
_PARTNERS_PER_STEP = 16


def _pack_entries(
    batches: Iterable[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["parts"].value_lengths().to_numpy()
        partition_keys = batch["parts"].flatten().to_numpy()
        bucket_ids = (
            mix64(partition_keys.view(np.uint64)) % np.uint64(num_buckets)
        ).view(np.int64)
        order = np.argsort(bucket_ids)
        row_indices = np.repeat(np.arange(len(batch)), counts)[order]
        entries = np.empty(len(order), _ENTRY_DTYPE)
        entries["part"], entries["position"] = (
            partition_keys[order],
            concat_ranges(batch["position"].to_numpy(), counts)[order],
        )
        entries["role"] = batch["role"].to_numpy()[row_indices]
        entries["outline"] = flatten_bytes(batch["outline"])[0].view(
            _ENTRY_DTYPE["outline"]
        )[row_indices]
        starts, sizes = find_runs(bucket_ids[order])
        packed_entries = pa.array(
            [
                entries[start : start + size].tobytes()
                for start, size in zip(starts, sizes)
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {"bucket": bucket_ids[order[starts]], "entries": packed_entries}
        )


def _precedes(
    key_columns: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    is_before = np.zeros(len(left), bool)
    for column in reversed(key_columns):
        is_before = (column[left] < column[right]) | (
            (column[left] == column[right]) & is_before
        )
    return is_before


def _search_posting_lists(
    entries: np.ndarray, threshold: Fraction, quota: int
) -> pa.RecordBatch:
    numerator = threshold.numerator
    denominator = threshold.denominator
    outlines = entries["outline"].view(OUTLINE_DTYPE)
    size = outlines["size"].astype(np.int64)
    bitmaps = outlines["bitmap"].T.copy()
    key_columns = [outlines[name].copy() for name in LINE_KEY]
    is_indexed, is_probe, is_partial = (
        entries["role"] & flag > 0 for flag in (LISTED, ASKING, PARTIAL)
    )
    list_keys = np.unique(entries["part"], return_inverse=True)[1] << 32

    # Maximum candidate size that can still match, given the words remaining from the entry's position.
    max_size = np.minimum(
        (size - entries["position"]) * (numerator + denominator) // numerator - size,
        2**31,
    )
    min_size = -(-size * numerator // denominator)
    order = np.argsort(list_keys + size)
    postings = order[is_indexed[order]]
    probes = order[is_probe[order]]
    sorted_keys = (list_keys + size)[postings]
    cursor = np.searchsorted(sorted_keys, (list_keys + min_size)[probes])
    end = np.searchsorted(sorted_keys, (list_keys + max_size)[probes], "right")

    remaining_quota = np.full(len(entries), quota)
    pairs = [np.empty((2, 0), np.int64)]
    while len(probes):
        counts = np.clip(end - cursor, 0, _PARTNERS_PER_STEP)
        x, y = np.repeat(probes, counts), postings[concat_ranges(cursor, counts)]
        hamming_distance = sum(
            np.bitwise_count(bitmap[x] ^ bitmap[y]) for bitmap in bitmaps
        ).astype(np.int64)
        bitmap_matches = np.flatnonzero(
            (
                hamming_distance * (denominator + numerator)
                <= (size[x] + size[y]) * (denominator - numerator)
            )
            & (x != y)
        )
        x, y = x[bitmap_matches], y[bitmap_matches]
        is_candidate = (size[x] <= max_size[y]) & _precedes(key_columns, y, x)
        x, y = x[is_candidate], y[is_candidate]
        run_starts, candidate_counts = find_runs(x)
        pairs.append(
            np.stack([x, y])[:, concat_ranges(0, candidate_counts) < remaining_quota[x]]
        )
        remaining_quota[x[run_starts]] -= candidate_counts
        is_active = (cursor + counts < end) & (remaining_quota[probes] > 0)
        probes = probes[is_active]
        cursor = (cursor + counts)[is_active]
        end = end[is_active]

    x, y = np.concatenate(pairs, axis=1)
    partially_searched = np.flatnonzero(is_partial | (remaining_quota <= 0))
    earlier_indices = pa.concat_arrays(
        [pa.array(y), pa.nulls(len(partially_searched), pa.int64())]
    )
    line_keys = pa.record_batch(key_columns, LINE_KEY)
    columns = (
        line_keys.take(np.append(x, partially_searched)).columns
        + line_keys.take(earlier_indices).columns
    )
    return pa.record_batch(columns, LINE_KEY + EARLIER_LINE_KEY)


def find_candidate_pairs(
    entries: DataFrame, entry_count: int, threshold: Fraction, quota: int
) -> DataFrame:
    """Return the (``LINE_KEY``, ``EARLIER_LINE_KEY``) pairs that pass the filters, up to ``quota`` per entry.

    A line that may have more candidates also gets a row with a null earlier key. Each row of ``entries`` holds
    a line's ``outline``, its ``role``, and the posting list partitions (``parts``) of its tokens starting at
    ``position``. ``entry_count`` is the total number of entries after flattening ``parts``.
    """
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    num_buckets = max(entry_count // _ENTRIES_PER_BUCKET, 8 * num_partitions)

    def search_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            data, offsets = flatten_bytes(batch["entries"])
            for start, count in zip(*find_runs(batch["bucket"].to_numpy())):
                yield _search_posting_lists(
                    data[offsets[start] : offsets[start + count]].view(_ENTRY_DTYPE),
                    threshold,
                    quota,
                )

    packed_df = entries.mapInArrow(
        lambda batches: _pack_entries(batches, num_buckets),
        "bucket long, entries binary",
    )
    return (
        packed_df.repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search_buckets, _CANDIDATE_SCHEMA)
        .distinct()
    )
