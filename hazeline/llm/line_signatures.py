"""Line signatures for the similarity join: each line's distinct word count and its rarest words.

Word frequencies are counted across the corpus in a fixed-size table indexed by word hash. Hash
collisions overestimate frequencies. This can produce extra candidates but never misses a match, since
the filters are valid for any token ordering that is consistent across lines.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from hazeline.llm.arrays import (
    run_start_mask,
    concat_ranges,
    iter_text_slices,
    hash_words,
)
from hazeline.llm.frames import DOCUMENT_KEY

# Identifies a line. Sorting by these columns determines which of two lines comes later.
LINE_KEY = [*DOCUMENT_KEY, "line"]
LINE_KEY_SCHEMA = "doc long, digest long, line int"
# Line metadata used by the filters, packed into one value to avoid Spark's per-column overhead on every row.
OUTLINE_DTYPE = np.dtype(
    {
        "names": [*LINE_KEY, "size", "bitmap"],
        "formats": ["<i8", "<i8", "<i4", "<i4", "(2,)<u8"],
    }
)

# A token is a word's frequency class followed by bits of its hash, so tokens sort rarest first.
_TOKEN_BITS, _HASH_BITS = 48, 40
_CLASSES_PER_DOUBLING = 5
_NUM_COUNTERS = 2**22
_NUM_COUNTER_PAGES = 256
_SIGNATURE_SCHEMA = (
    f"{LINE_KEY_SCHEMA}, content binary, outline binary, prefix array<long>"
)


def _frequency_class(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(np.log2(counts + 1) * _CLASSES_PER_DOUBLING, 255).astype(np.uint8)


def min_token_for_count(count: int) -> int:
    """Return a lower bound on the token of any word that occurs at least ``count`` times."""
    return int(_frequency_class(count)) << _HASH_BITS


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts for case-insensitive word comparison."""
    return pc.utf8_lower(texts)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_NUM_COUNTERS - 1)).view(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_COUNTERS, np.uint32)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            np.add.at(
                counts, _counter_index(hash_words(fold_case(texts))[1]), np.uint32(1)
            )
    pages = [
        (np.flatnonzero(page > 0), page)
        for page in counts.reshape(_NUM_COUNTER_PAGES, -1)
    ]
    sparse_counts = [
        np.concatenate([slots, page[slots]]).astype(np.uint32).tobytes()
        for slots, page in pages
    ]
    yield pa.record_batch(
        {"page": np.arange(_NUM_COUNTER_PAGES), "counts": sparse_counts}
    )


def _classify_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for page, sparse_counts in zip(batch["page"].to_pylist(), batch["counts"]):
            if page not in totals:
                totals[page] = np.zeros(_NUM_COUNTERS // _NUM_COUNTER_PAGES, np.int64)
            slots, counts = np.frombuffer(sparse_counts.as_py(), np.uint32).reshape(
                2, -1
            )
            totals[page][slots] += counts
    for page, counts in totals.items():
        yield pa.record_batch(
            {"page": [page], "classes": [_frequency_class(counts).tobytes()]}
        )


def _compute_frequency_classes(texts: DataFrame) -> np.ndarray:
    """Compute the frequency class of every counter. The result is 4 MiB regardless of corpus size."""
    counts = texts.select("text").mapInArrow(_count_words, "page long, counts binary")
    classes = np.zeros(_NUM_COUNTERS, np.uint8)
    for page, packed in (
        counts.repartition("page")
        .mapInArrow(_classify_pages, "page long, classes binary")
        .collect()
    ):
        classes.reshape(_NUM_COUNTER_PAGES, -1)[page] = np.frombuffer(packed, np.uint8)
    return classes


def _compute_signatures(
    line_keys: pa.RecordBatch, lines: pa.Array, classes: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Compute signatures for at most 2**16 lines, so that the row index and token fit in one 64-bit sort key."""
    rows, hashes = hash_words(lines)
    tokens = classes[_counter_index(hashes)].astype(
        np.uint64
    ) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    sort_keys = np.sort(rows.view(np.uint64) << _TOKEN_BITS | tokens)
    sort_keys = sort_keys.compress(run_start_mask(sort_keys))
    rows = (sort_keys >> _TOKEN_BITS).view(np.int64)
    tokens = sort_keys & np.uint64(2**_TOKEN_BITS - 1)
    sizes = np.bincount(rows, minlength=len(lines))
    bitmaps = np.zeros(2 * len(lines), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        2 * rows + (tokens >> 6 & 1).view(np.int64),
        np.uint64(1) << (tokens & 63),
    )
    # Prefix filter: a match lacks at most max_missing of a line's words, so it shares one of any max_missing + 1.
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(max_missing + 1, sizes)
    prefixes = tokens[concat_ranges(np.cumsum(sizes) - sizes, prefix_lengths)].view(
        np.int64
    )
    outlines = np.rec.fromarrays(
        [*line_keys.columns, sizes, bitmaps.reshape(-1, 2)], OUTLINE_DTYPE
    )
    columns = {
        "content": pa.array(
            map(xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_pylist()),
            pa.binary(),
        ),
        "outline": pa.array(
            np.frombuffer(outlines.tobytes(), f"V{OUTLINE_DTYPE.itemsize}").tolist(),
            pa.binary(),
        ),
        "prefix": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(prefix_lengths)), prefixes
        ),
    }
    return pa.record_batch(dict(zip(LINE_KEY, line_keys.columns)) | columns).filter(
        sizes > 0
    )


def _compute_batch_signatures(
    batch: pa.RecordBatch, classes: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for row_offset, texts in iter_text_slices(batch["text"]):
        doc_lines = pc.split_pattern(fold_case(texts), "\n")
        line_counts = doc_lines.value_lengths().to_numpy()
        line_keys = batch.select(DOCUMENT_KEY).take(
            np.repeat(row_offset + np.arange(len(texts)), line_counts)
        )
        line_keys = line_keys.append_column(
            "line", pa.array(concat_ranges(0, line_counts), pa.int32())
        )
        for start, lines in iter_text_slices(doc_lines.flatten()):
            yield _compute_signatures(
                line_keys.slice(start, len(lines)), lines, classes, threshold
            )


def build_line_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one signature row per line that contains words, given the document key and ``text`` columns.

    Each row has the ``LINE_KEY`` columns, a 128-bit ``content`` hash and a ``prefix`` of the line's rarest
    tokens. Any two lines whose similarity reaches ``threshold`` share a prefix token. ``outline`` packs
    the line key, the distinct word count and a bitmap in which each distinct word toggles one bit.
    """
    broadcast_classes = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_classes(texts)
    )

    def compute_partition_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_batch_signatures(
                batch, broadcast_classes.value, threshold
            )

    return texts.mapInArrow(compute_partition_signatures, _SIGNATURE_SCHEMA)
