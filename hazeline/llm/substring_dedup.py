"""Distributed exact substring deduplication using a partitioned suffix array.

A window is the first ``length`` bytes of a suffix. Two equal windows are duplicates.

1. Suffixes are partitioned by their window's minimizer, so equal windows land in the same partition.
   Suffixes whose minimizer occurs only once in the corpus cannot match and are not shuffled.
2. Each partition is sorted with the difference-cover algorithm, and adjacent suffixes are compared
   byte by byte. Hashes are used only for partitioning, never to decide equality.
3. A skewed minimizer is salted across several partitions. Each of them emits one suffix per distinct
   window, and these are compared in another pass using longer, rarer minimizers.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    find_runs,
    iter_text_slices,
    rebatch_by_key,
)
from hazeline.llm.frames import (
    DOCUMENT_KEY,
    Scratch,
    with_document_key,
    union,
    unpack_row,
)
from hazeline.llm.minimizers import MinimizerRuns, iter_minimizer_runs
from hazeline.llm.suffix_array import equals_predecessor, suffix_array
from hazeline.operators.joins import lookup_join
from hazeline.session import checkpointed, get_shuffle_partitions

PART_BYTES = 2**17

# A passage is a byte string (``data``) at offset ``start`` in a document.
_PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
_PASSAGE_KEY_SCHEMA = "doc long, digest long, start long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SORT_BATCH_BYTES = 2**17
_EXTRACT_BATCH_BYTES = 2**22


def _find_minimizer_runs(
    batches: Iterable[pa.RecordBatch], length: int, num_candidates: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, texts in iter_text_slices(batch["data"]):
            if chunks := list(
                iter_minimizer_runs(*flatten_bytes(texts), length, num_candidates)
            ):
                runs = MinimizerRuns(*map(np.concatenate, zip(*chunks)))
                key_columns = (
                    batch.select(_PASSAGE_KEY).take(runs.row + first_row).columns
                )
                passage_sizes = pc.binary_length(texts).take(runs.row).cast(pa.int64())
                columns = [
                    *key_columns,
                    passage_sizes,
                    runs.start,
                    runs.windows + length - 1,
                    runs.key,
                    runs.anchors,
                ]
                yield pa.record_batch(
                    columns,
                    [*_PASSAGE_KEY, "whole", "offset", "size", "key", "anchors"],
                )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [
            data[pos : pos + size].tobytes()
            for pos, size in zip(starts.tolist(), sizes.tolist())
        ],
        pa.binary(),
    )


def _extract_run_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, boundaries = flatten_bytes(batch["data"])
        rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
        runs = np.array([rows, *batch["wanted"].flatten().flatten()])
        # Duplicate rows can emit passages with the same key but different lengths. These share one
        # list of runs, so match each run to its passage by length.
        rows, offsets, sizes, keys, partition_counts, _ = runs[
            :, runs[-1] == np.diff(boundaries)[rows]
        ]
        for first, count in zip(*find_runs(np.cumsum(sizes) // _EXTRACT_BATCH_BYTES)):
            chunk = slice(first, first + count)
            doc, digest, start = batch.select(_PASSAGE_KEY).take(rows[chunk]).columns
            run_bytes = _slice_bytes(
                data, boundaries[rows[chunk]] + offsets[chunk], sizes[chunk]
            )
            columns = [
                doc,
                digest,
                pc.add(start, offsets[chunk]),
                run_bytes,
                keys[chunk],
                partition_counts[chunk],
            ]
            yield pa.record_batch(columns, [*_PASSAGE_KEY, "data", "key", "parts"])


def _dealt(
    passages: DataFrame,
    length: int,
    num_candidates: int,
    part_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the runs whose minimizer occurs more than once, as passages with a salted partition key ``part``."""
    runs = scratch.table(
        passages.mapInArrow(
            lambda batches: _find_minimizer_runs(batches, length, num_candidates),
            f"{_PASSAGE_KEY_SCHEMA}, whole long, offset long, size long, key long, anchors long",
        )
    )
    repeated_keys = (
        runs.groupBy("key")
        .agg(
            F.sum("anchors").alias("places"),
            F.ceil(F.sum("size") / part_bytes).alias("parts"),
        )
        .filter(F.col("places") > 1)
    )
    run_set = F.collect_set(F.struct("offset", "size", "key", "parts", "whole")).alias(
        "wanted"
    )
    runs_by_passage = scratch.table(
        lookup_join(runs, repeated_keys, ["key"]).groupBy(*_PASSAGE_KEY).agg(run_set)
    )
    extracted = passages.join(runs_by_passage, _PASSAGE_KEY).mapInArrow(
        _extract_run_bytes, f"{_PASSAGE_KEY_SCHEMA}, data binary, key long, parts long"
    )
    salt = F.pmod(F.xxhash64(*_PASSAGE_KEY, F.spark_partition_id()), F.col("parts"))
    return extracted.select(
        *_PASSAGE_KEY,
        "data",
        F.xxhash64("key", salt).alias("part"),
        (F.col("parts") > 1).alias("split"),
    )


def _compare_adjacent_suffixes(
    passages: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Sort and compare the suffixes of complete partitions.

    Yields the duplicate spans, then any passages for the next pass with their ``data``.
    """
    # Dictionary-encode so identical passages are sorted once, weighting each suffix by the number of copies.
    encoded = passages["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    copies = np.bincount(codes)
    rows_by_code = np.argsort(codes, kind="stable")
    first_copy = np.cumsum(copies) - copies
    data, boundaries = flatten_bytes(encoded.dictionary)
    window_counts = np.diff(boundaries) - length + 1
    weight = np.zeros(len(data), np.int32)
    weight[concat_ranges(boundaries[:-1], window_counts)] = np.repeat(
        copies, window_counts
    )

    suffixes = suffix_array(data)
    suffixes = suffixes.compress(weight[suffixes] > 0)
    matches_previous = equals_predecessor(data, suffixes, length)
    is_duplicate = (
        matches_previous
        | np.append(matches_previous[1:], False)
        | (weight[suffixes] > 1)
    )

    def merge_windows(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = np.sort(suffixes[mask])
        code = np.searchsorted(boundaries, positions, "right") - 1
        run_starts, counts = find_runs(code, positions - np.arange(len(positions)))
        return code[run_starts], positions[run_starts], counts + length - 1

    def build_spans(
        rows: np.ndarray, positions: np.ndarray, sizes: np.ndarray, content: pa.Array
    ) -> pa.RecordBatch:
        doc, digest, start = passages.select(_PASSAGE_KEY).take(rows).columns
        start = start.to_numpy() + positions - boundaries[codes[rows]]
        return pa.record_batch(
            [doc, digest, start, start + sizes, content], [*_PASSAGE_KEY, "end", "data"]
        )

    code, positions, sizes = merge_windows(is_duplicate)
    rows = rows_by_code[concat_ranges(first_copy[code], copies[code])]
    yield build_spans(
        rows,
        positions.repeat(copies[code]),
        sizes.repeat(copies[code]),
        pa.nulls(len(rows), pa.binary()),
    )
    if passages["split"].true_count:
        code, positions, sizes = merge_windows(~matches_previous)
        rows = rows_by_code[first_copy[code]]
        yield build_spans(
            rows, positions, sizes, _slice_bytes(data, positions, sizes)
        ).filter(passages["split"].take(rows))


def _sort_partition_suffixes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "part"):
        partition_starts, _ = find_runs(batch["part"].to_numpy())
        starts = partition_starts[
            run_start_mask(
                flatten_bytes(batch["data"])[1][partition_starts] // _SORT_BATCH_BYTES
            )
        ]
        chunks = (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )
        yield pa.concat_batches(
            [
                spans
                for chunk in chunks
                for spans in _compare_adjacent_suffixes(chunk, length)
            ]
        )


def _find_repeated_spans(
    passages: DataFrame, length: int, part_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return possibly overlapping spans (``start``, ``end``) that cover exactly the duplicate windows."""
    num_candidates, spans = length - length // 4, []
    while True:
        pass_results = scratch.table(
            _dealt(passages, length, num_candidates, part_bytes, scratch)
            .repartition(get_shuffle_partitions(passages.sparkSession), "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                lambda batches: _sort_partition_suffixes(batches, length),
                f"{_PASSAGE_KEY_SCHEMA}, end long, data binary",
            )
        )
        spans.append(pass_results.filter(F.col("data").isNull()).drop("data"))
        passages = pass_results.filter(F.col("data").isNotNull())
        if not passages.count():
            return union(spans)
        passages = passages.drop("end")
        num_candidates = max(1, num_candidates // 16)


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent sorted spans and return them with the remaining bytes."""
    removed_spans, remaining_bytes = [], []
    for text, spans in zip(texts, found):
        merged: list[dict] = []
        for span in spans.as_py() or []:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        data, offsets = text.as_py(), [
            0,
            *(offset for span in merged for offset in span.values()),
            None,
        ]
        remaining_bytes.append(
            data
            and b"".join(
                data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
        )
        removed_spans.append(merged)
    fields = [
        pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
        pa.array(remaining_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["spans", "kept"])


def remove_repeated_passages(
    documents: DataFrame, length: int = 400, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    Adds ``removed_spans``, the maximal removed ranges as ``start`` and ``end`` byte offsets, and
    ``kept_bytes``, the remaining bytes in order. A span boundary may split a multi-byte character.
    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Each row is a separate
    document regardless of its id, so duplicate rows match each other. Empty input gives empty output.
    ``part_bytes`` is the size above which a minimizer is split across tasks; it does not affect the result.
    """
    if not 0 < length <= part_bytes // 4:
        raise ValueError("length must be positive and at most a quarter of part_bytes")
    rows = with_document_key(documents)
    data = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    passages = rows.select(
        *DOCUMENT_KEY, F.lit(0).cast("long").alias("start"), data.alias("data")
    )
    with Scratch(documents.sparkSession, "repeated-passages") as scratch:
        spans = _find_repeated_spans(passages, length, part_bytes, scratch).groupBy(
            *DOCUMENT_KEY
        )
        spans = checkpointed(
            spans.agg(
                F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
            )
        )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "spans array<struct<start long, end long>>, kept binary"
    )
    rows = lookup_join(rows, spans, DOCUMENT_KEY, "left")
    rows = rows.withColumn(
        "cut", remove_spans_udf(F.when(F.col("spans").isNotNull(), data), "spans")
    )
    return unpack_row(
        rows, removed_spans=F.col("cut.spans"), kept_bytes=F.coalesce("cut.kept", data)
    )
