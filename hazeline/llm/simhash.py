"""Detect near-duplicate documents using SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within Hamming distance d share a variant within ceil(d / 2) bits of both. Each distinct
fingerprint therefore emits all variants in that Hamming ball, and equal variants are grouped together.

The shuffle key is a variant's low bits, called its cell. A fingerprint's variants in one cell are
shuffled as a single row and expanded afterwards, which reduces thousands of rows to tens. Oversized
cells are split on additional bits.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import label_connected_components, find_runs
from hazeline.llm.frames import DOCUMENT_KEY, with_document_key, union, unpack_row
from hazeline.operators.graph import find_connected_components
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.session import checkpointed, get_shuffle_partitions

VARIANTS_PER_CELL = 2**22

_BITS = 64
_CELL_STEP = 8
_SHINGLE_BATCH_SIZE = 2**15


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(seed)),
        "<u8",
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, words are split on ASCII whitespace, and duplicate shingles all count.
    Text with fewer than ``shingle_words`` words forms one shingle. Text that is null or has no words returns 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words, seed) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _bit_flip_masks(start: int, stop: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` bits set in the range [``start``, ``stop``)."""
    bits = [1 << bit for bit in range(start, stop)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in itertools.combinations(bits, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, count) for count in range(radius + 1))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _flipped_bit_count() -> Column:
    return F.bit_count(F.col("variant").bitwiseXOR(F.col("fingerprint")))


def _expand_variants(
    variants: DataFrame, start: int, stop: int, radius: int
) -> DataFrame:
    """Expand each ``variant`` by flipping bits in [``start``, ``stop``); its low ``stop`` bits become its ``cell``."""
    return (
        variants.withColumn(
            "flip", F.explode(F.lit(_bit_flip_masks(start, stop, radius)))
        )
        .select(
            "fingerprint", F.col("variant").bitwiseXOR(F.col("flip")).alias("variant")
        )
        .filter(_flipped_bit_count() <= radius)
        .withColumn("cell", F.shiftleft("variant", _BITS - stop))
    )


def _find_cell_collisions(
    cell: pa.Table, cell_bits: int, max_distance: int
) -> pa.Table:
    """Expand a cell's variants and return edges that connect all fingerprints with a verified collision."""
    radius = math.ceil(max_distance / 2)
    cell = cell.sort_by("fingerprint")
    fingerprints = cell["fingerprint"].to_numpy()
    base_variants = cell["variant"].to_numpy()
    variants, source_rows = [], []
    for num_flipped in range(radius + 1):
        rows = np.flatnonzero(
            _hamming_distance(fingerprints, base_variants) == num_flipped
        ).astype(np.int32)
        flip_masks = _bit_flip_masks(cell_bits, _BITS, radius - num_flipped)
        variants.append((base_variants[rows, None] ^ flip_masks).ravel())
        source_rows.append(np.repeat(rows, len(flip_masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)
    order = np.argsort(variants)
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    collision_mask = np.append(equals_next, False) | np.append(False, equals_next)
    variants = variants[collision_mask]
    source_rows = source_rows[order[collision_mask]]

    # Pair all fingerprints that share a variant with the one nearest to it. This connects every matching pair
    # without enumerating pairs: one of their shared variants has a fingerprint within d // 2, so within d of both.
    starts, sizes = find_runs(variants)
    distance_keys = (
        _hamming_distance(variants, fingerprints[source_rows]).astype(np.int64) << 32
        | source_rows
    )
    nearest_rows = np.repeat(
        np.minimum.reduceat(distance_keys, starts) & 0xFFFFFFFF, sizes
    )
    left, right = np.divmod(
        np.unique(nearest_rows * len(fingerprints) + source_rows), len(fingerprints)
    )
    verified = (
        _hamming_distance(fingerprints[left], fingerprints[right]) <= max_distance
    )
    roots = fingerprints[
        label_connected_components(len(fingerprints), left[verified], right[verified])
    ]
    return pa.table({"node": fingerprints, "other": roots}).filter(
        fingerprints != roots
    )


def _find_collisions(
    variants: DataFrame, cell_bits: int, max_distance: int
) -> DataFrame:
    cells = variants.repartition(
        get_shuffle_partitions(variants.sparkSession), "cell"
    ).groupBy("cell")
    return cells.applyInArrow(
        lambda cell: _find_cell_collisions(cell, cell_bits, max_distance),
        "node long, other long",
    )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = 4,
    max_cell_size: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Return (``node``, ``other``) edges between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    ``max_cell_size`` limits the variants a task holds in memory at once and does not affect the components.
    """
    radius = math.ceil(max_distance / 2)
    target_num_cells = (
        2 * fingerprints.count() * _hamming_ball_size(_BITS, radius) // max_cell_size
    )
    cell_bits = min(max(target_num_cells.bit_length(), _CELL_STEP), _BITS)
    variants = _expand_variants(
        fingerprints.select("fingerprint", F.col("fingerprint").alias("variant")),
        0,
        cell_bits,
        radius,
    )
    edges = []
    while cell_bits < _BITS:
        expanded_count = F.lit(
            [
                _hamming_ball_size(_BITS - cell_bits, radius - num_flipped)
                for num_flipped in range(radius + 1)
            ]
        )[_flipped_bit_count()]
        cell_sizes = variants.groupBy("cell").agg(F.sum(expanded_count).alias("load"))
        oversized_cells = checkpointed(
            cell_sizes.filter(F.col("load") > max_cell_size).select("cell")
        )
        if not oversized_cells.count():
            break
        can_broadcast = fits_broadcast(oversized_cells)
        next_cell_bits = min(cell_bits + _CELL_STEP, _BITS)
        edges.append(
            _find_collisions(
                lookup_join(
                    variants, oversized_cells, ["cell"], "left_anti", can_broadcast
                ),
                cell_bits,
                max_distance,
            )
        )
        variants = _expand_variants(
            checkpointed(
                lookup_join(
                    variants, oversized_cells, ["cell"], "left_semi", can_broadcast
                )
            ),
            cell_bits,
            next_cell_bits,
            radius,
        )
        cell_bits = next_cell_bits
    return union([*edges, _find_collisions(variants, cell_bits, max_distance)])


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and each distinct fingerprint with the ``first`` document of its component."""
    simhash = fingerprint(F.col("row.text"), shingle_words).alias("fingerprint")
    fingerprints = checkpointed(
        with_document_key(documents).select(*DOCUMENT_KEY, "row.doc_id", simhash)
    )
    distinct = checkpointed(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    roots = find_connected_components(
        fingerprint_links(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    return fingerprints, lookup_join(members.drop("first"), representatives, ["root"])


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document with its ``doc_id``, :func:`fingerprint` and ``component_id``.

    Fingerprints match at a Hamming distance of at most ``max_distance``, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Texts without words are matched
    normally, and duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if
    every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints, groups = _cluster_fingerprints(documents, shingle_words, max_distance)
    clustered = lookup_join(fingerprints, groups, ["fingerprint"])
    return clustered.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping only the row with the smallest id in each of the :func:`near_duplicate_groups`.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    _, groups = _cluster_fingerprints(documents, shingle_words, max_distance)
    representatives = groups.filter(F.col("fingerprint") == F.col("root")).select(
        "first.doc", "first.digest"
    )
    return unpack_row(
        with_document_key(documents)
        .dropDuplicates(DOCUMENT_KEY)
        .join(representatives, DOCUMENT_KEY, "left_semi")
    )
