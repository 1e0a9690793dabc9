"""Near-duplicate vector detection using a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

Similar vectors rank a set of reference points (pivots) in nearly the same order. Each vector's
signature lists its nearest pivots, and the vector is added to the posting lists of the first few. Two
vectors in a posting list are compared if their signatures share enough pivots. Tasks return link
counts and a spanning forest rather than all matching pairs.

A large cluster of near-duplicates gets a pivot at its centroid. Vectors within half the threshold angle
of a pivot form its core. Their verified angles guarantee that they all link, so they are counted without
pairwise comparison. A core is compared only with its rim: the non-core vectors close enough to link to it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import label_connected_components, to_matrix
from hazeline.llm.frames import Scratch, all_finite, pack_row, unpack_row
from hazeline.operators.graph import find_connected_components
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.session import checkpointed, get_shuffle_partitions

# Pivots more similar than this would split a cluster of near-duplicates arbitrarily between them.
_PIVOT_COSINE = 0.8
# Upper bound on the rounding error of a computed angle, in radians.
_ANGLE_MARGIN = 1e-5
_FEWEST_PIVOTS = 64
_VECTORS_PER_PIVOT = 128
_VECTOR_BATCH_SIZE = 256
_POSTING_LIST_KEY = ["label", "width", "pivot"]


@dataclass(frozen=True)
class PivotIndexConfig:
    """Index settings that trade compute cost for recall.

    Pivots are chosen from a sample of at most ``max_pivots`` vectors. A vector's signature holds its
    ``described`` nearest pivots, and it is indexed under the first ``posted``. A pair is compared only if it
    has at least ``shared`` pivots in common. Posting lists longer than ``block_rows`` are split into blocks,
    and each pair of blocks (a tile) is processed as a separate group.
    """

    max_pivots: int = 8192
    described: int = 12
    posted: int = 4
    shared: int = 5
    block_rows: int = 512


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme doubles.
    vectors = np.ldexp(
        vectors.astype(float),
        -np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))[1],
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _VECTOR_BATCH_SIZE + 1)


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> np.ndarray:
    """Choose pivots from the centroids of near-duplicate clusters in a sample, largest clusters first."""
    sample_size = min(
        max(vectors.count() // _VECTORS_PER_PIVOT, _FEWEST_PIVOTS), index.max_pivots
    )
    sample = _l2_normalize(
        to_matrix(
            vectors.orderBy("content")
            .limit(sample_size)
            .select("vector")
            .toArrow()["vector"]
        )
    )
    min_cosine = max(threshold, _PIVOT_COSINE)
    sums = np.concatenate(
        [
            batch + (batch @ sample.T >= min_cosine) @ sample
            for batch in _split_into_batches(sample)
        ]
    )
    centroids = _l2_normalize(
        sums[np.argsort(-np.linalg.norm(sums, axis=1).round(), kind="stable")]
    )
    num_pivots = 0
    for centroid in centroids:
        if (centroids[:num_pivots] @ centroid).max(initial=-1) < _PIVOT_COSINE:
            centroids[num_pivots] = centroid
            num_pivots += 1
    return centroids[:num_pivots]


def _core_and_rim_flags(cosine: Column, threshold: float) -> tuple[Column, Column]:
    """Return the ``core`` and ``rim`` flags for a vector, given its ``cosine`` similarity to its nearest pivot.

    The core radius is capped so that the rim extends at most halfway to any other pivot, which ensures
    that no link to the core is missed.
    """
    angle = F.acos(F.least(cosine, F.lit(1.0)))
    threshold_angle = math.acos(threshold)
    radius = min(threshold_angle / 2, math.acos(_PIVOT_COSINE) / 2 - threshold_angle)
    is_core = angle <= radius - _ANGLE_MARGIN
    return is_core.alias("core"), (
        ~is_core & (angle <= radius + threshold_angle)
    ).alias("rim")


def _assign_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Add ``pivots``, each vector's nearest pivot indices ordered by distance, and :func:`_core_and_rim_flags`."""
    pivots = _choose_pivots(vectors, threshold, index)

    def rank_pivots(unit_vectors: np.ndarray) -> pa.Array:
        num_dims = min(unit_vectors.shape[1], pivots.shape[1])
        cosines = unit_vectors[:, :num_dims] @ pivots[:, :num_dims].T
        order = np.argsort(-cosines)[:, : index.described].astype(np.int32)
        signatures = pa.ListArray.from_arrays(
            np.arange(len(order) + 1) * order.shape[1], order.ravel()
        )
        return pa.StructArray.from_arrays(
            [signatures, cosines.max(axis=1)], ["pivots", "cosine"]
        )

    @F.arrow_udf("pivots array<int>, cosine double")
    def nearest_pivots_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                rank_pivots(chunk)
                for chunk in _split_into_batches(_l2_normalize(to_matrix(batch)))
            ]
        )

    assigned_df = vectors.withColumn("nearest", nearest_pivots_udf("vector"))
    return assigned_df.select(
        *vectors.columns,
        "nearest.pivots",
        *_core_and_rim_flags(F.col("nearest.cosine"), threshold)
    )


def _build_core_links(assigned_df: DataFrame) -> DataFrame:
    """Link each core ``node`` to its core's minimum node (``other``) and count its ``links`` within the core."""
    members = assigned_df.filter("core").select(
        "label", "width", F.col("pivots")[0].alias("pivot"), "node", "copies"
    )
    cores = members.groupBy(*_POSTING_LIST_KEY).agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    return lookup_join(members, cores, _POSTING_LIST_KEY).select(
        "node", "other", (F.col("size") - F.col("copies")).alias("links")
    )


def _build_tiles(
    assigned_df: DataFrame, index: PivotIndexConfig, scratch: Scratch
) -> DataFrame:
    """Split posting lists into blocks and replicate each posting for every block it must be compared with.

    Core blocks have negative ids and are paired only with the first few non-core blocks, which hold the rim.
    """
    is_core = F.col("core")
    is_rim = F.col("rim") & (F.col("pivot") == F.col("pivots")[0])
    indexed_pivots = F.slice("pivots", 1, F.when(is_core, 1).otherwise(index.posted))
    postings = assigned_df.withColumn("pivot", F.explode(indexed_pivots))
    conditions = {"core_blocks": is_core, "rim_blocks": is_rim, "blocks": ~is_core}
    block_counts = [
        F.ceil(F.count_if(condition) / index.block_rows).alias(name)
        for name, condition in conditions.items()
    ]
    list_stats = postings.groupBy(*_POSTING_LIST_KEY).agg(
        F.count("*").alias("count"), *block_counts
    )
    list_stats = scratch.table(list_stats.filter(F.col("count") > 1))

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    block = (
        F.when(is_core, -1 - hash_to_block("core_blocks"))
        .when(is_rim, hash_to_block("rim_blocks"))
        .otherwise(hash_to_block("blocks"))
    )
    first_block = F.when(is_rim, -F.col("core_blocks")).otherwise(0)
    last_block = F.when(is_core, F.col("rim_blocks")).otherwise(F.col("blocks")) - 1
    other_block = F.explode(
        F.when(first_block <= last_block, F.sequence(first_block, last_block))
    )
    return (
        lookup_join(
            postings, list_stats, _POSTING_LIST_KEY, small=fits_broadcast(list_stats)
        )
        .select(
            *_POSTING_LIST_KEY,
            "node",
            "copies",
            "vector",
            "pivots",
            block.alias("block"),
            other_block.alias("other")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
    )


def _count_shared_pivots(pivots: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows, considering only those selected by ``mask``."""
    unique_pivots, columns = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(pivots), len(unique_pivots)), np.float32)
    np.put_along_axis(membership, columns.reshape(pivots.shape), mask, axis=1)
    return membership @ membership.T


def _link_tile(tile: pa.Table, threshold: float, index: PivotIndexConfig) -> pa.Table:
    pivots = to_matrix(tile["pivots"])
    blocks = tile["block"].to_numpy()
    indexed_pivots = pivots[:, : index.posted]
    # Compare a pair that shares several posting lists only under the lowest pivot. A core is in just one list.
    links = (
        _count_shared_pivots(
            indexed_pivots,
            (indexed_pivots < tile["pivot"][0].as_py()) & (blocks[:, None] >= 0),
        )
        == 0
    )
    links &= _count_shared_pivots(pivots, np.True_) >= min(
        index.shared, pivots.shape[1]
    )
    links &= (
        ~np.eye(len(tile), dtype=bool)
        if tile["low"][0] == tile["high"][0]
        else blocks[:, None] != blocks
    )
    candidate_rows = np.flatnonzero(links.any(axis=1))
    unit_vectors = _l2_normalize(to_matrix(tile["vector"])[candidate_rows])
    links = np.triu(
        links[np.ix_(candidate_rows, candidate_rows)]
        & (unit_vectors @ unit_vectors.T >= threshold)
    )
    nodes = tile["node"].to_numpy()[candidate_rows]
    copies = tile["copies"].to_numpy()[candidate_rows]
    roots = label_connected_components(len(nodes), *np.nonzero(links))
    link_counts = (links | links.T) @ copies
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _summarize_links(
    vectors: DataFrame, threshold: float, index: PivotIndexConfig, scratch: Scratch
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct vector, keyed by ``content``."""
    assigned_df = scratch.table(_assign_pivots(vectors, threshold, index))
    tile_key = [*_POSTING_LIST_KEY, "low", "high"]
    edges = scratch.table(
        _build_tiles(assigned_df, index, scratch)
        .repartition(get_shuffle_partitions(vectors.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda rows: _link_tile(rows.sort_by("node"), threshold, index),
            "node long, other long, links long",
        )
        .unionByName(_build_core_links(assigned_df))
    )
    nodes = scratch.table(
        vectors.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_connected_components(edges), "node", "left")
        .select(
            "content",
            "least_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    component_ids = nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return lookup_join(nodes, component_ids, ["root"]).select(
        "content", "n_links", "component_id"
    )


def link_near_duplicates(
    rows: DataFrame,
    threshold: float = 0.98,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link rows that share a label and have a cosine similarity of at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Adds ``n_links``, the number of other rows linked
    directly; ``component_id``, the minimum id in the row's connected component; and ``kept``, whether that is
    the row's own id. Every link is verified in double precision, either directly or from both vectors'
    similarity to a shared pivot. The index may miss a few links, but never between identical vectors.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains null or
    non-finite values. Vectors of different lengths are not compared. Duplicate rows link to each other
    and get the same result. Rows with a null id are linked normally but never kept. Empty input yields
    empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    # Shuffle float32 vectors as is, and upcast them only to compute cosine similarity.
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("row.embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_valid = (
        F.col("row.label").isNotNull()
        & all_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    # Salt the content hash of invalid rows with their id to avoid partition skew.
    hash_inputs = [
        F.col("row.label"),
        vector,
        is_valid,
        F.when(~is_valid, F.col("row.vec_id")),
    ]
    hash_halves = (
        F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("low", "high")
    )
    keyed_df = pack_row(rows).withColumn("content", F.struct(*hash_halves))
    distinct_vectors = (
        keyed_df.filter(is_valid)
        .groupBy("content", F.col("row.label").alias("label"), vector.alias("vector"))
        .agg(
            F.count("*").alias("copies"),
            F.min("row.vec_id").cast("long").alias("least_id"),
        )
        .withColumns(
            {"width": F.size("vector"), "node": F.monotonically_increasing_id()}
        )
    )
    with Scratch(rows.sparkSession, "embedding-links") as scratch:
        summary = checkpointed(
            _summarize_links(scratch.table(distinct_vectors), threshold, index, scratch)
        )
    component_id = F.coalesce("component_id", F.col("row.vec_id").cast("long"))
    return unpack_row(
        lookup_join(keyed_df, summary, ["content"], "left"),
        n_links=F.zeroifnull("n_links"),
        component_id=component_id,
        kept=F.coalesce(F.col("row.vec_id") == component_id, F.lit(False)),
    )
