"""Exact top-k inner product search, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Each vector component is a posting for its dimension. Postings with the same quantized impact form a
segment, and segments are read in descending impact order. A vector's unread residual can change its
score by at most the residual norm times the query norm. Once this bound prunes all but a few vectors
from the top k, the scan terminates early and the remaining candidates are rescored exactly.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import to_matrix, find_runs
from hazeline.llm.frames import all_finite
from hazeline.session import checkpointed, get_shuffle_partitions

_IMPACT_BITS = 4
_RESCORE_FACTOR = 8
_QUERY_BATCH_SIZE = 128
_MAX_SQUARED_NORM = 2.0**62


def _quantize(vectors: np.ndarray) -> np.ndarray:
    """Truncate each component to its ``_IMPACT_BITS`` most significant bits."""
    shift = np.maximum(np.frexp(vectors)[1] - _IMPACT_BITS, 0)
    return np.sign(vectors) * (np.abs(vectors) >> shift << shift)


class ImpactIndex:
    """Posting segments for one shard of integer vectors, grouped into descending power-of-two impact tiers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.postings_read = 0
        self._norms = np.linalg.norm(vectors, axis=1)
        quantized = _quantize(vectors)
        dimensions, rows = np.nonzero(quantized.T)
        impacts = quantized[rows, dimensions]
        order = np.lexsort((impacts, -np.abs(impacts)))
        impacts, dimensions, rows = impacts[order], dimensions[order], rows[order]
        segments = [
            (int(impacts[start]), dimensions[start], rows[start : start + n])
            for start, n in zip(*find_runs(impacts, dimensions))
        ]
        self._tiers = []
        for bits, tier in itertools.groupby(
            segments, lambda segment: segment[0].bit_length()
        ):
            residuals = vectors - np.where(
                np.abs(quantized) >> (bits - 1), quantized, 0
            )
            self._tiers.append((list(tier), np.linalg.norm(residuals, axis=1)))

    def _possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-vector mask of the top-k candidates that remain after pruning."""
        candidate_mask = query_ids[:, None] != self.ids
        query_norms = np.linalg.norm(queries, axis=1)
        dtype = (
            np.int32
            if (query_norms.max() + 1) * (self._norms.max() + 1) < 2**30
            else np.int64
        )
        active_queries = np.arange(len(queries))
        scores = np.zeros((len(self.ids), len(queries)), dtype)
        for segments, residual_norms in self._tiers:
            needs_pruning = (
                candidate_mask[active_queries].sum(axis=1) > _RESCORE_FACTOR * k
            )
            active_queries = active_queries[needs_pruning]
            scores = scores.compress(needs_pruning, axis=1)
            if not len(active_queries):
                break
            weights = np.ascontiguousarray(queries[active_queries].T, dtype)
            for impact, dimension, rows in segments:
                scores[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(active_queries)
            # Widen the bound slightly to allow for rounding error in the norms.
            max_error = np.outer(
                query_norms[active_queries] * (1 + 1e-9), residual_norms
            ).astype(dtype)
            partial_scores = np.ascontiguousarray(scores.T)
            is_candidate = candidate_mask[active_queries]
            lower_bounds = np.where(
                is_candidate, partial_scores - max_error, np.iinfo(dtype).min
            )
            candidate_mask[active_queries] = is_candidate & (
                partial_scores + max_error
                >= np.partition(lower_bounds, -k, axis=1)[:, [-k]]
            )
        return candidate_mask

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of each query's top k vectors, excluding those with the query's own id."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for query, is_candidate in zip(
                queries[batch],
                self._possible_members(query_ids[batch], queries[batch], k),
            ):
                ids = self.ids[is_candidate]
                scores = self.vectors[is_candidate] @ query
                top_indices = np.lexsort((ids, -scores))[:k]
                yield ids[top_indices], scores[top_indices]


def _to_integer_vectors(df: DataFrame, scale: float) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    norm_in_range = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & all_finite(F.col("embedding")) & norm_in_range
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def _assign_partition(num_partitions: int) -> Column:
    return F.pmod(
        F.xxhash64("vec_id", "vector", F.spark_partition_id()), F.lit(num_partitions)
    ).cast("int")


def _explode_partitions(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    scale: float = 64,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is converted
    to floor(``scale`` * x), the score is the inner product, and ties go to the smaller id. Each block of
    ``tile_rows`` queries searches each index shard of ``tile_rows`` candidates and emits only its local top k.

    Candidates with the query's own id are excluded. Queries are deduplicated, but candidates are not.
    Shorter vectors are zero-padded. A row is skipped if its id or vector is null, a component is null or
    non-finite, or its scaled norm is at least 2**31, which could overflow the scores. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index_vectors = checkpointed(_to_integer_vectors(candidates, scale))
    query_vectors = checkpointed(
        _to_integer_vectors(queries, scale)
        .distinct()
        .withColumn("query", F.xxhash64("vector"))
    )
    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / tile_rows))
        for df in (index_vectors, query_vectors)
    )
    num_partitions = min(
        num_shards * num_blocks, 16 * get_shuffle_partitions(candidates.sparkSession)
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = []
        if len(block) and len(shard):
            index = ImpactIndex(shard["vec_id"].to_numpy(), to_matrix(shard["vector"]))
            hits = list(
                index.search(
                    block["vec_id"].to_numpy(),
                    to_matrix(block["vector"], index.vectors.shape[1]),
                    k,
                )
            )
        query_keys = block.drop_columns("vector").take(
            np.repeat(np.arange(len(hits)), [len(ids) for ids, _ in hits])
        )
        ids, scores = np.concatenate([np.empty((2, 0), np.int64), *hits], axis=1)
        return pa.table(
            {
                "query_id": query_keys["vec_id"],
                "query": query_keys["query"],
                "vec_id": ids,
                "score": scores,
            }
        )

    query_vectors = query_vectors.withColumn(
        "block", _assign_partition(num_blocks)
    ).withColumn("shard", _explode_partitions(num_shards))
    index_vectors = index_vectors.withColumn(
        "shard", _assign_partition(num_shards)
    ).withColumn("block", _explode_partitions(num_blocks))
    query_vectors, index_vectors = (
        df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for df in (query_vectors, index_vectors)
    )
    hits_df = query_vectors.cogroup(index_vectors).applyInArrow(
        search_tile, "query_id long, query long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
