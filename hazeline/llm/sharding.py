"""Assign rows to shards using a weighted hash tree of regions, racks and shards (CRUSH; Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child draws an exponential waiting time from a hash
of the row key and its own name, with its weight as the rate, and the smallest draw gets the row. A draw
depends only on the child's subtree, so rows only move into or out of a subtree that changed.
"""

import hashlib
import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import mix64
from hazeline.llm.frames import pack_row, unpack_row
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.session import checkpointed

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the hash tree that receives rows in proportion to its weight.

    A ``vacant`` shard is a placeholder that receives no rows. Activating it later moves rows only into
    that shard, whereas adding a new shard to a rack also moves rows to other shards in the region.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def regular_layout(
    count: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Fill racks and regions in order with ``count`` equal-weight shards. Adding a shard moves rows only into it."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            vacant=number >= count,
        )
        for number in range(count + -count % shards_per_region)
    ]


class _Subtree:
    def __init__(self, shards: Sequence[Shard], path: tuple = ()):
        self.path = path
        self.seed = np.uint64(
            int.from_bytes(hashlib.sha256(repr(path).encode()).digest()[:8])
        )
        self.weight = sum(shard.weight for shard in shards)
        self.has_vacancy = any(shard.vacant for shard in shards)
        self.children = []
        if len(path) < len(_LEVELS):
            level_key = attrgetter(_LEVELS[len(path)])
            for name, members in itertools.groupby(
                sorted(shards, key=level_key), level_key
            ):
                self.children.append(_Subtree(list(members), (*path, name)))

    def _draws(self, keys: np.ndarray) -> np.ndarray:
        uniform = [
            ((mix64(keys ^ child.seed) >> 12) + 0.5) / 2**52 for child in self.children
        ]
        return -np.log(uniform) / [[child.weight] for child in self.children]

    def _delays(self, keys: np.ndarray) -> np.ndarray:
        """Return each child's additional waiting time until a non-vacant shard is drawn.

        The exponential distribution is memoryless, so non-vacant shards get exactly their weighted share.
        """
        delays = np.zeros((len(self.children), len(keys)))
        for delay, child in zip(delays, self.children):
            if child.has_vacancy and child.children:
                draws = child._draws(keys)
                delay[:] = (draws + child._delays(keys)).min(axis=0) - draws.min(axis=0)
            elif child.has_vacancy:
                delay[:] = np.inf
        return delays

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the shard number for each hashed key."""
        if not self.children:
            return np.full(len(keys), self.path[-1], np.int32)
        child_indices = (self._draws(keys) + self._delays(keys)).argmin(axis=0)
        shards = np.empty(len(keys), np.int32)
        for index in np.unique(child_indices):
            shards[child_indices == index] = self.children[index].descend(
                keys[child_indices == index]
            )
        return shards


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return a key's shard number, which depends only on its string value and the layout. Null is a valid key."""
    if len({shard.number for shard in layout}) < len(layout) or not all(
        0 < shard.weight < np.inf for shard in layout
    ):
        raise ValueError("shards need distinct numbers and positive weights")
    if all(shard.vacant for shard in layout):
        raise ValueError("the layout has no shard that takes rows")
    tree = _Subtree(layout)

    @F.arrow_udf("int")
    def descend(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.descend(hashes.to_numpy().view(np.uint64)))

    return descend(F.xxhash64(key.cast("string")))


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by row hash.

    Rows with equal keys, including null, share a shard. Every row gets a unique slot, even duplicates and
    regardless of its text. Empty input returns an empty result. To avoid numbering a large shard in one
    task, a sort range-partitions the shards into stripes, and offsets come from cumulative stripe counts.
    """
    # Break ties on the input partition id so that the sort can also split identical rows across partitions.
    sort_cols = {
        "shard": shard_for_key(F.col("row")[key], layout),
        "hash": F.xxhash64(F.col("row").cast("string")),
        "reader": F.spark_partition_id(),
    }
    position_cols = F.spark_partition_id().alias(
        "stripe"
    ), F.monotonically_increasing_id().alias("number")
    sorted_rows = checkpointed(
        pack_row(df)
        .withColumns(sort_cols)
        .orderBy(*sort_cols)
        .select("row", "shard", *position_cols)
    )
    stripe_stats = sorted_rows.groupBy("shard", "stripe").agg(
        F.count("*").alias("count"), F.min("number").alias("first")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    offsets = checkpointed(
        stripe_stats.select(
            "shard", "stripe", (preceding_count - F.col("first")).alias("offset")
        )
    )
    with_offsets = lookup_join(
        sorted_rows, offsets, ["shard", "stripe"], small=fits_broadcast(offsets)
    )
    return unpack_row(
        with_offsets, shard=F.col("shard"), slot=F.col("offset") + F.col("number")
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` as Parquet partitioned by shard, with consecutive slots per file."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_rows = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)
