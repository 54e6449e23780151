"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardcast.llm.frames import unique_column_names
from wardcast.llm.storage import materialise_table
from wardcast.llm.text import GOLDEN, mix64

VACANT = -1


@dataclass(frozen=True)
class Node:
    """A node in the placement tree: a region, a rack, or a bay (a leaf with at most one shard).

    At each node, the key and each child's name are hashed to an exponentially distributed score,
    which is divided by the child's weight. The key goes to the child with the lowest score, so
    siblings are selected in proportion to their weights. Changing a weight only moves rows between
    that child and its siblings; the rest of the tree is unaffected.

    A key that reaches a vacant bay is rehashed and retried from the root. Adding a shard to a bay
    therefore takes rows evenly from all existing shards without moving any between them.
    """

    name: str
    weight: float = 1.0
    children: tuple[Node, ...] = ()
    shard: int = VACANT

    def __post_init__(self):
        if not self.weight > 0:
            raise ValueError(f"{self.name} needs a positive weight")
        if len({child.name for child in self.children}) < len(self.children):
            raise ValueError(f"the children of {self.name} need distinct names")

    def has_shards(self) -> bool:
        return (
            any(map(Node.has_shards, self.children))
            if self.children
            else self.shard != VACANT
        )

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard ID for each 64-bit key."""
        if not self.has_shards():
            raise ValueError("the tree holds no shard")
        shard_ids = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        while len(pending):
            keys = mix64(keys + GOLDEN)
            shard_ids[pending] = self._descend(keys, self.name)
            needs_retry = shard_ids[pending] == VACANT
            keys = keys[needs_retry]
            pending = pending[needs_retry]
        return shard_ids

    def _descend(self, keys: np.ndarray, path: str) -> np.ndarray:
        shard_ids = np.full(len(keys), self.shard, np.int32)
        if self.children and len(keys):
            paths = [f"{path}/{child.name}" for child in self.children]
            scores = [
                _exponential_draw(keys, subpath) / child.weight
                for subpath, child in zip(paths, self.children)
            ]
            selected = np.argmin(scores, axis=0)
            for i, (subpath, child) in enumerate(zip(paths, self.children)):
                shard_ids[selected == i] = child._descend(keys[selected == i], subpath)
        return shard_ids


def _exponential_draw(keys: np.ndarray, path: str) -> np.ndarray:
    salt = np.frombuffer(hashlib.sha256(path.encode()).digest(), "<u8")[0]
    return -np.log(((mix64(keys ^ salt) >> 11) + 1) / 2.0**53)


def build_uniform_tree(
    num_shards: int, regions: int = 2, racks: int = 4, bays: int = 8
) -> Node:
    """Build an equal-weight tree, assigning shard IDs from 0 round-robin over regions and racks."""
    if not 0 < num_shards <= regions * racks * bays:
        raise ValueError(f"this tree has room for 1 to {regions * racks * bays} shards")

    def build_bay(region_id: int, rack_id: int, bay_id: int) -> Node:
        shard_id = region_id + regions * (rack_id + racks * bay_id)
        return Node(
            f"bay-{bay_id}", shard=shard_id if shard_id < num_shards else VACANT
        )

    def build_rack(region_id: int, rack_id: int) -> Node:
        return Node(
            f"rack-{rack_id}",
            children=tuple(build_bay(region_id, rack_id, n) for n in range(bays)),
        )

    def build_region(region_id: int) -> Node:
        return Node(
            f"region-{region_id}",
            children=tuple(build_rack(region_id, n) for n in range(racks)),
        )

    return Node("root", children=tuple(map(build_region, range(regions))))


def assign_shards(df: DataFrame, tree: Node, output_col: str = "shard") -> DataFrame:
    """Add each row's shard ID as ``output_col``, replacing any existing column of that name.

    The assignment depends only on ``doc_id`` and the tree, not on the text. Rows with the same ID
    share a shard, as do all rows with a null ID. Empty input produces an empty result.
    """

    @arrow_udf("int")
    def shard_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.place(hashes.to_numpy().view(np.uint64)))

    return df.withColumn(output_col, shard_udf(xxhash64("doc_id")))


def assign_slots(df: DataFrame) -> DataFrame:
    """Add ``slot``, a zero-based row number within each ``shard``, in deterministic hash order.

    To avoid sending a whole shard through one task, rows are range-partitioned and each partition
    is offset by the row count of the preceding ones. Ties on ID are broken by the other columns,
    and duplicate rows get consecutive slots.
    """
    temp_cols = unique_column_names(df, "order", "content", "part", "number", "shift")
    id_hash_col, row_hash_col, partition_col, row_id_col, offset_col = temp_cols
    hashed_df = df.withColumns(
        {
            id_hash_col: xxhash64("doc_id"),
            row_hash_col: xxhash64(struct("*").cast("string")),
        }
    )
    partitioned_df = hashed_df.repartitionByRange(
        "shard", id_hash_col, row_hash_col, spark_partition_id()
    )
    numbered_df = partitioned_df.sortWithinPartitions(
        "shard", id_hash_col, row_hash_col
    ).withColumns(
        {partition_col: spark_partition_id(), row_id_col: monotonically_increasing_id()}
    )
    numbered_df = materialise_table(
        numbered_df.drop(id_hash_col, row_hash_col), "slots"
    )

    # Small enough to broadcast: one row per partition plus one per shard boundary.
    partition_stats_df = numbered_df.groupBy("shard", partition_col).agg(
        count("*").alias("n"), F.min(row_id_col).alias("first")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - col("n")
    offsets_df = partition_stats_df.select(
        "shard", partition_col, (preceding_count - col("first")).alias(offset_col)
    )
    joined_df = numbered_df.join(broadcast(offsets_df), ["shard", partition_col])
    return joined_df.withColumn("slot", col(row_id_col) + col(offset_col)).drop(
        *temp_cols
    )


def write_shards(df: DataFrame, tree: Node, path: str) -> None:
    """Assign shards and slots, then write Parquet to a new directory, partitioned by shard."""
    sharded_df = assign_slots(assign_shards(df, tree))
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
