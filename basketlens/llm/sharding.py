"""Deal rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a
table of shards. With one more shard, only the rows that the new one needs
move, and all of them move into it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Multiplier of the hash's random numbers.
STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of every 64-bit key.

    Each key draws the numbers of shards at which it would move to the newest
    one; the last such number within ``shards`` tells where it lies.
    """
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    while len(left):
        state[left] = state[left] * STEP + np.uint64(1)
        draw = ((state[left] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        move = ((shard[left] + 1) * (2.0**31 / draw)).astype(np.int64)
        left = left[move < shards]
        shard[left] = move[move < shards]
    return shard


def _deal(names: list[str], shards: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, dealt = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            key = batch.column("_key").to_numpy()
            shard = jump_hash(key, shards)
            order = np.argsort(shard, kind="stable")
            sizes = np.bincount(shard, minlength=shards)
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place += dealt[shard]
            dealt += sizes
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(shard, pa.int32()), pa.array(jump_hash(key, shards + 1), pa.int32()),
                                              pa.array(np.full(len(shard), part), pa.int32()), pa.array(place)], [*names, "shard", "grown_shard", "_part", "_place"])
    return run


def shard_rows(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row; columns of those names are replaced.

    ``slot`` numbers a shard's rows from 0 without gaps. ``grown_shard`` is where
    the row would lie with one shard more. Rows of equal keys share a shard, and
    so do those whose key is null. An empty table gives an empty result.

    Tasks number what they deal to each shard and the result is written once, so
    numbers stay as they are when an executor is lost. A shard's rows never meet
    in one task: only the tasks' counts are added up.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    names, fields = rows.columns, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.withColumn("_key", F.xxhash64(key)).mapInArrow(_deal(names, shards), f"{fields}, shard int, grown_shard int, _part int, _place long")
    dealt = stored(dealt, "shards")
    counts = dealt.groupBy("shard", "_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("n")
    return dealt.join(counts.select("shard", "_part", before.alias("_before")), ["shard", "_part"]).select(*names, "shard", (F.col("_before") + F.col("_place")).alias("slot"), "grown_shard")
