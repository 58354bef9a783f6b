"""An exactly-once results table for ``foreachBatch`` streams.

Structured Streaming replays a micro-batch after a failure with the same
epoch id and the same input.  ``EpochSink`` makes each epoch's write
idempotent without ever deleting: an epoch whose output is already committed
(``_SUCCESS`` present) is skipped; otherwise the batch goes to a fresh
``epoch=<id>/attempt=<uuid>`` folder, and readers take exactly one committed
attempt per epoch.  The committed folders form the results table, updated
after every micro-batch.

Epochs lie in blocks.  The first epoch of a block starts it with a snapshot that
combines everything before, so readers need one snapshot and the epochs since,
however long the stream has been running.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.markers import folder_names, marked_folders

#: Epochs of a block.
BLOCK = 32


def _committed(spark: SparkSession, folder: str) -> str | None:
    """The committed attempt of an epoch or a snapshot, if there is one."""
    return min(marked_folders(spark, f"{folder}/attempt=*/_SUCCESS"), default=None)


class EpochSink:
    """``foreachBatch`` writer: ``query.writeStream.foreachBatch(EpochSink(root))``.

    ``combine`` takes rows with their ``epoch`` and returns those that still count,
    with an ``epoch`` too.  Without it no snapshots are made.
    """

    def __init__(self, root: str, transform: Callable | None = None, combine: Callable | None = None):
        self.root = root.rstrip("/")
        self.transform = transform
        self.combine = combine

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        block = f"{self.root}/block={epoch_id // BLOCK}"
        if _committed(spark, f"{block}/epoch={epoch_id}"):
            return
        out = batch if self.transform is None else self.transform(batch)
        if self.combine and epoch_id >= BLOCK and not _committed(spark, f"{block}/snapshot"):
            before = self.combine(read_epochs(spark, self.root, out.schema, epoch_id // BLOCK - 1))
            before.write.mode("errorifexists").parquet(f"{block}/snapshot/attempt={uuid.uuid4().hex}")
        out.write.mode("errorifexists").parquet(f"{block}/epoch={epoch_id}/attempt={uuid.uuid4().hex}")


def folders_to_read(spark: SparkSession, root: str, last: int | None = None) -> tuple[str | None, list[str]]:
    """The newest snapshot up to block ``last``, and one committed attempt of each epoch since."""
    blocks = sorted((int(n.split("=")[1]) for n in folder_names(spark, root) if n.startswith("block=")), reverse=True)
    epochs: list[str] = []
    for block in blocks:
        if last is not None and block > last:
            continue
        found = {}
        for attempt in marked_folders(spark, f"{root}/block={block}/epoch=*/attempt=*/_SUCCESS"):
            found.setdefault(attempt.rsplit("/", 2)[1], attempt)
        epochs += found.values()
        if snapshot := _committed(spark, f"{root}/block={block}/snapshot"):
            return snapshot, epochs
    return None, epochs


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """The rows that count so far, with the epoch they come from."""
    snapshot, epochs = folders_to_read(spark, root, last)
    whole = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    rows = spark.read.schema(whole).parquet(snapshot) if snapshot else spark.createDataFrame([], whole)
    if epochs:
        epoch = F.regexp_extract(F.col("_metadata.file_path"), r"epoch=([0-9]+)/", 1).cast("long")
        rows = rows.unionByName(spark.read.schema(schema).parquet(*epochs).withColumn("epoch", epoch))
    return rows


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For an update-mode results table: the last emitted row of each key, with its epoch.
    ``max_by`` is an ordinary aggregate, so it combines map-side."""
    cols = [c for c in rows.columns if c not in keys and c != "epoch"]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "epoch").alias("__last"), F.max("epoch").alias("epoch"))
    return last.select(*keys, *[F.col(f"__last.{c}").alias(c) for c in cols], "epoch")


def latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    return newest_rows(rows, keys).drop("epoch")
