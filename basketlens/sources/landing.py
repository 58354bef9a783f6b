"""Loading landed files once each, with a ledger of what has been loaded.

A load writes the rows of the files that the ledger does not know to a folder of
its own and then adds these files to the ledger, in a single file. Rows whose
load is not in the ledger do not count, so a load that stopped half-way is
simply done again. The cost of a load depends on the new files alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import run_id
from basketlens.sources.markers import path_exists

LEDGER = "landed_from string, size bigint, changed timestamp, load string"


def ledger(spark: SparkSession, target: str) -> DataFrame:
    """One row for each landed file and load."""
    if not path_exists(spark, f"{target}/ledger"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{target}/ledger")


def load_new_files(spark: SparkSession, source: str, target: str, read: Callable[[list[str]], DataFrame]) -> int:
    """Load the files of ``source`` that are new or changed since the last load.

    ``read`` turns paths into rows. Returns the number of rows loaded. A file that
    has changed is loaded again and replaces its earlier rows. Loads into one
    target must not run at the same time.
    """
    landed = spark.read.format("binaryFile").load(source).select(
        F.col("_metadata.file_path").alias("landed_from"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("changed"))
    new = landed.join(ledger(spark, target), ["landed_from", "size", "changed"], "left_anti").collect()
    if not new:
        return 0
    load = run_id()
    rows = f"{target}/rows/load={load}"
    read([r["landed_from"] for r in new]).withColumn("landed_from", F.col("_metadata.file_path")).write.parquet(rows)
    entries = spark.createDataFrame([(*r, load) for r in new], LEDGER)
    entries.coalesce(1).write.mode("append").parquet(f"{target}/ledger")
    return spark.read.parquet(rows).count()


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """All rows loaded so far, those of a changed file from its newest load, with ``landed_from``."""
    newest = ledger(spark, target).groupBy("landed_from").agg(F.max("load").alias("load"))
    rows = spark.read.option("basePath", f"{target}/rows").parquet(f"{target}/rows")
    return rows.join(newest, ["landed_from", "load"], "left_semi").drop("load")
