"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.session import ensure_checkpoint_dir, run_id


def shared_folder(spark, name: str) -> str:
    """A new folder's path below the session's checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Later steps then start from files that outlive any executor, and their
    real size lets the optimizer choose joins. The files stay until the
    checkpoint directory is cleaned.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
