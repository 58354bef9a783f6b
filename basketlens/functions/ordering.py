"""Running totals and ranks over sorted rows, spread over many tasks.

A window over a whole group sorts it in one task. Here rows are dealt to tasks
by ranges of the order, each task adds up its own range, and what earlier ranges
add up to (one row a group and task) is put on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, group: str, order: list[str | Column], totals: dict[str, Column]) -> DataFrame:
    """Add each column of ``totals``: its sum over the rows of the same ``group``
    up to and including this one. ``group`` is never NULL and ``order`` leaves no ties.

    The dealt rows are checkpointed, so every later step sees the same ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = (df.withColumns({f"__{name}": value for name, value in totals.items()})
             .repartitionByRange(group, *order).withColumn("__part", F.spark_partition_id()).checkpoint())
    here = Window.partitionBy(group, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(group, "__part").agg(*[F.sum(f"__{n}").alias(f"__{n}") for n in totals])
    sums = sums.select(group, "__part", *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__before_{n}") for n in totals])
    rows = dealt.select(*df.columns, "__part", *[F.sum(f"__{n}").over(here).alias(f"__{n}") for n in totals])
    return rows.join(sums, [group, "__part"]).select(
        *df.columns, *[(F.col(f"__{n}") + F.col(f"__before_{n}")).alias(n) for n in totals])


def ranked(df: DataFrame, group: str, order: list[str | Column], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 1 in the given order, without ties or gaps."""
    return running_totals(df, group, order, {name: F.lit(1).cast("long")})
