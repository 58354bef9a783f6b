"""Row-level joins of a large fact table to a dimension with unique keys,
robust to hot keys.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the fact (a shared guest account, a best-selling product) would make
one task do a third of the work.  ``lookup_join`` first counts fact rows per
key with a partial aggregate (only the key column is read), takes the keys
above half a partition's fair share (at most ``2 * partitions`` keys, so the
set is small by construction), and joins the rows of those keys against a
broadcast of just their dimension rows.  Rows without a key match nothing and
go around the join.  All other rows take the ordinary join, which Spark may
itself broadcast when the dimension is small.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(fact: DataFrame, key: str, partitions: int | None = None) -> list:
    spark = fact.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        rows = counts.agg(F.sum("n").alias("rows")).first()["rows"] or 0
        if rows == 0:
            return []
        cut = rows / (2.0 * p)
        hot = (counts.where(F.col("n") > F.lit(cut)).orderBy(F.col("n").desc())
               .limit(2 * p).select(key).collect())
        return [r[0] for r in hot]
    finally:
        counts.unpersist()


def estimated_bytes(df: DataFrame) -> float:
    """The optimizer's size estimate of a plan, as ``EXPLAIN COST`` prints it;
    infinite when there is none."""
    plan = df.sparkSession.sql("EXPLAIN COST SELECT * FROM {df}", df=df).first()[0]
    size = re.search(r"sizeInBytes=([0-9.E+]+) ([KMGTPE]?)i?B", plan)
    return float(size[1]) * 1024 ** " KMGTPE".index(size[2] or " ") if size else float("inf")


def broadcast_limit(spark) -> int:
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        return int(raw)
    except ValueError:
        return 10 * 1024 * 1024


def fits_broadcast(dim: DataFrame) -> bool:
    """Whether :func:`lookup_join` broadcasts ``dim`` whole."""
    return estimated_bytes(dim) <= broadcast_limit(dim.sparkSession)


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                partitions: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """``fact.join(dim, key, how)``, safe against hot keys.

    ``dim`` must have unique keys (it is a lookup), so the result equals the
    plain join; ``how`` is one of inner, left, left_semi, left_anti.  A
    dimension whose estimated size is within the broadcast limit is
    broadcast whole (the fact is then never shuffled, so no key can be hot);
    a larger one gets the hot-key split.  Hot keys are looked for in
    ``counted`` if given: rows with much the same keys that are cheaper to
    read, where ``fact`` would otherwise be worked out once more to count it."""
    if fits_broadcast(dim):
        return fact.join(F.broadcast(dim), key, how)
    keyed = fact.where(F.col(key).isNotNull())
    hot = hot_keys(fact if counted is None else counted, key, partitions)
    is_hot = F.col(key).isin(hot)
    joined = keyed.where(~is_hot).join(dim, key, how) if hot else keyed.join(dim, key, how)
    if hot:
        joined = joined.unionByName(keyed.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how))
    if how in ("left", "left_anti"):
        joined = joined.unionByName(fact.where(F.col(key).isNull()), allowMissingColumns=True)
    return joined
