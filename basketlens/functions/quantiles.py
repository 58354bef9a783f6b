"""Exact order statistics that scale with the data.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which is fine for a few thousand recency values but not
for revenue over hundreds of millions of customers.  ``exact_percentiles``
instead

1. collapses the column to (value, count) pairs with a partial aggregate,
2. cuts the distinct values into buckets of bounded size at approximate
   split points (``percentile_approx``), each value placed by binary search,
3. counts rows per bucket (one small row per bucket reaches the Spark driver),
4. and ranks values with a window only inside the few buckets that hold a
   wanted rank.

The result is the exact linearly interpolated percentile at position
``q * (n - 1)`` of the sorted values, as NumPy and SQL ``quantile_cont``
define it.  Only scalars and per-bucket counts are collected.
"""

from __future__ import annotations

import bisect
import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct values per bucket in the final ranking step.
BUCKET_TARGET = 200_000


def _order_stats(counts: DataFrame, n: int, distinct: int, ranks: list[int]) -> dict[int, float]:
    """Values at the given 0-based ranks of the multiset ``counts(v, c)``."""
    spark = counts.sparkSession
    if distinct <= BUCKET_TARGET:
        bucketed = counts.withColumn("b", F.lit(0))
        starts = {0: 0}
    else:
        n_buckets = math.ceil(distinct / BUCKET_TARGET)
        probs = [i / n_buckets for i in range(1, n_buckets)]
        # Sketch error (distinct / accuracy) stays well below a bucket's size.
        accuracy = max(10000, 10 * n_buckets)
        splits = counts.agg(F.percentile_approx("v", probs, accuracy).alias("s")).first()["s"]
        edges = [-math.inf] + sorted(set(float(s) for s in splits)) + [math.inf]
        # Bucketizer finds each value's bucket by binary search on the JVM;
        # any split into contiguous value ranges works, as the bucket sizes
        # are then counted exactly.
        bucketizer = Bucketizer(splits=edges, inputCol="__vd", outputCol="__b")
        bucketed = (bucketizer.transform(counts.withColumn("__vd", F.col("v").cast("double")))
                    .withColumn("b", F.col("__b").cast("int")).drop("__vd", "__b"))
        per_bucket = {r["b"]: r["n"] for r in
                      bucketed.groupBy("b").agg(F.sum("c").alias("n")).collect()}
        starts, acc = {}, 0
        for b in sorted(per_bucket):
            starts[b] = acc
            acc += per_bucket[b]
    order = sorted(starts)
    begin = [starts[b] for b in order]
    wanted = []
    for r in sorted(set(ranks)):
        b = order[bisect.bisect_right(begin, r) - 1]
        wanted.append((b, r - starts[b], r))
    targets = spark.createDataFrame(wanted, "b int, local long, r long")
    w = Window.partitionBy("b").orderBy("v")
    ranked = (bucketed.where(F.col("b").isin(sorted({t[0] for t in wanted})))
              .withColumn("hi", F.sum("c").over(w))
              .withColumn("lo", F.col("hi") - F.col("c")))
    hits = (ranked.join(F.broadcast(targets), "b")
            .where((F.col("lo") <= F.col("local")) & (F.col("local") < F.col("hi")))
            .select("r", "v").collect())
    return {row["r"]: row["v"] for row in hits}


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(v, c): each distinct non-NULL value of ``col`` as a double, with its
    number of rows.  A partial aggregate, so repeated values shrink map-side."""
    vals = df.select(F.col(col).cast(T.DoubleType()).alias("v")).where(F.col("v").isNotNull())
    return vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))


def percentiles_of_counts(counts: DataFrame, probs: list[float], n: int | None = None,
                          distinct: int | None = None) -> list[float | None]:
    """Exact percentiles from a (v, c) table (persist it when reused)."""
    if n is None or distinct is None:
        head = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).first()
        n, distinct = head["n"], head["d"]
    if not n:
        return [None for _ in probs]
    positions = [q * (n - 1) for q in probs]
    ranks = [int(math.floor(p)) for p in positions] + [int(math.ceil(p)) for p in positions]
    stats = _order_stats(counts, n, distinct, ranks)
    out = []
    for p in positions:
        lo, hi = int(math.floor(p)), int(math.ceil(p))
        a, b = stats[lo], stats[hi]
        out.append(a if lo == hi else a + (b - a) * (p - lo))
    return out


def exact_percentiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Exact interpolated percentiles of a numeric column (NULLs ignored).

    Returns one float per probability, or ``None`` values when the column has
    no non-NULL value.
    """
    counts = value_counts(df, col).persist()
    try:
        return percentiles_of_counts(counts, probs)
    finally:
        counts.unpersist()


def kth_smallest(df: DataFrame, col: str, k: int):
    """The k-th smallest (0-based) value of a column, exactly."""
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c")).persist()
    try:
        head = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).first()
        if not head["n"] or k >= head["n"]:
            return None
        return _order_stats(counts, head["n"], head["d"], [k])[k]
    finally:
        counts.unpersist()


def round6(x: float | None) -> float | None:
    """Round half-up to 6 places, on the decimal text of the value."""
    if x is None:
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))
