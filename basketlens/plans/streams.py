"""Streaming jobs over a folder of shop tables.

Each job streams ``purchases`` (or ``purchase_feed``) in batches of files until
all available input is processed and returns the results table.  Checkpoints and
results live under the shared working root in a folder derived from the
input path, so running a job again on the same input resumes from its
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans.jobs import AS_OF, saved_churn_model
from basketlens.session import work_root
from basketlens.sources.tables import input_tag, load_tables
from basketlens.streaming import monitors, risk

# Bump when the stream's state layout changes, so old checkpoints are not reused.
STATE_VERSION = "v3"


def _root(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a stream's checkpoint and results."""
    return f"{work_root(spark)}/basketlens/streams/{name}/{STATE_VERSION}-{input_tag(spark, source)}"


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    src = f"{data_dir.rstrip('/')}/purchases.parquet"
    return monitors.run_monitor(spark, "monthly_revenue", src, _root(spark, "monthly_revenue", src))


def streaming_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    src = f"{data_dir.rstrip('/')}/purchases.parquet"
    res = monitors.run_monitor(spark, "order_stats", src, _root(spark, "order_stats", src))
    return monitors.order_stats_table(res, AS_OF)


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = f"{data_dir.rstrip('/')}/purchases.parquet"
    return monitors.run_monitor(spark, "quality_counts", src, _root(spark, "quality_counts", src))


def streaming_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    src = f"{data_dir.rstrip('/')}/purchase_feed.parquet"
    purchases = load_tables(spark, data_dir).purchases
    return monitors.run_feed_upsert(spark, purchases, src, _root(spark, "feed_upsert", src))


def streaming_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of every customer whose sales the landed feed touched, by the saved forest."""
    src = f"{data_dir.rstrip('/')}/purchase_feed.parquet"
    return risk.run_risk_scores(spark, load_tables(spark, data_dir), src, saved_churn_model(spark, data_dir), AS_OF,
                                _root(spark, "risk_scores", src))
