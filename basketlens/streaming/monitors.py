"""Streaming monitors over the purchases stream and the landed sales feed.

All state lives in Spark's state store (deduplication and aggregates), so a
restart from the checkpoint resumes without loss or double counting; every
micro-batch's changed rows land in an :class:`EpochSink` results table.

* ``monthly_revenue_stream``: completed sales and revenue per order month;
  each sale counts once however far apart its copies arrive, and a late row
  counts in its own month whenever it comes (no watermark drops it).
* ``order_stats_stream``: per-customer completed-order statistics.
* ``quality_counts_stream``: rule violations per order day, every arriving
  copy counted.
* ``run_feed_upsert``: newest landed version of each sale; unparsable
  rows go to a quarantine table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.expr import amount_mismatch, is_completed
from basketlens.operators.cleaning import feed_quarantine
from basketlens.sources.feed import parse_feed
from basketlens.sources.tables import PURCHASE_COLUMNS, PURCHASE_FEED, PURCHASES
from basketlens.streaming.epoch_sink import EpochSink, latest_by_key, newest_rows, read_epochs


def as_stream_path(path: str) -> str:
    """A file source watches a folder or a glob.  A single file is turned
    into a glob that matches only that file, so the same code streams one
    landed file or a folder of them."""
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def purchases_stream(spark: SparkSession, path: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """New files of ``path``, as many per micro-batch as add up to ``batch_bytes``."""
    return spark.readStream.schema(PURCHASES).option("maxBytesPerTrigger", batch_bytes).parquet(as_stream_path(path))


def feed_stream(spark: SparkSession, path: str, batch_bytes: int = 64 << 30) -> DataFrame:
    return spark.readStream.schema(PURCHASE_FEED).option("maxBytesPerTrigger", batch_bytes).parquet(as_stream_path(path))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process all available input.  Every sale id seen is kept as state, so it
    goes to RocksDB on local disk instead of the executor heap."""
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = (df.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    q.awaitTermination()


def monthly_revenue_stream(stream: DataFrame) -> DataFrame:
    done = stream.where(is_completed() & F.col("order_date").isNotNull()) \
        .select("sale_id", "order_date", "total_amount").dropDuplicates(["sale_id"])
    return done.groupBy(F.trunc("order_date", "month").alias("month_date")).agg(
        F.count(F.lit(1)).alias("completed_sales"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))


def order_stats_stream(stream: DataFrame) -> DataFrame:
    done = stream.where(is_completed() & F.col("customer_id").isNotNull()) \
        .select("sale_id", "customer_id", "order_date", "total_amount").dropDuplicates(["sale_id"])
    return done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("total_amount").alias("__sum"), F.count("total_amount").alias("__n"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def quality_counts_stream(stream: DataFrame) -> DataFrame:
    return stream.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amount"),
        F.count_if(F.col("quantity") <= 0).alias("invalid_quantity"),
        F.count_if(amount_mismatch()).alias("amount_mismatch"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"))


def run_monitor(spark: SparkSession, kind: str, source: str, root: str) -> DataFrame:
    """Run one monitor over ``source`` until all available input is
    processed, keeping checkpoint and results under ``root``; returns the
    current results table.  Re-running with the same root resumes."""
    builders = {"monthly_revenue": (monthly_revenue_stream, ["month_date"]),
                "order_stats": (order_stats_stream, ["customer_id"]),
                "quality_counts": (quality_counts_stream, ["order_date"])}
    build, keys = builders[kind]
    stream = purchases_stream(spark, source)
    agg = build(stream)
    _run(agg, EpochSink(f"{root}/results", combine=lambda rows: newest_rows(rows, keys)), f"{root}/checkpoint")
    return latest_by_key(read_epochs(spark, f"{root}/results", agg.schema), keys)


def order_stats_table(results: DataFrame, as_of) -> DataFrame:
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return results.select(
        "customer_id", F.col("total_orders").cast("bigint").alias("total_orders"), "total_revenue",
        F.try_divide(F.col("__sum").cast("double"), F.col("__n").cast("double")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last_order"))


def _feed_versions(rows: DataFrame) -> DataFrame:
    """Per sale_id the newest landed version among ``rows`` (parsed)."""
    rest = [c for c in PURCHASE_COLUMNS if c != "sale_id"]
    return (rows.where(F.col("sale_id").isNotNull()).groupBy("sale_id")
            .agg(F.max(F.struct("loaded_at", "source_file", *rest)).alias("v")))


def _newest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_id").agg(F.max("v").alias("v"), F.max("epoch").alias("epoch"))


class FeedBatch:
    """Micro-batch handler: quarantine unparsable rows and record each
    sale's newest version, each output through its own idempotent sink."""

    def __init__(self, root: str):
        self.quarantine = EpochSink(f"{root}/quarantine")
        self.versions = EpochSink(f"{root}/versions", combine=_newest_versions)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            self.quarantine(feed_quarantine(batch), epoch_id)
            self.versions(_feed_versions(parse_feed(batch)), epoch_id)
        finally:
            batch.unpersist()


def run_feed_upsert(spark: SparkSession, purchases: DataFrame, feed_source: str, root: str) -> DataFrame:
    """Continuously merge landed feed files into purchases; returns the
    merged table after all available files.

    One stream reads each landed file once.  Every micro-batch writes its
    quarantined rows and its per-sale newest versions; the newest version
    over all batches is the maximum of the batch maxima, so the merge needs
    no state beyond the committed batches.  Quarantined rows are kept in
    ``<root>/quarantine``."""
    stream = feed_stream(spark, feed_source)
    q = (stream.writeStream.foreachBatch(FeedBatch(root))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return merged_sales(purchases, feed_versions(spark, root))


def feed_versions(spark: SparkSession, root: str) -> DataFrame:
    """What committed batches hold of each sale, as ``sale_id`` and version ``v``; the greatest is the newest."""
    schema = _feed_versions(parse_feed(spark.createDataFrame([], PURCHASE_FEED))).schema
    return read_epochs(spark, f"{root}/versions", schema)


def merged_sales(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Purchases with each sale's newest landed version in place of its row."""
    rest = [c for c in PURCHASE_COLUMNS if c != "sale_id"]
    latest = (versions.groupBy("sale_id").agg(F.max("v").alias("v"))
              .select("sale_id", *[F.col(f"v.{c}").alias(c) for c in rest]))
    base = purchases.dropDuplicates(["sale_id"]).select(*PURCHASE_COLUMNS)
    return base.join(latest.select("sale_id"), "sale_id", "left_anti").unionByName(latest)


# SQL statements of the final results (DuckDB dialect), used to check the streams.
MONTHLY_REVENUE_SQL = """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_date,
  CAST(count(*) AS BIGINT) AS completed_sales, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT sale_id, order_date, total_amount FROM purchases
      WHERE order_status = 'completed' AND order_date IS NOT NULL) d GROUP BY 1"""

QUALITY_COUNTS_SQL = """SELECT order_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(total_amount < 0) AS BIGINT) AS negative_amount,
  CAST(count_if(quantity <= 0) AS BIGINT) AS invalid_quantity,
  CAST(count_if(unit_price IS NOT NULL AND quantity IS NOT NULL AND discount_amount IS NOT NULL
    AND shipping_cost IS NOT NULL AND total_amount IS NOT NULL
    AND abs(unit_price * quantity - discount_amount + shipping_cost - total_amount) > 0.01) AS BIGINT)
    AS amount_mismatch,
  CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_customer,
  CAST(count_if(product_id IS NULL) AS BIGINT) AS null_product
FROM purchases GROUP BY order_date"""
