"""Churn risk that follows the sales as they land.

Each micro-batch of the feed changes the sales of some customers. Only theirs are
put together again, from the purchases and the newest landed versions, and only
these customers are scored anew with a saved forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.expr import risk_category
from basketlens.operators import features, ml
from basketlens.session import ensure_checkpoint_dir
from basketlens.sources.feed import parse_feed
from basketlens.sources.tables import Tables
from basketlens.streaming.epoch_sink import EpochSink, latest_by_key, newest_rows, read_epochs
from basketlens.streaming.monitors import FeedBatch, feed_stream, feed_versions, merged_sales

SCORES = "customer_id bigint, churn_probability double"


class _RiskBatch:
    """Micro-batch handler: keep the landed versions, then score whom they touch."""

    def __init__(self, t: Tables, model, as_of, root: str):
        self.t, self.model, self.as_of, self.root = t, model, as_of, root
        self.feed = FeedBatch(root)
        self.scores = EpochSink(f"{root}/scores", self._scored, lambda rows: newest_rows(rows, ["customer_id"]))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.feed(batch, epoch_id)
        self.scores(batch, epoch_id)

    def _scored(self, batch: DataFrame) -> DataFrame:
        """New scores of the customers that the batch's sales belong to or belonged to before;
        NULL for those who now have no completed sale or none from the feed."""
        landed = parse_feed(batch).select("sale_id").where("sale_id is not null").distinct()
        versions = feed_versions(batch.sparkSession, self.root)
        owners = versions.join(landed, "sale_id", "left_semi").select("v.customer_id")
        owners = owners.union(self.t.purchases.join(landed, "sale_id", "left_semi").select("customer_id"))
        touched = owners.where("customer_id is not null").distinct().checkpoint()

        def theirs(df: DataFrame) -> DataFrame:
            return df.join(touched, "customer_id", "left_semi")
        # Sales of others matter where a newer version took them from one of these customers.
        sales = theirs(merged_sales(self.t.purchases, versions))
        t = self.t.replace(customers=theirs(self.t.customers), purchases=sales, reviews=theirs(self.t.reviews))
        active = features.active_customers(features.customer_features(t, self.as_of))
        fed = sales.join(versions.select("sale_id").distinct(), "sale_id", "left_semi").select("customer_id").distinct()
        rows = ml.prepare_features(active, ml.CHURN_FEATURES).join(fed, "customer_id", "left_semi")
        scores = ml.score_churn(self.model, rows).select("customer_id", "churn_probability")
        return touched.join(scores, "customer_id", "left").select("customer_id", "churn_probability")


def run_risk_scores(spark: SparkSession, t: Tables, feed_source: str, model, as_of, root: str,
                    batch_bytes: int = 64 << 30) -> DataFrame:
    """Score customers as landed feed files change their sales; returns the scores after all of them.

    Checkpoint, landed versions and scores are kept under ``root``; a run that
    was stopped goes on where it left off. Every micro-batch adds its scores, and
    a customer's newest one counts.
    """
    ensure_checkpoint_dir(spark)
    query = (feed_stream(spark, feed_source, batch_bytes).writeStream.foreachBatch(_RiskBatch(t, model, as_of, root))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    schema = spark.createDataFrame([], SCORES).schema
    scores = latest_by_key(read_epochs(spark, f"{root}/scores", schema), ["customer_id"]).where("churn_probability is not null")
    return scores.select("customer_id", "churn_probability", risk_category("churn_probability").alias("risk_category"))
