"""Composed flows: consistency cleaning, minimal cleaning, the customer
analytics run and the BI export.

Each stage's output that later stages re-read is written to a new location
(or persisted) and read back, which both cuts lineage and gives operations
the intermediate tables to inspect.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.joins import fits_broadcast
from basketlens.operators import cleaning, clv, marts, ml, rfm
from basketlens.operators import features as feat
from basketlens.sources.feed import parse_feed
from basketlens.sources.sinks import publish_release, publish_table, snapshot_table, write_json, write_version
from basketlens.sources.tables import Tables
from basketlens.session import ensure_checkpoint_dir, run_id

log = logging.getLogger(__name__)

#: Clusters of the saved customer segments.
SEGMENTS = 5


class ResidualViolations(RuntimeError):
    """Raised when a repair leaves violations behind."""


def _check_zero(row, cols, what: str):
    bad = {c: row[c] for c in cols if row[c]}
    if bad:
        raise ResidualViolations(f"{what}: {bad}")


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back."""
    write_version(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def consistency_cleaning(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Back up, repair order dates, then registrations (from the repaired
    sales), then totals; write the repaired tables anew and confirm zero
    residual violations on what was written."""
    snapshot_table(t.purchases, root, "purchases")
    snapshot_table(t.customers, root, "customers")
    # Recomputing totals leaves order dates alone, so the registrations can
    # be repaired from the written sales without redoing the date repair.
    sales = cleaning.recompute_totals(cleaning.repair_order_dates(t.purchases, t.products))
    publish_table(sales, root, "purchases_clean")
    customers = cleaning.repair_registration_dates(t.customers, spark.table("purchases_clean"))
    publish_table(customers, root, "customers_clean")
    fixed = t.replace(purchases=spark.table("purchases_clean"), customers=spark.table("customers_clean"))
    checks = cleaning.validate_repairs(fixed)
    stats = cleaning.dataset_stats(fixed)
    out = checks.crossJoin(stats)
    row = out.first()
    _check_zero(row, ["sales_before_launch", "sales_before_registration", "amount_mismatches"],
                "repairs left violations")
    return spark.createDataFrame([row], out.schema)


def minimal_cleaning(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Absolute totals and dropped NULL keys for sales; clamped ratings and
    dropped NULL keys for reviews; readiness must then be all zero."""
    sales = cleaning.drop_null_keys(cleaning.fix_negative_amounts(t.purchases))
    reviews = cleaning.drop_null_keys(cleaning.clamp_ratings(t.reviews))
    publish_table(sales, root, "purchases_minimal")
    publish_table(reviews, root, "reviews_minimal")
    fixed = t.replace(purchases=spark.table("purchases_minimal"), reviews=spark.table("reviews_minimal"))
    ready = cleaning.readiness_checks(fixed.purchases, fixed.reviews)
    rows = (fixed.purchases.agg(F.count(F.lit(1)).alias("purchases_rows"))
            .crossJoin(fixed.reviews.agg(F.count(F.lit(1)).alias("reviews_rows"))))
    out = ready.crossJoin(rows)
    row = out.first()
    _check_zero(row, ["negative_totals", "invalid_ratings", "null_customer_sales", "null_product_sales"],
                "readiness checks failed")
    publish_table(marts.customer_overview(fixed.customers, fixed.purchases), root, "preview_customer_overview")
    publish_table(marts.category_overview(fixed.products, fixed.purchases), root, "preview_category_overview")
    publish_table(marts.review_overview(fixed.reviews), root, "preview_review_overview")
    return spark.createDataFrame([row], out.schema)


def customer_analytics(spark: SparkSession, t: Tables, as_of, root: str, n_init: int = 10) -> DataFrame:
    """Features, RFM, k-means segments, churn model, lifetime value and
    insights; saves the customer_segments table and the insights document.

    The feature table is written once and every stage reads the columns it needs.
    Clusters need as many distinct customers as there are segments, the churn
    model customers of both classes; where a model can't be fitted its stage is
    skipped and its columns stay NULL.  Returns one row per stage with its
    status and row count.
    """
    ensure_checkpoint_dir(spark)
    # Written, not checkpointed: that would join the features twice, and keep all columns in memory.
    active = feat.active_customers(_written(feat.customer_features(t, as_of), f"{root.rstrip('/')}/features/run={run_id()}"))
    stages = []
    summary = rfm.rfm_summary(rfm.rfm_segments(rfm.rfm_scores(active)), active)
    publish_table(summary, root, "rfm_summary")
    stages.append(("rfm", "done", summary.count()))
    points = ml.model_features(active)
    if points.drop("customer_id").distinct().limit(SEGMENTS).count() == SEGMENTS:
        clusters = ml.kmeans_segments(points, k=SEGMENTS, n_init=n_init, seed=42).persist()
        stages.append(("segmentation", "done", clusters.count()))
    else:
        clusters = active.select("customer_id", F.lit(None).cast("int").alias("ml_cluster"))
        stages.append(("segmentation", "skipped", 0))
    split = ml.stratified_split(ml.churn_labels(active))
    feats = ml.prepare_features(active, ml.CHURN_FEATURES).join(split, "customer_id").persist()
    train = feats.where(F.col("split") == "train")
    if train.select("is_churned").distinct().count() == 2:
        model = ml.train_churn_model(train)
        churn = ml.score_churn(model, feats).select("customer_id", "churn_probability").persist()
        stages.append(("churn", "done", churn.count()))
    else:
        churn = None
        stages.append(("churn", "skipped", 0))
    value = clv.predict_clv(active, churn)
    stages.append(("clv", "done", value.count()))
    base = clv.customer_base(t.customers, t.purchases)
    outlook = clv.revenue_outlook(value)
    if churn is not None:
        retention = clv.retention_opportunity(clv.high_risk_customers(active, churn))
    else:
        retention = spark.createDataFrame([], "at_risk_customers bigint, retention_value decimal(22,2)")
    flat = clv.business_insights(base, outlook, retention, rfm.top_segment(summary))
    write_json(clv.insights_document(flat).coalesce(1), f"{root}/insights/run={run_id()}")
    publish_table(clv.customer_segments_table(active, clusters, churn), root, "customer_segments")
    for cached in (clusters, feats, churn):
        if cached is not None:
            cached.unpersist()
    stages.append(("customer_segments", "saved", spark.table("customer_segments").count()))
    return spark.createDataFrame(stages, "stage string, status string, rows bigint")


#: The BI marts and the columns that order their files, each with whether it ascends.
MART_ORDER = {
    "customers_analysis": {"clv_amount": False, "customer_id": True},
    "sales_transactions": {"order_date": False, "sale_id": False},
    "product_performance": {"total_revenue": False, "product_id": True},
    "monthly_trends": {"month_date": True},
    "geographic_performance": {"total_revenue": False, "country": True},
}
MART_NAMES = list(MART_ORDER)

# Fields may hold line breaks, so the tables read records across lines.
MART_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def build_mart(name: str, t: Tables, segments: DataFrame, geo_min_customers: int = 100) -> DataFrame:
    """One BI mart in its order. Tasks sort ranges of it, so it can be written to
    many files; these continue one another by their numbers."""
    if name == "customers_analysis":
        mart = marts.customer_mart(t.customers, segments)
    elif name == "sales_transactions":
        mart = marts.sales_mart(t)
    elif name == "product_performance":
        mart = marts.product_performance(t)
    elif name == "monthly_trends":
        mart = marts.monthly_trends(t)
    else:
        mart = marts.geographic_performance(t.customers, t.purchases, segments, geo_min_customers)
    return mart.orderBy(*MART_ORDER[name], ascending=list(MART_ORDER[name].values()))


def export_marts(spark: SparkSession, t: Tables, segments: DataFrame, root: str,
                 geo_min_customers: int = 100) -> DataFrame:
    """Write the five BI marts as CSV (header, quotes escaped by doubling),
    each as a new version of its table; one failing mart does not stop the
    others.  Returns a manifest of rows written per mart."""
    rows = []
    for name in MART_NAMES:
        mart = None
        try:
            mart = build_mart(name, t, segments, geo_min_customers).persist()
            publish_table(mart, root, name, fmt="csv", options=MART_CSV)
            rows.append((name, mart.count(), True))
        except Exception:
            log.exception("mart %s was not exported", name)
            rows.append((name, None, False))
        finally:
            if mart is not None:
                mart.unpersist()
    written = [r for r in rows if r[2]]
    rows.append(("all", sum(r[1] for r in written), len(written) == len(MART_NAMES)))
    return spark.createDataFrame(rows, "mart string, rows bigint, ok boolean")


def feed_to_marts(spark: SparkSession, t: Tables, feed: DataFrame, as_of, root: str, n_init: int = 10,
                  geo_min_customers: int = 100) -> DataFrame:
    """Bring the shop up to date after a load.

    The landed feed is merged into the sales, sales, reviews and customers are
    repaired, and what is left to repair is counted on the written tables. Only
    if that is nothing, customers are analysed anew and the repaired tables and
    all five marts are released together; otherwise everything published before
    stays in service. The given tables are never written to. Returns the monthly
    mart. A rerun with the same feed gives the same rows.
    """
    publish_table(cleaning.feed_quarantine(feed), root, "purchase_feed_quarantine")
    staged = f"{root.rstrip('/')}/repaired/run={run_id()}"

    sales = cleaning.drop_null_keys(cleaning.fix_negative_amounts(cleaning.upsert_feed(t.purchases, parse_feed(feed))))
    if not fits_broadcast(t.products.select("product_id", "launch_date")):
        # The date repair then reads the sales several times, so they are merged once before it.
        sales = _written(sales, f"{staged}/merged")
    sales = _written(cleaning.recompute_totals(cleaning.repair_order_dates(sales, t.products)), f"{staged}/purchases")
    reviews = _written(cleaning.drop_null_keys(cleaning.clamp_ratings(t.reviews)), f"{staged}/reviews")
    customers = _written(cleaning.repair_registration_dates(t.customers, sales), f"{staged}/customers")
    fixed = t.replace(purchases=sales, reviews=reviews, customers=customers)
    _check_zero(cleaning.validate_repairs(fixed).first(),
                ["sales_before_launch", "sales_before_registration", "amount_mismatches"], "nothing published, repairs left violations")
    customer_analytics(spark, fixed, as_of, f"{root}/analytics", n_init)
    segments = spark.table("customer_segments")
    publish_release({name: build_mart(name, fixed, segments, geo_min_customers) for name in MART_NAMES}, f"{root}/marts", "csv", MART_CSV)
    return marts.monthly_trends(fixed)


# SQL statement of what feed_to_marts returns (DuckDB dialect), used to check the job:
# the monthly mart's statement over the merged and repaired sales.
_MERGED = f"SELECT * REPLACE (abs(total_amount) AS total_amount) FROM ({cleaning.PURCHASE_FEED_UPSERT_SQL}) m WHERE customer_id IS NOT NULL AND product_id IS NOT NULL"
FEED_TO_MARTS_SQL = f"""SELECT * FROM (WITH merged AS ({_MERGED}),
dated AS ({cleaning.REPAIRED_DATES_SQL.replace("FROM purchases s", "FROM merged s")}),
current_sales AS ({cleaning._recompute("dated")})
SELECT * FROM ({marts.MONTHLY_TRENDS_SQL.replace("FROM purchases", "FROM current_sales")}) y) x"""
