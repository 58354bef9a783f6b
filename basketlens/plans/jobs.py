"""Runnable jobs over a folder of shop tables.

Every job takes ``(spark, data_dir)``, reads ``products``, ``customers``,
``purchases``, ``reviews`` and, where needed, ``purchase_feed`` from
``<data_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that must leave
files behind (backups, repaired tables, marts) write them under the session's
shared working root (see :func:`basketlens.session.work_root`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, clv, forecast, marts, ml, quality, recommend, restatements, rfm
from basketlens.operators import features as feat
from basketlens.plans import flows, ingest
from basketlens.session import work_root
from basketlens.sources.feed import parse_feed
from basketlens.sources.sinks import publish_table, snapshot_table
from basketlens.sources.tables import input_tag, load_tables, read_table

# The shop tables end on 2026-06-30; analysis is as of the next day.
AS_OF = _dt.date(2026, 7, 1)
# Forecasts are tried out half a year before that.
TRIAL_DAY = _dt.date(2026, 1, 1)


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.active_customers(feat.customer_features(load_tables(spark, data_dir), AS_OF))


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.order_stats(load_tables(spark, data_dir).purchases, AS_OF)


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.review_stats(load_tables(spark, data_dir).reviews)


def product_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return feat.product_diversity(t.purchases, t.products)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_features(load_tables(spark, data_dir), AS_OF)


def robust_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile score of active customers' completed order counts."""
    active = _active(spark, data_dir).select("customer_id", "total_orders").persist()
    scored = rfm.robust_score(active, "total_orders", ascending=True)
    return scored.select("customer_id", active["total_orders"].alias("value"), "score")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(_active(spark, data_dir).persist())


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores with approximate quintile edges: one aggregate pass, no
    exact ranking, for very large customer bases."""
    return rfm.rfm_scores(_active(spark, data_dir).persist(), approx=True)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_scores(_active(spark, data_dir).persist()))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which RFM segments hold the revenue."""
    active = _active(spark, data_dir).persist()
    return rfm.rfm_summary(rfm.rfm_segments(rfm.rfm_scores(active)), active)


def rfm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers moved from one RFM segment to another in half a year."""
    return rfm.rfm_transitions(load_tables(spark, data_dir), _dt.date(2026, 1, 1), AS_OF)


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each active customer that their RFM segment buys most and they do not own."""
    active = _active(spark, data_dir).persist()
    try:
        segments = rfm.rfm_segments(rfm.rfm_scores(active))
        return recommend.segment_recommendations(load_tables(spark, data_dir), segments)
    finally:
        active.unpersist()


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each product that the same customers buy."""
    return recommend.also_bought_products(load_tables(spark, data_dir))


def top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.top_segment(rfm_summary(spark, data_dir))


# ---------------------------------------------------------------- models

def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label of every active customer; threshold and churn rate, with a
    flag for an implausible rate, are published as ``churn_label_report``."""
    active = _active(spark, data_dir).persist()
    labels = ml.churn_labels(active)
    publish_table(ml.churn_label_report(labels), f"{work_root(spark)}/basketlens/tables", "churn_label_report")
    active.unpersist()
    return labels


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.model_features(_active(spark, data_dir))


def kmeans_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five behavioural segments by k-means on standardized features."""
    points = ml.model_features(_active(spark, data_dir)).persist()
    return ml.kmeans_segments(points, k=5, n_init=10, seed=42)


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each customer fits their k-means segment; means of the clusters
    and of all customers are published as ``cluster_silhouette_report``."""
    points = ml.model_features(_active(spark, data_dir)).persist()
    try:
        out = ml.cluster_silhouettes(points, ml.kmeans_segments(points, k=5, n_init=10, seed=42))
        root = f"{work_root(spark)}/basketlens/tables"
        publish_table(out, root, "cluster_silhouettes")
        publish_table(ml.silhouette_report(spark.table("cluster_silhouettes")), root, "cluster_silhouette_report")
        return spark.table("cluster_silhouettes")
    finally:
        points.unpersist()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.stratified_split(ml.churn_labels(_active(spark, data_dir).persist()))


class _ChurnRun:
    """Labels, split and a trained forest; the cached inputs are released
    once the caller has what it needs (``release``)."""

    def __init__(self, spark: SparkSession, data_dir: str, cols=ml.CHURN_FEATURES):
        # Cached without names and addresses, which the model has no use for.
        self.active = _active(spark, data_dir).select("customer_id", *ml.CHURN_FEATURES).persist()
        labels = ml.churn_labels(self.active)
        self.split = ml.stratified_split(labels).persist()
        self.feats = ml.prepare_features(self.active, cols).join(self.split, "customer_id").persist()
        self.train = self.feats.where(F.col("split") == "train")
        self.test = self.feats.where(F.col("split") == "test")
        self.model = ml.train_churn_model(self.train, cols)

    def release(self):
        for df in (self.feats, self.split, self.active):
            df.unpersist()


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn forest and save it under the shared root."""
    run = _ChurnRun(spark, data_dir)
    try:
        path = ml.save_churn_model(run.model, _model_root(spark, data_dir))
        return spark.createDataFrame(
            [(path, run.train.count(), run.model.getNumTrees, int(run.model.getOrDefault("maxDepth")))],
            "model_path string, train_rows bigint, num_trees int, max_depth int")
    finally:
        run.release()


def _model_root(spark: SparkSession, data_dir: str) -> str:
    tag = input_tag(spark, f"{data_dir.rstrip('/')}/purchases.parquet")
    return f"{work_root(spark)}/basketlens/models/churn_forest/{tag}"


def saved_churn_model(spark: SparkSession, data_dir: str):
    """The forest that was last saved for these tables; trained and saved now if there is none."""
    root = _model_root(spark, data_dir)
    if ml.latest_churn_model(spark, root) is None:
        churn_model_training(spark, data_dir)
    return ml.latest_churn_model(spark, root)


def churn_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved churn forest does once the landed feed is merged, and how far
    each of its features moved; both thresholds are published as ``churn_drift_report``."""
    model = saved_churn_model(spark, data_dir)
    t = load_tables(spark, data_dir)
    merged = t.replace(purchases=cleaning.upsert_feed(t.purchases, parse_feed(read_table(spark, data_dir, "purchase_feed"))))
    old, new = (feat.active_customers(feat.customer_features(x, AS_OF)).persist() for x in (t, merged))
    try:
        labels = [ml.churn_labels(x) for x in (old, new)]
        rows = ml.prepare_features(new, ml.CHURN_FEATURES).join(labels[1].select("customer_id", "is_churned"), "customer_id")
        accuracy = ml.evaluate_churn_model(model, rows).select("accuracy")
        drift = ml.feature_drift(*(ml.prepare_features(x, ml.CHURN_FEATURES) for x in (old, new)))
        thresholds = [x.agg(F.max("threshold")).first()[0] for x in labels]
        out = drift.crossJoin(F.broadcast(accuracy))
        report = out.withColumns({"trained_threshold": F.lit(thresholds[0]), "later_threshold": F.lit(thresholds[1])})
        publish_table(report, f"{work_root(spark)}/basketlens/tables", "churn_drift_report")
        return spark.table("churn_drift_report").select(*out.columns)
    finally:
        old.unpersist()
        new.unpersist()


def churn_forecast(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Which customers active before the trial day stop buying for ``days`` days, with what they then did.

    The forest learns from the ``days`` before the trial day and is saved; its
    forecasts for all customers active by now are published as ``churn_forecast_current``.
    """
    t = load_tables(spark, data_dir)
    outcomes = forecast.churn_outcomes(t, TRIAL_DAY - _dt.timedelta(days), days)
    model = forecast.train_churn_forecast(outcomes)
    tag = input_tag(spark, f"{data_dir.rstrip('/')}/purchases.parquet")
    ml.save_churn_model(model, f"{work_root(spark)}/basketlens/models/churn_forecast/{tag}")
    now = feat.active_customers(feat.customer_features(feat.known_before(t, AS_OF), AS_OF))
    current = forecast.forecast_churn(model, ml.prepare_features(now, forecast.FORECAST_FEATURES))
    publish_table(current.select("customer_id", "churn_probability"), f"{work_root(spark)}/basketlens/tables", "churn_forecast_current")
    return forecast.forecast_churn(model, forecast.churn_outcomes(t, TRIAL_DAY, days)).select("customer_id", "churn_probability", "churned")


def churn_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _ChurnRun(spark, data_dir)
    try:
        ev = ml.evaluate_churn_model(run.model, run.test).first()
        return spark.createDataFrame([(run.train.count(), ev["test_rows"], ev["accuracy"])],
                                     "train_rows bigint, test_rows bigint, accuracy double")
    finally:
        run.release()


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _ChurnRun(spark, data_dir)
    try:
        ranked = ml.feature_importance(run.model)
        return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                     "feature string, importance double, rank int")
    finally:
        run.release()


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability for every active customer (training rows included);
    the scores are saved for the lifetime-value and mart jobs."""
    run = _ChurnRun(spark, data_dir)
    try:
        scores = ml.score_churn(run.model, run.feats).select("customer_id", "churn_probability")
        publish_table(scores, f"{work_root(spark)}/basketlens/tables", "churn_scores")
        return spark.table("churn_scores")
    finally:
        run.release()


def churn_model_no_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest without recency: accuracy free of label leakage."""
    cols = [c for c in ml.CHURN_FEATURES if c != "days_since_last_order"]
    run = _ChurnRun(spark, data_dir, cols)
    try:
        top = ml.feature_importance(run.model, cols)[0][0]
        ev = ml.evaluate_churn_model(run.model, run.test, cols).first()
        return spark.createDataFrame([(ev["test_rows"], ev["accuracy"], top)],
                                     "test_rows bigint, accuracy double, top_feature string")
    finally:
        run.release()


# ---------------------------------------------------------- lifetime value

def predict_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.predict_clv(_active(spark, data_dir))


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime values forecast half a year ago against what customers spent since."""
    return forecast.clv_backtest(load_tables(spark, data_dir), TRIAL_DAY, AS_OF - _dt.timedelta(1))


def clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_summary(clv.predict_clv(_active(spark, data_dir)))


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return clv.customer_base(t.customers, t.purchases)


# ----------------------------------------------------------------- quality

def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_completeness(load_tables(spark, data_dir))


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list; the violating rows themselves are written too."""
    found = quality.row_rule_violations(load_tables(spark, data_dir), with_rows=True)
    publish_table(found, f"{work_root(spark)}/basketlens/tables", "quarantine_rows")
    return spark.table("quarantine_rows").select("table_name", "row_key", "rule")


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_ranges(load_tables(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_distribution(load_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_rows(load_tables(spark, data_dir))


def sales_before_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.sales_before_launch(t.purchases, t.products)


def purchases_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.purchases_before_registration(t.customers, t.purchases)


def purchases_before_registration_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.purchases_before_registration(t.customers, t.purchases, compat=True)


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.amount_mismatches(load_tables(spark, data_dir).purchases)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_profile(load_tables(spark, data_dir))


def verified_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose verified-purchase flag the sales records contradict."""
    t = load_tables(spark, data_dir)
    return quality.verified_review_audit(t.reviews, t.purchases)


def quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve rules and a verdict; completeness, value distribution and
    the dataset profile of the same run are published alongside."""
    t = load_tables(spark, data_dir)
    root = f"{work_root(spark)}/basketlens/reports"
    publish_table(quality.column_completeness(t), root, "column_completeness")
    publish_table(quality.value_distribution(t), root, "value_distribution")
    publish_table(quality.dataset_profile(t), root, "dataset_profile")
    return quality.quality_assessment(t)


# ---------------------------------------------------------------- cleaning

def _repaired_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/basketlens/repaired"


def repair_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    out = cleaning.repair_order_dates(t.purchases, t.products)
    publish_table(out, _repaired_root(spark), "purchases_dates_repaired")
    return spark.table("purchases_dates_repaired")


def repair_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    fixed_sales = cleaning.repair_order_dates(t.purchases, t.products)
    out = cleaning.repair_registration_dates(t.customers, fixed_sales)
    publish_table(out, _repaired_root(spark), "customers_registration_repaired")
    return spark.table("customers_registration_repaired")


def recompute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cleaning.recompute_totals(load_tables(spark, data_dir).purchases)
    publish_table(out, _repaired_root(spark), "purchases_totals_repaired")
    return spark.table("purchases_totals_repaired")


def fix_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fix_negative_amounts(load_tables(spark, data_dir).purchases)


def clamp_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clamp_ratings(load_tables(spark, data_dir).reviews)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept purchases (returned) and kept reviews, both written anew."""
    t = load_tables(spark, data_dir)
    publish_table(cleaning.drop_null_keys(t.reviews), _repaired_root(spark), "reviews_keyed")
    publish_table(cleaning.drop_null_keys(t.purchases), _repaired_root(spark), "purchases_keyed")
    return spark.table("purchases_keyed")


def validate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_repairs(load_tables(spark, data_dir))


def readiness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cleaning.readiness_checks(t.purchases, t.reviews)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dataset_stats(load_tables(spark, data_dir))


def backup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full backups of purchases and customers; returns the purchases copy."""
    t = load_tables(spark, data_dir)
    root = f"{work_root(spark)}/basketlens/backups"
    snapshot_table(t.customers, root, "customers")
    snapshot_table(t.purchases, root, "purchases")
    return spark.table("purchases_backup")


def purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cleaning.purchase_dedup(load_tables(spark, data_dir).purchases)
    publish_table(out, _repaired_root(spark), "purchases_dedup")
    return spark.table("purchases_dedup")


def ingest_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the landed feed, one per landed row; also appended to
    the purchases staging folder, file by file."""
    root = f"{work_root(spark)}/basketlens/staging"
    result = ingest.ingest_feed(spark, f"{data_dir.rstrip('/')}/purchase_feed.parquet", f"{root}/purchases")
    publish_table(result["status"], root, "purchase_feed_ingest_status")
    return result["rows"]


def purchase_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into purchases; the merged table is published as a new
    version and unparsable feed rows go to a quarantine table."""
    t = load_tables(spark, data_dir)
    feed = read_table(spark, data_dir, "purchase_feed")
    parsed = parse_feed(feed)
    root = f"{work_root(spark)}/basketlens/tables"
    publish_table(cleaning.feed_quarantine(feed), root, "purchase_feed_quarantine")
    publish_table(cleaning.upsert_feed(t.purchases, parsed), root, "purchases_merged")
    return spark.table("purchases_merged")


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each landing day's late and corrected sales changed the revenue reported for each month."""
    feed = parse_feed(read_table(spark, data_dir, "purchase_feed"))
    return restatements.revenue_restatements(load_tables(spark, data_dir).purchases, feed)


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.load_verification(load_tables(spark, data_dir))


# ---------------------------------------------------------------- composed

def consistency_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.consistency_cleaning(spark, load_tables(spark, data_dir),
                                      f"{work_root(spark)}/basketlens/consistency")


def minimal_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.minimal_cleaning(spark, load_tables(spark, data_dir),
                                  f"{work_root(spark)}/basketlens/minimal")


def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed feed, repair the tables and release all BI marts; returns the monthly one."""
    return flows.feed_to_marts(spark, load_tables(spark, data_dir), read_table(spark, data_dir, "purchase_feed"), AS_OF,
                               f"{work_root(spark)}/basketlens/current")


def customer_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.customer_analytics(spark, load_tables(spark, data_dir), AS_OF,
                                    f"{work_root(spark)}/basketlens/analytics")


# ------------------------------------------------------------------- marts

def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_mart(load_tables(spark, data_dir))


def sales_mart_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_mart(load_tables(spark, data_dir), compat=True)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_performance(load_tables(spark, data_dir))


def product_performance_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_performance(load_tables(spark, data_dir), compat=True)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_trends(load_tables(spark, data_dir))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return marts.customer_overview(t.customers, t.purchases)


def customer_overview_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return marts.customer_overview(t.customers, t.purchases, compat=True)


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return marts.category_overview(t.products, t.purchases)


def category_overview_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return marts.category_overview(t.products, t.purchases, compat=True)


def review_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.review_overview(load_tables(spark, data_dir).reviews)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_categories(load_tables(spark, data_dir))


def top_categories_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_categories(load_tables(spark, data_dir), compat=True)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-purchase cohorts and the share still buying each later month."""
    return marts.cohort_retention(load_tables(spark, data_dir).purchases)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month and payment method, with monthly shares."""
    return marts.payment_method_mix(load_tables(spark, data_dir).purchases)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return marts.approx_unique_customers(t.purchases, t.products)
