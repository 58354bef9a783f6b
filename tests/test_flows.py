"""End to end on generated data: write CSV, load it, repair it, run the
customer analytics and export the marts."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketlens.functions import joins
from basketlens.operators import cleaning
from basketlens.plans import flows, ingest, jobs
from basketlens.session import work_root
from basketlens.sources import sinks, synthetic
from basketlens.sources.feed import parse_feed
from basketlens.sources.tables import Tables, load_tables, read_table
from compare import diff_rows
from support import data_root, duck


def test_generate_load_clean_analyse_export(spark):
    work = tempfile.mkdtemp(prefix="basketlens-flow-")
    gen = synthetic.generate_dataset(spark, scale=0.02, seed=3, as_of="2026-07-01")
    for name in ingest.TABLE_ORDER:
        sinks.write_csv(getattr(gen, name), os.path.join(work, "landing", f"{name}.csv"))
    status = ingest.ingest_csv_tables(spark, os.path.join(work, "landing"), os.path.join(work, "tables"))
    assert {r["status"] for r in status.collect()} == {"loaded"}
    t = Tables(*(spark.table(n) for n in ingest.TABLE_ORDER))

    clean = flows.consistency_cleaning(spark, t, os.path.join(work, "clean")).first()
    assert (clean["sales_before_launch"], clean["sales_before_registration"], clean["amount_mismatches"]) == (0, 0, 0)
    assert clean["purchases"] == 3000 and spark.table("purchases_backup").count() == 3000
    fixed = t.replace(purchases=spark.table("purchases_clean"), customers=spark.table("customers_clean"))

    stages = {r["stage"]: r for r in flows.customer_analytics(
        spark, fixed, "2026-07-01", os.path.join(work, "analytics"), n_init=2).collect()}
    assert stages["segmentation"]["status"] == "done" and stages["churn"]["status"] == "done"
    segments = spark.table("customer_segments")
    active = fixed.purchases.where("order_status = 'completed'").select("customer_id").distinct() \
        .join(fixed.customers.select("customer_id"), "customer_id")
    assert segments.count() == active.count() == stages["customer_segments"]["rows"]
    assert segments.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    docs = [os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(work, "analytics", "insights"))
            for f in fs if f.startswith("part-")]
    doc = json.loads(open(docs[0]).readline())
    assert doc["customer_base"]["active_customers"] == segments.count()
    written = spark.read.parquet(os.path.join(work, "analytics", "features"))
    assert written.count() == written.select("customer_id").distinct().count() == fixed.customers.count()

    manifest = {r["mart"]: r for r in flows.export_marts(
        spark, fixed, segments, os.path.join(work, "marts"), geo_min_customers=10).collect()}
    assert manifest["all"]["ok"]
    assert manifest["geographic_performance"]["rows"] == 8
    assert manifest["all"]["rows"] == sum(manifest[m]["rows"] for m in flows.MART_NAMES)


def _in_file_order(spark, path):
    """Rows of all files of a CSV folder, one file after the other by name."""
    parts = sorted(f for f in os.listdir(path.replace("file:", "")) if f.startswith("part-"))
    return parts, [r for f in parts for r in spark.read.options(**flows.MART_CSV).csv(f"{path}/{f}").collect()]


def test_feed_to_marts_matches_the_repaired_tables_and_orders_all_marts(spark):
    data_dir = os.path.join(data_root(), "odd")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else such small marts fit one file
    try:
        got = jobs.feed_to_marts(spark, data_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    con = duck(data_dir)
    problems = diff_rows(got, con.sql(flows.FEED_TO_MARTS_SQL))
    assert not problems, problems
    release = sinks.newest_release(spark, f"{work_root(spark)}/basketlens/current/marts")
    keys = {"customers_analysis": lambda r: (-float(r.clv_amount), int(r.customer_id)),
            "sales_transactions": lambda r: tuple(-x for x in (dt.date.fromisoformat(r.order_date or "0001-01-01").toordinal(), int(r.sale_id))),
            "product_performance": lambda r: (-float(r.total_revenue), int(r.product_id)),
            "monthly_trends": lambda r: r.month_date, "geographic_performance": lambda r: (-float(r.total_revenue), r.country)}
    for name in flows.MART_NAMES:
        parts, rows = _in_file_order(spark, f"{release}/{name}")
        assert rows and rows == sorted(rows, key=keys[name]), name
        assert spark.table(name).count() == len(rows)
    assert len(_in_file_order(spark, f"{release}/sales_transactions")[0]) > 1


def test_a_failed_check_keeps_all_marts_in_service(spark, monkeypatch):
    data_dir = os.path.join(data_root(), "odd")
    t, root = load_tables(spark, data_dir), tempfile.mkdtemp(prefix="basketlens-gate-")
    sinks.publish_release({name: spark.range(1) for name in flows.MART_NAMES}, root, "csv", flows.MART_CSV)
    monkeypatch.setattr(flows.cleaning, "recompute_totals", lambda sales: sales)
    with pytest.raises(flows.ResidualViolations):
        flows.feed_to_marts(spark, t, read_table(spark, data_dir, "purchase_feed"), "2026-07-01", root)
    assert all(spark.table(name).count() == 1 for name in flows.MART_NAMES)


def test_sales_are_merged_once_where_the_date_repair_reads_them_several_times(spark, monkeypatch):
    data_dir = os.path.join(data_root(), "odd")
    t, root = load_tables(spark, data_dir), tempfile.mkdtemp(prefix="basketlens-once-")
    monkeypatch.setattr(joins, "broadcast_limit", lambda spark: -1)
    monkeypatch.setattr(flows, "customer_analytics", lambda *_: 1 / 0)  # the repaired tables are complete by then
    feed = read_table(spark, data_dir, "purchase_feed")
    with pytest.raises(ZeroDivisionError):
        flows.feed_to_marts(spark, t, feed, "2026-07-01", root)
    merged, repaired = (spark.read.parquet(f"{root}/repaired/run=*/{name}") for name in ("merged", "purchases"))
    want = cleaning.upsert_feed(t.purchases, parse_feed(feed)).dropna(subset=["customer_id", "product_id"]).count()
    assert merged.count() == repaired.count() == want


def test_churn_can_be_scored_after_an_export(spark):
    """Also while the session observes a query, which adds an object to it that can't be sent to executors."""
    data_dir = os.path.join(data_root(), "odd")
    t = load_tables(spark, data_dir)
    segments = spark.createDataFrame([], "customer_id long, segment_name string, lifetime_value double, churn_probability double, total_orders long, avg_order_value double, last_purchase_date date")
    assert flows.export_marts(spark, t, segments, tempfile.mkdtemp(prefix="basketlens-exp-")).where("mart = 'all'").first()["ok"]
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3 and jobs.churn_scores(spark, data_dir).count() > 0
