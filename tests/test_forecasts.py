"""Forecasts tried out on a past day, revenue restatements and products bought together."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketlens.operators import cleaning, forecast, recommend, restatements
from basketlens.plans import jobs
from basketlens.sources.feed import parse_feed
from basketlens.sources.tables import load_tables, read_table
from compare import diff_rows
from support import data_root, duck

DAY = dt.date(2026, 1, 1)


@pytest.mark.parametrize("folder, shared_from", [("sf0.01", 12), ("odd", 12), ("odd", 2)])
def test_big_buyers_count_fully(spark, folder, shared_from):
    """The same pairs when many customers are kept as sets instead of being paired."""
    data_dir = os.path.join(data_root(), folder)
    got = recommend.also_bought_products(load_tables(spark, data_dir), shared_from=shared_from)
    assert not diff_rows(got, duck(data_dir).sql(recommend.ALSO_BOUGHT_PRODUCTS_SQL))


def test_products_that_only_big_buyers_connect(spark):
    """Customers 1 to 3 buy everything (made-up sales); product 9 also has buyers of its own."""
    sales = [(c, p) for c in (1, 2, 3) for p in range(1, 10)] + [(c, 9) for c in range(4, 8)]
    purchases = spark.createDataFrame(sales, "customer_id long, product_id long").withColumn("order_status", F.lit("completed"))
    products = purchases.select("product_id").distinct()
    tables = jobs.load_tables(spark, os.path.join(data_root(), "odd")).replace(purchases=purchases, products=products)
    rows = {s: sorted(map(tuple, recommend.also_bought_products(tables, shared_from=s).collect())) for s in (3, 500)}
    assert rows[3] == rows[500]
    assert [r[2] for r in rows[3] if r[0] == 1] == [2, 3, 4, 5, 6]
    assert all(r[2] != 9 and r[3] == 3 for r in rows[3])


def test_churn_forecast_is_good_and_knows_nothing_later(spark, sf001):
    def made(tables):
        model = forecast.train_churn_forecast(forecast.churn_outcomes(tables, DAY - dt.timedelta(180), 180))
        return forecast.forecast_churn(model, forecast.churn_outcomes(tables, DAY, 180))

    tables = load_tables(spark, sf001)
    rows = made(tables).select("customer_id", "churn_probability", "total_orders", "churned").persist()
    area = BinaryClassificationEvaluator(labelCol="churned")
    by_forecast = area.evaluate(rows.withColumn("rawPrediction", F.col("churn_probability")))
    by_orders = area.evaluate(rows.withColumn("rawPrediction", -F.col("total_orders")))
    assert by_forecast >= by_orders - 0.03
    means = rows.agg(F.avg("churn_probability"), F.avg("churned")).first()
    assert abs(means[0] - means[1]) < 0.15

    # Later sales and reviews vanish, the others are stored in another order.
    past = tables.replace(purchases=tables.purchases.where(F.col("order_date") < DAY).repartition(5),
                          reviews=tables.reviews.where(F.col("review_date") < DAY).repartition(3))
    later = {r[0]: r[1] for r in made(past).select("customer_id", "churn_probability").collect()}
    assert later == {r[0]: r[1] for r in rows.collect()}


def test_churn_forecast_job_covers_everybody(spark, odd):
    rows = jobs.churn_forecast(spark, odd).collect()
    bought = duck(odd).sql("""SELECT customer_id, CAST(NOT bool_or(order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-29') AS INTEGER)
        FROM purchases WHERE order_status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date IS NOT NULL
        GROUP BY 1 HAVING min(order_date) < DATE '2026-01-01'""").fetchall()
    assert sorted((r.customer_id, r.churned) for r in rows) == sorted(bought)
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    assert spark.table("churn_forecast_current").count() >= len(rows)


def test_restatements_lead_to_the_merged_tables(spark, sf001):
    """A month's stored figures and all its changes give its figures after the whole feed."""
    def months(purchases):
        done = purchases.where("order_status = 'completed' and order_date is not null").dropDuplicates(["sale_id"])
        found = done.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count("*").alias("n"), F.sum("total_amount").alias("r"))
        return {r.m: (r.n, r.r) for r in found.collect()}

    purchases, feed = load_tables(spark, sf001).purchases, parse_feed(read_table(spark, sf001, "purchase_feed"))
    before, after = months(purchases), months(cleaning.upsert_feed(purchases, feed))
    for row in restatements.revenue_restatements(purchases, feed.orderBy(F.rand(1))).collect():
        n, r = before.get(row.month_date, (0, 0))
        before[row.month_date] = (n + row.sales_change, r + row.revenue_change)
    assert {m: f for m, f in before.items() if f[0]} == after


def test_restatement_days_are_utc_days(spark, sf001):
    want = jobs.revenue_restatements(spark, sf001).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = jobs.revenue_restatements(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(got) == sorted(want)
