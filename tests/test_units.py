"""Hand-worked cases: scoring branches, segment rules, lifetime value,
retention actions, growth, repairs, audits and feed parsing."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.operators import cleaning, clv, marts, quality, rfm
from basketlens.sources.feed import parse_feed
from basketlens.sources.tables import CUSTOMERS, PRODUCTS, PURCHASE_FEED, PURCHASES, REVIEWS, Tables


def _scores(spark, values, ascending=True):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x long")
    out = rfm.robust_score(df, "x", ascending=ascending)
    return [r["score"] for r in out.orderBy("id").collect()]


def test_rank_branch(spark):
    assert _scores(spark, [10, 20, 30]) == [2, 4, 5]
    assert _scores(spark, [10, 20, 30], ascending=False) == [5, 4, 2]
    assert _scores(spark, [7, 7, 7]) == [5, 5, 5]
    assert _scores(spark, [7, 7, 7], ascending=False) == [5, 5, 5]


def test_quintile_branch(spark):
    assert _scores(spark, list(range(1, 11))) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert _scores(spark, list(range(1, 11)), ascending=False) == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]


def test_tied_edges_collapse(spark):
    values = [1] * 10 + list(range(2, 8))
    assert _scores(spark, values) == [1] * 10 + [1, 1, 1, 2, 2, 2]
    assert _scores(spark, values, ascending=False) == [2] * 10 + [2, 2, 2, 1, 1, 1]


def test_scores_ignore_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 6)], "id long, x long")
    got = {r["id"]: r["score"] for r in rfm.robust_score(df, "x").collect()}
    assert got == {1: None, 2: 3, 3: 5}


def test_segment_rules_first_match(spark):
    cases = [((4, 4, 4), "VIP Champions"), ((1, 4, 3), "Loyal Customers"), ((1, 1, 4), "Big Spenders"),
             ((2, 1, 3), "At Risk"), ((4, 2, 1), "New Customers"), ((3, 3, 1), "Promising"),
             ((3, 2, 3), "Standard Customers"), ((None, 1, 1), "Unclassified")]
    df = spark.createDataFrame([(i, *c) for i, (c, _) in enumerate(cases)],
                               "customer_id long, r_score int, f_score int, m_score int")
    got = [r["segment"] for r in rfm.rfm_segments(df).orderBy("customer_id").collect()]
    assert got == [name for _, name in cases]


def _active_row(cid, revenue, aov, freq, recency):
    return (cid, Decimal(revenue), aov, freq, recency)


ACTIVE = "customer_id long, total_revenue decimal(22,2), avg_order_value double, purchase_frequency double, days_since_last_order int"


def test_lifetime_value_one_order(spark):
    df = spark.createDataFrame([_active_row(1, "100.00", 100.0, 30.0, 10)], ACTIVE)
    r = clv.predict_clv(df).first()
    assert (r["lifetime_months"], r["predicted_clv"], r["total_clv"], r["clv_segment"]) == (24, 72000.0, 72100.0, "Platinum")


def test_lifetime_horizon_with_and_without_churn(spark):
    df = spark.createDataFrame([_active_row(1, "10.00", 10.0, 1.0, 200), _active_row(2, "10.00", 10.0, 1.0, 200)], ACTIVE)
    assert clv.predict_clv(df).first()["lifetime_months"] == 6
    churn = spark.createDataFrame([(1, 0.9), (2, 0.1)], "customer_id long, churn_probability double")
    got = {r["customer_id"]: r["lifetime_months"] for r in clv.predict_clv(df, churn).collect()}
    assert got == {1: 6, 2: 12}
    legacy = clv.predict_clv(df, legacy_any_high_risk=True).first()["lifetime_months"]
    assert legacy == 12 and clv.predict_clv(df, legacy_any_high_risk=False).first()["lifetime_months"] == 6


def test_retention_actions(spark):
    df = spark.createDataFrame([(75.0, 2000.0), (55.0, 600.0), (35.0, 100.0), (10.0, 9000.0)],
                               "churn_risk_percent double, clv_amount double")
    fixed = [r[0] for r in df.select(marts.action_priority()).collect()]
    legacy = [r[0] for r in df.select(marts.action_priority(compat=True)).collect()]
    assert fixed == ["Immediate Action", "Proactive Outreach", "Monitor Closely", "Standard Tracking"]
    assert legacy == ["Monitor Closely"] * 3 + ["Standard Tracking"]


def test_growth_against_previous_present_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 100), (dt.date(2024, 3, 1), 150)],
                               "month_date date, v long")
    got = [r[0] for r in df.select(marts.period_growth("v")).orderBy(F.lit(1)).collect()]
    assert sorted(got, key=lambda x: (x is not None, x)) == [None, 50.0]


def _purchase(sale_id, product_id, customer_id, order_date, qty=2, unit="10.00", total="24.01",
              disc="1.00", ship="5.00", status="completed"):
    d = lambda x: None if x is None else Decimal(x)
    return (sale_id, product_id, customer_id, order_date, qty, d(unit), d(total), d(disc), d(ship),
            "PayPal", "1 Main St, Unit 2", status)


def test_order_and_registration_repairs(spark):
    products = spark.createDataFrame([(1, "B1", "t", "Books", "s", "b", Decimal("5.00"), dt.date(2024, 3, 1))], PRODUCTS)
    customers = spark.createDataFrame([(7, "CUST0000007", "A", "B", "a@b", dt.date(2024, 4, 1), "UK", None,
                                        "x", "18-25", "Other")], CUSTOMERS)
    purchases = spark.createDataFrame([_purchase(1, 1, 7, dt.date(2024, 2, 1)),
                                       _purchase(2, 99, 7, dt.date(2024, 5, 1))], PURCHASES)
    fixed = cleaning.repair_order_dates(purchases, products)
    dates = {r["sale_id"]: r["order_date"] for r in fixed.collect()}
    assert dates == {1: dt.date(2024, 3, 16), 2: dt.date(2024, 5, 1)}
    reg = cleaning.repair_registration_dates(customers, fixed).first()["registration_date"]
    assert reg == dt.date(2024, 3, 6)
    # Applying the order-date repair twice changes nothing more.
    assert sorted(cleaning.repair_order_dates(fixed, products).collect()) == sorted(fixed.collect())


def test_recompute_totals(spark):
    rows = [_purchase(1, 1, 1, None, total="24.01"), _purchase(2, 1, 1, None, total="24.02"),
            _purchase(3, 1, 1, None, total=None)]
    df = spark.createDataFrame(rows, PURCHASES)
    got = {r["sale_id"]: r["total_amount"] for r in cleaning.recompute_totals(df).collect()}
    assert got == {1: Decimal("24.01"), 2: Decimal("24.00"), 3: None}


def test_clamp_ratings_keeps_nulls(spark):
    rows = [(i, 1, 1, r, "ok", None, 0, True) for i, r in enumerate([0, 3, 7, None])]
    df = spark.createDataFrame(rows, REVIEWS)
    got = [r["rating"] for r in cleaning.clamp_ratings(df).orderBy("review_id").collect()]
    assert got == [1, 3, 5, None]


def test_email_rule_and_orphans(spark):
    cust = spark.createDataFrame([(1, "C", "a", "b", "a@b", None, None, None, None, None, None),
                                  (2, "C", "a", "b", "ab", None, None, None, None, None, None),
                                  (3, "C", "a", "b", None, None, None, None, None, None, None)], CUSTOMERS)
    assert sorted(r["customer_id"] for r in quality.invalid_emails(cust).collect()) == [2, 3]
    child = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert quality.orphans(child, parent, "k").count() == 2


def test_early_buyer_with_null_state(spark):
    cust = spark.createDataFrame([(1, "C", "a", "b", "a@b", dt.date(2024, 5, 1), "UK", None, "x", "18-25", "Male")],
                                 CUSTOMERS)
    sales = spark.createDataFrame([_purchase(1, 1, 1, dt.date(2024, 1, 1))], PURCHASES)
    assert quality.purchases_before_registration(cust, sales).count() == 1
    assert quality.purchases_before_registration(cust, sales, compat=True).count() == 0


def test_feed_parsing(spark):
    # Made-up landed rows for the test, including deliberately broken values.
    raw = [(" 42 ", "7", "x1", "2026-02-30", "2.0", "N/A", "12,50", "$19.99", " 3.5 ", "PayPal",
            "a\r\nb", "Completed\r", "f1.csv", dt.datetime(2026, 6, 1)),
           ("43", "", "8", "06/24/2026", "two", "-1.5", "10", "0.00", "NaN", "Debit Card",
            "c", "shipped", "f2.csv", dt.datetime(2026, 6, 2))]
    rows = parse_feed(spark.createDataFrame(raw, PURCHASE_FEED)).orderBy("sale_id").collect()
    a, b = rows
    assert (a["sale_id"], a["product_id"], a["customer_id"], a["order_date"], a["quantity"]) == (42, 7, None, None, 2)
    assert (a["unit_price"], a["total_amount"], a["discount_amount"], a["shipping_cost"]) == (
        Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("3.50"))
    assert a["shipping_address"] == "a  b" and a["order_status"] == "Completed\r"
    assert (b["product_id"], b["order_date"], b["quantity"], b["unit_price"], b["shipping_cost"]) == (
        None, dt.date(2026, 6, 24), None, Decimal("-1.50"), Decimal("0.00"))


def test_compat_weights_product_performance(spark):
    products = spark.createDataFrame([(1, "B1", "t", "Books", "s", "b", Decimal("5.00"), dt.date(2024, 3, 1))], PRODUCTS)
    sales = spark.createDataFrame([_purchase(1, 1, 1, dt.date(2024, 4, 1), qty=1, total="100.00"),
                                   _purchase(2, 1, 2, dt.date(2024, 4, 2), qty=1, total="50.00")], PURCHASES)
    reviews = spark.createDataFrame([(i, 1, 1, r, "ok", None, 0, True) for i, r in enumerate([5, 4, 3])], REVIEWS)
    cust = spark.createDataFrame([], CUSTOMERS)
    t = Tables(products, cust, sales, reviews)
    fixed = marts.product_performance(t).first()
    legacy = marts.product_performance(t, compat=True).first()
    assert (fixed["total_sales_count"], fixed["total_revenue"], fixed["review_count"]) == (2, Decimal("150.00"), 3)
    assert (legacy["total_sales_count"], legacy["total_revenue"], legacy["review_count"]) == (6, Decimal("450.00"), 6)
    assert fixed["avg_sale_amount"] == legacy["avg_sale_amount"] == 75.0
    assert fixed["avg_rating"] == legacy["avg_rating"] == 4.0


def test_empty_inputs(spark):
    t = Tables(spark.createDataFrame([], PRODUCTS), spark.createDataFrame([], CUSTOMERS),
               spark.createDataFrame([], PURCHASES), spark.createDataFrame([], REVIEWS))
    assert quality.quality_assessment(t).where("rule = 'all'").first()["passed"]
    assert marts.monthly_trends(t).count() == 0
    assert clv.retention_opportunity(spark.createDataFrame([], "customer_id long, total_revenue decimal(22,2)")).count() == 0
    assert cleaning.validate_repairs(t).first()["amount_mismatches"] == 0


def test_churn_report_flags_implausible_rates(spark):
    from basketlens.operators import ml
    for churned, flag in ((1, "too_few_churners"), (50, None), (99, "too_many_churners")):
        labels = spark.range(100).selectExpr("id customer_id", "180.0D threshold", f"int(id < {churned}) is_churned")
        row = ml.churn_label_report(labels).first()
        assert (row.churn_rate, row.rate_flag, row.threshold) == (churned / 100, flag, 180.0)


def test_compat_overview_weights_buyers_without_amounts(spark):
    from basketlens.operators.marts import customer_overview
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    sales = spark.createDataFrame([(1, 1, "completed", 10), (2, 1, "cancelled", 5), (3, 2, "completed", None)],
                                  "sale_id long, customer_id long, order_status string, total_amount int")
    sales = sales.selectExpr("sale_id", "customer_id", "order_status", "cast(total_amount as decimal(12,2)) total_amount")
    row = customer_overview(customers, sales, compat=True).first()
    # Weights 2 and 1: (2 * 10 + 1 * nothing) / 3.
    assert (row.purchasing_customers, row.avg_orders_per_customer, row.avg_customer_value) == (2, 1.0, 6.67)


def test_segments_table_without_models_leaves_their_columns_null(spark):
    active = spark.createDataFrame(
        [(1, 10.0, 1, 10.0, 1.0, 5), (2, 20.0, 2, 10.0, 1.0, 200)],
        "customer_id long, total_revenue double, total_orders long, avg_order_value double, "
        "purchase_frequency double, days_since_last_order int").withColumns(
        {"last_order_date": F.to_date(F.lit("2026-06-01")), "categories_purchased": F.lit(1)})
    nobody = active.select("customer_id", F.lit(None).cast("int").alias("ml_cluster"))
    rows = clv.customer_segments_table(active, nobody, None).collect()
    assert len(rows) == 2 and all(r["lifetime_value"] > 0 for r in rows)
    assert {(r["segment_name"], r["segment_score"], r["churn_probability"]) for r in rows} == {(None, None, None)}


def test_buyers_without_known_amounts_count_in_the_mean_value(spark):
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    sales = spark.createDataFrame([(1, 1, "completed", 10), (2, 2, "completed", None), (3, 3, "shipped", 90)],
                                  "sale_id long, customer_id long, order_status string, total_amount int")
    got = marts.customer_overview(customers, sales.withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)"))).first()
    assert tuple(got) == (3, 3, 1.0, 5.0)
