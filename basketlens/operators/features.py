"""Customer feature table: completed-order statistics, review statistics,
product diversity and purchase cadence, one row per customer.

Each statistic is aggregated on its own fact before any join, so no join ever
multiplies sales by reviews, and each aggregate is keyed by ``customer_id`` so
the final left joins meet co-partitioned inputs.  Partial (map-side)
aggregation collapses a hot customer, such as a shared guest account, to one
row per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.expr import is_completed, mean_of
from basketlens.functions.joins import lookup_join
from basketlens.sources.tables import Tables


def as_date(as_of) -> F.Column:
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def distinct_sales(purchases: DataFrame) -> DataFrame:
    """One row per sale_id; appended copies of a sale are identical rows."""
    return purchases.dropDuplicates(["sale_id"])


def completed_sales(purchases: DataFrame) -> DataFrame:
    """Distinct sales whose status is exactly 'completed'.  Filtering first
    shrinks the shuffle that removes copies."""
    return distinct_sales(purchases.where(is_completed()))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.dropDuplicates(["review_id"])


def known_before(t: Tables, day) -> Tables:
    """The tables with only the purchases and reviews dated before ``day``; undated ones are left out."""
    return t.replace(purchases=t.purchases.where(F.col("order_date") < as_date(day)),
                     reviews=t.reviews.where(F.col("review_date") < as_date(day)))


def order_stats(purchases: DataFrame, as_of) -> DataFrame:
    """Per customer over completed sales: count, revenue, mean order value,
    first and last order date, and days since the last order."""
    sales = completed_sales(purchases.where(F.col("customer_id").isNotNull()))
    return (sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        mean_of("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).withColumn("days_since_last_order",
                 F.datediff(as_date(as_of), F.col("last_order_date"))))


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per customer: reviews written and mean rating given (as stored)."""
    rv = distinct_reviews(reviews.where(F.col("customer_id").isNotNull()))
    return rv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating_given"),
    )


def product_diversity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: distinct categories and brands of completed purchases.

    Copies of a sale cannot change a set of distinct values, so instead of
    removing copies by sale_id the (customer, product) pairs are made
    distinct, a partial aggregate that also folds repeat purchases."""
    pairs = (purchases.where(is_completed() & F.col("customer_id").isNotNull())
             .select("customer_id", "product_id").distinct())
    prod = products.select("product_id", "category", "brand")
    return (lookup_join(pairs, prod, "product_id", "inner", counted=purchases)
            .groupBy("customer_id").agg(
                F.countDistinct("category").alias("categories_purchased"),
                F.countDistinct("brand").alias("brands_purchased")))


FEATURE_COLUMNS = [
    "customer_id", "customer_code", "first_name", "last_name", "email", "country",
    "age_group", "gender", "registration_date", "total_orders", "total_revenue",
    "avg_order_value", "first_order_date", "last_order_date", "days_since_last_order",
    "total_reviews", "avg_rating_given", "categories_purchased", "brands_purchased",
    "customer_lifetime_days", "purchase_frequency",
]


def customer_features(t: Tables, as_of, min_lifetime_days: int = 1) -> DataFrame:
    """One row per customer with demographics and behaviour.

    Missing statistics default to zero, missing dates to the registration
    date and missing recency to 9999 days.  ``purchase_frequency`` is orders
    per 30 days of the customer's own purchase span, so a one-order customer
    (a one-day span) buys 30 times a month; ``min_lifetime_days`` can widen
    that span when a gentler estimate is wanted.
    """
    cust = t.customers.select("customer_id", "customer_code", "first_name", "last_name",
                              "email", "country", "age_group", "gender", "registration_date")
    feats = (cust
             .join(order_stats(t.purchases, as_of), "customer_id", "left")
             .join(review_stats(t.reviews), "customer_id", "left")
             .join(product_diversity(t.purchases, t.products), "customer_id", "left"))
    reg = F.col("registration_date")
    feats = feats.select(
        "customer_id", "customer_code", "first_name", "last_name", "email", "country",
        "age_group", "gender", "registration_date",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(22,2)")).alias("total_revenue"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("first_order_date", reg).alias("first_order_date"),
        F.coalesce("last_order_date", reg).alias("last_order_date"),
        F.coalesce("days_since_last_order", F.lit(9999)).alias("days_since_last_order"),
        F.coalesce("total_reviews", F.lit(0).cast("bigint")).alias("total_reviews"),
        F.coalesce("avg_rating_given", F.lit(0.0)).alias("avg_rating_given"),
        F.coalesce("categories_purchased", F.lit(0).cast("bigint")).alias("categories_purchased"),
        F.coalesce("brands_purchased", F.lit(0).cast("bigint")).alias("brands_purchased"),
    )
    span = F.datediff("last_order_date", "first_order_date") + 1
    if min_lifetime_days > 1:
        span = F.greatest(span, F.lit(min_lifetime_days))
    feats = feats.withColumn("customer_lifetime_days", span)
    freq = F.try_divide(F.col("total_orders").cast("double"),
                        F.col("customer_lifetime_days").cast("double") / F.lit(30.0))
    return feats.withColumn("purchase_frequency", F.coalesce(freq, F.lit(0.0)))


def active_customers(features: DataFrame) -> DataFrame:
    """Customers with at least one completed sale: the population of RFM,
    lifetime value and both models."""
    return features.where(F.col("total_orders") > 0)


# SQL statements of the same results (DuckDB dialect, as of 2026-07-01),
# used to check the jobs against an independent engine.
AS_OF_SQL = "DATE '2026-07-01'"

ORDER_STATS_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), {AS_OF_SQL}) AS INTEGER) AS days_since_last_order
FROM (SELECT DISTINCT * FROM purchases
      WHERE order_status = 'completed' AND customer_id IS NOT NULL) s
GROUP BY customer_id
"""

REVIEW_STATS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_reviews,
       avg(CAST(rating AS DOUBLE)) AS avg_rating_given
FROM (SELECT DISTINCT * FROM reviews WHERE customer_id IS NOT NULL) r
GROUP BY customer_id
"""

PRODUCT_DIVERSITY_SQL = """
SELECT s.customer_id, CAST(count(DISTINCT p.category) AS BIGINT) AS categories_purchased,
       CAST(count(DISTINCT p.brand) AS BIGINT) AS brands_purchased
FROM (SELECT DISTINCT sale_id, customer_id, product_id FROM purchases
      WHERE order_status = 'completed' AND customer_id IS NOT NULL) s
JOIN products p ON p.product_id = s.product_id
GROUP BY s.customer_id
"""

# Common table expressions `features` (one row per customer) and `active`.
FEATURES_CTES = f"""
os AS ({ORDER_STATS_SQL}),
rs AS ({REVIEW_STATS_SQL}),
pd AS ({PRODUCT_DIVERSITY_SQL}),
f0 AS (
  SELECT c.customer_id, c.customer_code, c.first_name, c.last_name, c.email, c.country,
         c.age_group, c.gender, c.registration_date,
         CAST(coalesce(os.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(os.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
         coalesce(os.avg_order_value, 0.0) AS avg_order_value,
         coalesce(os.first_order_date, c.registration_date) AS first_order_date,
         coalesce(os.last_order_date, c.registration_date) AS last_order_date,
         CAST(coalesce(os.days_since_last_order, 9999) AS INTEGER) AS days_since_last_order,
         CAST(coalesce(rs.total_reviews, 0) AS BIGINT) AS total_reviews,
         coalesce(rs.avg_rating_given, 0.0) AS avg_rating_given,
         CAST(coalesce(pd.categories_purchased, 0) AS BIGINT) AS categories_purchased,
         CAST(coalesce(pd.brands_purchased, 0) AS BIGINT) AS brands_purchased
  FROM customers c
  LEFT JOIN os ON os.customer_id = c.customer_id
  LEFT JOIN rs ON rs.customer_id = c.customer_id
  LEFT JOIN pd ON pd.customer_id = c.customer_id),
f1 AS (SELECT *, CAST(date_diff('day', first_order_date, last_order_date) + 1 AS INTEGER)
              AS customer_lifetime_days FROM f0),
features AS (
  SELECT *, coalesce(CAST(total_orders AS DOUBLE) / (CAST(customer_lifetime_days AS DOUBLE) / 30.0), 0.0)
         AS purchase_frequency FROM f1),
active AS (SELECT * FROM features WHERE total_orders > 0)
"""

CUSTOMER_FEATURES_SQL = f"WITH {FEATURES_CTES} SELECT * FROM features"
