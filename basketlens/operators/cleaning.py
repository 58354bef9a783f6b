"""Repairs and post-repair checks.

Repairs return new DataFrames; callers write them to new locations.  Each
repair is a projection over the stored rows (repeats kept), with at most a
join to an aggregate keyed by product or customer, so the plans stay one
stage deep plus one shuffle per lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.expr import amount_mismatch, expected_amount, half_up_sql, is_completed, mean_of, round_half_up
from basketlens.functions.joins import lookup_join
from basketlens.operators.features import distinct_sales
from basketlens.sources.tables import CUSTOMER_COLUMNS, PURCHASE_COLUMNS, REVIEW_COLUMNS, Tables


def repair_order_dates(purchases: DataFrame, products: DataFrame, days: int = 15) -> DataFrame:
    """Sales dated before their product's launch move to launch + ``days``."""
    launch = products.select("product_id", F.col("launch_date").alias("__launch"))
    fixed = F.when(F.col("order_date") < F.col("__launch"), F.date_add("__launch", days)) \
        .otherwise(F.col("order_date"))
    return (lookup_join(purchases, launch, "product_id", "left")
            .withColumn("order_date", fixed).select(*PURCHASE_COLUMNS))


def repair_registration_dates(customers: DataFrame, purchases: DataFrame, days: int = 10) -> DataFrame:
    """Registration after the first purchase (any status) moves to ten days
    before it.  Pass purchases already repaired by :func:`repair_order_dates`."""
    first = (purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("order_date").alias("__first")))
    fixed = F.when(F.col("registration_date") > F.col("__first"), F.date_sub("__first", days)) \
        .otherwise(F.col("registration_date"))
    return (customers.join(first, "customer_id", "left")
            .withColumn("registration_date", fixed).select(*CUSTOMER_COLUMNS))


def recompute_totals(purchases: DataFrame) -> DataFrame:
    """Totals off the amount identity by more than a cent are recomputed."""
    fixed = F.when(amount_mismatch(), F.round(expected_amount(), 2).cast("decimal(12,2)")) \
        .otherwise(F.col("total_amount"))
    return purchases.withColumn("total_amount", fixed).select(*PURCHASE_COLUMNS)


def fix_negative_amounts(purchases: DataFrame) -> DataFrame:
    fixed = F.when(F.col("total_amount") < 0, -F.col("total_amount")).otherwise(F.col("total_amount"))
    return purchases.withColumn("total_amount", fixed).select(*PURCHASE_COLUMNS)


def clamp_ratings(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Clamp ratings into [lo, hi]; a missing rating stays missing."""
    r = F.col("rating")
    fixed = F.when(r < lo, F.lit(lo)).when(r > hi, F.lit(hi)).otherwise(r)
    return reviews.withColumn("rating", fixed.cast("int")).select(*REVIEW_COLUMNS)


def drop_null_keys(df: DataFrame, keys=("customer_id", "product_id")) -> DataFrame:
    """Drop rows lacking a reference; orphans with non-NULL ids stay."""
    return df.dropna(subset=list(keys))


def validate_repairs(t: Tables) -> DataFrame:
    """Residual sales before launch, sales before registration (rows, not
    customers) and amount mismatches, counted over stored rows."""
    p = t.purchases
    by_product = (p.groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
                  .join(t.products.select("product_id", "launch_date"), "product_id")
                  .agg(F.sum(F.when(F.col("order_date") < F.col("launch_date"), F.col("n"))
                             .otherwise(0)).alias("sales_before_launch")))
    by_customer = (p.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
                   .join(t.customers.select("customer_id", "registration_date"), "customer_id")
                   .agg(F.sum(F.when(F.col("order_date") < F.col("registration_date"), F.col("n"))
                              .otherwise(0)).alias("sales_before_registration")))
    mism = p.agg(F.count_if(amount_mismatch()).alias("amount_mismatches"))
    return by_product.crossJoin(by_customer).crossJoin(mism).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("sales_before_launch", "sales_before_registration", "amount_mismatches")])


def readiness_checks(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """What still blocks analytics, over stored rows."""
    s = purchases.agg(F.count_if(F.col("total_amount") < 0).alias("negative_totals"),
                      F.count_if(F.col("customer_id").isNull()).alias("null_customer_sales"),
                      F.count_if(F.col("product_id").isNull()).alias("null_product_sales"))
    r = reviews.agg(F.count_if((F.col("rating") < 1) | (F.col("rating") > 5)).alias("invalid_ratings"))
    return s.crossJoin(r).select("negative_totals", "invalid_ratings",
                                 "null_customer_sales", "null_product_sales")


def dataset_stats(t: Tables) -> DataFrame:
    """Row counts, their total, completed revenue and mean completed order."""
    counts = [df.agg(F.count(F.lit(1)).alias(n)) for n, df in
              (("products", t.products), ("customers", t.customers),
               ("purchases", t.purchases), ("reviews", t.reviews))]
    done = distinct_sales(t.purchases.where(is_completed()).select("sale_id", "total_amount"))
    rev = done.agg(F.sum("total_amount").cast("decimal(22,2)").alias("completed_revenue"),
                   round_half_up(mean_of("total_amount")).alias("avg_order_value"))
    w = counts[0]
    for c in counts[1:] + [rev]:
        w = w.crossJoin(c)
    return w.select("products", "customers", "purchases", "reviews",
                    (F.col("products") + F.col("customers") + F.col("purchases") + F.col("reviews"))
                    .alias("total_records"), "completed_revenue", "avg_order_value")


def purchase_dedup(purchases: DataFrame) -> DataFrame:
    """One row per sale_id (copies of a sale are identical)."""
    return distinct_sales(purchases).select(*PURCHASE_COLUMNS)


def latest_feed_versions(parsed: DataFrame, *keys: str | Column) -> DataFrame:
    """Per sale_id, and per value of any further ``keys``, the feed row landed last
    (ties to the greatest file name).

    A max over a struct led by (loaded_at, source_file) is an ordinary
    aggregate, so it is combined map-side before the shuffle and a sale sent
    many times costs one row per task."""
    rest = [c for c in PURCHASE_COLUMNS if c != "sale_id"]
    best = F.max(F.struct("loaded_at", "source_file", *rest)).alias("__best")
    newest = parsed.where(F.col("sale_id").isNotNull()).groupBy("sale_id", *keys).agg(best)
    return newest.select(*[c for c in newest.columns if c != "__best"], *[F.col(f"__best.{c}").alias(c) for c in rest])


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Landed rows whose sale_id does not parse, with file and raw text."""
    raw = feed.select(F.to_json(F.struct(*feed.columns)).alias("raw_row"), "source_file", "loaded_at",
                      F.col("sale_id").alias("raw_sale_id"))
    return raw.where(~F.coalesce(F.trim("raw_sale_id").rlike(r"^[0-9]+$"), F.lit(False))
                     | F.trim("raw_sale_id").try_cast("bigint").isNull())


def upsert_feed(purchases: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge parsed feed rows into purchases by sale_id: the newest landed
    version of each sale replaces or adds its row; other sales keep their
    (deduplicated) purchases row."""
    latest = latest_feed_versions(parsed).select(*PURCHASE_COLUMNS)
    base = distinct_sales(purchases).select(*PURCHASE_COLUMNS)
    kept = base.join(latest.select("sale_id"), "sale_id", "left_anti")
    return kept.unionByName(latest)


# SQL statements of the same results (DuckDB dialect), used to check the jobs.
MISMATCH_SQL = """(unit_price IS NOT NULL AND quantity IS NOT NULL AND discount_amount IS NOT NULL
  AND shipping_cost IS NOT NULL AND total_amount IS NOT NULL
  AND abs(unit_price * quantity - discount_amount + shipping_cost - total_amount) > 0.01)"""

_P = ("sale_id, product_id, customer_id, order_date, quantity, unit_price, total_amount, "
      "discount_amount, shipping_cost, payment_method, shipping_address, order_status")

REPAIRED_DATES_SQL = """SELECT s.sale_id, s.product_id, s.customer_id,
  CASE WHEN s.order_date < p.launch_date THEN CAST(p.launch_date + 15 AS DATE) ELSE s.order_date END AS order_date,
  s.quantity, s.unit_price, s.total_amount, s.discount_amount, s.shipping_cost, s.payment_method,
  s.shipping_address, s.order_status
FROM purchases s LEFT JOIN products p ON p.product_id = s.product_id"""

REPAIR_ORDER_DATES_SQL = REPAIRED_DATES_SQL

REPAIRED_CUSTOMERS_SQL = f"""SELECT c.customer_id, c.customer_code, c.first_name, c.last_name, c.email,
  CASE WHEN c.registration_date > f.first_order_date THEN CAST(f.first_order_date - 10 AS DATE)
       ELSE c.registration_date END AS registration_date,
  c.country, c.state, c.city, c.age_group, c.gender
FROM customers c LEFT JOIN (SELECT customer_id, min(order_date) AS first_order_date
  FROM ({REPAIRED_DATES_SQL}) r WHERE customer_id IS NOT NULL GROUP BY customer_id) f
  ON f.customer_id = c.customer_id"""

REPAIR_REGISTRATION_DATES_SQL = REPAIRED_CUSTOMERS_SQL


def _recompute(src: str) -> str:
    return f"""SELECT sale_id, product_id, customer_id, order_date, quantity, unit_price,
  CASE WHEN {MISMATCH_SQL} THEN CAST(round(unit_price * quantity - discount_amount + shipping_cost, 2)
       AS DECIMAL(12,2)) ELSE total_amount END AS total_amount,
  discount_amount, shipping_cost, payment_method, shipping_address, order_status FROM {src}"""


RECOMPUTE_TOTALS_SQL = _recompute("purchases")

FIX_NEGATIVE_AMOUNTS_SQL = """SELECT sale_id, product_id, customer_id, order_date, quantity, unit_price,
  CASE WHEN total_amount < 0 THEN -total_amount ELSE total_amount END AS total_amount,
  discount_amount, shipping_cost, payment_method, shipping_address, order_status FROM purchases"""

CLAMP_RATINGS_SQL = """SELECT review_id, product_id, customer_id,
  CAST(CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS INTEGER) AS rating,
  review_text, review_date, helpful_votes, verified_purchase FROM reviews"""

DROP_NULL_KEYS_SQL = f"SELECT {_P} FROM purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL"


def _validate(purchases: str, customers: str) -> str:
    return f"""SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM {purchases} s JOIN products p ON p.product_id = s.product_id
     WHERE s.order_date < p.launch_date) AS sales_before_launch,
  (SELECT CAST(count(*) AS BIGINT) FROM {purchases} s JOIN {customers} c ON c.customer_id = s.customer_id
     WHERE s.order_date < c.registration_date) AS sales_before_registration,
  (SELECT CAST(count(*) AS BIGINT) FROM {purchases} WHERE {MISMATCH_SQL}) AS amount_mismatches"""


VALIDATE_REPAIRS_SQL = _validate("purchases", "customers")

READINESS_CHECKS_SQL = """SELECT
  (SELECT CAST(count_if(total_amount < 0) AS BIGINT) FROM purchases) AS negative_totals,
  (SELECT CAST(count_if(rating < 1 OR rating > 5) AS BIGINT) FROM reviews) AS invalid_ratings,
  (SELECT CAST(count_if(customer_id IS NULL) AS BIGINT) FROM purchases) AS null_customer_sales,
  (SELECT CAST(count_if(product_id IS NULL) AS BIGINT) FROM purchases) AS null_product_sales"""


def _stats(purchases: str, customers: str) -> str:
    return f"""SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM products) AS products,
  (SELECT CAST(count(*) AS BIGINT) FROM {customers}) AS customers,
  (SELECT CAST(count(*) AS BIGINT) FROM {purchases}) AS purchases,
  (SELECT CAST(count(*) AS BIGINT) FROM reviews) AS reviews,
  (SELECT CAST(count(*) AS BIGINT) FROM products) + (SELECT count(*) FROM {customers})
    + (SELECT count(*) FROM {purchases}) + (SELECT count(*) FROM reviews) AS total_records,
  (SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) FROM (SELECT DISTINCT sale_id, total_amount
     FROM {purchases} WHERE order_status = 'completed') d) AS completed_revenue,
  (SELECT {half_up_sql('CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0)')}
     FROM (SELECT DISTINCT sale_id, total_amount FROM {purchases} WHERE order_status = 'completed') d)
     AS avg_order_value"""


DATASET_STATS_SQL = _stats("purchases", "customers")

BACKUP_SNAPSHOT_SQL = f"SELECT {_P} FROM purchases"

PURCHASE_DEDUP_SQL = f"SELECT DISTINCT {_P} FROM purchases"

CONSISTENCY_CLEANING_SQL = f"""WITH rp AS ({_recompute(f'({REPAIRED_DATES_SQL}) x')}),
rc AS ({REPAIRED_CUSTOMERS_SQL})
SELECT v.*, s.* FROM ({_validate('rp', 'rc')}) v, ({_stats('rp', 'rc')}) s"""

MINIMAL_CLEANING_SQL = f"""WITH mp AS (SELECT * FROM ({FIX_NEGATIVE_AMOUNTS_SQL}) x
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
mr AS (SELECT * FROM ({CLAMP_RATINGS_SQL}) y WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT CAST((SELECT count_if(total_amount < 0) FROM mp) AS BIGINT) AS negative_totals,
  CAST((SELECT count_if(rating < 1 OR rating > 5) FROM mr) AS BIGINT) AS invalid_ratings,
  CAST((SELECT count_if(customer_id IS NULL) FROM mp) AS BIGINT) AS null_customer_sales,
  CAST((SELECT count_if(product_id IS NULL) FROM mp) AS BIGINT) AS null_product_sales,
  CAST((SELECT count(*) FROM mp) AS BIGINT) AS purchases_rows,
  CAST((SELECT count(*) FROM mr) AS BIGINT) AS reviews_rows"""


def _id(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _money(c: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+([.][0-9]{{1,2}})?') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(12,2)) END, CAST(0 AS DECIMAL(12,2)))")


PARSED_FEED_SQL = f"""SELECT {_id('sale_id')} AS sale_id, {_id('product_id')} AS product_id,
  {_id('customer_id')} AS customer_id,
  CASE WHEN regexp_full_match(trim(order_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(trim(order_date), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(trim(order_date), '%m/%d/%Y') AS DATE) END AS order_date,
  CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+([.]0+)?')
       THEN TRY_CAST(regexp_extract(trim(quantity), '^(-?[0-9]+)', 1) AS INTEGER) END AS quantity,
  {_money('unit_price')} AS unit_price, {_money('total_amount')} AS total_amount,
  {_money('discount_amount')} AS discount_amount, {_money('shipping_cost')} AS shipping_cost,
  payment_method, replace(replace(shipping_address, chr(13), ' '), chr(10), ' ') AS shipping_address,
  order_status, source_file, loaded_at
FROM purchase_feed"""

INGEST_PURCHASE_FEED_SQL = PARSED_FEED_SQL

PURCHASE_FEED_UPSERT_SQL = f"""WITH parsed AS ({PARSED_FEED_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
    source_file DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
    order_date DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    total_amount DESC NULLS LAST, discount_amount DESC NULLS LAST, shipping_cost DESC NULLS LAST,
    payment_method DESC NULLS LAST, shipping_address DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
  FROM parsed WHERE sale_id IS NOT NULL),
latest AS (SELECT {_P} FROM ranked WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT {_P} FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.sale_id = p.sale_id)"""
