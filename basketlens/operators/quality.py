"""Data-quality audit of the shop tables.

Row rules are fused into one aggregate per table.  Referential checks
(orphans, sales before launch, purchases before registration) first collapse
the child table to (key, count) with a partial aggregate and only then meet
the parent table, so a key holding a third of all rows costs one row per task
and never a hot join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.expr import amount_mismatch, expected_amount, half_up_sql, is_completed, mean_of, round_half_up
from basketlens.functions.joins import lookup_join
from basketlens.operators.features import distinct_reviews, distinct_sales
from basketlens.sources.tables import Tables

# Row-level rules per table: (rule name, condition).  A NULL tested value
# passes, except for email, where a missing address is itself invalid.
def row_rules(table: str) -> list[tuple[str, F.Column]]:
    rules = {
        "products": [("invalid_price", F.col("price") <= 0)],
        "customers": [("invalid_email", ~F.coalesce(F.col("email").contains("@"), F.lit(False)))],
        "purchases": [("negative_amount", F.col("total_amount") < 0),
                      ("invalid_quantity", F.col("quantity") <= 0),
                      ("amount_mismatch", amount_mismatch())],
        "reviews": [("invalid_rating", (F.col("rating") < 1) | (F.col("rating") > 5))],
    }
    return rules[table]


KEYS = {"products": "product_id", "customers": "customer_id",
        "purchases": "sale_id", "reviews": "review_id"}


def _tables(t: Tables) -> dict[str, DataFrame]:
    return {"products": t.products, "customers": t.customers,
            "purchases": t.purchases, "reviews": t.reviews}


def column_completeness(t: Tables) -> DataFrame:
    """Per table and column: missing values (NaN counts in float columns),
    their share of stored rows, and the column type.  One scan per table."""
    parts = []
    for name, df in _tables(t).items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            miss = F.col(f.name).isNull()
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                miss = miss | F.isnan(f.name)
            aggs.append(F.count_if(miss).alias(f.name))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', `{f.name}`"
                          for f in df.schema.fields)
        long = wide.selectExpr(
            "__rows", f"stack({len(df.schema.fields)}, {stack}) as (column_name, data_type, missing_count)")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("missing_count").cast("bigint").alias("missing_count"),
            F.when(F.col("__rows") == 0, F.lit(0.0))
            .otherwise(round_half_up(F.col("missing_count") * 100.0 / F.col("__rows")))
            .alias("missing_percentage"),
            "data_type"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_prices(products: DataFrame) -> DataFrame:
    return products.where(F.col("price") <= 0)


def invalid_emails(customers: DataFrame) -> DataFrame:
    return customers.where(row_rules("customers")[0][1])


def negative_amounts(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("total_amount") < 0)


def invalid_quantities(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("quantity") <= 0)


def invalid_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.where(row_rules("reviews")[0][1])


def column_ranges(t: Tables) -> DataFrame:
    """Least and greatest stored value of price, sale total and quantity."""
    d = "decimal(22,2)"
    p = t.products.agg(F.min("price").cast(d).alias("mn"), F.max("price").cast(d).alias("mx"))
    s = t.purchases.agg(F.min("total_amount").cast(d).alias("tmn"), F.max("total_amount").cast(d).alias("tmx"),
                        F.min("quantity").cast(d).alias("qmn"), F.max("quantity").cast(d).alias("qmx"))
    return p.crossJoin(s).selectExpr(
        "stack(3, 'products.price', mn, mx, 'purchases.total_amount', tmn, tmx, "
        "'purchases.quantity', qmn, qmx) as (column_name, min_value, max_value)")


def _distribution(df: DataFrame, table: str, column: str, numeric: bool = False,
                  top: int | None = None) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    counts = counts.withColumn("__total", F.sum("count").over(everything)).where(F.col("v").isNotNull())
    order = [F.col("v").asc()] if numeric else [F.col("count").desc(), F.col("v").asc()]
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select(
        F.lit(f"{table}.{column}").alias("column_name"),
        F.col("v").cast("string").alias("value"), "count",
        round_half_up(F.col("count") * 100.0 / F.col("__total")).alias("percentage"), "rank")


def value_distribution(t: Tables, country_top: int = 5) -> DataFrame:
    """Count and share of each value of category, country (top 5), status
    and rating.  The windows run over the grouped values, a handful of rows."""
    return (_distribution(t.products, "products", "category")
            .unionByName(_distribution(t.customers, "customers", "country", top=country_top))
            .unionByName(_distribution(t.purchases, "purchases", "order_status"))
            .unionByName(_distribution(t.reviews, "reviews", "rating", numeric=True)))


RELATIONS = [("purchases", "product", "product_id", "products"),
             ("purchases", "customer", "customer_id", "customers"),
             ("reviews", "product", "product_id", "products"),
             ("reviews", "customer", "customer_id", "customers")]


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose reference is NULL or matches no parent key."""
    return lookup_join(child, parent.select(key), key, "left_anti")


def orphan_rows(t: Tables) -> DataFrame:
    tabs = _tables(t)
    out = None
    for child, rel, key, parent in RELATIONS:
        o = orphans(tabs[child].select(KEYS[child], key), tabs[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(rel).alias("relation"),
            F.col(KEYS[child]).alias("row_key"), F.col(key).alias("missing_key"))
        out = o if out is None else out.unionByName(o)
    return out


def sales_before_launch(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct sales of any status dated before their product's launch."""
    s = distinct_sales(purchases.select("sale_id", "product_id", "order_date"))
    return (lookup_join(s, products.select("product_id", "launch_date"), "product_id", "inner")
            .where(F.col("order_date") < F.col("launch_date"))
            .select("sale_id", "product_id", "order_date", "launch_date",
                    F.datediff("launch_date", "order_date").alias("days_early")))


def first_orders(purchases: DataFrame) -> DataFrame:
    """Earliest order date per customer over all purchases, any status."""
    return (purchases.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")))


def purchases_before_registration(customers: DataFrame, purchases: DataFrame,
                                  compat: bool = False) -> DataFrame:
    """Customers whose first purchase precedes their registration.

    ``compat=True`` reproduces the legacy audit, which dropped every customer
    with any missing field (and so every customer outside the US)."""
    c = customers
    if compat:
        c = c.dropna(how="any")
    return (c.select("customer_id", "registration_date")
            .join(first_orders(purchases), "customer_id")
            .where(F.col("registration_date") > F.col("first_order_date"))
            .select("customer_id", "registration_date", "first_order_date",
                    F.datediff("registration_date", "first_order_date").alias("days_early")))


def amount_mismatches(purchases: DataFrame) -> DataFrame:
    d = "decimal(22,2)"
    s = distinct_sales(purchases.where(amount_mismatch()))
    return s.select("sale_id", "total_amount",
                    expected_amount().cast(d).alias("expected_amount"),
                    (F.col("total_amount") - expected_amount()).cast(d).alias("difference"))


def quality_assessment(t: Tables) -> DataFrame:
    """Violation counts of the twelve rules and an overall verdict."""
    row_counts = []
    for table, df in _tables(t).items():
        aggs = [F.count_if(cond).alias(name) for name, cond in row_rules(table)]
        row_counts.append(df.agg(*aggs))
    prods = t.products.select("product_id", "launch_date", F.lit(True).alias("__p"))
    custs = t.customers.select("customer_id", "registration_date", F.lit(True).alias("__c"))

    pp = (t.purchases.groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
          .join(prods, "product_id", "left")
          .agg(F.sum(F.when(F.col("__p").isNull(), F.col("n")).otherwise(0)).alias("purchase_orphan_product"),
               F.sum(F.when(F.col("order_date") < F.col("launch_date"), F.col("n")).otherwise(0))
               .alias("sale_before_launch")))
    pc = (t.purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                 F.min("order_date").alias("first_order_date"))
          .join(custs, "customer_id", "left")
          .agg(F.sum(F.when(F.col("__c").isNull(), F.col("n")).otherwise(0)).alias("purchase_orphan_customer"),
               F.count_if(F.col("customer_id").isNotNull()
                          & (F.col("registration_date") > F.col("first_order_date")))
               .alias("purchase_before_registration")))
    rp = (t.reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
          .join(prods, "product_id", "left")
          .agg(F.sum(F.when(F.col("__p").isNull(), F.col("n")).otherwise(0)).alias("review_orphan_product")))
    rc = (t.reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
          .join(custs, "customer_id", "left")
          .agg(F.sum(F.when(F.col("__c").isNull(), F.col("n")).otherwise(0)).alias("review_orphan_customer")))
    wide = row_counts[0]
    for part in row_counts[1:] + [pp, pc, rp, rc]:
        wide = wide.crossJoin(part)
    order = ["invalid_price", "invalid_email", "negative_amount", "invalid_quantity",
             "invalid_rating", "purchase_orphan_product", "purchase_orphan_customer",
             "review_orphan_product", "review_orphan_customer", "sale_before_launch",
             "purchase_before_registration", "amount_mismatch"]
    stack = ", ".join(f"'{r}', cast(coalesce(`{r}`, 0) as bigint)" for r in order)
    total = " + ".join(f"cast(coalesce(`{r}`, 0) as bigint)" for r in order)
    long = wide.selectExpr(f"stack({len(order) + 1}, {stack}, 'all', {total}) as (rule, violations)")
    return long.withColumn("passed", F.col("violations") == 0)


def row_rule_violations(t: Tables, with_rows: bool = False) -> DataFrame:
    """Every stored row that breaks a row-level rule: table, key and rule.
    With ``with_rows`` the violating row itself is carried as a JSON text."""
    out = None
    for table, df in _tables(t).items():
        names = F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules(table)])
        hits = df.withColumn("__rules", F.filter(names, lambda x: x.isNotNull()))
        hits = hits.where(F.size("__rules") > 0)
        cols = [F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"),
                F.explode("__rules").alias("rule")]
        if with_rows:
            cols.append(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
        part = hits.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def verified_review_audit(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct reviews flagged as verified without any purchase of the product
    by the reviewer, or flagged as unverified despite one.  Reviews without a
    flag are left out; a missing id matches no purchase."""
    ids = ["product_id", "customer_id"]
    flagged = (reviews.where(F.col("verified_purchase").isNotNull())
               .select("review_id", *ids, "verified_purchase").dropDuplicates(["review_id"]))
    bought = purchases.select(*ids).dropna().distinct().withColumn("bought", F.lit(True))
    return (flagged.join(bought, ids, "left")
            .select("review_id", *ids, "verified_purchase", F.col("bought").isNotNull().alias("has_purchase"))
            .where(F.col("verified_purchase") != F.col("has_purchase")))


def dataset_profile(t: Tables) -> DataFrame:
    """One-row profile: size, date span, revenue, completion, distinct
    counts, top countries, price range and ratings."""
    p = t.products.agg(F.count(F.lit(1)).alias("np"), F.min("launch_date").alias("d1"),
                       F.countDistinct("category").alias("distinct_categories"),
                       F.countDistinct("brand").alias("distinct_brands"),
                       F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    c = t.customers.agg(F.count(F.lit(1)).alias("nc"), F.min("registration_date").alias("d2"),
                        F.countDistinct("country").alias("distinct_countries"))
    top = (t.customers.where(F.col("country").isNotNull()).groupBy("country")
           .agg(F.count(F.lit(1)).alias("n"))
           .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("country"))))
                .alias("s"))
           .select(F.transform(F.slice("s", 1, 3), lambda x: x["country"]).alias("top_countries")))
    s_rows = t.purchases.agg(F.count(F.lit(1)).alias("ns"), F.min("order_date").alias("d3"),
                             F.max("order_date").alias("l1"))
    ds = distinct_sales(t.purchases.select("sale_id", "order_status", "total_amount"))
    comp = F.when(is_completed(), F.col("total_amount"))
    s = ds.agg(F.sum(comp).cast("decimal(22,2)").alias("completed_revenue"),
               mean_of(comp).alias("avg_completed_order"),
               F.try_divide(F.count_if(is_completed()).cast("double"),
                            F.count(F.lit(1)).cast("double")).alias("completion_rate"))
    r_rows = t.reviews.agg(F.count(F.lit(1)).alias("nr"), F.min("review_date").alias("d4"),
                           F.max("review_date").alias("l2"))
    dr = distinct_reviews(t.reviews.select("review_id", "rating", "verified_purchase"))
    r = dr.agg(F.avg(F.col("rating").cast("double")).alias("avg_rating"),
               F.avg(F.col("verified_purchase").cast("double")).alias("verified_rate"))
    w = p.crossJoin(c).crossJoin(top).crossJoin(s_rows).crossJoin(s).crossJoin(r_rows).crossJoin(r)
    earliest = F.least("d1", "d2", "d3", "d4")
    latest = F.greatest("l1", "l2")
    return w.select(
        (F.col("np") + F.col("nc") + F.col("ns") + F.col("nr")).alias("total_records"),
        earliest.alias("earliest_date"), latest.alias("latest_date"),
        F.datediff(latest, earliest).alias("span_days"),
        "completed_revenue", "avg_completed_order", "completion_rate",
        "distinct_countries", "distinct_categories", "distinct_brands", "top_countries",
        "min_price", "max_price", "avg_rating", "verified_rate")


# SQL statements of the same results (DuckDB dialect), used to check the jobs.
def _completeness_sql() -> str:
    from basketlens.sources.tables import SCHEMAS
    parts = []
    for table in ("products", "customers", "purchases", "reviews"):
        for f in SCHEMAS[table].fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"CAST(count_if({f.name} IS NULL) AS BIGINT) AS missing_count, "
                f"CASE WHEN count(*) = 0 THEN 0.0 ELSE "
                f"{half_up_sql(f'count_if({f.name} IS NULL) * 100.0 / count(*)')} END AS missing_percentage, "
                f"'{f.dataType.simpleString()}' AS data_type FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_COMPLETENESS_SQL = _completeness_sql()

COLUMN_RANGES_SQL = """
SELECT 'products.price' AS column_name, CAST(min(price) AS DECIMAL(22,2)) AS min_value,
       CAST(max(price) AS DECIMAL(22,2)) AS max_value FROM products
UNION ALL
SELECT 'purchases.total_amount', CAST(min(total_amount) AS DECIMAL(22,2)),
       CAST(max(total_amount) AS DECIMAL(22,2)) FROM purchases
UNION ALL
SELECT 'purchases.quantity', CAST(min(quantity) AS DECIMAL(22,2)),
       CAST(max(quantity) AS DECIMAL(22,2)) FROM purchases
"""


def _dist_sql(table: str, column: str, numeric: bool = False, top: int | None = None) -> str:
    order = "v" if numeric else "count DESC, v"
    where = f"WHERE rank <= {top}" if top else ""
    return f"""SELECT column_name, value, count, percentage, rank FROM (
  SELECT '{table}.{column}' AS column_name, CAST(v AS VARCHAR) AS value, count,
         {half_up_sql('count * 100.0 / total')} AS percentage,
         CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank
  FROM (SELECT {column} AS v, CAST(count(*) AS BIGINT) AS count,
               (SELECT count(*) FROM {table}) AS total
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}) g) x {where}"""


VALUE_DISTRIBUTION_SQL = "\nUNION ALL\n".join([
    _dist_sql("products", "category"), _dist_sql("customers", "country", top=5),
    _dist_sql("purchases", "order_status"), _dist_sql("reviews", "rating", numeric=True)])

ORPHAN_ROWS_SQL = """
SELECT 'purchases' AS child_table, 'product' AS relation, sale_id AS row_key, product_id AS missing_key
FROM purchases c WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'purchases', 'customer', sale_id, customer_id
FROM purchases c WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'reviews', 'product', review_id, product_id
FROM reviews c WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'reviews', 'customer', review_id, customer_id
FROM reviews c WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
"""

SALES_BEFORE_LAUNCH_SQL = """
SELECT s.sale_id, s.product_id, s.order_date, p.launch_date,
       CAST(date_diff('day', s.order_date, p.launch_date) AS INTEGER) AS days_early
FROM (SELECT DISTINCT sale_id, product_id, order_date FROM purchases) s
JOIN products p ON p.product_id = s.product_id
WHERE s.order_date < p.launch_date
"""

_FIRST_ORDERS = """(SELECT customer_id, min(order_date) AS first_order_date FROM purchases
  WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

PURCHASES_BEFORE_REGISTRATION_SQL = f"""
SELECT c.customer_id, c.registration_date, f.first_order_date,
       CAST(date_diff('day', f.first_order_date, c.registration_date) AS INTEGER) AS days_early
FROM customers c JOIN {_FIRST_ORDERS} f ON f.customer_id = c.customer_id
WHERE c.registration_date > f.first_order_date
"""

PURCHASES_BEFORE_REGISTRATION_COMPAT_SQL = PURCHASES_BEFORE_REGISTRATION_SQL + """
  AND c.customer_code IS NOT NULL AND c.first_name IS NOT NULL AND c.last_name IS NOT NULL
  AND c.email IS NOT NULL AND c.country IS NOT NULL AND c.state IS NOT NULL
  AND c.city IS NOT NULL AND c.age_group IS NOT NULL AND c.gender IS NOT NULL
"""

MISMATCH_SQL = """(unit_price IS NOT NULL AND quantity IS NOT NULL AND discount_amount IS NOT NULL
  AND shipping_cost IS NOT NULL AND total_amount IS NOT NULL
  AND abs(unit_price * quantity - discount_amount + shipping_cost - total_amount) > 0.01)"""

AMOUNT_MISMATCHES_SQL = f"""
SELECT sale_id, total_amount,
       CAST(unit_price * quantity - discount_amount + shipping_cost AS DECIMAL(22,2)) AS expected_amount,
       CAST(total_amount - (unit_price * quantity - discount_amount + shipping_cost) AS DECIMAL(22,2)) AS difference
FROM (SELECT DISTINCT * FROM purchases) s WHERE {MISMATCH_SQL}
"""

VERIFIED_REVIEW_AUDIT_SQL = """
SELECT * FROM (
  SELECT DISTINCT review_id, product_id, customer_id, verified_purchase,
    EXISTS (SELECT 1 FROM purchases s WHERE s.product_id = r.product_id AND s.customer_id = r.customer_id) AS has_purchase
  FROM reviews r) x
WHERE verified_purchase <> has_purchase"""

ROW_RULE_VIOLATIONS_SQL = f"""
SELECT 'products' AS table_name, product_id AS row_key, 'invalid_price' AS rule FROM products WHERE price <= 0
UNION ALL SELECT 'customers', customer_id, 'invalid_email' FROM customers
  WHERE email IS NULL OR NOT contains(email, '@')
UNION ALL SELECT 'purchases', sale_id, 'negative_amount' FROM purchases WHERE total_amount < 0
UNION ALL SELECT 'purchases', sale_id, 'invalid_quantity' FROM purchases WHERE quantity <= 0
UNION ALL SELECT 'purchases', sale_id, 'amount_mismatch' FROM purchases WHERE {MISMATCH_SQL}
UNION ALL SELECT 'reviews', review_id, 'invalid_rating' FROM reviews WHERE rating < 1 OR rating > 5
"""

QUALITY_ASSESSMENT_SQL = f"""
WITH counts AS (
  SELECT 'invalid_price' AS rule, (SELECT count(*) FROM products WHERE price <= 0) AS violations
  UNION ALL SELECT 'invalid_email', (SELECT count(*) FROM customers WHERE email IS NULL OR NOT contains(email, '@'))
  UNION ALL SELECT 'negative_amount', (SELECT count(*) FROM purchases WHERE total_amount < 0)
  UNION ALL SELECT 'invalid_quantity', (SELECT count(*) FROM purchases WHERE quantity <= 0)
  UNION ALL SELECT 'invalid_rating', (SELECT count(*) FROM reviews WHERE rating < 1 OR rating > 5)
  UNION ALL SELECT 'purchase_orphan_product', (SELECT count(*) FROM purchases c
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id))
  UNION ALL SELECT 'purchase_orphan_customer', (SELECT count(*) FROM purchases c
    WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id))
  UNION ALL SELECT 'review_orphan_product', (SELECT count(*) FROM reviews c
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id))
  UNION ALL SELECT 'review_orphan_customer', (SELECT count(*) FROM reviews c
    WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id))
  UNION ALL SELECT 'sale_before_launch', (SELECT count(*) FROM purchases s JOIN products p
    ON p.product_id = s.product_id WHERE s.order_date < p.launch_date)
  UNION ALL SELECT 'purchase_before_registration', (SELECT count(*) FROM customers c
    JOIN {_FIRST_ORDERS} f ON f.customer_id = c.customer_id WHERE c.registration_date > f.first_order_date)
  UNION ALL SELECT 'amount_mismatch', (SELECT count(*) FROM purchases WHERE {MISMATCH_SQL}))
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM counts
UNION ALL
SELECT 'all', CAST(sum(violations) AS BIGINT), sum(violations) = 0 FROM counts
"""

DATASET_PROFILE_SQL = """
WITH ds AS (SELECT DISTINCT sale_id, order_status, total_amount FROM purchases),
dr AS (SELECT DISTINCT review_id, rating, verified_purchase FROM reviews),
e AS (SELECT least((SELECT min(launch_date) FROM products), (SELECT min(registration_date) FROM customers),
                   (SELECT min(order_date) FROM purchases), (SELECT min(review_date) FROM reviews)) AS earliest,
             greatest((SELECT max(order_date) FROM purchases), (SELECT max(review_date) FROM reviews)) AS latest),
tc AS (SELECT list(country ORDER BY n DESC, country) AS l FROM
       (SELECT country, count(*) AS n FROM customers WHERE country IS NOT NULL GROUP BY country))
SELECT
  CAST((SELECT count(*) FROM products) + (SELECT count(*) FROM customers)
       + (SELECT count(*) FROM purchases) + (SELECT count(*) FROM reviews) AS BIGINT) AS total_records,
  e.earliest AS earliest_date, e.latest AS latest_date,
  CAST(date_diff('day', e.earliest, e.latest) AS INTEGER) AS span_days,
  (SELECT CAST(sum(total_amount) FILTER (WHERE order_status = 'completed') AS DECIMAL(22,2)) FROM ds) AS completed_revenue,
  (SELECT CAST(sum(total_amount) FILTER (WHERE order_status = 'completed') AS DOUBLE)
          / nullif(count(total_amount) FILTER (WHERE order_status = 'completed'), 0) FROM ds) AS avg_completed_order,
  (SELECT count_if(order_status = 'completed') * 1.0 / nullif(count(*), 0) FROM ds) AS completion_rate,
  (SELECT CAST(count(DISTINCT country) AS BIGINT) FROM customers) AS distinct_countries,
  (SELECT CAST(count(DISTINCT category) AS BIGINT) FROM products) AS distinct_categories,
  (SELECT CAST(count(DISTINCT brand) AS BIGINT) FROM products) AS distinct_brands,
  tc.l[1:3] AS top_countries,
  (SELECT min(price) FROM products) AS min_price, (SELECT max(price) FROM products) AS max_price,
  (SELECT avg(CAST(rating AS DOUBLE)) FROM dr) AS avg_rating,
  (SELECT avg(CAST(verified_purchase AS DOUBLE)) FROM dr) AS verified_rate
FROM e, tc
"""
