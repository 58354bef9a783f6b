"""BI marts and overviews: customers, sales, products, months, countries.

Each fact is aggregated to its grain (product, customer, month) before it
meets a dimension, so no join multiplies sales by reviews.  The ``compat``
variants reproduce legacy figures that came from aggregating after such a
multiplying join; they apply the equivalent per-row weights to the
pre-aggregated rows instead of building the product of two facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.expr import (clv_tier, half_up_sql, is_completed, market_category, mean_of,
                                       performance_category, rating_category, risk_category,
                                       round_half_up)
from basketlens.functions.joins import lookup_join
from basketlens.functions.quantiles import kth_smallest
from basketlens.operators.features import completed_sales, distinct_reviews, distinct_sales
from basketlens.sources.tables import Tables

D22 = "decimal(22,2)"


def action_priority(risk="churn_risk_percent", clv="clv_amount", compat: bool = False) -> F.Column:
    """Retention action, first match.  ``compat`` reproduces the legacy
    output, where later rules overwrote earlier ones and only the last two
    labels survived."""
    r, v = F.col(risk), F.col(clv)
    if compat:
        return F.when(r >= 30, "Monitor Closely").otherwise("Standard Tracking")
    return (F.when((r >= 70) & (v >= 1000), "Immediate Action")
            .when((r >= 50) & (v >= 500), "Proactive Outreach")
            .when(r >= 30, "Monitor Closely")
            .otherwise("Standard Tracking"))


MART_CUSTOMER_COLUMNS = ["customer_id", "customer_code", "customer_name", "country", "age_group",
                         "gender", "registration_date", "customer_segment", "clv_amount",
                         "churn_risk_percent", "total_orders", "avg_order_value",
                         "last_purchase_date", "clv_tier", "risk_category", "value_at_risk",
                         "action_priority"]


def _customer_mart(base: DataFrame, compat: bool) -> DataFrame:
    risk = round_half_up(F.col("p") * 100.0, 1)
    out = base.select(
        "customer_id", "customer_code",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "country", "age_group", "gender", "registration_date", "customer_segment",
        F.col("clv_amount").cast("double").alias("clv_amount"),
        risk.alias("churn_risk_percent"), "total_orders", "avg_order_value",
        "last_purchase_date", F.col("p"))
    return out.select(
        *[c for c in MART_CUSTOMER_COLUMNS[:13]],
        clv_tier("clv_amount").alias("clv_tier"),
        risk_category("p").alias("risk_category"),
        round_half_up(F.col("clv_amount") * F.col("churn_risk_percent") / 100.0).alias("value_at_risk"),
        action_priority(compat=compat).alias("action_priority"))


def customer_mart(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers with positive lifetime value, their segment, value, churn
    risk, tiers, value at risk and retention action."""
    seg = segments.where(F.col("lifetime_value") > 0).select(
        "customer_id", F.col("segment_name").alias("customer_segment"),
        F.col("lifetime_value").alias("clv_amount"), F.col("churn_probability").alias("p"),
        "total_orders", "avg_order_value", "last_purchase_date")
    base = customers.select("customer_id", "customer_code", "first_name", "last_name", "country",
                            "age_group", "gender", "registration_date").join(seg, "customer_id")
    return _customer_mart(base, compat=False)


def customer_mart_compat(active: DataFrame, names: DataFrame) -> DataFrame:
    """The legacy customer mart: value is plain revenue, churn probability 0."""
    base = (active.where(F.col("total_revenue") > 0)
            .join(names.select("customer_id", F.col("cluster_name").alias("customer_segment")),
                  "customer_id")
            .select("customer_id", "customer_code", "first_name", "last_name", "country",
                    "age_group", "gender", "registration_date", "customer_segment",
                    F.col("total_revenue").alias("clv_amount"), F.lit(0.0).alias("p"),
                    "total_orders", "avg_order_value",
                    F.col("last_order_date").alias("last_purchase_date")))
    return _customer_mart(base, compat=True)


def newest(df: DataFrame, k: int, date_col: str = "order_date", key: str = "sale_id") -> DataFrame:
    """The ``k`` rows with the latest date, see :func:`among_newest`."""
    return df.where(among_newest(df, k, date_col, key))


def among_newest(df: DataFrame, k: int, date_col: str = "order_date", key: str = "sale_id") -> F.Column:
    """Whether a row is among the ``k`` with the latest date (NULL dates last,
    ties by the greater key), found without funnelling rows through one task.

    Rows per date (a calendar's worth of rows) locate the cutoff date; an
    exact order statistic on the key breaks the tie inside that date; the
    result is a plain filter."""
    per_day = sorted(
        ((r[date_col], r["n"]) for r in df.groupBy(date_col).agg(F.count(F.lit(1)).alias("n")).collect()),
        key=lambda p: (p[0] is None, -(p[0].toordinal() if p[0] is not None else 0)))
    total = sum(n for _, n in per_day)
    if total <= k:
        return F.lit(True)
    acc = 0
    for day, n in per_day:
        if acc + n >= k:
            need = k - acc
            break
        acc += n
    same = df.where(F.col(date_col).isNull()) if day is None else df.where(F.col(date_col) == F.lit(day))
    cut_key = kth_smallest(same, key, n - need)
    if day is None:
        return F.col(date_col).isNotNull() | (F.col(key) >= F.lit(cut_key))
    d = F.col(date_col)
    return (d > F.lit(day)) | ((d == F.lit(day)) & (F.col(key) >= F.lit(cut_key)))


def sales_mart(t: Tables, limit: int | None = 100000, compat: bool = False) -> DataFrame:
    """Newest completed sales with product and customer attributes, calendar
    parts and revenue measures.  ``compat`` subtracts the discount from the
    total a second time, as the legacy mart did.

    The cutoff is found on keys and dates alone; only the kept sales are read
    in full and meet the attributes."""
    purchases = t.purchases
    if limit is not None:
        known = completed_sales(purchases.select("sale_id", "order_date", "order_status", "product_id", "customer_id"))
        known = lookup_join(known, t.products.select("product_id"), "product_id", "left_semi", counted=purchases)
        known = lookup_join(known, t.customers.select("customer_id"), "customer_id", "left_semi", counted=purchases)
        purchases = purchases.where(among_newest(known, limit))
    sales = completed_sales(purchases)
    prod = t.products.select("product_id", F.col("title").alias("product_name"), "category",
                             "subcategory", "brand", F.col("price").alias("product_list_price"))
    cust = t.customers.select("customer_id", F.col("country").alias("customer_country"),
                              F.col("age_group").alias("customer_age_group"))
    joined = lookup_join(lookup_join(sales, prod, "product_id", "inner"), cust, "customer_id", "inner")
    net = (F.col("total_amount") - F.col("discount_amount")).cast(D22) if compat else F.col("total_amount")
    disc = F.when((F.col("total_amount") == 0) | F.col("total_amount").isNull(), None).otherwise(
        round_half_up(F.try_divide(F.col("discount_amount").cast("double") * 100.0,
                                   F.col("total_amount").cast("double"))))
    return joined.select(
        "sale_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
        "total_amount", "discount_amount", "payment_method", "order_status", "product_name",
        "category", "subcategory", "brand", "product_list_price", "customer_country",
        "customer_age_group",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
        net.alias("net_revenue"), disc.alias("discount_percentage"),
        F.date_format("order_date", "yyyy-MM").alias("year_month"))


def product_performance(t: Tables, compat: bool = False, tiers=None) -> DataFrame:
    """Every product with completed-sales and review aggregates and tiers."""
    s = completed_sales(t.purchases).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("s"),
        F.sum("total_amount").alias("rev"),
        F.sum("quantity").alias("units"),
        mean_of("total_amount").alias("avg_sale_amount"),
        F.countDistinct("customer_id").alias("unique_customers"))
    r = distinct_reviews(t.reviews).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("r"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    j = (t.products.join(s, "product_id", "left").join(r, "product_id", "left")
         .fillna(0, subset=["s", "units", "unique_customers", "r"])
         .fillna(0.0, subset=["avg_sale_amount", "avg_rating"]))
    rev = F.coalesce(F.col("rev"), F.lit(0).cast(D22))
    if compat:
        r_plus = F.greatest(F.col("r"), F.lit(1))
        s_plus = F.greatest(F.col("s"), F.lit(1))
        cnt, revenue, units, reviews_ = F.col("s") * r_plus, rev * r_plus, F.col("units") * r_plus, F.col("r") * s_plus
    else:
        cnt, revenue, units, reviews_ = F.col("s"), rev, F.col("units"), F.col("r")
    out = j.select(
        "product_id", F.col("title").alias("product_name"), "category", "subcategory", "brand",
        F.col("price").alias("list_price"), "launch_date",
        cnt.cast("bigint").alias("total_sales_count"), revenue.cast(D22).alias("total_revenue"),
        units.cast("bigint").alias("units_sold"), "avg_sale_amount",
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        reviews_.cast("bigint").alias("review_count"), "avg_rating")
    return out.withColumn("performance_category", performance_category("total_revenue", tiers)) \
              .withColumn("rating_category", rating_category("avg_rating"))


# Category columns of the monthly mart: (output prefix, category value).
MONTHLY_CATEGORIES = [("electronics", "Electronics"), ("clothing", "Clothing"),
                      ("home_kitchen", "Home & Kitchen"), ("books", "Books"), ("sports", "Sports")]


def period_growth(c: str, order: str = "month_date") -> F.Column:
    """Change against the previous present row, in percent, 2 places."""
    prev = F.lag(c).over(Window.orderBy(order))
    ratio = F.when(prev == 0, None).otherwise(F.try_divide(F.col(c).cast("double"), prev.cast("double")))
    return round_half_up((ratio - 1.0) * 100.0)


def monthly_trends(t: Tables, categories=MONTHLY_CATEGORIES) -> DataFrame:
    """Completed sales per calendar month with revenue per category and
    month-over-month growth.  The growth window runs over month rows."""
    sales = completed_sales(t.purchases.where(F.col("order_date").isNotNull()))
    j = lookup_join(sales, t.products.select("product_id", "category"), "product_id", "inner", counted=t.purchases)
    cat_aggs = [F.coalesce(F.sum(F.when(F.col("category") == F.lit(v), F.col("total_amount"))),
                           F.lit(0)).cast(D22).alias(f"{p}_revenue") for p, v in categories]
    m = j.groupBy(F.trunc("order_date", "month").alias("month_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_amount").cast(D22).alias("monthly_revenue"),
        mean_of("total_amount").alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.countDistinct("customer_id").alias("unique_customers"),
        *cat_aggs)
    return m.select(
        "month_date", F.year("month_date").alias("year"), F.month("month_date").alias("month_number"),
        "total_transactions", "monthly_revenue", "avg_order_value", "total_units_sold",
        "unique_customers", *[f"{p}_revenue" for p, _ in categories],
        period_growth("monthly_revenue").alias("revenue_mom_growth"),
        period_growth("unique_customers").alias("customer_mom_growth"),
        F.date_format("month_date", "yyyy-MM").alias("year_month"))


def geographic_performance(customers: DataFrame, purchases: DataFrame, segments: DataFrame,
                           min_customers: int = 100, compat: bool = False, tiers=None) -> DataFrame:
    """Per country with enough customers: activity, orders, revenue and
    lifetime value.  ``compat`` weights each customer's value by its number
    of completed sales, as the legacy export did."""
    per_cust = completed_sales(purchases.where(F.col("customer_id").isNotNull())).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("priced"))
    lv = segments.select("customer_id", F.col("lifetime_value").cast("decimal(38,2)").alias("lv"))
    j = (customers.where(F.col("country").isNotNull()).select("customer_id", "country")
         .join(per_cust, "customer_id", "left").join(lv, "customer_id", "left"))
    w = F.greatest(F.coalesce(F.col("orders"), F.lit(0)), F.lit(1))
    if compat:
        clv_sum = F.sum(F.col("lv") * w)
        clv_n = F.sum(F.when(F.col("lv").isNotNull(), w))
    else:
        clv_sum = F.sum("lv")
        clv_n = F.count("lv")
    g = j.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") > 0).alias("active_customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(D22).alias("total_revenue"),
        F.sum("priced").alias("priced"),
        clv_sum.alias("clv_sum"), clv_n.alias("clv_n"))
    g = g.where(F.col("total_customers") >= min_customers)
    return g.select(
        "country", "total_customers", "active_customers", "total_orders", "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("priced").cast("double")).alias("avg_order_value"),
        F.try_divide(F.col("clv_sum").cast("double"), F.col("clv_n").cast("double")).alias("avg_customer_clv"),
        F.col("clv_sum").cast("double").alias("total_clv"),
        market_category("total_revenue", tiers).alias("market_category"),
        round_half_up(F.try_divide(F.col("total_orders").cast("double"), F.col("total_customers").cast("double")))
        .alias("orders_per_customer"),
        round_half_up(F.try_divide(F.col("total_revenue").cast("double"), F.col("total_customers").cast("double")))
        .alias("revenue_per_customer"))


def customer_overview(customers: DataFrame, purchases: DataFrame, compat: bool = False) -> DataFrame:
    """Buying customers, and mean completed orders and value per buyer.
    ``compat`` weights each buyer by its number of sales of any status."""
    per = (distinct_sales(purchases.where(F.col("customer_id").isNotNull())
                          .select("sale_id", "customer_id", "order_status", "total_amount"))
           .groupBy("customer_id").agg(
               F.count(F.lit(1)).alias("a"),
               F.count_if(F.col("order_status") == "completed").alias("s"),
               F.sum(F.when(F.col("order_status") == "completed", F.col("total_amount"))).alias("v")))
    j = customers.select("customer_id").join(per, "customer_id", "left")
    buyers = F.col("s") > 0
    if compat:
        orders = F.try_divide(F.sum(F.when(buyers, F.col("a") * F.col("s"))).cast("double"),
                              F.sum(F.when(buyers, F.col("a"))).cast("double"))
        value = F.try_divide(F.sum(F.when(buyers, F.col("a") * F.col("v"))).cast("double"),
                             F.sum(F.when(buyers, F.col("a"))).cast("double"))
    else:
        orders = mean_of(F.when(buyers, F.col("s")))
        value = mean_of(F.when(buyers, F.coalesce("v", F.lit(0))))  # a buyer without known amounts counts with 0
    return j.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("a") > 0).alias("purchasing_customers"),
        round_half_up(orders, 1).alias("avg_orders_per_customer"),
        round_half_up(value, 2).alias("avg_customer_value"))


def category_overview(products: DataFrame, purchases: DataFrame, compat: bool = False) -> DataFrame:
    """Per category: products, mean list price and sales of any status."""
    per_prod = (distinct_sales(purchases.where(F.col("product_id").isNotNull())
                               .select("sale_id", "product_id"))
                .groupBy("product_id").agg(F.count(F.lit(1)).alias("a")))
    j = products.select("product_id", "category", "price").join(per_prod, "product_id", "left") \
        .fillna(0, subset=["a"])
    if compat:
        w = F.greatest(F.col("a"), F.lit(1))
        n_products = F.sum(w)
        avg_price = F.try_divide(F.sum(F.col("price") * w).cast("double"),
                                 F.sum(F.when(F.col("price").isNotNull(), w)).cast("double"))
    else:
        n_products = F.count(F.lit(1))
        avg_price = mean_of("price")
    g = j.groupBy("category").agg(n_products.cast("bigint").alias("products"),
                                  round_half_up(avg_price).alias("avg_price"),
                                  F.sum("a").cast("bigint").alias("total_sales"))
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("category").asc_nulls_last()))
    return g.withColumn("rank", rank.cast("int"))


def review_overview(reviews: DataFrame) -> DataFrame:
    rv = distinct_reviews(reviews.select("review_id", "rating", "verified_purchase"))
    return rv.agg(round_half_up(F.avg(F.col("rating").cast("double"))).alias("avg_rating"),
                  F.count(F.lit(1)).alias("total_reviews"),
                  F.count_if(F.col("verified_purchase")).alias("verified_reviews"))


def top_categories(t: Tables, n: int = 5, compat: bool = False) -> DataFrame:
    """Categories with the most completed revenue, with sales and mean
    rating over the reviews of products that sold."""
    s = completed_sales(t.purchases.where(F.col("product_id").isNotNull())
                        .select("sale_id", "product_id", "order_status", "total_amount")) \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("s"), F.sum("total_amount").alias("rev"))
    r = distinct_reviews(t.reviews.select("review_id", "product_id", "rating")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("r"), F.sum(F.col("rating").cast("bigint")).alias("rsum"),
        F.count("rating").alias("rcnt"))
    j = (t.products.where(F.col("category").isNotNull()).select("product_id", "category")
         .join(s, "product_id").join(r, "product_id", "left").fillna(0, subset=["r", "rsum", "rcnt"]))
    if compat:
        rp = F.greatest(F.col("r"), F.lit(1))
        g = j.groupBy("category").agg(
            F.sum(F.col("s") * rp).cast("bigint").alias("total_sales"),
            F.sum(F.col("rev") * rp).cast(D22).alias("revenue"),
            F.try_divide(F.sum(F.col("rsum") * F.col("s")).cast("double"),
                         F.sum(F.col("rcnt") * F.col("s")).cast("double")).alias("avg_rating"))
    else:
        g = j.groupBy("category").agg(
            F.sum("s").cast("bigint").alias("total_sales"),
            F.sum("rev").cast(D22).alias("revenue"),
            F.try_divide(F.sum("rsum").cast("double"), F.sum("rcnt").cast("double")).alias("avg_rating"))
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc()))
    return g.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)


def approx_unique_customers(purchases: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month and category (HyperLogLog++).

    Sketches merge map-side, so a month with billions of sales still sends
    one small sketch per task to its reducer; repeated copies of a sale do
    not change a distinct count, so no deduplication shuffle is needed."""
    sales = purchases.where((F.col("order_status") == "completed") & F.col("order_date").isNotNull()
                            & F.col("customer_id").isNotNull())
    j = lookup_join(sales.select("product_id", "customer_id", "order_date"),
                    products.select("product_id", "category"), "product_id", "inner")
    return (j.groupBy(F.trunc("order_date", "month").alias("month_date"), "category")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


# SQL statements of the same results (DuckDB dialect), used to check the jobs.
_DONE = "(SELECT DISTINCT * FROM purchases WHERE order_status = 'completed')"


def _sales_mart_sql(compat: bool, limit: int = 100000) -> str:
    net = ("CAST(s.total_amount - s.discount_amount AS DECIMAL(22,2))" if compat else "s.total_amount")
    disc = half_up_sql("CAST(s.discount_amount AS DOUBLE) * 100.0 / CAST(s.total_amount AS DOUBLE)")
    return f"""SELECT s.sale_id, s.customer_id, s.product_id, s.order_date, s.quantity, s.unit_price,
  s.total_amount, s.discount_amount, s.payment_method, s.order_status, p.title AS product_name,
  p.category, p.subcategory, p.brand, p.price AS product_list_price, c.country AS customer_country,
  c.age_group AS customer_age_group, CAST(year(s.order_date) AS INTEGER) AS order_year,
  CAST(month(s.order_date) AS INTEGER) AS order_month, CAST(quarter(s.order_date) AS INTEGER) AS order_quarter,
  {net} AS net_revenue,
  CASE WHEN s.total_amount = 0 OR s.total_amount IS NULL THEN NULL ELSE {disc} END AS discount_percentage,
  strftime(s.order_date, '%Y-%m') AS year_month
FROM {_DONE} s JOIN products p ON p.product_id = s.product_id JOIN customers c ON c.customer_id = s.customer_id
ORDER BY s.order_date DESC NULLS LAST, s.sale_id DESC LIMIT {limit}"""


SALES_MART_SQL = _sales_mart_sql(False)
SALES_MART_COMPAT_SQL = _sales_mart_sql(True)


def _product_performance_sql(compat: bool) -> str:
    if compat:
        cnt, rev, units, revs = ("s.s * greatest(coalesce(r.r, 0), 1)", "s.rev * greatest(coalesce(r.r, 0), 1)",
                                 "s.units * greatest(coalesce(r.r, 0), 1)", "r.r * greatest(coalesce(s.s, 0), 1)")
    else:
        cnt, rev, units, revs = "s.s", "s.rev", "s.units", "r.r"
    return f"""WITH s AS (SELECT product_id, count(*) AS s, sum(total_amount) AS rev, sum(quantity) AS units,
    CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_sale_amount,
    count(DISTINCT customer_id) AS unique_customers FROM {_DONE} d GROUP BY product_id),
r AS (SELECT product_id, count(*) AS r, avg(CAST(rating AS DOUBLE)) AS avg_rating
    FROM (SELECT DISTINCT * FROM reviews) x GROUP BY product_id),
j AS (SELECT p.product_id, p.title AS product_name, p.category, p.subcategory, p.brand,
    p.price AS list_price, p.launch_date,
    CAST(coalesce({cnt}, 0) AS BIGINT) AS total_sales_count,
    CAST(coalesce({rev}, 0) AS DECIMAL(22,2)) AS total_revenue,
    CAST(coalesce({units}, 0) AS BIGINT) AS units_sold,
    coalesce(s.avg_sale_amount, 0.0) AS avg_sale_amount,
    CAST(coalesce(s.unique_customers, 0) AS BIGINT) AS unique_customers,
    CAST(coalesce({revs}, 0) AS BIGINT) AS review_count,
    coalesce(r.avg_rating, 0.0) AS avg_rating
  FROM products p LEFT JOIN s ON s.product_id = p.product_id LEFT JOIN r ON r.product_id = p.product_id)
SELECT *,
  CASE WHEN total_revenue >= 100000 THEN 'Top Performer' WHEN total_revenue >= 50000 THEN 'High Performer'
       WHEN total_revenue >= 10000 THEN 'Medium Performer' WHEN total_revenue > 0 THEN 'Low Performer'
       ELSE 'No Sales' END AS performance_category,
  CASE WHEN avg_rating >= 4.5 THEN 'Excellent' WHEN avg_rating >= 4 THEN 'Good'
       WHEN avg_rating >= 3.5 THEN 'Average' WHEN avg_rating >= 3 THEN 'Below Average'
       WHEN avg_rating > 0 THEN 'Poor' ELSE 'No Ratings' END AS rating_category
FROM j"""


PRODUCT_PERFORMANCE_SQL = _product_performance_sql(False)
PRODUCT_PERFORMANCE_COMPAT_SQL = _product_performance_sql(True)


def _growth(c: str) -> str:
    prev = f"lag({c}) OVER (ORDER BY month_date)"
    return (f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL ELSE "
            f"{half_up_sql(f'(CAST({c} AS DOUBLE) / CAST({prev} AS DOUBLE) - 1.0) * 100.0')} END")


MONTHLY_TRENDS_SQL = f"""WITH m AS (
  SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month_date,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS monthly_revenue,
    CAST(sum(s.total_amount) AS DOUBLE) / nullif(count(s.total_amount), 0) AS avg_order_value,
    CAST(sum(s.quantity) AS BIGINT) AS total_units_sold,
    CAST(count(DISTINCT s.customer_id) AS BIGINT) AS unique_customers,
    {", ".join(f"CAST(coalesce(sum(s.total_amount) FILTER (WHERE p.category = '{v}'), 0) AS DECIMAL(22,2)) AS {n}_revenue" for n, v in MONTHLY_CATEGORIES)}
  FROM {_DONE} s JOIN products p ON p.product_id = s.product_id
  WHERE s.order_date IS NOT NULL GROUP BY 1)
SELECT month_date, CAST(year(month_date) AS INTEGER) AS year, CAST(month(month_date) AS INTEGER) AS month_number,
  total_transactions, monthly_revenue, avg_order_value, total_units_sold, unique_customers,
  {", ".join(f"{n}_revenue" for n, _ in MONTHLY_CATEGORIES)},
  {_growth('monthly_revenue')} AS revenue_mom_growth, {_growth('unique_customers')} AS customer_mom_growth,
  strftime(month_date, '%Y-%m') AS year_month
FROM m"""


def _customer_overview_sql(compat: bool) -> str:
    if compat:
        orders = "sum(a * s) FILTER (WHERE s > 0) * 1.0 / sum(a) FILTER (WHERE s > 0)"
        value = ("CAST(sum(a * v) FILTER (WHERE s > 0) AS DOUBLE) / "
                 "sum(a) FILTER (WHERE s > 0)")
    else:
        orders = "CAST(sum(s) FILTER (WHERE s > 0) AS DOUBLE) / count(*) FILTER (WHERE s > 0)"
        value = ("CAST(sum(v) FILTER (WHERE s > 0) AS DOUBLE) / "
                 "count(*) FILTER (WHERE s > 0)")
    return f"""WITH per AS (SELECT customer_id, count(*) AS a, count_if(order_status = 'completed') AS s,
    sum(total_amount) FILTER (WHERE order_status = 'completed') AS v
  FROM (SELECT DISTINCT sale_id, customer_id, order_status, total_amount FROM purchases
        WHERE customer_id IS NOT NULL) d GROUP BY customer_id),
j AS (SELECT c.customer_id, per.a, per.s, per.v FROM customers c LEFT JOIN per ON per.customer_id = c.customer_id)
SELECT CAST(count(*) AS BIGINT) AS total_customers, CAST(count_if(a > 0) AS BIGINT) AS purchasing_customers,
  {half_up_sql(orders, 1)} AS avg_orders_per_customer, {half_up_sql(value, 2)} AS avg_customer_value
FROM j"""


CUSTOMER_OVERVIEW_SQL = _customer_overview_sql(False)
CUSTOMER_OVERVIEW_COMPAT_SQL = _customer_overview_sql(True)


def _category_overview_sql(compat: bool) -> str:
    if compat:
        n = "sum(greatest(a, 1))"
        price = ("CAST(sum(price * greatest(a, 1)) AS DOUBLE) / "
                 "sum(greatest(a, 1)) FILTER (WHERE price IS NOT NULL)")
    else:
        n = "count(*)"
        price = "CAST(sum(price) AS DOUBLE) / nullif(count(price), 0)"
    return f"""WITH per AS (SELECT product_id, count(*) AS a FROM (SELECT DISTINCT sale_id, product_id
    FROM purchases WHERE product_id IS NOT NULL) d GROUP BY product_id),
j AS (SELECT p.category, p.price, coalesce(per.a, 0) AS a FROM products p LEFT JOIN per ON per.product_id = p.product_id),
g AS (SELECT category, CAST({n} AS BIGINT) AS products, {half_up_sql(price)} AS avg_price,
        CAST(sum(a) AS BIGINT) AS total_sales FROM j GROUP BY category)
SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC, category ASC NULLS LAST) AS INTEGER) AS rank FROM g"""


CATEGORY_OVERVIEW_SQL = _category_overview_sql(False)
CATEGORY_OVERVIEW_COMPAT_SQL = _category_overview_sql(True)

REVIEW_OVERVIEW_SQL = f"""SELECT {half_up_sql('avg(CAST(rating AS DOUBLE))')} AS avg_rating,
  CAST(count(*) AS BIGINT) AS total_reviews, CAST(count_if(verified_purchase) AS BIGINT) AS verified_reviews
FROM (SELECT DISTINCT review_id, rating, verified_purchase FROM reviews) r"""


def _top_categories_sql(compat: bool, n: int = 5) -> str:
    if compat:
        agg = """CAST(sum(s.s * greatest(coalesce(r.r, 0), 1)) AS BIGINT) AS total_sales,
    CAST(sum(s.rev * greatest(coalesce(r.r, 0), 1)) AS DECIMAL(22,2)) AS revenue,
    CAST(sum(r.rsum * s.s) AS DOUBLE) / nullif(sum(r.rcnt * s.s), 0) AS avg_rating"""
    else:
        agg = """CAST(sum(s.s) AS BIGINT) AS total_sales, CAST(sum(s.rev) AS DECIMAL(22,2)) AS revenue,
    CAST(sum(r.rsum) AS DOUBLE) / nullif(sum(r.rcnt), 0) AS avg_rating"""
    return f"""WITH s AS (SELECT product_id, count(*) AS s, sum(total_amount) AS rev FROM {_DONE} d
    WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT product_id, count(*) AS r, sum(rating) AS rsum, count(rating) AS rcnt
    FROM (SELECT DISTINCT review_id, product_id, rating FROM reviews) x GROUP BY product_id),
g AS (SELECT p.category, {agg}
  FROM products p JOIN s ON s.product_id = p.product_id LEFT JOIN r ON r.product_id = p.product_id
  WHERE p.category IS NOT NULL GROUP BY p.category)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category) AS INTEGER) AS rank
  FROM g) x WHERE rank <= {n}"""


TOP_CATEGORIES_SQL = _top_categories_sql(False)
TOP_CATEGORIES_COMPAT_SQL = _top_categories_sql(True)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Customers by month of first completed purchase (cohort) and months
    since: how many of the cohort bought again in that month, and the share.

    Customer-months are made distinct with a partial aggregate, so a shared
    account contributes at most one row per month to the shuffle."""
    done = purchases.where(is_completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = done.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    j = months.join(first, "customer_id")
    g = j.groupBy("cohort_month", F.months_between("order_month", "cohort_month").cast("int")
                  .alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = g.where(F.col("months_since") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return (g.join(F.broadcast(size), "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    round_half_up(F.col("active_customers") * 100.0 / F.col("cohort_size")).alias("retention_rate")))


def payment_method_mix(purchases: DataFrame) -> DataFrame:
    """Completed sales and revenue per order month and payment method, with
    the method's share of the month's revenue."""
    done = completed_sales(purchases.where(F.col("order_date").isNotNull())
                           .select("sale_id", "order_date", "payment_method", "order_status", "total_amount"))
    g = done.groupBy(F.trunc("order_date", "month").alias("month_date"), "payment_method").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast(D22).alias("revenue"))
    month_total = Window.partitionBy("month_date")
    return g.withColumn("revenue_share", round_half_up(
        F.try_divide(F.col("revenue").cast("double") * 100.0, F.sum("revenue").over(month_total).cast("double"))))


COHORT_RETENTION_SQL = f"""WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM purchases WHERE order_status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM m GROUP BY customer_id),
g AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.order_month) AS INTEGER) AS months_since,
        CAST(count(*) AS BIGINT) AS active_customers FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, s.active_customers AS cohort_size, g.active_customers,
  {half_up_sql('g.active_customers * 100.0 / s.active_customers')} AS retention_rate
FROM g JOIN g s ON s.cohort_month = g.cohort_month AND s.months_since = 0"""

PAYMENT_METHOD_MIX_SQL = f"""WITH g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_date, payment_method,
    CAST(count(*) AS BIGINT) AS sales, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM (SELECT DISTINCT sale_id, order_date, payment_method, total_amount FROM purchases
        WHERE order_status = 'completed' AND order_date IS NOT NULL) d GROUP BY 1, 2)
SELECT *, {half_up_sql('CAST(revenue AS DOUBLE) * 100.0 / CAST(sum(revenue) OVER (PARTITION BY month_date) AS DOUBLE)')}
  AS revenue_share FROM g"""
