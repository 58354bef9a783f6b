"""How late and corrected sales change revenue that was already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.expr import is_completed
from basketlens.operators.cleaning import PARSED_FEED_SQL, latest_feed_versions
from basketlens.operators.features import distinct_sales

MONEY_SUM = "decimal(22,2)"


def revenue_restatements(purchases: DataFrame, parsed: DataFrame) -> DataFrame:
    """Completed sales and revenue of each month after each landing day that changed them.

    A sale has one version from ``purchases`` and one for each day on which feed
    rows of it landed, the newest of that day. A version takes the one before it
    out of its month and puts itself into its own, so each sale is read once and
    no state of the whole table is rebuilt. Landing days are UTC days.
    """
    seen = ["sale_id", "landed_date", "order_date", "order_status", "total_amount"]
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    landed = latest_feed_versions(parsed, utc_day.alias("landed_date")).select(*seen)
    stored = distinct_sales(purchases).withColumn("landed_date", F.lit(None).cast("date")).select(*seen)
    counts = is_completed() & F.col("order_date").isNotNull()
    figures = F.when(counts, F.struct(F.trunc("order_date", "month").alias("month_date"),
                                      F.coalesce("total_amount", F.lit(0)).alias("amount")))
    versions = stored.unionByName(landed).select("sale_id", "landed_date", figures.alias("now"))
    in_order = Window.partitionBy("sale_id").orderBy(F.col("landed_date").asc_nulls_first())
    moves = versions.withColumn("before", F.lag("now").over(in_order)).select("landed_date", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("sale")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("sale")))).alias("move"))
    changes = moves.where("move.sale is not null").groupBy("landed_date", F.col("move.sale.month_date").alias("month_date")).agg(
        F.sum("move.sign").alias("sales_change"),
        F.sum(F.col("move.sign") * F.col("move.sale.amount")).cast(MONEY_SUM).alias("revenue_change"))
    # One row a month and landing day is left to add up.
    so_far = Window.partitionBy("month_date").orderBy(F.col("landed_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    out = changes.select("landed_date", "month_date", F.sum("sales_change").over(so_far).alias("completed_sales"),
                         F.sum("revenue_change").over(so_far).cast(MONEY_SUM).alias("revenue"), "sales_change", "revenue_change")
    return out.where("landed_date is not null and (sales_change <> 0 or revenue_change <> 0)")


# SQL statement of the same result (DuckDB dialect), used to check the job: it
# rebuilds the whole table after every landing day and compares neighbouring days.
REVENUE_RESTATEMENTS_SQL = f"""WITH parsed AS ({PARSED_FEED_SQL}),
days AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS d FROM parsed UNION SELECT DATE '1900-01-01'),
landed AS (SELECT d, p.*, row_number() OVER (PARTITION BY d, sale_id ORDER BY loaded_at DESC, source_file DESC,
    product_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
    unit_price DESC NULLS LAST, total_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
    shipping_cost DESC NULLS LAST, payment_method DESC NULLS LAST, shipping_address DESC NULLS LAST,
    order_status DESC NULLS LAST) AS rn
  FROM days JOIN parsed p ON CAST(p.loaded_at AS DATE) <= d WHERE sale_id IS NOT NULL),
stored AS (SELECT DISTINCT sale_id, order_date, order_status, total_amount FROM purchases),
states AS (SELECT d, order_date, order_status, total_amount FROM landed WHERE rn = 1 UNION ALL
  SELECT d, order_date, order_status, total_amount FROM days CROSS JOIN stored s
  WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.d = days.d AND l.sale_id = s.sale_id)),
figures AS (SELECT d, CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS n, coalesce(sum(total_amount), 0) AS r
  FROM states WHERE order_status = 'completed' AND order_date IS NOT NULL GROUP BY ALL),
steps AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM days),
grid AS (SELECT d, before, m FROM steps CROSS JOIN (SELECT DISTINCT m FROM figures) WHERE before IS NOT NULL)
SELECT g.d AS landed_date, g.m AS month_date, coalesce(a.n, 0) AS completed_sales, CAST(coalesce(a.r, 0) AS DECIMAL(22,2)) AS revenue,
  coalesce(a.n, 0) - coalesce(b.n, 0) AS sales_change, CAST(coalesce(a.r, 0) - coalesce(b.r, 0) AS DECIMAL(22,2)) AS revenue_change
FROM grid g LEFT JOIN figures a ON a.d = g.d AND a.m = g.m LEFT JOIN figures b ON b.d = g.before AND b.m = g.m
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0) OR coalesce(a.r, 0) <> coalesce(b.r, 0)"""
