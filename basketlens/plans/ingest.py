"""Loading: landed feed files into typed staging rows, and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.feed import parse_feed
from basketlens.sources.landing import load_new_files
from basketlens.sources.markers import path_exists
from basketlens.sources.tables import PURCHASE_FEED, Tables


def ingest_feed(spark: SparkSession, feed_path: str, staging: str) -> dict:
    """Parse landed feed files (declared all-text schema, never inferred) and
    load the typed rows of new and changed files into ``staging``.

    Returns ``rows`` (the typed rows of every landed row, repeats kept) and
    ``status`` (rows landed and rows loaded now, or the missing input that was
    skipped). A failed write raises; nothing is silently dropped.
    """
    status = "input string, rows_read bigint, rows_written bigint, status string"
    if not path_exists(spark, feed_path):
        empty = parse_feed(spark.createDataFrame([], PURCHASE_FEED))
        return {"rows": empty, "status": spark.createDataFrame([(feed_path, None, None, "missing input skipped")], status)}

    def feed(*paths: str) -> DataFrame:
        return spark.read.schema(PURCHASE_FEED).parquet(*paths)
    written = load_new_files(spark, feed_path, staging, lambda paths: parse_feed(feed(*paths)))
    read = feed(feed_path)
    return {"rows": parse_feed(read), "status": spark.createDataFrame([(feed_path, read.count(), written, "loaded")], status)}


def table_counts(t: Tables) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(n).alias("measure"), "value")
             for n, df in (("products", t.products), ("customers", t.customers),
                           ("purchases", t.purchases), ("reviews", t.reviews))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_verification(t: Tables) -> DataFrame:
    """Row counts per table, their total, and how many purchases find their
    product and reviews their customer.  Child keys are counted first and
    then matched against the (unique) parent keys."""
    counts = table_counts(t)
    total = counts.agg(F.sum("value").alias("value")).select(F.lit("total").alias("measure"), "value")
    pw = (t.purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
          .join(t.products.select("product_id"), "product_id")
          .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("value"))
          .select(F.lit("purchases_with_product").alias("measure"), "value"))
    rw = (t.reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
          .join(t.customers.select("customer_id"), "customer_id")
          .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("value"))
          .select(F.lit("reviews_with_customer").alias("measure"), "value"))
    return counts.unionByName(total).unionByName(pw).unionByName(rw) \
        .select("measure", F.col("value").cast("bigint").alias("value"))


# SQL statement of the same result (DuckDB dialect), used to check the job.
LOAD_VERIFICATION_SQL = """
SELECT 'products' AS measure, CAST(count(*) AS BIGINT) AS value FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'total', (SELECT count(*) FROM products) + (SELECT count(*) FROM customers)
  + (SELECT count(*) FROM purchases) + (SELECT count(*) FROM reviews)
UNION ALL SELECT 'purchases_with_product', count(*) FROM purchases s JOIN products p ON p.product_id = s.product_id
UNION ALL SELECT 'reviews_with_customer', count(*) FROM reviews r JOIN customers c ON c.customer_id = r.customer_id
"""


# Columns parsed on CSV ingest of the four shop tables.
DATE_COLUMNS = ["launch_date", "registration_date", "order_date", "review_date"]
NUMERIC_COLUMNS = ["price", "total_amount", "unit_price", "discount_amount", "shipping_cost", "rating"]
TEXT_COLUMNS = ["title", "review_text", "shipping_address"]
TABLE_ORDER = ["products", "customers", "purchases", "reviews"]


def coerce_dates(df: DataFrame, cols=DATE_COLUMNS) -> DataFrame:
    """ISO date text to dates; unparsable text becomes NULL."""
    out = df
    for c in cols:
        if c in df.columns:
            out = out.withColumn(c, F.try_to_date(F.trim(F.col(c)), "yyyy-MM-dd"))
    return out


def coerce_numerics(df: DataFrame, types: dict[str, str], cols=NUMERIC_COLUMNS, fill=0) -> DataFrame:
    """Number text to the table's type; bad or missing values become ``fill``.
    Integers are parsed through a decimal so that '4.0' gives 4."""
    out = df
    for c in cols:
        if c in df.columns:
            target = types[c]
            as_dec = F.trim(F.col(c)).try_cast("decimal(38,10)")
            out = out.withColumn(c, F.coalesce(as_dec.try_cast(target), F.lit(fill).cast(target)))
    return out


def normalize_text(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Each line feed and carriage return becomes one space."""
    out = df
    for c in cols:
        if c in df.columns:
            out = out.withColumn(c, F.translate(F.col(c), "\r\n", "  "))
    return out


def typed_from_text(df: DataFrame, name: str) -> DataFrame:
    """A table read as text, parsed to its declared schema."""
    from basketlens.sources.tables import SCHEMAS
    schema = SCHEMAS[name]
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    out = normalize_text(coerce_numerics(coerce_dates(df), types))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in DATE_COLUMNS or f.name in NUMERIC_COLUMNS:
            cols.append(c.alias(f.name))
        elif f.dataType.simpleString() == "boolean":
            cols.append(F.lower(F.trim(c)).try_cast("boolean").alias(f.name))
        elif f.dataType.simpleString() in ("int", "bigint"):  # "2.0" is a whole number too
            exact = F.trim(c).try_cast("decimal(38,10)")
            cols.append(F.when(exact == F.floor(exact), exact).try_cast(f.dataType).alias(f.name))
        elif f.dataType.simpleString() != "string":
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(c.alias(f.name))
    return out.select(*cols)


def changed_rows(given: DataFrame, loaded: DataFrame) -> int:
    """Loaded rows without an equal given row, repeats each counted.  CSV does
    not tell missing text from empty text, so both count as equal here."""
    return loaded.fillna("").exceptAll(given.select(loaded.columns).fillna("")).count()


def ingest_csv_tables(spark: SparkSession, src_dir: str, target_root: str) -> DataFrame:
    """Load ``<src_dir>/<table>.csv`` for products, customers, purchases and
    reviews, in that order: read as text, parse dates and numbers, clean
    text, and publish each as a new version of its table.  A missing file is
    skipped and reported.  Returns one status row per table, with the rows of
    its file and of the loaded table."""
    from basketlens.sources.sinks import publish_table
    from basketlens.sources.tables import SCHEMAS, read_csv
    from pyspark.sql import types as T
    status = []
    for name in TABLE_ORDER:
        path = f"{src_dir.rstrip('/')}/{name}.csv"
        if not path_exists(spark, path):
            status.append((name, path, None, None, "missing input skipped"))
            continue
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[name].fields])
        text = read_csv(spark, path, text_schema)
        publish_table(typed_from_text(text, name), target_root, name)
        status.append((name, path, text.count(), spark.table(name).count(), "loaded"))
    return spark.createDataFrame(
        status, "table_name string, input string, rows_read bigint, rows bigint, status string")
