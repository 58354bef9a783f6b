"""Declared schemas of the shop tables and their loaders.

Every table is read with a declared schema, never inferred, so that a file
with a drifting type fails loudly instead of silently changing a plan.
Columns are nullable: the audits must be able to see bad rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("launch_date", T.DateType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_code", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("shipping_cost", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("order_status", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("helpful_votes", T.IntegerType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

# The landed feed is all text; only the landing metadata is typed.
PURCHASE_FEED = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in PURCHASES.fields]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("loaded_at", T.TimestampType())]
)

SCHEMAS = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "reviews": REVIEWS,
    "purchase_feed": PURCHASE_FEED,
}

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]


@dataclass(frozen=True)
class Tables:
    """The four shop tables that most jobs read together."""

    products: DataFrame
    customers: DataFrame
    purchases: DataFrame
    reviews: DataFrame

    def replace(self, **kw) -> "Tables":
        d = dict(products=self.products, customers=self.customers,
                 purchases=self.purchases, reviews=self.reviews)
        d.update(kw)
        return Tables(**d)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(*(read_table(spark, data_dir, n)
                    for n in ("products", "customers", "purchases", "reviews")))


def input_tag(spark: SparkSession, source: str) -> str:
    """A short name for an input. A folder of files keeps its own as files land;
    a single file that was replaced is a new input."""
    seen = spark.read.parquet(source).select("_metadata.*").first()
    if seen and seen["file_path"].endswith(source.rsplit("/", 1)[-1]):
        source = f"{source} {seen['file_size']} {seen['file_modification_time']}"
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan CSV files with a header; quoted fields may hold commas, quotes and
    line breaks (quotes escaped by doubling)."""
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))
