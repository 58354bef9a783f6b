"""Distributed generation of sample shop tables.

Every random draw is a hash of (seed, row id, field), so the tables depend
only on the sizes and the seed, never on how Spark partitions the work, and
any executor can recompute any row.  Foreign keys are drawn as row indexes
and resolved with equi-joins, so no table is ever collected.

Distributions follow the shop's own sample data: uniform categories with
category-specific subcategories, brands and price ranges; sales with 30% of
draws going to a heavy-buyer tenth of customers, quantity max(1, Poisson(1.3)),
discounts of 0-25% of the subtotal, shipping 0-20 and statuses
completed/shipped/processing/cancelled at 82/10/5/3%; reviews mostly by
buyers (often of a product they bought) with ratings 1-5 at 4/6/12/38/40%,
template texts, Poisson(1.8) helpful votes and 85% verified.  Buyers of
reviews are drawn through a random sale, so frequent buyers review more.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.tables import CUSTOMERS, PRODUCTS, PURCHASES, REVIEWS, Tables

# Subcategories per category, in catalog order.
CATEGORIES = {
    "Electronics": ["Smartphones", "Laptops", "Headphones", "Tablets", "Cameras"],
    "Clothing": ["Men Clothing", "Women Clothing", "Kids Clothing", "Shoes", "Accessories"],
    "Home & Kitchen": ["Furniture", "Kitchen Appliances", "Bedding", "Home Decor", "Storage"],
    "Books": ["Fiction", "Non-Fiction", "Educational", "Children Books", "Comics"],
    "Sports": ["Exercise Equipment", "Outdoor Gear", "Sports Apparel", "Team Sports", "Water Sports"],
}

# Brands per category, in catalog order.
BRANDS = {
    "Electronics": ["Voltara", "Kestrel Audio", "Nimbic", "Orrin Labs", "Pixelmoor"],
    "Clothing": ["Harrow & Lane", "Tidewool", "Marlow Thread", "Juno Knit", "Saltbox"],
    "Home & Kitchen": ["Oakenware", "Copper Finch", "Nestwell", "Briar House", "Lumen Table"],
    "Books": ["Gull Press", "Ninth Chapter", "Inkwood", "Marginalia", "Lantern Row"],
    "Sports": ["Ridgeback", "Swiftwater", "Altimo", "Stridewell", "North Oar"],
}

# List price range (min, max) per category.
PRICE_RANGES = {"Electronics": (25, 1500), "Clothing": (15, 250), "Home & Kitchen": (12, 600),
                "Books": (8, 45), "Sports": (20, 400)}

COUNTRIES = ["US", "UK", "Canada", "Germany", "France", "Australia", "India", "Japan"]
AGE_GROUPS = ["18-25", "26-35", "36-45", "46-55", "56-65", "65+"]
GENDERS = ["Male", "Female", "Other"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Bank Transfer"]
# Order status with its cumulative probability.
STATUSES = [("completed", 0.82), ("shipped", 0.92), ("processing", 0.97), ("cancelled", 1.0)]
# Rating with its cumulative probability.
RATINGS = [(1, 0.04), (2, 0.10), (3, 0.22), (4, 0.60), (5, 1.0)]

# Review texts per rating.
REVIEW_TEMPLATES = {
    1: ["Broke within a week", "Sent it straight back", "Nothing like the photos", "It never worked", "I regret this order"],
    2: ["Feels flimsy", "Arrived late and scratched", "The fit is off", "Loud and slow", "I expected more for the money"],
    3: ["Does the job", "Fine for now", "Neither good nor bad", "Takes some getting used to", "Works, but looks plain"],
    4: ["Solid and easy to use", "Would order again", "Better than my old one", "Quick delivery, nice finish", "My family likes it"],
    5: ["Exactly what I wanted", "Use it every day", "Beautifully made", "Best purchase this year", "Bought a second one as a gift"],
}

# Small invented name and place lists (stand-ins for a fake-data library).
FIRST_NAMES = ["Ava", "Ben", "Chloe", "Dev", "Elena", "Farid", "Grace", "Hiro", "Ines", "Jonas",
               "Kira", "Liam", "Maya", "Noah", "Olga", "Priya", "Quinn", "Rosa", "Sven", "Tara"]
LAST_NAMES = ["Abbott", "Brennan", "Castillo", "Dubois", "Eriksen", "Fischer", "Garcia", "Hughes",
              "Ito", "Jensen", "Kowalski", "Lopez", "Moreau", "Nakamura", "O'Neill", "Patel"]
CITIES = ["Springfield", "Riverton", "Lakeside", "Hillview", "Brookfield", "Fairhaven", "Oakdale", "Westport"]
US_STATES = ["CA", "NY", "TX", "FL", "WA", "IL", "MA", "GA"]
STREETS = ["Main St", "Oak Ave", "Pine Rd", "Maple Dr", "Cedar Ln", "Elm St"]
TITLE_WORDS = ["Prime", "Classic", "Ultra", "Essential", "Deluxe", "Compact", "Pro", "Lite"]

MASK31 = (1 << 31) - 1
MASK53 = (1 << 53) - 1


def uniform(seed: int, idx: Column, field: str) -> Column:
    """A uniform draw in [0, 1) from (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed), idx, F.lit(field)).bitwiseAND(F.lit(MASK53))
    return h.cast("double") / float(1 << 53)


def pick(values: list, u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def scramble(seed: int, idx: Column, tag: str) -> Column:
    """A bijective, random-looking 62-bit key from a row index (four Feistel
    rounds on 31-bit halves), so keys are unique without any check."""
    left = F.shiftright(idx, 31).bitwiseAND(F.lit(MASK31))
    right = idx.bitwiseAND(F.lit(MASK31))
    for r in range(4):
        f = F.xxhash64(F.lit(seed), F.lit(f"{tag}{r}"), right).bitwiseAND(F.lit(MASK31))
        left, right = right, left.bitwiseXOR(f)
    return F.shiftleft(left, 31).bitwiseOR(right)


def poisson(lam: float, u: Column, kmax: int = 20) -> Column:
    """Inverse-CDF Poisson draw (mass beyond ``kmax`` folded into ``kmax``)."""
    expr, cdf, p = None, 0.0, math.exp(-lam)
    for k in range(kmax):
        cdf += p
        expr = F.when(u < cdf, k) if expr is None else expr.when(u < cdf, k)
        p *= lam / (k + 1)
    return expr.otherwise(kmax)


def cumulative(choices: list[tuple], u: Column) -> Column:
    expr = None
    for value, cut in choices:
        expr = F.when(u < cut, F.lit(value)) if expr is None else expr.when(u < cut, F.lit(value))
    return expr.otherwise(F.lit(choices[-1][0]))


def _date_within(as_of: _dt.date, days: int, u: Column) -> Column:
    return F.date_sub(F.lit(as_of), (F.floor(u * days) + 1).cast("int"))


def _as_date(as_of) -> _dt.date:
    return _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def generate_products(spark: SparkSession, n: int, seed: int = 42, as_of="2026-07-01",
                      partitions: int | None = None) -> DataFrame:
    as_of = _as_date(as_of)
    cats = list(CATEGORIES)
    base = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "idx")
    i = F.col("idx")
    cat = pick(cats, uniform(seed, i, "category"))
    sub = F.element_at(F.create_map(*[x for c in cats for x in (F.lit(c), F.array(*map(F.lit, CATEGORIES[c])))]), cat)
    brand = F.element_at(F.create_map(*[x for c in cats for x in (F.lit(c), F.array(*map(F.lit, BRANDS[c])))]), cat)
    lo = F.element_at(F.create_map(*[x for c in cats for x in (F.lit(c), F.lit(float(PRICE_RANGES[c][0])))]), cat)
    hi = F.element_at(F.create_map(*[x for c in cats for x in (F.lit(c), F.lit(float(PRICE_RANGES[c][1])))]), cat)
    out = base.select(
        "idx", scramble(seed, i, "p").alias("product_id"),
        F.concat(F.lit("B"), F.lpad((F.floor(uniform(seed, i, "asin") * 1e9)).cast("bigint").cast("string"), 9, "0"))
        .alias("asin"),
        cat.alias("category"),
        F.element_at(sub, (F.floor(uniform(seed, i, "sub") * 5) + 1).cast("int")).alias("subcategory"),
        F.element_at(brand, (F.floor(uniform(seed, i, "brand") * 5) + 1).cast("int")).alias("brand"),
        F.round(lo + (hi - lo) * uniform(seed, i, "price"), 2).cast("decimal(12,2)").alias("price"),
        _date_within(as_of, 3 * 365, uniform(seed, i, "launch")).alias("launch_date"),
        pick(TITLE_WORDS, uniform(seed, i, "word")).alias("__word"))
    out = out.withColumn("title", F.concat_ws(" ", "brand", "subcategory", "__word"))
    return out.select("idx", *[f.name for f in PRODUCTS.fields])


def generate_customers(spark: SparkSession, n: int, seed: int = 42, as_of="2026-07-01",
                       partitions: int | None = None) -> DataFrame:
    as_of = _as_date(as_of)
    base = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "idx")
    i = F.col("idx")
    first = pick(FIRST_NAMES, uniform(seed, i, "first"))
    last = pick(LAST_NAMES, uniform(seed, i, "last"))
    country = pick(COUNTRIES, uniform(seed, i, "country"))
    out = base.select(
        "idx", scramble(seed, i, "c").alias("customer_id"),
        F.concat(F.lit("CUST"), F.lpad((i + 1).cast("string"), 7, "0")).alias("customer_code"),
        first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat_ws(".", F.regexp_replace(first, "'", ""), F.regexp_replace(last, "'", ""),
                            (i + 1).cast("string"))).alias("__local"),
        _date_within(as_of, 3 * 365, uniform(seed, i, "registered")).alias("registration_date"),
        country.alias("country"),
        F.when(country == "US", pick(US_STATES, uniform(seed, i, "state"))).alias("state"),
        pick(CITIES, uniform(seed, i, "city")).alias("city"),
        pick(AGE_GROUPS, uniform(seed, i, "age")).alias("age_group"),
        pick(GENDERS, uniform(seed, i, "gender")).alias("gender"))
    out = out.withColumn("email", F.concat("__local", F.lit("@example.test")))
    return out.select("idx", *[f.name for f in CUSTOMERS.fields])


def generate_sales(products: DataFrame, customers: DataFrame, n: int, seed: int = 42,
                   as_of="2026-07-01", heavy_share: float = 0.1, heavy_draws: float = 0.3,
                   partitions: int | None = None) -> DataFrame:
    """Sales over generated ``products`` and ``customers`` (with their ``idx``)."""
    as_of = _as_date(as_of)
    spark = products.sparkSession
    n_prod = products.count()
    n_cust = customers.count()
    n_heavy = max(1, int(math.ceil(n_cust * heavy_share)))
    base = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "idx")
    i = F.col("idx")
    heavy = uniform(seed, i, "heavy") < heavy_draws
    cust_idx = F.when(heavy, F.floor(uniform(seed, i, "hc") * n_heavy)) \
        .otherwise(F.floor(uniform(seed, i, "cc") * n_cust)).cast("bigint")
    draws = base.select(
        "idx", scramble(seed, i, "s").alias("sale_id"),
        F.floor(uniform(seed, i, "prod") * n_prod).cast("bigint").alias("p_idx"),
        cust_idx.alias("c_idx"),
        F.greatest(F.lit(1), poisson(1.3, uniform(seed, i, "qty"))).cast("int").alias("quantity"),
        _date_within(as_of, 2 * 365, uniform(seed, i, "date")).alias("order_date"),
        uniform(seed, i, "disc").alias("__ud"), uniform(seed, i, "ship").alias("__us"),
        pick(PAYMENT_METHODS, uniform(seed, i, "pay")).alias("payment_method"),
        cumulative(STATUSES, uniform(seed, i, "status")).alias("order_status"),
        F.concat_ws(" ", (F.floor(uniform(seed, i, "house") * 9000) + 100).cast("int").cast("string"),
                    pick(STREETS, uniform(seed, i, "street"))).alias("__street"))
    prod = products.select(F.col("idx").alias("p_idx"), "product_id", F.col("price").alias("unit_price"))
    cust = customers.select(F.col("idx").alias("c_idx"), "customer_id", "city")
    j = draws.join(prod, "p_idx").join(cust, "c_idx")
    subtotal = F.col("unit_price") * F.col("quantity")
    disc = F.round(subtotal * F.col("__ud") * 0.25, 2).cast("decimal(12,2)")
    ship = F.round(F.col("__us") * 20, 2).cast("decimal(12,2)")
    j = j.withColumn("discount_amount", disc).withColumn("shipping_cost", ship)
    j = j.withColumn("total_amount", (subtotal - F.col("discount_amount") + F.col("shipping_cost"))
                     .cast("decimal(12,2)"))
    j = j.withColumn("shipping_address", F.concat_ws(", ", "__street", "city"))
    return j.select("idx", *[f.name for f in PURCHASES.fields])


def generate_reviews(products: DataFrame, customers: DataFrame, sales: DataFrame, n: int,
                     seed: int = 42, as_of="2026-07-01", partitions: int | None = None) -> DataFrame:
    """Reviews: 80% by a buyer (drawn through a random sale), 70% of those on
    the product of that sale; the rest by any customer on any product."""
    as_of = _as_date(as_of)
    spark = products.sparkSession
    n_prod, n_cust, n_sale = products.count(), customers.count(), sales.count()
    base = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "idx")
    i = F.col("idx")
    rating = cumulative(RATINGS, uniform(seed, i, "rating"))
    texts = F.create_map(*[x for r in range(1, 6) for x in (F.lit(r), F.array(*map(F.lit, REVIEW_TEMPLATES[r])))])
    draws = base.select(
        "idx", scramble(seed, i, "r").alias("review_id"),
        (uniform(seed, i, "buyer") < 0.8).alias("__buyer"),
        (uniform(seed, i, "own") < 0.7).alias("__own"),
        F.floor(uniform(seed, i, "sale") * n_sale).cast("bigint").alias("s_idx"),
        F.floor(uniform(seed, i, "anyp") * n_prod).cast("bigint").alias("p_idx"),
        F.floor(uniform(seed, i, "anyc") * n_cust).cast("bigint").alias("c_idx"),
        rating.cast("int").alias("rating"),
        F.floor(uniform(seed, i, "text") * 5).cast("int").alias("__t"),
        _date_within(as_of, 2 * 365, uniform(seed, i, "date")).alias("review_date"),
        poisson(1.8, uniform(seed, i, "votes")).cast("int").alias("helpful_votes"),
        (uniform(seed, i, "verified") < 0.85).alias("verified_purchase"))
    s = sales.select(F.col("idx").alias("s_idx"), F.col("customer_id").alias("__sc"),
                     F.col("product_id").alias("__sp"))
    p = products.select(F.col("idx").alias("p_idx"), F.col("product_id").alias("__ap"))
    c = customers.select(F.col("idx").alias("c_idx"), F.col("customer_id").alias("__ac"))
    j = draws.join(s, "s_idx").join(p, "p_idx").join(c, "c_idx")
    out = j.select(
        "idx", "review_id",
        F.when(F.col("__buyer") & F.col("__own"), F.col("__sp")).otherwise(F.col("__ap")).alias("product_id"),
        F.when(F.col("__buyer"), F.col("__sc")).otherwise(F.col("__ac")).alias("customer_id"),
        "rating", F.element_at(F.element_at(texts, F.col("rating")), F.col("__t") + 1).alias("review_text"),
        "review_date", "helpful_votes", "verified_purchase")
    return out.select("idx", *[f.name for f in REVIEWS.fields])


SIZES = {"products": 10_000, "customers": 50_000, "purchases": 150_000, "reviews": 200_000}


def generate_dataset(spark: SparkSession, scale: float = 1.0, seed: int = 42, as_of="2026-07-01",
                     partitions: int | None = None) -> Tables:
    """All four tables at ``scale`` times 10k products, 50k customers, 150k
    sales and 200k reviews.  Write them with the CSV or Parquet sinks and
    summarise them with the dataset profile."""
    size = {k: max(1, int(round(v * scale))) for k, v in SIZES.items()}
    products = generate_products(spark, size["products"], seed, as_of, partitions)
    customers = generate_customers(spark, size["customers"], seed, as_of, partitions)
    sales = generate_sales(products, customers, size["purchases"], seed, as_of, partitions=partitions)
    reviews = generate_reviews(products, customers, sales, size["reviews"], seed, as_of, partitions)
    drop = lambda df: df.drop("idx")
    return Tables(drop(products), drop(customers), drop(sales), drop(reviews))
