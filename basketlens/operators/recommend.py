"""Product recommendations from what similar customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.expr import is_completed
from basketlens.functions.joins import lookup_join
from basketlens.functions.ordering import ranked
from basketlens.operators.rfm import RFM_SEGMENTS_SQL
from basketlens.session import ensure_checkpoint_dir
from basketlens.sources.tables import Tables


def segment_recommendations(t: Tables, segments: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` products most bought in each customer's segment that they do not own.

    Each segment has one list of products by number of buyers. A customer's own
    purchases are places in that list. The places before the i-th of them that
    they do not own are its place less i, which tells the first free places
    without reading the list: a customer costs one row for each product that
    they bought and one for each that they are offered.
    """
    ensure_checkpoint_dir(segments.sparkSession)
    members = segments.select("customer_id", "segment")
    pairs = (t.purchases.where(is_completed() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", "product_id").distinct())
    pairs = lookup_join(pairs, t.products.select("product_id"), "product_id", "left_semi")
    pairs = lookup_join(pairs, members, "customer_id", "inner").checkpoint()
    buyers = pairs.groupBy("segment", "product_id").agg(F.count(F.lit(1)).alias("buyers"))
    listed = ranked(buyers, "segment", [F.col("buyers").desc(), F.col("product_id")], "place")
    item = F.concat_ws(":", "segment", "product_id")
    owned = lookup_join(pairs.withColumn("item", item), listed.select(item.alias("item"), "place"), "item", "inner")
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    free_before = owned.select("customer_id", (F.col("place") - nth).alias("free")).where(F.col("free") < count)
    skipped = free_before.groupBy("customer_id").agg(
        F.array(*[F.count_if(F.col("free") <= i) for i in range(count)]).alias("owned_before"))
    offers = members.join(skipped, "customer_id", "left").select(
        "customer_id", "segment", F.posexplode(F.coalesce("owned_before", F.array_repeat(F.lit(0).cast("long"), count))).alias("i", "skip"))
    offers = offers.select("customer_id", "segment", (F.col("i") + 1).cast("int").alias("rank"),
                           F.concat_ws(":", "segment", F.col("i") + 1 + F.col("skip")).alias("spot"))
    spots = listed.select(F.concat_ws(":", "segment", "place").alias("spot"), "product_id", "buyers")
    return lookup_join(offers, spots, "spot", "inner").select("customer_id", "rank", "segment", "product_id", "buyers")


def also_bought_products(t: Tables, count: int = 5, min_common: int = 2, shared_from: int = 500) -> DataFrame:
    """The ``count`` products that share most of their buyers with each product.

    Products of one basket are paired, which costs the square of its size. A
    customer with more than ``shared_from`` products, such as an account that many
    guests use, is therefore not paired but kept as a member of each product's set
    of big buyers. Pairs from ordinary baskets add the big buyers common to both
    sets. Pairs that only big buyers connect are looked for among the products
    with the same set: of those, the ones with the fewest buyers are the most
    similar to any product, so ``count`` of them (and one, as a product is not
    offered with itself) are enough for an exact result.
    """
    ensure_checkpoint_dir(t.purchases.sparkSession)
    pairs = (t.purchases.where(is_completed() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", "product_id").distinct())
    pairs = lookup_join(pairs, t.products.select("product_id"), "product_id", "left_semi").checkpoint()
    sizes = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size"))
    big = sizes.where(F.col("size") > shared_from).select("customer_id").checkpoint()
    sets = lookup_join(pairs, big, "customer_id", "left_semi").groupBy("product_id").agg(F.sort_array(F.collect_set("customer_id")).alias("big_buyers"))
    none = F.array().cast("array<bigint>")
    items = (pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).join(sets, "product_id", "left")
             .select("product_id", "buyers", F.coalesce("big_buyers", none).alias("big_buyers")).checkpoint())

    baskets = lookup_join(pairs, big, "customer_id", "left_anti").groupBy("customer_id").agg(F.collect_list("product_id").alias("basket"))
    together = (baskets.select(F.explode("basket").alias("product_id"), "basket")
                .select("product_id", F.explode("basket").alias("also_bought_id")).where("product_id < also_bought_id")
                .groupBy("product_id", "also_bought_id").agg(F.count(F.lit(1)).alias("common")))
    other = items.select(*[F.col(c).alias({"product_id": "also_bought_id"}.get(c, f"other_{c}")) for c in items.columns])
    together = lookup_join(lookup_join(together, items, "product_id", "inner"), other, "also_bought_id", "inner")
    together = together.withColumn("common", F.col("common") + F.size(F.array_intersect("big_buyers", "other_big_buyers")))
    one_way = ["product_id", "also_bought_id", "common", "buyers", "other_buyers"]
    back = together.select(F.col("also_bought_id").alias("product_id"), F.col("product_id").alias("also_bought_id"), "common",
                           F.col("other_buyers").alias("buyers"), F.col("buyers").alias("other_buyers"))
    found = together.select(*one_way).unionByName(back)

    connected = items.where(F.size("big_buyers") >= min_common)
    rarest = Window.partitionBy("big_buyers").orderBy("buyers", "product_id")
    few = (connected.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= count + 1)
           .groupBy(F.col("big_buyers").alias("other_set")).agg(F.collect_list(F.struct(F.col("product_id").alias("also_bought_id"), F.col("buyers").alias("other_buyers"))).alias("few")))
    members = connected.select("big_buyers").distinct().select("big_buyers", F.explode("big_buyers").alias("member"))
    meeting = (members.join(few.select("other_set", F.explode("other_set").alias("member")), "member")
               .groupBy("big_buyers", "other_set").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= min_common)
               .join(few, "other_set").select("big_buyers", "common", F.explode("few").alias("other")).select("big_buyers", "common", "other.*"))
    through_big = connected.join(meeting, "big_buyers").where("product_id <> also_bought_id").select(*one_way)

    # A pair found both ways counts with all its buyers, which is the larger number.
    found = (found.unionByName(through_big).where(F.col("common") >= min_common)
             .groupBy("product_id", "also_bought_id", "buyers", "other_buyers").agg(F.max("common").alias("common_buyers")))
    similarity = F.col("common_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("common_buyers"))
    best = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "also_bought_id")
    return (found.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("product_id", "rank", "also_bought_id", "common_buyers", "similarity"))


# SQL statements of the same results (DuckDB dialect), used to check the jobs.
ALSO_BOUGHT_PRODUCTS_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, product_id FROM purchases
  WHERE order_status = 'completed' AND customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
sold AS (SELECT product_id, count(*) AS buyers FROM pairs GROUP BY 1),
both_bought AS (SELECT a.product_id, b.product_id AS also_bought_id, count(*) AS common_buyers
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) >= 2),
rated AS (SELECT x.*, CAST(common_buyers AS DOUBLE) / (s.buyers + o.buyers - common_buyers) AS similarity FROM both_bought x
  JOIN sold s ON s.product_id = x.product_id JOIN sold o ON o.product_id = x.also_bought_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, also_bought_id, common_buyers, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, also_bought_id) AS rank FROM rated) r
WHERE rank <= 5"""

SEGMENT_RECOMMENDATIONS_SQL = f"""
WITH seg AS (SELECT customer_id, segment FROM ({RFM_SEGMENTS_SQL}) x),
pairs AS (SELECT DISTINCT g.segment, s.customer_id, s.product_id FROM purchases s
  JOIN products p ON p.product_id = s.product_id JOIN seg g ON g.customer_id = s.customer_id
  WHERE s.order_status = 'completed'),
pop AS (SELECT segment, product_id, CAST(count(*) AS BIGINT) AS buyers FROM pairs GROUP BY 1, 2)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, segment, product_id, buyers FROM (
  SELECT g.customer_id, g.segment, p.product_id, p.buyers,
    row_number() OVER (PARTITION BY g.customer_id ORDER BY p.buyers DESC, p.product_id) AS rank
  FROM seg g JOIN pop p ON p.segment = g.segment
  WHERE NOT EXISTS (SELECT 1 FROM pairs o WHERE o.customer_id = g.customer_id AND o.product_id = p.product_id)) r
WHERE rank <= 5"""
