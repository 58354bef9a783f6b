"""Generated tables: schemas, unique keys, target distributions, and the
same rows whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from basketlens.operators import quality
from basketlens.sources import synthetic
from basketlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def gen(spark):
    t = synthetic.generate_dataset(spark, scale=0.2, seed=42, partitions=6)
    return t.replace(products=t.products.persist(), customers=t.customers.persist(),
                     purchases=t.purchases.persist(), reviews=t.reviews.persist())


def _share(df, cond):
    return df.agg(F.avg(cond.cast("double"))).first()[0]


def test_schemas_sizes_and_keys(gen):
    for name, size in (("products", 2000), ("customers", 10000), ("purchases", 30000), ("reviews", 40000)):
        df = getattr(gen, name)
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]
        assert df.count() == size
        assert df.select(df.columns[0]).distinct().count() == size


def test_distributions(gen):
    s, r = gen.purchases, gen.reviews
    assert abs(_share(s, F.col("order_status") == "completed") - 0.82) < 0.015
    assert abs(_share(s, F.col("order_status") == "cancelled") - 0.03) < 0.01
    assert abs(_share(r, F.col("rating") == 5) - 0.40) < 0.015
    assert abs(_share(r, F.col("rating") == 1) - 0.04) < 0.01
    assert abs(_share(r, F.col("verified_purchase")) - 0.85) < 0.015
    assert abs(s.agg(F.avg("quantity")).first()[0] - 1.57) < 0.05
    for cat in synthetic.CATEGORIES:
        assert abs(_share(gen.products, F.col("category") == cat) - 0.2) < 0.04
    per = s.groupBy("customer_id").count().orderBy(F.col("count").desc())
    top = per.limit(1000).agg(F.sum("count")).first()[0]
    # A tenth of customers (1,000) take about 30% + 70% x 10% = 37% of sales.
    assert abs(top / s.count() - 0.37) < 0.03
    # Discounts are at most a quarter of the subtotal, to the cent.
    assert s.where(F.col("unit_price") * 0.25 * F.col("quantity") + 0.005 < F.col("discount_amount")).count() == 0


def test_amount_identity_holds_and_date_rules_fire(gen):
    assert quality.amount_mismatches(gen.purchases).count() == 0
    assert quality.sales_before_launch(gen.purchases, gen.products).count() > 0
    assert gen.customers.where((F.col("country") != "US") & F.col("state").isNotNull()).count() == 0


def test_partitioning_does_not_change_rows(spark):
    a = synthetic.generate_dataset(spark, scale=0.02, seed=7, partitions=1)
    b = synthetic.generate_dataset(spark, scale=0.02, seed=7, partitions=5)
    for name in ("products", "customers", "purchases", "reviews"):
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
