"""Sources and sinks: CSV round trip of the shop tables, versioned replace,
files loaded once each, releases of several tables, and the insights JSON document."""

import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlens.plans import ingest
from basketlens.sources import landing, sinks
from basketlens.sources.tables import SCHEMAS, load_tables
from support import data_root


def test_csv_round_trip_is_exact(spark):
    """Writing the tables as CSV and ingesting them back gives the same rows;
    the odd copy holds line breaks, quotes, commas and NULLs in text."""
    src = os.path.join(data_root(), "odd")
    out = tempfile.mkdtemp(prefix="basketlens-csv-")
    t = load_tables(spark, src)
    for name in ingest.TABLE_ORDER:
        df = getattr(t, name)
        # Line breaks are cleaned on ingest, so compare on cleaned text.
        sinks.write_csv(df, os.path.join(out, f"{name}.csv"), mode="errorifexists")
    status = {r["table_name"]: r for r in ingest.ingest_csv_tables(spark, out, out + "/tables").collect()}
    assert all(r["status"] == "loaded" for r in status.values())
    for name in ingest.TABLE_ORDER:
        # Ingest cleans line breaks and turns missing numbers into 0.
        base = getattr(t, name)
        want = ingest.normalize_text(base.fillna(0, subset=[c for c in ingest.NUMERIC_COLUMNS if c in base.columns]))
        got = spark.table(name)
        assert got.schema == SCHEMAS[name]
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_missing_csv_is_reported(spark):
    empty = tempfile.mkdtemp(prefix="basketlens-csv-")
    rows = ingest.ingest_csv_tables(spark, empty, empty + "/tables").collect()
    assert {r["status"] for r in rows} == {"missing input skipped"}


def test_coercions(spark):
    df = spark.createDataFrame([("bad", "x", "4.0", "a\r\nb")], "order_date string, price string, rating string, title string")
    types = {"price": "decimal(12,2)", "rating": "int"}
    r = ingest.normalize_text(ingest.coerce_numerics(ingest.coerce_dates(df), types)).first()
    assert r["order_date"] is None and float(r["price"]) == 0.0 and r["rating"] == 4 and r["title"] == "a  b"


def test_publish_replaces_not_appends(spark):
    root = tempfile.mkdtemp(prefix="basketlens-pub-")
    a = spark.range(5).withColumn("v", F.lit("a"))
    b = spark.range(3).withColumn("v", F.lit("b"))
    p1 = sinks.publish_table(a, root, "versioned_demo")
    p2 = sinks.publish_table(b, root, "versioned_demo")
    assert p1 != p2 and os.path.isdir(p1.replace("file:", ""))
    assert sorted(r["v"] for r in spark.table("versioned_demo").collect()) == ["b"] * 3


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, "a int, b int, c int").coalesce(1).write.parquet(f"{folder}/{name}")


def _load(spark, source, target):
    return landing.load_new_files(spark, source, target, lambda paths: spark.read.parquet(*paths))


def _held(spark, target):
    return Counter((r.a, r.b, r.c) for r in landing.loaded_rows(spark, target).collect())


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_every_landed_row_is_loaded_once(spark, order):
    """Rows that differ only in which value is missing, and repeated ones."""
    folder = tempfile.mkdtemp(prefix="basketlens-land-")
    files = [[(5, 7, None), (5, 7, None)], [(5, None, 7), (5, 7, None)]]
    target = f"{folder}/staging"
    for done, i in enumerate(order):
        _land(spark, folder, f"landed/day={i}", files[i])
        assert _load(spark, f"{folder}/landed", target) == 2
        assert _load(spark, f"{folder}/landed", target) == 0
        assert _held(spark, target) == Counter(r for k in order[:done + 1] for r in files[k])


def test_a_stopped_load_is_done_again(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="basketlens-land-")
    target = f"{folder}/staging"
    _land(spark, folder, "landed/day=1", [(1, 1, 1)])
    with monkeypatch.context() as stopped:
        stopped.setattr(landing, "LEDGER", "no schema")  # stops between the rows and the ledger
        stopped.setattr(landing, "ledger", lambda *_: spark.createDataFrame([], "landed_from string, size bigint, changed timestamp, load string"))
        with pytest.raises(Exception):
            _load(spark, f"{folder}/landed", target)
    _land(spark, folder, "landed/day=2", [(2, 2, 2)])
    assert _load(spark, f"{folder}/landed", target) == 2
    assert _held(spark, target) == Counter([(1, 1, 1), (2, 2, 2)])


def test_a_changed_file_replaces_its_rows_and_other_inputs_add_theirs(spark):
    folder = tempfile.mkdtemp(prefix="basketlens-land-")
    target = f"{folder}/staging"
    feed = pq.read_table(os.path.join(data_root(), "odd", "purchase_feed.parquet"))
    read = lambda paths: spark.read.parquet(*paths)
    for part, loaded in ((feed.slice(0, 50), 50), (feed, feed.num_rows)):
        pq.write_table(part, f"{folder}/feed.parquet")
        assert landing.load_new_files(spark, f"{folder}/feed.parquet", target, read) == loaded
        assert landing.loaded_rows(spark, target).count() == loaded
    pq.write_table(feed, f"{folder}/second.parquet")
    assert landing.load_new_files(spark, f"{folder}/second.parquet", target, read) == feed.num_rows
    assert landing.loaded_rows(spark, target).count() == 2 * feed.num_rows


def test_a_release_is_served_whole_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="basketlens-rel-")
    first = sinks.publish_release({"released_a": spark.range(2), "released_b": spark.range(2)}, root)
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception):
        sinks.publish_release({"released_a": spark.range(3), "released_b": broken}, root)
    assert spark.table("released_a").count() == spark.table("released_b").count() == 2
    assert sinks.newest_release(spark, root).endswith(first.rsplit("/", 1)[1])
    second = sinks.publish_release({"released_a": spark.range(4), "released_b": spark.range(4)}, root)
    assert spark.table("released_a").count() == spark.table("released_b").count() == 4
    assert sinks.newest_release(spark, root).endswith(second.rsplit("/", 1)[1])


def test_insights_document_nests(spark):
    from basketlens.operators.clv import insights_document
    flat = spark.createDataFrame(
        [(10, 8, "80.0%", 1.0, 2.0, 3.0, None, None, "Promising", None, 4)],
        "total_customers long, active_customers long, activation_rate string, historical_revenue double, "
        "predicted_revenue double, total_opportunity double, at_risk_customers long, retention_value decimal(22,2), "
        "top_segment_name string, top_segment_revenue decimal(22,2), top_segment_customers long")
    out = tempfile.mkdtemp(prefix="basketlens-json-") + "/doc"
    sinks.write_json(insights_document(flat).coalesce(1), out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    doc = json.loads(open(os.path.join(out, part)).readline())
    assert set(doc) == {"customer_base", "revenue", "retention_opportunity", "top_segment"}
    assert doc["customer_base"]["activation_rate"] == "80.0%"


def test_publish_partitioned_prunes_folders(spark):
    root = tempfile.mkdtemp(prefix="basketlens-pub-")
    df = spark.range(40).withColumn("year_month", F.concat(F.lit("2026-0"), (F.col("id") % 3 + 1).cast("string")))
    sinks.publish_table(df, root, "partitioned_demo", partition_by=["year_month"])
    sinks.publish_table(df.where("id < 20"), root, "partitioned_demo", partition_by=["year_month"])
    t = spark.table("partitioned_demo")
    assert t.count() == 20
    plan = t.where("year_month = '2026-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan and t.where("year_month = '2026-02'").count() == 7


def test_publish_shows_new_columns(spark):
    root = tempfile.mkdtemp(prefix="basketlens-pub-")
    sinks.publish_table(spark.range(2).select(F.col("id").alias("a")), root, "widened_demo")
    sinks.publish_table(spark.range(3).select(F.col("id").alias("a"), (F.col("id") * 2).alias("b")), root, "widened_demo")
    assert sorted((r.a, r.b) for r in spark.table("widened_demo").collect()) == [(0, 0), (1, 2), (2, 4)]


def test_whole_numbers_with_a_zero_fraction_are_read(spark):
    text = spark.createDataFrame([("1", "2.0"), ("2", " 3 "), ("9007199254740993", "2.5")], "sale_id string, quantity string")
    for c in SCHEMAS["purchases"].names:
        text = text if c in text.columns else text.withColumn(c, F.lit(None).cast("string"))
    got = [(r.sale_id, r.quantity) for r in ingest.typed_from_text(text, "purchases").orderBy("sale_id").collect()]
    assert got[:2] == [(1, 2), (2, 3)] and got[2][0] == 9007199254740993
