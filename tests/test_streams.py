"""Streams end with the batch answer, and a restart resumes without loss or
double counting."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from basketlens.operators.features import ORDER_STATS_SQL
from basketlens.streaming import epoch_sink, monitors
from compare import diff_rows
from support import data_root, duck


def _split_landing(src: str, folder: str):
    """Land purchases as two files, the second with copies of earlier sales."""
    table = pq.read_table(src)
    half = table.num_rows // 2
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    return table, half


def test_order_stats_resume_after_new_file(spark):
    src = os.path.join(data_root(), "odd", "purchases.parquet")
    work = tempfile.mkdtemp(prefix="basketlens-stream-")
    landing = os.path.join(work, "landing")
    table, half = _split_landing(src, landing)
    root = os.path.join(work, "state")
    monitors.run_monitor(spark, "order_stats", landing, root)
    # Second file: the rest of the rows plus a repeat of the first 100 rows.
    import pyarrow as pa
    pq.write_table(pa.concat_tables([table.slice(half), table.slice(0, 100)]),
                   os.path.join(landing, "part-1.parquet"))
    res = monitors.order_stats_table(monitors.run_monitor(spark, "order_stats", landing, root), "2026-07-01")
    # Running again with nothing new changes nothing.
    again = monitors.order_stats_table(monitors.run_monitor(spark, "order_stats", landing, root), "2026-07-01")
    con = duck(os.path.join(data_root(), "odd"))
    assert not diff_rows(res, con.sql(ORDER_STATS_SQL))
    assert not diff_rows(again, con.sql(ORDER_STATS_SQL))


def test_quality_counts_count_every_copy(spark):
    src = os.path.join(data_root(), "odd", "purchases.parquet")
    work = tempfile.mkdtemp(prefix="basketlens-stream-")
    res = monitors.run_monitor(spark, "quality_counts", src, os.path.join(work, "state"))
    con = duck(os.path.join(data_root(), "odd"))
    assert not diff_rows(res, con.sql(monitors.QUALITY_COUNTS_SQL))


def test_feed_upsert_resume_matches_batch_merge(spark):
    import pyarrow.parquet as pq
    from basketlens.operators import cleaning
    from basketlens.sources.feed import parse_feed
    from basketlens.sources.tables import read_table
    src_dir = os.path.join(data_root(), "odd")
    feed = pq.read_table(os.path.join(src_dir, "purchase_feed.parquet"))
    work = tempfile.mkdtemp(prefix="basketlens-feed-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    half = feed.num_rows // 2
    purchases = read_table(spark, src_dir, "purchases")
    pq.write_table(feed.slice(0, half), os.path.join(landing, "part-0.parquet"))
    monitors.run_feed_upsert(spark, purchases, landing, os.path.join(work, "state"))
    pq.write_table(feed.slice(half), os.path.join(landing, "part-1.parquet"))
    got = monitors.run_feed_upsert(spark, purchases, landing, os.path.join(work, "state"))
    want = cleaning.upsert_feed(purchases, parse_feed(read_table(spark, src_dir, "purchase_feed")))
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(got) == rows(want)
    quarantined = spark.read.parquet(os.path.join(work, "state", "quarantine", "block=*", "epoch=*", "attempt=*"))
    bad = read_table(spark, src_dir, "purchase_feed")
    assert quarantined.count() == cleaning.feed_quarantine(bad).count()


def test_replaced_file_is_a_new_input(spark):
    from basketlens.plans import streams
    folder = tempfile.mkdtemp(prefix="basketlens-replaced-")
    table = pq.read_table(os.path.join(data_root(), "odd", "purchases.parquet"))
    for part in (table.slice(0, 50), table):
        pq.write_table(part, os.path.join(folder, "purchases.parquet"))
        counted = streams.streaming_quality_counts(spark, folder).agg({"rows": "sum"}).first()[0]
        assert counted == part.num_rows


def _land_in_parts(feed, landing: str, cuts: list[int]):
    """Write one more part of the feed at each step."""
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, feed.num_rows], strict=True)):
        pq.write_table(feed.slice(a, b - a), os.path.join(landing, f"part-{i}.parquet"))
        yield i


def test_risk_scores_after_restarts_equal_scores_of_the_merged_tables(spark, monkeypatch):
    from basketlens.operators import cleaning, features, ml
    from basketlens.plans import jobs
    from basketlens.sources.feed import parse_feed
    from basketlens.sources.tables import load_tables, read_table
    from basketlens.streaming import risk

    data_dir = os.path.join(data_root(), "odd")
    t, model = load_tables(spark, data_dir), jobs.saved_churn_model(spark, data_dir)
    feed = pq.read_table(os.path.join(data_dir, "purchase_feed.parquet"))
    work = tempfile.mkdtemp(prefix="basketlens-risk-")
    landing, root = os.path.join(work, "landing"), os.path.join(work, "state")
    os.makedirs(landing)
    for i in _land_in_parts(feed, landing, [40, 900]):
        if i == 1:  # stops after the sales are kept and before the scores are
            with monkeypatch.context() as stopped, pytest.raises(Exception):
                stopped.setattr(risk.ml, "score_churn", lambda *_: 1 / 0)
                risk.run_risk_scores(spark, t, landing, model, jobs.AS_OF, root)
        got = risk.run_risk_scores(spark, t, landing, model, jobs.AS_OF, root)
    parsed = parse_feed(read_table(spark, data_dir, "purchase_feed"))
    merged = cleaning.upsert_feed(t.purchases, parsed)
    active = features.active_customers(features.customer_features(t.replace(purchases=merged), jobs.AS_OF))
    fed = merged.join(parsed.select("sale_id"), "sale_id", "left_semi").select("customer_id").distinct()
    want = ml.score_churn(model, ml.prepare_features(active, ml.CHURN_FEATURES)).join(fed, "customer_id", "left_semi")
    want = {r.customer_id: round(r.churn_probability, 9) for r in want.collect()}
    assert {r.customer_id: round(r.churn_probability, 9) for r in got.collect()} == want and len(want) > 100


def test_long_streams_read_a_bounded_number_of_folders(spark, monkeypatch):
    monkeypatch.setattr(epoch_sink, "BLOCK", 3)
    root = tempfile.mkdtemp(prefix="basketlens-epochs-")
    sink = epoch_sink.EpochSink(root, combine=lambda rows: epoch_sink.newest_rows(rows, ["k"]))
    want = {}
    for epoch in range(11):
        rows = [(k, epoch * 10 + k) for k in range(epoch % 4 + 1)] + [(100 + epoch, epoch)]
        want.update(rows)
        batch = spark.createDataFrame(rows, "k long, v long").coalesce(1)
        sink(batch, epoch)
        sink(batch.selectExpr("k", "v + 1 v"), epoch)  # a replay adds nothing
        found = epoch_sink.latest_by_key(epoch_sink.read_epochs(spark, root, batch.schema), ["k"])
        assert {r.k: r.v for r in found.collect()} == want
        snapshot, epochs = epoch_sink.folders_to_read(spark, root)
        assert len(epochs) <= 3 and (snapshot is not None) == (epoch >= 3)
