"""Exact order statistics and the newest-k cut, against brute force."""

import datetime as dt

import numpy as np
import pytest

from basketlens.functions import quantiles
from basketlens.operators import marts

PROBS = [0.0, 0.2, 0.4, 0.6, 0.75, 0.8, 0.9, 1.0]


@pytest.mark.parametrize("bucket", [10_000_000, 37])
def test_exact_percentiles_match_numpy(spark, monkeypatch, bucket):
    monkeypatch.setattr(quantiles, "BUCKET_TARGET", bucket)
    rng = np.random.default_rng(3)
    # Heavy ties (a third of rows share one value), a long tail and NULLs.
    vals = np.concatenate([np.full(700, 5.0), rng.integers(0, 400, 1200).astype(float),
                           np.round(rng.exponential(80, 200), 2)])
    rows = [(int(i), float(v)) for i, v in enumerate(vals)] + [(5000, None), (5001, None)]
    df = spark.createDataFrame(rows, "id long, x double").repartition(5)
    got = quantiles.exact_percentiles(df, "x", PROBS)
    want = np.percentile(vals, [p * 100 for p in PROBS])
    assert np.allclose(got, want, rtol=0, atol=1e-9)


@pytest.mark.parametrize("bucket", [10_000_000, 23])
def test_kth_smallest(spark, monkeypatch, bucket):
    monkeypatch.setattr(quantiles, "BUCKET_TARGET", bucket)
    rng = np.random.default_rng(5)
    vals = rng.integers(-10**15, 10**15, 900)
    df = spark.createDataFrame([(int(v),) for v in vals], "h long")
    ordered = np.sort(vals)
    for k in (0, 1, 450, 898, 899):
        assert quantiles.kth_smallest(df, "h", k) == ordered[k]
    assert quantiles.kth_smallest(df, "h", 900) is None


def test_newest_cut_with_ties_and_null_dates(spark):
    rng = np.random.default_rng(11)
    base = dt.date(2026, 1, 1)
    rows = []
    for i in range(600):
        day = None if i % 37 == 0 else base + dt.timedelta(days=int(rng.integers(0, 12)))
        rows.append((int(rng.integers(1, 10**12)) * 1000 + i, day))
    df = spark.createDataFrame(rows, "sale_id long, order_date date")
    brute = sorted(rows, key=lambda r: (r[1] is None, -(r[1].toordinal() if r[1] else 0), -r[0]))
    for k in (1, 50, 333, 580, 599, 600, 1000):
        got = sorted(r["sale_id"] for r in marts.newest(df, k).collect())
        assert got == sorted(r[0] for r in brute[:k])


def test_lookup_join_equals_plain_join_both_ways(spark, monkeypatch):
    from basketlens.functions import joins
    # A fact where one key holds a third of the rows, plus NULL and unknown keys.
    rows = [(i, 1 if i % 3 == 0 else (None if i % 50 == 0 else i % 97)) for i in range(3000)]
    fact = spark.createDataFrame(rows, "id long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(0, 90)], "k long, v string")
    for how in ("inner", "left", "left_anti", "left_semi"):
        want = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=str)
        monkeypatch.setattr(joins, "broadcast_limit", lambda spark: -1)
        split = sorted(map(tuple, joins.lookup_join(fact, dim, "k", how).collect()), key=str)
        monkeypatch.undo()
        small = sorted(map(tuple, joins.lookup_join(fact, dim, "k", how).collect()), key=str)
        assert split == want and small == want
    assert 1 in joins.hot_keys(fact, "k")


def test_lookup_join_counts_keys_in_the_rows_named_for_it(spark, monkeypatch):
    from basketlens.functions import joins
    fact = spark.createDataFrame([(i, i % 7) for i in range(100)], "id long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k long, v string")
    keys, read, find = spark.createDataFrame([(1,)] * 50 + [(99,)], "k long"), [], joins.hot_keys
    monkeypatch.setattr(joins, "broadcast_limit", lambda spark: -1)
    monkeypatch.setattr(joins, "hot_keys", lambda df, *rest: read.append(df) or find(df, *rest))
    got = joins.lookup_join(fact, dim, "k", "inner", counted=keys)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, fact.join(dim, "k").collect()))
    assert read == [keys]
