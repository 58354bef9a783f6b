"""Every job with an SQL statement of its result must return the same rows
as DuckDB running that statement over the same tables."""

import os

import pytest

from basketlens.plans import jobs, streams
from basketlens.plans.oracles import ORACLES
from compare import diff_rows
from support import data_root, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job = getattr(jobs, name, None) or getattr(streams, name)
    got = job(spark, data_dir)
    want = duck(data_dir).sql(ORACLES[name])
    problems = diff_rows(got, want)
    assert not problems, problems


SPLIT_PATH = ["sales_mart", "orphan_rows", "repair_order_dates", "monthly_trends",
              "product_diversity", "sales_before_launch", "approx_unique_customers"]


@pytest.mark.parametrize("name", [n for n in SPLIT_PATH if n in ORACLES])
def test_matches_oracle_without_broadcast(spark, monkeypatch, name):
    """The same answers when every dimension is too big to broadcast, so hot
    keys (the shared guest account) take the split path."""
    from basketlens.functions import joins
    monkeypatch.setattr(joins, "broadcast_limit", lambda spark: -1)
    data_dir = os.path.join(data_root(), "odd")
    got = getattr(jobs, name)(spark, data_dir)
    problems = diff_rows(got, duck(data_dir).sql(ORACLES[name]))
    assert not problems, problems
