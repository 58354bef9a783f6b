"""Approximate jobs stay within their stated error of the exact answers."""

import os

import pytest

from basketlens.plans import jobs
from support import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_rfm_scores_close_to_exact(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = {r["customer_id"]: r for r in jobs.rfm_scores(spark, d).collect()}
    approx = {r["customer_id"]: r for r in jobs.approx_rfm_scores(spark, d).collect()}
    assert exact.keys() == approx.keys()
    n = len(exact)
    for score in ("r_score", "f_score", "m_score"):
        diffs = [abs(exact[k][score] - approx[k][score]) for k in exact]
        assert max(diffs) <= 1
        assert sum(1 for x in diffs if x) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_unique_customers_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r["month_date"], r["category"]): r["approx_customers"]
           for r in jobs.approx_unique_customers(spark, d).collect()}
    exact = {(m, c): n for m, c, n in duck(d).sql("""
        SELECT CAST(date_trunc('month', s.order_date) AS DATE), p.category, count(DISTINCT s.customer_id)
        FROM purchases s JOIN products p USING (product_id)
        WHERE s.order_status = 'completed' AND s.order_date IS NOT NULL AND s.customer_id IS NOT NULL
        GROUP BY 1, 2""").fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
