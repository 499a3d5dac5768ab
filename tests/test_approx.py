"""Approximate edges, scores and distinct counts stay within their bounds."""

from __future__ import annotations

import os

import numpy as np
import pytest

from segmint import jobs
from segmint.operators.scoring import quintile_edge_table


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_approx_edges_within_one_percent_of_rank(spark, root, size):
    data = os.path.join(root, size)
    kept = jobs.kept(spark, data)
    exact = {r["metric"]: r for r in quintile_edge_table(spark, kept.table, kept.n).collect()}
    approx = {r["metric"]: r for r in jobs.approx_quintile_edges(spark, data).collect()}
    pdf = kept.table.toPandas()
    n = len(pdf)
    for metric, col in (("recency", "recency"), ("monetary", "monetary")):
        values = np.sort(pdf[col].to_numpy(dtype=float))
        e = [approx[metric][f"e{j}"] for j in range(6)]
        assert e[0] == exact[metric]["e0"] and e[5] == exact[metric]["e5"]
        assert e == sorted(e)
        for j in range(1, 5):
            lo = np.searchsorted(values, e[j], "left")
            hi = np.searchsorted(values, e[j], "right") - 1
            target = j * (n - 1) / 5
            # a value between two ranks has its place between them
            if lo > hi:
                below, above = values[hi], values[lo]
                lo = hi = hi + (e[j] - below) / (above - below)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (metric, j)
    assert [approx["frequency_rank"][f"e{j}"] for j in range(6)] == \
        [exact["frequency_rank"][f"e{j}"] for j in range(6)]


def test_approx_scores_differ_only_near_edges(spark, root):
    data = os.path.join(root, "sf0.01")
    exact = {r["customer_id"]: r for r in jobs.rfm_scores(spark, data).collect()}
    approx = {r["customer_id"]: r for r in jobs.approx_rfm_scores(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for cid, a in approx.items():
        for s in ("recency_score", "frequency_score", "monetary_score"):
            assert 1 <= a[s] <= 5
            assert abs(a[s] - exact[cid][s]) <= 1


def test_approx_frequency(spark, root):
    data = os.path.join(root, "sf0.1")
    exact = {r["customer_id"]: r["frequency"] for r in jobs.customer_frequency(spark, data).collect()}
    approx = {r["customer_id"]: r["frequency"]
              for r in jobs.approx_customer_frequency(spark, data).collect()}
    assert exact.keys() == approx.keys()
    big = [c for c, f in exact.items() if f > 100]
    assert big, "the table should hold customers with long histories"
    for c, f in exact.items():
        if f <= 100:
            assert approx[c] == f
    close = sum(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in big)
    assert close >= 0.95 * len(big)
