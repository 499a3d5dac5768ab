"""Profiles follow exactly from the segmentation rows; restart reports."""

from __future__ import annotations

import os

import pytest

from segmint import jobs
from segmint.operators.profiles import cluster_profile, cluster_segment_profile
from segmint.plans.segmentation import run_segmentation


def test_profiles_from_segmentation_rows(spark, root):
    run = run_segmentation(spark, jobs.lines(spark, os.path.join(root, "sf0.001")), "auto")
    rows = run.unrounded.toPandas()
    pairs = {(r["cluster"], r["segment"]): r for r in cluster_segment_profile(run.unrounded)
             .collect()}
    grouped = rows.groupby(["cluster", "segment"])
    assert set(pairs) == set(grouped.groups)
    assert sum(r["recency_count"] for r in pairs.values()) == len(rows)
    for key, g in grouped:
        r = pairs[key]
        assert r["recency_count"] == r["frequency_count"] == r["monetary_count"] == len(g)
        for m in ("recency", "frequency", "monetary"):
            assert r[f"{m}_mean"] == pytest.approx(g[m].mean(), rel=1e-12)
    per = {r["cluster"]: r for r in cluster_profile(run.unrounded).collect()}
    for c, g in rows.groupby("cluster"):
        counts = g.segment.value_counts()
        top = sorted(counts[counts == counts.max()].index)[0]
        assert per[c]["customers"] == len(g)
        assert per[c]["top_segment"] == top


def test_best_of_restarts_report(spark, root):
    out = jobs.kmeans_best_of_restarts(spark, os.path.join(root, "sf0.001"), k=4,
                                       restarts=5).collect()
    assert [r["seed"] for r in out] == list(range(5))
    best = [r for r in out if r["best"]]
    assert len(best) == 1
    assert best[0]["inertia"] == min(r["inertia"] for r in out)
    again = jobs.kmeans_best_of_restarts(spark, os.path.join(root, "sf0.001"), k=4,
                                         restarts=5).collect()
    assert again == out
