"""The whole job: shape, laws of the clusters and the row index."""

from __future__ import annotations

import os

import numpy as np
import pytest

from segmint import jobs
from segmint.plans.segmentation import OUTPUT_COLUMNS, run_segmentation


@pytest.mark.parametrize("mode,with_curve", [("auto", False), (3, False), (4, True)])
def test_segmentation_laws(spark, root, scratch, mode, with_curve):
    data = os.path.join(root, "sf0.001")
    curve = os.path.join(scratch, "curve") if with_curve else None
    run = run_segmentation(spark, jobs.lines(spark, data), mode, curve_path=curve)
    if with_curve:
        written = spark.read.parquet(curve).orderBy("k").collect()
        assert [r["k"] for r in written] == list(range(1, 30))
        assert [r["k"] for r in written if r["chosen"]] == [mode]
    res = run.unrounded.toPandas().sort_values("customer_id")
    assert list(run.result.columns) == OUTPUT_COLUMNS
    seg = jobs.rfm_segments(spark, data).toPandas().sort_values("customer_id")
    assert res.customer_id.tolist() == seg.customer_id.tolist()
    assert res.segment.tolist() == seg.segment.tolist()
    assert res.row_index.tolist() == list(range(len(res)))
    k = run.k
    if mode != "auto":
        assert k == mode
    assert sorted(res.cluster.unique()) == list(range(k))
    X = res[["recency_n", "frequency_n", "monetary_n"]].to_numpy()
    means = res.groupby("cluster")[["recency_n", "frequency_n", "monetary_n"]].mean() \
        .sort_index().to_numpy()
    d = ((X[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(X)), res.cluster.to_numpy()]
    assert np.all(own <= d.min(1) + 1e-9)
    rounded = run.result.toPandas().sort_values("customer_id")
    for c in ("recency_n", "frequency_n", "monetary_n"):
        assert np.all(np.abs(rounded[c].to_numpy() - res[c].to_numpy()) <= 0.005 + 1e-9)


def test_manual_k_rejected_before_reading(spark):
    from segmint.plans.clustering import parse_k

    for bad in ("abc", "2.5", "", 0, 30, "-2", True):
        with pytest.raises(ValueError):
            parse_k(bad, high=29, text=True)
    assert parse_k(" 05 ", text=True) == 5


def test_no_clean_lines_give_no_rows(spark, root, scratch):
    from pyspark.sql import functions as F

    from segmint.sinks.export import read_exported_csv
    from segmint.jobs import SEGMENTATION_SCHEMA

    lines = jobs.lines(spark, os.path.join(root, "sf0.001")).filter(
        F.col("invoice").startswith("C") | F.col("invoice").contains("C"))
    csv = os.path.join(scratch, "csv")
    run = run_segmentation(spark, lines, "auto", csv_path=csv,
                           curve_path=os.path.join(scratch, "curve"))
    assert run.result.count() == 0
    assert run.result.columns == OUTPUT_COLUMNS
    assert read_exported_csv(spark, csv, SEGMENTATION_SCHEMA).count() == 0


def test_mllib_backend(spark, root):
    from segmint.plans.clustering import cluster_kept

    kept = jobs.kept(spark, os.path.join(root, "sf0.001"))
    ours = cluster_kept(spark, kept, 4)
    ml = cluster_kept(spark, kept, 4, backend="mllib")
    assert ml.k == 4
    labels = ml.points.toPandas()
    assert len(labels) == kept.n
    assert set(labels.cluster) <= set(range(4))
    assert ours.fit.inertia <= ml.fit.inertia * 1.05


def test_approximate_scores_option(spark, root):
    data = os.path.join(root, "sf0.01")
    lines = jobs.lines(spark, data)
    exact = run_segmentation(spark, lines, 3).unrounded.toPandas().set_index("customer_id")
    approx = run_segmentation(spark, lines, 3, approximate=True).unrounded.toPandas() \
        .set_index("customer_id")
    assert list(approx.index.sort_values()) == list(exact.index.sort_values())
    for s in ("recency_score", "frequency_score", "monetary_score"):
        assert (abs(approx[s] - exact.loc[approx.index, s]) <= 1).all()
