"""k-means: planted groups, fixed points, determinism and quality."""

from __future__ import annotations

import itertools
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmint.operators.kmeans import KMeansEngine, _lloyd_batches, _sqdist, assign_clusters
from segmint.session import stable

CENTRES = [(0.1, 0.1, 0.1), (0.9, 0.1, 0.5), (0.5, 0.9, 0.9)]


def planted(spark, parts=1, shuffle=False):
    rows = []
    pid = 0
    for c in CENTRES:
        for axis, sign in itertools.product(range(3), (-1, 1)):
            p = list(c)
            p[axis] += sign * 0.01
            rows.append((pid, *p))
            pid += 1
    if shuffle:
        rng = np.random.default_rng(7)
        rows = [rows[i] for i in rng.permutation(len(rows))]
    df = spark.createDataFrame(rows, "pid long, x double, y double, z double")
    return stable(df.repartition(parts))


def memberships(df, label="cluster"):
    pdf = df.toPandas()
    groups = pdf.groupby(label)["pid"].apply(lambda s: tuple(sorted(s)))
    return sorted(groups.tolist())


def test_planted_groups_recovered(spark):
    pts = planted(spark)
    engine = KMeansEngine(pts)
    best = engine.sweep([None], [3], range(10)).best()[(None, 3)]
    assert best.converged
    assert best.inertia == pytest.approx(0.0018, rel=1e-6)
    out = assign_clusters(pts, best.centers)
    assert memberships(out) == [tuple(range(i * 6, i * 6 + 6)) for i in range(3)]


def test_same_labels_for_any_partitioning_and_order(spark):
    results = []
    for parts, shuffle in [(1, False), (3, True), (5, True)]:
        pts = planted(spark, parts, shuffle)
        fit = KMeansEngine(pts).sweep([None], [4], range(3)).best()[(None, 4)]
        labels = assign_clusters(pts, fit.centers).orderBy("pid").select("cluster").collect()
        results.append(([r[0] for r in labels], fit.cost_units))
    assert results[0] == results[1] == results[2]


def test_fixed_point_and_all_labels_used(spark, root):
    pts = stable(spark.read.parquet(os.path.join(root, "sf0.01", "feature_points.parquet"))
                 .filter(F.col("set_name") == "heavy_tail")
                 .select(F.col("point_id").alias("pid"), "x", "y", "z"))
    for k in (2, 5, 8):
        fit = KMeansEngine(pts).sweep([None], [k], range(4)).best()[(None, k)]
        assert fit.converged
        pdf = assign_clusters(pts, fit.centers).toPandas()
        assert sorted(pdf.cluster.unique()) == list(range(k))
        means = pdf.groupby("cluster")[["x", "y", "z"]].mean().sort_index().to_numpy()
        X = pdf[["x", "y", "z"]].to_numpy()
        d = ((X[:, None, :] - means[None]) ** 2).sum(-1)
        own = d[np.arange(len(X)), pdf.cluster.to_numpy()]
        assert np.all(own <= d.min(axis=1) + 1e-9)
        inertia = own.sum()
        assert inertia == pytest.approx(fit.inertia, rel=1e-6)


def test_few_distinct_points_cap_k(spark):
    df = stable(spark.createDataFrame([(1, 0.2, 0.2, 0.2), (2, 0.2, 0.2, 0.2), (3, 0.7, 0.1, 0.4)],
                                      "pid long, x double, y double, z double"))
    sweep = KMeansEngine(df).sweep([None], [1, 2, 5], range(3))
    best = sweep.best()
    assert (None, 5) not in best
    assert best[(None, 2)].inertia == 0.0
    assert sorted(best[(None, 2)].sizes) == [1, 2]


def test_k1_cost_is_total_variance(spark):
    pts = planted(spark)
    fit = KMeansEngine(pts).sweep([None], [1], [0]).best()[(None, 1)]
    X = np.array([r[1:] for r in pts.collect()])
    assert fit.inertia == pytest.approx(((X - X.mean(0)) ** 2).sum(), rel=1e-9)


@pytest.mark.parametrize("factor", [1e-3, 1e6])
def test_costs_hold_at_any_scale(spark, factor):
    X = np.random.default_rng(5).normal(size=(300, 3)) * factor
    pts = stable(spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(X)],
                                       "pid long, x double, y double, z double"))
    for k, fit in ((k, f) for (_g, k), f in KMeansEngine(pts).sweep([None], [1, 4], range(3)).best().items()):
        cost = ((X[:, None] - fit.centers[None]) ** 2).sum(-1).min(1).sum()
        assert fit.inertia == pytest.approx(cost, rel=1e-9), k
        assert fit.converged


def test_close_to_mllib_on_stored_sets(spark, root):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = stable(spark.read.parquet(os.path.join(root, "sf0.01", "feature_points.parquet"))
                 .select("set_name", F.col("point_id").alias("pid"), "x", "y", "z"))
    engine = KMeansEngine(pts, group_col="set_name")
    ours = engine.sweep(["outliers", "heavy_tail", "planted"], [3, 5, 8], range(10)).best()
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    for (g, k), fit in ours.items():
        data = vec.filter(F.col("set_name") == g)
        costs = [KMeans(k=k, seed=s, maxIter=300).fit(data).summary.trainingCost
                 for s in range(5)]
        assert fit.inertia <= min(costs) * 1.05, (g, k, fit.inertia, min(costs))


def test_centroids_in_raw_units(spark, root):
    from segmint import jobs

    data = os.path.join(root, "sf0.001")
    rows = jobs.cluster_centroids(spark, data).collect()
    ranges = jobs.feature_ranges(spark, data).first()
    assert sum(r["customers"] for r in rows) == jobs.kept(spark, data).n
    for r in rows:
        assert ranges["recency_min"] - 1e-9 <= r["recency"] <= ranges["recency_max"] + 1e-9
        span = ranges["monetary_max"] - ranges["monetary_min"]
        assert r["monetary"] == pytest.approx(ranges["monetary_min"] + r["monetary_n"] * span)


def test_point_sets_clustered_on_their_own(spark, root):
    from segmint import jobs

    data = os.path.join(root, "sf0.01")
    out = jobs.cluster_feature_points(spark, data, k=3).toPandas()
    pts = spark.read.parquet(os.path.join(data, "feature_points.parquet")).toPandas()
    merged = pts.merge(out, on=["point_id", "set_name"])
    assert len(merged) == len(pts)
    for name, g in merged.groupby("set_name"):
        distinct = len(g[["x", "y", "z"]].drop_duplicates())
        k = min(3, distinct)
        assert sorted(g.cluster.unique()) == list(range(k)), name
        X = g[["x", "y", "z"]].to_numpy()
        means = g.groupby("cluster")[["x", "y", "z"]].mean().sort_index().to_numpy()
        d = ((X[:, None, :] - means[None]) ** 2).sum(-1)
        own = d[np.arange(len(X)), g.cluster.to_numpy()]
        assert np.all(own <= d.min(1) + 1e-9), name
        # repeated points share a cluster
        assert g.groupby(["x", "y", "z"]).cluster.nunique().max() == 1, name


def test_pass_memory_does_not_follow_the_batch():
    rng = np.random.default_rng(2)
    points = pd.DataFrame(rng.random((10_000, 3)), columns=list("xyz")).assign(pid=range(10_000))
    X = points[list("xyz")].to_numpy()
    spec = {None: [(m, X[m:m + 20]) for m in range(10)]}
    tracemalloc.start()
    sums, = _lloyd_batches([points], spec, list("xyz"), None, "pid", {None: 0})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6
    for m, C in spec[None]:
        labels = np.argmin(_sqdist(X, C), axis=1)
        counts = sums[(sums["model"] == m) & (sums["cluster"] >= 0)].sort_values("cluster")["cnt"]
        assert counts.tolist() == np.bincount(labels, minlength=20).tolist()
