"""Elbow rule on hand-made cost curves."""

from __future__ import annotations

from segmint.functions.elbow import clean_curves, find_elbows

CURVES = {
    "sharp": ([100, 50, 20, 17, 15, 13, 12, 11], 4, False),
    "two_peaks": ([100, 60, 59, 58, 30, 10, 8, 6, 4, 2, 0], 3, False),
    "straight": ([50, 40, 30, 20, 10], 2, True),
    "flat": ([5, 5, 5, 5], 2, True),
    "two_points": ([10, 5], 2, True),
    "plateau_peak": ([100, 40, 40, 40, 35, 34, 33], 3, False),
}


def test_elbows(spark):
    rows = [(name, k, float(c)) for name, (costs, _e, _f) in CURVES.items()
            for k, c in enumerate(costs, start=2)]
    df = spark.createDataFrame(rows, "curve_id string, k int, cost double")
    got = {r["curve_id"]: (r["elbow_k"], r["fallback"], r["points"])
           for r in find_elbows(clean_curves(df)).collect()}
    for name, (costs, elbow, fallback) in CURVES.items():
        assert got[name] == (elbow, fallback, len(costs)), name


def test_nulls_and_repeated_k(spark):
    rows = [("c", 2, 100.0), ("c", 3, None), ("c", 3, 50.0), ("c", 3, 55.0), ("c", None, 1.0),
            ("c", 4, 20.0), ("c", 5, 17.0), ("c", 6, 15.0), ("c", 7, 13.0), ("c", 8, 12.0),
            ("c", 9, 11.0), ("d", 2, float("nan")), ("d", 3, 4.0)]
    df = spark.createDataFrame(rows, "curve_id string, k int, cost double")
    got = {r["curve_id"]: (r["elbow_k"], r["fallback"], r["points"])
           for r in find_elbows(clean_curves(df)).collect()}
    assert got["c"] == (4, False, 8)
    assert got["d"] == (3, True, 1)


def test_driver_rule_agrees_with_table_rule(spark, root):
    import os

    from segmint.functions.elbow import elbow_point

    curves = clean_curves(spark.read.parquet(os.path.join(root, "sf0.01", "cost_curves.parquet")))
    table = {r["curve_id"]: (r["elbow_k"], r["fallback"]) for r in find_elbows(curves).collect()}
    points: dict = {}
    for r in curves.collect():
        points.setdefault(r["curve_id"], []).append((r["k"], r["cost"]))
    for name, pts in points.items():
        assert elbow_point(pts) == table[name], name
    for name, (costs, elbow, fallback) in CURVES.items():
        assert elbow_point(list(enumerate(map(float, costs), start=2))) == (elbow, fallback)
