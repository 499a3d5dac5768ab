"""Exact order statistics and global ranks against sorting in Python."""

from __future__ import annotations

import random

from hypothesis import given, settings, strategies as st

from segmint.operators.order_stats import composite_order_values, global_rank, order_values


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=300))
def test_order_values_match_sorting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ranks = sorted({1, len(values), (len(values) + 1) // 2, max(1, len(values) // 5)})
    got = order_values(df, "v", ranks, fetch_limit=8, accuracy=20)
    want = sorted(values)
    assert got == {r: want[r - 1] for r in ranks}


def test_order_values_with_a_hot_value(spark):
    values = [7] * 5000 + list(range(3000))
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ranks = [1, 1000, 4000, 6500, 8000]
    got = order_values(df, "v", ranks, fetch_limit=50, accuracy=100)
    want = sorted(values)
    assert got == {r: want[r - 1] for r in ranks}


def test_composite_order_values(spark):
    rows = [(f, c) for c, f in enumerate([1] * 400 + [2] * 50 + [5] * 7, start=100)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "f long, c long")
    want = sorted(rows)
    ranks = [1, 92, 183, 274, 365, 401, 457]
    got = composite_order_values(df, "f", "c", ranks)
    assert got == {r: want[r - 1] for r in ranks}


def test_global_rank_splits_large_groups(spark):
    rows = [(f, c) for c, f in enumerate([1] * 500 + [2] * 40 + [3] * 3 + [9], start=10)]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "f long, c long")
    ranked = global_rank(df, "c", coarse="f", bucket_rows=64).collect()
    got = {(r["f"], r["c"]): r["rank"] for r in ranked}
    want = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == want


def test_global_rank_without_coarse(spark):
    ids = random.Random(9).sample(range(-1000, 100000), 700)
    df = spark.createDataFrame([(i,) for i in ids], "c long")
    ranked = global_rank(df, "c", bucket_rows=100).collect()
    assert {r["c"]: r["rank"] for r in ranked} == {c: i + 1 for i, c in enumerate(sorted(ids))}


def test_decimal_values_through_sketch_rounds(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from segmint.operators.order_stats import select_ranks

    rng = random.Random(4)
    values = [Decimal(rng.randint(-500, 200000)) / 100 for _ in range(3000)] + [Decimal("7.77")] * 500
    df = spark.createDataFrame([(v,) for v in values], "v decimal(32,2)")
    ranks = [1, 600, 1500, 2400, 3500]
    got = select_ranks(df, {"m": (F.col("v"), ranks)}, fetch_limit=16, accuracy=50)["m"]
    want = sorted(values)
    for r in ranks:
        assert got[r].value == want[r - 1]
        assert got[r].below == sum(v < want[r - 1] for v in values)
