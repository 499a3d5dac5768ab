"""Jobs that follow segments over time and look at what customers buy."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint import jobs
from segmint.operators import assortment, lifetime
from segmint.operators.silhouette import cluster_silhouette
from segmint.plans import follow_up_sql as sql
from segmint.plans.refresh import best_matching, kept_numbers

from sqlcheck import assert_same

STATED = {"dashboard_refresh": sql.MONTHLY_FIGURES_SQL, "cohort_retention": sql.COHORT_RETENTION_SQL,
          "segment_backtest": sql.SEGMENT_BACKTEST_SQL, "segment_product_affinity": sql.SEGMENT_PRODUCT_AFFINITY_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_job_matches_sql(spark, root, folder, name):
    data = os.path.join(root, folder)
    assert_same(getattr(jobs, name)(spark, data), data, STATED[name])


def test_dashboard_tables_come_from_one_run(spark, root):
    jobs.dashboard_refresh(spark, os.path.join(root, "sf0.01"), *(f"t_{x}" for x in "abcd"))
    jobs.dashboard_refresh(spark, os.path.join(root, "sf0.001"), *(f"t_{x}" for x in "abcd"))
    customers = spark.table("t_d").toPandas()
    sizes = customers.groupby("segment").size()
    assert {r.segment: r.customers for r in spark.table("t_a").collect() if r.customers} == sizes.to_dict()
    assert {r.cluster: r.customers for r in spark.table("t_b").collect()} == customers.groupby("cluster").size().to_dict()
    assert spark.table("t_c").agg(F.sum("new_customers")).first()[0] >= len(customers)


def test_later_lines_change_no_earlier_segment(spark, root):
    partials = jobs._partials(spark, os.path.join(root, "sf0.001"))
    early = partials.filter("d <= '2024-06-30'")
    columns = ["segment", "customers"]
    rows = [sorted(jobs.hist.segment_backtest(p, "2024-06-30").select(*columns).collect()) for p in (partials, early)]
    assert rows[0] == rows[1] and len(rows[0]) == 10
    assert all(r.returned == 0 for r in jobs.hist.segment_backtest(early, "2024-06-30").collect())


@pytest.mark.parametrize("least", [0.2, 0.25, 0.3])
def test_rules_equal_counting_all_sets(spark, least):
    """Twenty baskets, so that supports of exactly 0.2, 0.25 and 0.3 occur."""
    rng = random.Random(1)
    baskets = {f"i{n}": set(rng.choices("abBcdé ", k=rng.randint(3, 9))) for n in range(20)}
    rows = [(invoice, product) for invoice, items in baskets.items() for product in items for _ in range(rng.randint(1, 2))]
    counts = collections.Counter(s for items in baskets.values() for k in range(1, 8) for s in itertools.combinations(sorted(items), k))
    want = {}
    for items, n in counts.items():
        if len(items) > 1 and n / 20 >= least:
            for item in items:
                others = tuple(x for x in items if x != item)
                confidence = n / counts[others]
                want[others, item] = (n, n / 20, confidence, confidence / (counts[item,] / 20))
    got = {(tuple(r[0]), r[1]): tuple(r)[2:] for r in assortment.basket_rules(
        spark.createDataFrame(rows, "invoice string, stock_code string"), least).collect()}
    assert got.keys() == want.keys() and max(len(a) for a, _ in want) >= 2
    assert all(got[rule] == pytest.approx(want[rule], rel=1e-12) for rule in want)


def test_rules_of_no_baskets(spark):
    none = spark.createDataFrame([], "invoice string, stock_code string")
    assert assortment.basket_rules(none).collect() == []
    with pytest.raises(ValueError, match="min_support"):
        assortment.basket_rules(none, 0)


def test_silhouettes_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    points = [(n, *(rng.choice([0.0, 0.1, 0.5, 0.9, 0.9001]) for _ in range(3)), n % 3) for n in range(60)]
    points += [(60, 0.3, 0.3, 0.3, 3), (61, 0.7, 0.7, 0.7, 4), (62, 0.7, 0.7, 0.7, 4)]
    names = "customer_id long, recency_n double, frequency_n double, monetary_n double, cluster int"
    for row in cluster_silhouette(spark.createDataFrame(points, names)).collect():
        own, means = [], collections.defaultdict(list)
        for other in points:
            gap = sum((a - b) ** 2 for a, b in zip(row[1:4], other[1:4], strict=True))
            (own if other[4] == row.cluster else means[other[4]]).append(gap)
        best = min((sum(x) / len(x), k) for k, x in means.items())
        mean = sum(own) / max(1, len(own) - 1)
        assert row.neighbour == best[1]
        assert row.silhouette == pytest.approx((best[0] - mean) / max(best[0], mean) if len(own) > 1 else 0, abs=1e-9)
    alone = cluster_silhouette(spark.createDataFrame([(*p[:4], 0) for p in points], names)).collect()
    assert {(r.neighbour, r.silhouette) for r in alone} == {(None, 0.0)}
    assert cluster_silhouette(spark.createDataFrame([], names)).collect() == []


def test_matching_is_the_best_of_all():
    rng = np.random.default_rng(0)
    for size in [1, 2, 3, 4, 5] * 20:
        gain = rng.integers(0, rng.integers(1, 30), (size, size))
        chosen = best_matching(gain)
        totals = [sum(gain[row, n] for n, row in enumerate(rows)) for rows in itertools.permutations(range(size))]
        assert sorted(chosen) == list(range(size)) and sum(gain[row, n] for n, row in enumerate(chosen)) == max(totals)
    assert sorted(kept_numbers([(1, 0, 5)], 2, 4)) == [0, 1, 2, 3] and kept_numbers([(1, 0, 5)], 2, 4)[0] == 1
    assert kept_numbers([(4, 1, 5), (2, 0, 1)], 5, 2) == [2, 4] and kept_numbers([], 0, 2) == [0, 1]


def test_clusters_keep_their_numbers(spark, root):
    data = os.path.join(root, "sf0.001")
    both = jobs.segmentation_refresh(spark, data, target="t_kept").toPandas()
    shown = spark.table("t_kept").toPandas().set_index("customer_id").cluster
    assert shown.to_dict() == both.dropna(subset=["cluster"]).set_index("customer_id").cluster.to_dict()
    met = both.dropna(subset=["cluster", "previous_cluster"])
    size = int(max(met.cluster.max(), met.previous_cluster.max())) + 1
    counts = met.groupby(["previous_cluster", "cluster"]).size()
    if size <= 7:
        best = max(sum(counts.get((row, n), 0) for n, row in enumerate(rows)) for rows in itertools.permutations(range(size)))
        assert (met.cluster == met.previous_cluster).sum() == best


def log_likelihood(rows, r, alpha, a, b) -> float:
    """Mean log-likelihood as the model's paper states it, one customer after the other."""
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    total = 0.0
    for x, last, age in rows:
        start = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - beta(a, b)
        active = beta(a, b + x) - (r + x) * math.log(alpha + age)
        stopped = beta(a + 1, b + x - 1) - (r + x) * math.log(alpha + last) if x else -math.inf
        total += start + np.logaddexp(active, stopped)
    return total / len(rows)


def simulated(rng: random.Random, size: int) -> list[tuple[int, int, int]]:
    """Made-up purchase days of customers who behave as the model says."""
    rows = []
    for _ in range(size):
        rate, stop, age = rng.gammavariate(0.8, 1 / 6), rng.betavariate(0.9, 2.5), rng.randint(0, 500)
        at, days = 0.0, set()
        while rng.random() >= stop if days else True:
            at += rng.expovariate(rate / 7)
            if at > age:
                break
            days.add(math.ceil(at))
        days.discard(0)
        rows.append((len(days), min(age, max(days, default=0)), age))
    return rows


def test_forecast_has_the_highest_likelihood(spark):
    rng = random.Random(8)
    rows = simulated(rng, 400)
    table = spark.createDataFrame([(n, *row, 10.0 * (row[0] + 1)) for n, row in enumerate(rows)],
                                  "customer_id long, repeats long, last int, age int, monetary double").repartition(3)
    found = lifetime.fit_purchases(table)
    weeks = [(x, last / 7, age / 7) for x, last, age in rows]
    # An independent search: random steps that shrink, from several starts.
    best = -math.inf
    for start in ([0, 1, 0, 0], [0, 3, -1, 1], [-1, 2, 1, 2]):
        point, width = np.array(start, float), 1.0
        value = log_likelihood(weeks, *np.exp(point))
        for _ in range(500):
            tried = point + [rng.gauss(0, width) for _ in range(4)]
            if (new := log_likelihood(weeks, *np.exp(tried))) > value:
                point, value, width = tried, new, width * 1.5
            else:
                width *= 0.95 if width > 1e-3 else 1
        best = max(best, value)
    assert log_likelihood(weeks, *found.values()) > best - 1e-3

    r, alpha, a, b = found.values()
    for row in lifetime.forecast_purchases(table, found, horizon=13).collect()[::40]:
        x, last, age = row.repeats, row.last_weeks, row.age_weeks
        odds = a / (b + x - 1) * ((alpha + age) / (alpha + last)) ** (r + x) if x else 0
        assert row.p_alive == pytest.approx(1 / (1 + odds))
        # The hypergeometric form of the conditional expectation.
        z, term, series = 13 / (alpha + age + 13), 1.0, 1.0
        for n in range(20_000):
            term *= (r + x + n) * (b + x + n) / (a + b + x - 1 + n) / (n + 1) * z
            series += term
        expected = (a + b + x - 1) / (a - 1) * (1 - ((alpha + age) / (alpha + age + 13)) ** (r + x) * series) / (1 + odds)
        assert row.expected_purchases == pytest.approx(expected, rel=1e-3)
        assert row.expected_spend == pytest.approx(10 * row.expected_purchases)


def test_forecast_of_customers_without_repeats(spark):
    names = "customer_id long, repeats long, last int, age int, monetary double"
    once = spark.createDataFrame([(n, 0, 0, n, 1.0) for n in range(5)], names)
    rows = lifetime.forecast_purchases(once, lifetime.fit_purchases(once)).collect()
    assert all(r.p_alive == 1 and 0 <= r.expected_purchases < 0.01 for r in rows)
    assert lifetime.fit_purchases(once.limit(0)) is None
