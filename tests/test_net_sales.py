"""Net sales against a plain stack of units, and control groups."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from segmint import jobs
from segmint.operators.campaigns import hold_back
from segmint.operators.netting import net_sales

LINES = ("invoice string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz, price double, "
         "customer_id bigint, country string, ingested_at timestamp_ntz")


def netted(rows):
    """Cancelled units of each purchase, one cancellation after the other."""
    bought, lost = collections.Counter(), collections.Counter()
    for invoice, product, text, n, ts, price, customer, *_ in rows:
        if None not in (text, customer) and "C" not in invoice:
            bought[customer, invoice, ts, product, price] += n
    for invoice, product, text, n, ts, price, customer, *_ in sorted(rows, key=lambda r: r[4]):
        if None in (text, customer) or "C" not in invoice or n >= 0:
            continue
        open_ones = [k for k in bought if (k[0], k[3]) == (customer, product) and k[2] <= ts]
        for key in sorted(open_ones, key=lambda k: (k[2], k[4], k[1]), reverse=True):
            taken = max(min(-n, bought[key] - lost[key]), 0)
            lost[key] += taken
            n += taken
    return {key: (n, lost[key], round((n - lost[key]) * key[4], 2)) for key, n in bought.items()}


@pytest.mark.parametrize("seed", range(3))
def test_net_sales_equal_a_stack_of_units(spark, seed):
    rng = random.Random(seed)
    rows = []
    for n in range(700):
        back = rng.random() < 0.45
        ts = dt.datetime(2024, 1, 30) + dt.timedelta(days=rng.randrange(0, 100, 3))
        rows.append((rng.choice(["C", "xC"]) + str(n) if back else f"{rng.choice('aBé')}{n % 40}", rng.choice("pqP"),
                     None if rng.random() < 0.05 else "made up", rng.randint(-9, 1) if back else rng.randint(-1, 8), ts,
                     rng.choice([0.0, 1.5, 2.25]), rng.choice([1, 2, 3, None]), "x", ts))
    rows += rows[:40]
    got = {tuple(r)[:5]: (r.quantity, r.cancelled, float(r.net_amount))
           for r in net_sales(spark.createDataFrame(rows, LINES).repartition(5)).collect()}
    assert got == netted(rows)
    assert sum(n for _, n, _ in got.values()) > 100


def test_net_sales_keep_all_spend_without_cancellations(spark, root):
    lines = jobs.lines(spark, os.path.join(root, "sf0.01"))
    net = net_sales(lines.filter(~F.coalesce(F.col("invoice").contains("C"), F.lit(False)))).agg(F.sum("net_amount")).first()[0]
    assert net == jobs.clean(spark, os.path.join(root, "sf0.01")).agg(F.sum("total_price")).first()[0]
    assert net > net_sales(lines).agg(F.sum("net_amount")).first()[0]


@pytest.mark.parametrize("share", [0, 0.1, 0.25, 0.5, 1])
def test_control_groups_have_their_exact_size(spark, share):
    sizes = {"a": 1, "b": 2, "c": 5, "d": 30, "e": 1234}
    customers = spark.createDataFrame([(1000 * ord(s) * 10 + n, s) for s, m in sizes.items() for n in range(m)],
                                      "customer_id bigint, segment string")
    groups = hold_back(customers, share, 7)
    found = {r.segment: r.n for r in groups.groupBy("segment").agg(F.sum(F.col("control").cast("int")).alias("n")).collect()}
    assert found == {s: int(share * m + 0.5) for s, m in sizes.items()}
    assert sorted(groups.collect()) == sorted(hold_back(customers.repartition(7), share, 7).collect())
    if 0 < share < 1:
        assert sorted(groups.collect()) != sorted(hold_back(customers, share, 8).collect())
        ids = [r.customer_id % 10000 for r in groups.filter("control AND segment = 'e'").collect()]
        assert abs(sum(ids) / len(ids) - 617) < 110  # neither early nor late ids


def test_a_share_outside_its_range_is_rejected(spark):
    for share in (-0.1, 1.1, float("nan")):
        with pytest.raises(ValueError, match="share"):
            jobs.campaign_groups(spark, "/no/such/folder", share)
