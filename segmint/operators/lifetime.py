"""Forecast of purchases by the BG/NBD model (Fader, Hardie and Lee, 2005).

While active, a customer buys at a rate drawn from a gamma distribution (r, alpha), and
stops after any purchase with a probability drawn from a beta distribution (a, b).  A
customer enters the likelihood by the number of repeat purchases, the time of the last one
and the age, so customers with equal values are counted once.  The likelihood and its
gradient are summed on the executors, for several candidates in one pass; only these sums
reach the driver, which chooses the next candidates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.session import ship_package, stable

PARAMETERS = ("r", "alpha", "a", "b")
#: Logarithms of the parameters stay inside these limits.
LOWEST, HIGHEST = np.array([-12.0, -6.0, -8.0, -12.0]), np.array([12.0, 12.0, 8.0, 8.0])
STEPS = (1.0, 0.5, 0.25, 0.1, 0.03, 0.005, 2.0, 4.0)


def purchase_history(partials: DataFrame) -> DataFrame:
    """Per customer, in days: ``repeats`` (days with a purchase after the first), ``last``
    (from the first to the last) and ``age`` (from the first to the last of all customers)."""
    days = stable(partials.groupBy("customer_id").agg(
        F.countDistinct("d").alias("days"), F.min("d").alias("first"), F.max("d").alias("latest")))
    end = days.select(F.max("latest")).scalar()
    return days.select("customer_id", (F.col("days") - 1).alias("repeats"), F.datediff("latest", "first").alias("last"),
                       F.datediff(end, F.col("first")).alias("age"))


def _log_odds(x, last, age, r, alpha, a, b):
    """Log of the odds that a customer with repeat purchases has stopped."""
    with np.errstate(invalid="ignore", divide="ignore"):
        odds = math.log(a) - np.log(b + x - 1) + (r + x) * np.log((alpha + age) / (alpha + last))
    return np.where(x > 0, odds, -np.inf)


def likelihood_sums(x: np.ndarray, last: np.ndarray, age: np.ndarray, n: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``n`` customers of each kind, and its gradient in the parameters' logs."""
    r, alpha, a, b = np.exp(logs)
    steps = np.arange(x.max(initial=0))

    def up_to_x(terms: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(terms))[x]

    both = up_to_x(1 / (a + b + steps))
    odds = _log_odds(x, last, age, r, alpha, a, b)
    stopped = np.exp(odds - np.logaddexp(0, odds))
    ratio = np.log((alpha + age) / (alpha + last))
    value = (up_to_x(np.log(r + steps) + np.log(b + steps) - np.log(a + b + steps))
             + r * math.log(alpha) - (r + x) * np.log(alpha + age) + np.logaddexp(0, odds))
    slopes = [up_to_x(1 / (r + steps)) + math.log(alpha) - np.log(alpha + age) + stopped * ratio,
              r / alpha - (r + x) / (alpha + age) + stopped * (r + x) * (1 / (alpha + age) - 1 / (alpha + last)),
              stopped / a - both,
              up_to_x(1 / (b + steps)) - both - np.where(x > 0, stopped / np.where(x > 0, b + x - 1, 1), 0)]
    return np.array([(n * value).sum(), *((n * slope).sum() * p for slope, p in zip(slopes, (r, alpha, a, b), strict=True))])


def climb(measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Logs of the parameters with the highest value.

    ``measure`` gives value and gradient for each row of candidates.  The best point of a
    coarse grid is improved by quasi-Newton steps, several lengths of a step at a time.
    """
    grid = np.log(np.stack(np.meshgrid([0.1, 1, 5], [1, 10, 60], [0.05, 0.5, 5], [0.5, 3, 30], indexing="ij"), -1).reshape(-1, 4))
    found = measure(grid)
    best = int(found[:, 0].argmax())
    point, value, slope, curve, calm = grid[best], found[best, 0], found[best, 1:], np.eye(4), 0
    for _ in range(200):
        step = curve @ slope
        if slope @ step <= 0:
            curve, step = np.eye(4), slope
        step = step * min(1, 2 / max(np.abs(step).max(), 1e-300))
        tried = np.clip(point + np.array(STEPS)[:, None] * step, LOWEST, HIGHEST)
        found = measure(tried)
        best = int(np.nan_to_num(found[:, 0], nan=-np.inf).argmax())
        gained = found[best, 0] - value
        if not gained > 0:
            if (curve == np.eye(4)).all():
                break
            curve = np.eye(4)
            continue
        moved, turned = tried[best] - point, slope - found[best, 1:]
        point, value, slope = tried[best], found[best, 0], found[best, 1:]
        if moved @ turned > 1e-14:
            if (curve == np.eye(4)).all():
                curve = curve * (moved @ turned / (turned @ turned))
            side = np.eye(4) - np.outer(moved, turned) / (moved @ turned)
            curve = side @ curve @ side.T + np.outer(moved, moved) / (moved @ turned)
        calm = calm + 1 if gained < 1e-9 else 0
        if calm == 3:
            break
    return point


def fit_purchases(history: DataFrame) -> dict[str, float] | None:
    """The parameters of highest likelihood for a purchase history; None without customers.
    Times are in weeks."""
    spark = history.sparkSession
    ship_package(spark)
    kinds = stable(history.groupBy("repeats", "last", "age").agg(F.count(F.lit(1)).alias("n")))
    customers = kinds.agg(F.sum("n")).first()[0]
    if not customers:
        return None

    def measure(candidates: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(candidates), 5))
            for batch in batches:
                x, last, age, n = (batch.column(c).to_numpy().astype(np.int64) for c in ("repeats", "last", "age", "n"))
                total += [likelihood_sums(x, last / 7, age / 7, n, logs) for logs in candidates]
            yield pa.record_batch({"candidate": np.arange(len(total), dtype=np.int32), "sums": list(total)})

        parts = defaultdict(list)
        for row in kinds.mapInArrow(sums, "candidate int, sums array<double>").collect():
            parts[row.candidate].append(row.sums)
        # Sums that don't depend on the order in which tasks end.
        return np.array([[math.fsum(x) / customers for x in zip(*parts[n], strict=True)] for n in range(len(candidates))])

    return dict(zip(PARAMETERS, np.exp(climb(measure)).tolist(), strict=True))


def expected_while_active(x: np.ndarray, age: np.ndarray, horizon: float, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Purchases expected within ``horizon`` weeks of customers who are still active.

    Without stopping, their number is negative binomial, and the next purchases are made with
    falling chances; both come from one running product, so all terms are positive.
    """
    out, rows = np.zeros(len(x)), np.arange(len(x))
    rate, ahead = r + x, horizon / (alpha + age)
    share, shape = ahead / (1 + ahead), b + x
    weight, made, chance, n = -rate * np.log1p(ahead), np.zeros(len(x)), np.ones(len(x)), 0
    while len(rows):
        n += 1
        weight = weight + np.log((rate + n - 1) / n * share)
        made = made + chance
        chance = chance * (shape + n - 1) / (a + shape + n - 1)
        term = np.exp(weight) * made
        out[rows] += term
        falls = (rate + n) / (n + 1) * share * (1 + chance / made)
        more = ~((falls < 1) & (term <= 1e-9 * (1 - falls) * out[rows]))
        rows, rate, share, shape, weight, made, chance = (v[more] for v in (rows, rate, share, shape, weight, made, chance))
    return out


def forecast_purchases(customers: DataFrame, parameters: dict[str, float], horizon: float = 13) -> DataFrame:
    """``customers`` (customer_id, repeats, last, age, monetary) with times in weeks, the chance
    ``p_alive`` that each is still active, ``expected_purchases`` and ``expected_spend`` within
    ``horizon`` weeks, and the parameters."""
    ship_package(customers.sparkSession)
    r, alpha, a, b = (parameters[name] for name in PARAMETERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, last, age, monetary = (batch.column(c).to_numpy() for c in ("repeats", "last", "age", "monetary"))
            last, age = last / 7, age / 7
            alive = np.exp(-np.logaddexp(0, _log_odds(x, last, age, r, alpha, a, b)))
            expected = alive * expected_while_active(x, age, horizon, r, alpha, a, b)
            yield pa.record_batch({"customer_id": batch.column("customer_id"), "repeats": x, "last_weeks": last, "age_weeks": age,
                                   "monetary": monetary, "p_alive": alive, "expected_purchases": expected,
                                   "expected_spend": expected * monetary / (x + 1)})

    kind = customers.schema["customer_id"].dataType.simpleString()
    return customers.select("customer_id", "repeats", "last", "age", "monetary").mapInArrow(
        run, f"customer_id {kind}, repeats bigint, last_weeks double, age_weeks double, monetary double, p_alive double, "
             "expected_purchases double, expected_spend double").withColumns({name: F.lit(parameters[name]) for name in PARAMETERS})
