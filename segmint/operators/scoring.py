"""Quintile scores, the recency-frequency code and the named segment.

Scores follow the exact quantile rule: sort the n kept values v[0..n-1];
the inner edges are v[floor(j (n-1) / 5)] for j = 1..4 and a value's bucket
is 1 + the number of inner edges strictly below it.  Recency is reversed
(6 - bucket) so the most recent buyers score 5.  Frequency is scored on its
unique rank (ties broken by ascending customer id), so a rank is compared
with the customer found at each edge rank.

The edges are found by :func:`segmint.operators.order_stats.order_values`
and enter the plan as literals: scoring is then a narrow projection with no
shuffle of the customer table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.segments import SEGMENT_RULES, rfm_code, rules_code_map, segment_of
from segmint.operators.order_stats import (
    composite_ranks,
    count_above,
    count_above_pairs,
    global_rank,
    quintile_ranks,
    select_ranks,
)

SCORE_COLUMNS = ["recency_score", "frequency_score", "monetary_score"]


def score_edges(kept: DataFrame, n: int, bins: int = 5) -> dict:
    """Inner edges of the three scores over the kept customers.

    Returns ``{"recency": [...], "monetary": [...], "frequency": [(f, id), ...]}``;
    monetary edges are exact decimals from ``monetary_exact``.
    """
    ranks = quintile_ranks(n, bins)
    freq, hits = composite_ranks(
        kept, "frequency", "customer_id", ranks, n,
        extra={"recency": (F.col("recency"), ranks),
               "monetary": (F.col("monetary_exact"), ranks)},
        sizes={"recency": n, "monetary": n})
    return {"recency": [hits["recency"][r].value for r in ranks],
            "monetary": [hits["monetary"][r].value for r in ranks],
            "frequency": [freq[r] for r in ranks]}


def add_scores(kept: DataFrame, n: int | None = None, bins: int = 5,
               strict: bool = False) -> DataFrame:
    """Add ``recency_score``, ``frequency_score`` and ``monetary_score``.

    ``kept`` holds customer_id, recency, frequency and monetary_exact for the
    customers with a positive total; pass ``n`` when its row count is known.
    Coinciding edges leave some scores unused; with ``strict`` they raise
    ``ValueError`` instead.
    """
    if n is None:
        n = kept.count()
    if n == 0:
        return (kept.withColumn("recency_score", F.lit(None).cast("int"))
                .withColumn("frequency_score", F.lit(None).cast("int"))
                .withColumn("monetary_score", F.lit(None).cast("int")))
    edges = score_edges(kept, n, bins)
    if strict:
        ends = kept.agg(F.min("recency"), F.max("recency"), F.min("monetary_exact"),
                        F.max("monetary_exact")).first()
        for metric, lo, hi in (("recency", ends[0], ends[1]), ("monetary", ends[2], ends[3])):
            full = [lo, *edges[metric], hi]
            if len(set(full)) < len(full):
                raise ValueError(f"{metric} quintile edges coincide: {full}")
    return (kept
            .withColumn("recency_score",
                        (F.lit(bins) - count_above(F.col("recency"), edges["recency"])).cast("int"))
            .withColumn("frequency_score",
                        (F.lit(1) + count_above_pairs(F.col("frequency"), F.col("customer_id"),
                                                      edges["frequency"])).cast("int"))
            .withColumn("monetary_score",
                        (F.lit(1) + count_above(F.col("monetary_exact"),
                                                edges["monetary"])).cast("int")))


def add_segment(scored: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    """Add ``rfm_code`` and the ``segment`` it names under the built-in rules."""
    return (scored.withColumn("rfm_code", rfm_code())
            .withColumn("segment", segment_of(F.col("rfm_code"), rules)))


def apply_rules_table(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rfm_code``, ``segment`` and ``rule_no`` from a rules table.

    The rules are resolved against the 25 possible codes first; the 25-row
    result is then broadcast onto the customers with an equi-join.
    """
    mapping = rules_code_map(rules)
    return (scored.withColumn("rfm_code", rfm_code())
            .join(F.broadcast(mapping), "rfm_code", "left"))


def frequency_ranked(kept: DataFrame) -> DataFrame:
    """Add ``frequency_rank``: 1..n by frequency, ties by ascending customer id."""
    return global_rank(kept, "customer_id", coarse="frequency", name="frequency_rank")


def _interpolated(values: dict, n: int, bins: int) -> list[float]:
    out = []
    for j in range(bins + 1):
        pos = Fraction(j * (n - 1), bins)
        lo = int(pos)
        frac = pos - lo
        v_lo = float(values[lo + 1])
        if frac == 0:
            out.append(v_lo)
        else:
            v_hi = float(values[lo + 2])
            out.append(v_lo + float(frac) * (v_hi - v_lo))
    return out


def edge_positions(n: int, bins: int = 5) -> list[int]:
    """1-based ranks needed to interpolate every edge j = 0..bins."""
    need = set()
    for j in range(bins + 1):
        pos = Fraction(j * (n - 1), bins)
        lo = int(pos)
        need.add(lo + 1)
        if pos != lo:
            need.add(lo + 2)
    return sorted(need)


def quintile_edge_table(spark: SparkSession, kept: DataFrame, n: int | None = None,
                        bins: int = 5) -> DataFrame:
    """Edges e0..e5 of recency, monetary and frequency rank, linearly
    interpolated at positions j (n-1) / 5 of the sorted values.

    The frequency rank runs over 1..n, so its edges are 1 + j (n-1) / 5
    without touching the data.
    """
    if n is None:
        n = kept.count()
    cols = ", ".join(f"e{j} double" for j in range(bins + 1))
    schema = f"metric string, {cols}"
    if n == 0:
        return spark.createDataFrame(
            [(m,) + (None,) * (bins + 1) for m in ("recency", "monetary", "frequency_rank")],
            schema)
    need = edge_positions(n, bins)
    hits = select_ranks(kept, {"recency": (F.col("recency"), need),
                               "monetary": (F.col("monetary_exact"), need)},
                        {"recency": n, "monetary": n})
    rec = _interpolated({r: h.value for r, h in hits["recency"].items()}, n, bins)
    mon = _interpolated({r: h.value for r, h in hits["monetary"].items()}, n, bins)
    rank = [1.0 + float(j * (n - 1)) / float(bins) for j in range(bins + 1)]
    return spark.createDataFrame(
        [("recency", *rec), ("monetary", *mon), ("frequency_rank", *rank)], schema)
