"""Approximate variants for very large customer bases.

They trade exactness at quantile edges (and in distinct counts) for fewer
passes: each edge comes from one mergeable quantile sketch instead of the
exact selection rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import DEFAULT_ROLES, Roles
from segmint.operators.order_stats import count_above, count_above_pairs, quintile_ranks

# Quantile sketch accuracy: rank error about n / ACCURACY (0.01 n needs 100).
ACCURACY = 10_000
# Theta sketch size, 2^12 entries: exact up to 4,096 distinct values,
# about 1.6% relative standard error beyond.
THETA_LG_ENTRIES = 12


def approx_customer_frequency(clean: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Distinct invoices per customer from Theta sketches.

    One aggregation: each task builds a bounded sketch per customer and only
    sketches cross the shuffle, however many lines a customer has.  Below
    the sketch size every hashed invoice is kept, so counts up to 4,096 are
    exact (up to 64-bit hash collisions); larger counts are estimates.
    """
    return clean.groupBy(F.col(roles.customer).alias("customer_id")).agg(
        F.greatest(F.lit(1), F.theta_sketch_estimate(
            F.theta_sketch_agg(F.col(roles.invoice).cast("string"), THETA_LG_ENTRIES)))
        .cast("bigint").alias("frequency"))


def approx_edges(kept: DataFrame, n: int, bins: int = 5) -> dict:
    """Approximate inner edges of recency, monetary and the frequency rank.

    An edge that falls between two ranks is interpolated from both."""
    places = [divmod(j * (n - 1), bins) for j in range(1, bins)]
    fracs = [(min(below + step, n - 1) + 0.5) / n for below, _ in places for step in (0, 1)]
    row = kept.agg(
        F.percentile_approx("recency", fracs, ACCURACY).alias("r"),
        F.percentile_approx("monetary_exact", fracs, ACCURACY).alias("m"),
        F.percentile_approx("frequency", [(r - 0.5) / n for r in quintile_ranks(n, bins)],
                            ACCURACY).alias("f"),
        F.min("recency").alias("rmin"), F.max("recency").alias("rmax"),
        F.min("monetary_exact").alias("mmin"), F.max("monetary_exact").alias("mmax"),
    ).first()

    def between(found: list) -> list:
        return [low + (high - low) * part / bins
                for low, high, (_, part) in zip(found[::2], found[1::2], places)]

    return {"recency": between(row["r"]), "monetary": between(row["m"]),
            "frequency_value": list(row["f"]),
            "recency_range": (row["rmin"], row["rmax"]),
            "monetary_range": (row["mmin"], row["mmax"])}


def approx_frequency_edges(kept: DataFrame, n: int, freq_values: list, bins: int = 5) -> list:
    """(frequency, customer id) pairs near each edge rank of the frequency order."""
    ranks = quintile_ranks(n, bins)
    distinct = sorted(set(freq_values))
    counts = kept.agg(*[F.count(F.when(F.col("frequency") < F.lit(f), 1)).alias(f"l{i}")
                        for i, f in enumerate(distinct)],
                      *[F.count(F.when(F.col("frequency") == F.lit(f), 1)).alias(f"e{i}")
                        for i, f in enumerate(distinct)]).first()
    wants = []
    for r, f in zip(ranks, freq_values):
        i = distinct.index(f)
        less, eq = counts[f"l{i}"], counts[f"e{i}"]
        offset = min(max(r - less, 1), max(eq, 1))
        wants.append((f, (offset - 0.5) / max(eq, 1)))
    aggs = [F.percentile_approx(F.when(F.col("frequency") == F.lit(f), F.col("customer_id")),
                                [q], ACCURACY).alias(f"q{i}") for i, (f, q) in enumerate(wants)]
    row = kept.agg(*aggs).first()
    return [(f, (row[f"q{i}"] or [None])[0]) for i, (f, _q) in enumerate(wants)]


def approx_scores(kept: DataFrame, n: int | None = None, bins: int = 5) -> DataFrame:
    """Quintile scores against approximate edges."""
    if n is None:
        n = kept.count()
    if n == 0:
        return (kept.withColumn("recency_score", F.lit(None).cast("int"))
                .withColumn("frequency_score", F.lit(None).cast("int"))
                .withColumn("monetary_score", F.lit(None).cast("int")))
    e = approx_edges(kept, n, bins)
    fpairs = approx_frequency_edges(kept, n, e["frequency_value"], bins)
    return (kept
            .withColumn("recency_score",
                        (F.lit(bins) - count_above(F.col("recency"), e["recency"])).cast("int"))
            .withColumn("frequency_score",
                        (F.lit(1) + count_above_pairs(F.col("frequency"), F.col("customer_id"),
                                                      fpairs)).cast("int"))
            .withColumn("monetary_score",
                        (F.lit(1) + count_above(F.col("monetary_exact"), e["monetary"])).cast("int")))


def approx_edge_table(spark: SparkSession, kept: DataFrame, n: int | None = None,
                      bins: int = 5) -> DataFrame:
    """Approximate e0..e5 of recency, monetary and frequency rank (e0, e5 exact)."""
    if n is None:
        n = kept.count()
    cols = ", ".join(f"e{j} double" for j in range(bins + 1))
    schema = f"metric string, {cols}"
    if n == 0:
        return spark.createDataFrame(
            [(m,) + (None,) * (bins + 1) for m in ("recency", "monetary", "frequency_rank")],
            schema)
    e = approx_edges(kept, n, bins)
    rec = [float(e["recency_range"][0]), *[float(v) for v in e["recency"]],
           float(e["recency_range"][1])]
    mon = [float(e["monetary_range"][0]), *[float(v) for v in e["monetary"]],
           float(e["monetary_range"][1])]
    rank = [1.0 + float(j * (n - 1)) / float(bins) for j in range(bins + 1)]
    return spark.createDataFrame(
        [("recency", *rec), ("monetary", *mon), ("frequency_rank", *rank)], schema)
