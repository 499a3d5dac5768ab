"""Summaries of the segmentation for the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.segments import SEGMENT_NAMES

METRICS = ("recency", "frequency", "monetary")


def exact_mean(metric: str):
    """Mean of a metric that does not depend on summation order.

    Recency and frequency are integers, whose sums are exact.  Monetary
    values are whole cents held as doubles: they are summed as decimals and
    converted once, then divided by the count.
    """
    if metric == "monetary":
        total = F.sum(F.col(metric).cast("decimal(32,2)")).cast("double")
        return total / F.count(F.col(metric))
    return F.avg(F.col(metric))


def cluster_segment_profile(seg: DataFrame) -> DataFrame:
    """Mean and count of raw recency, frequency and monetary per occurring
    (cluster, segment) pair."""
    aggs = []
    for m in METRICS:
        aggs += [exact_mean(m).alias(f"{m}_mean"), F.count(m).alias(f"{m}_count")]
    return seg.groupBy("cluster", "segment").agg(*aggs)


def cluster_profile(seg: DataFrame) -> DataFrame:
    """Per cluster: size, mean raw metrics and the most common segment (ties
    to the alphabetically first name).

    The segment counts come from a (cluster, segment) grouping, so the
    dominant segment is picked among at most clusters x 10 rows.
    """
    pair = seg.groupBy("cluster", "segment").agg(F.count(F.lit(1)).alias("_n"))
    top = pair.groupBy("cluster").agg(
        F.min(F.struct(-F.col("_n"), F.col("segment"))).alias("_top"))
    sizes = seg.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[exact_mean(m).alias(f"avg_{m}") for m in METRICS])
    return (sizes.join(top, "cluster")
            .select("cluster", "customers", "avg_recency", "avg_frequency", "avg_monetary",
                    F.col("_top.segment").alias("top_segment")))


def segment_distribution(seg: DataFrame) -> DataFrame:
    """Customers, share and mean metrics for each of the ten segment names,
    present even when empty."""
    spark = seg.sparkSession
    names = spark.createDataFrame([(s,) for s in SEGMENT_NAMES], "segment string")
    stats = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *[exact_mean(m).alias(f"avg_{m}") for m in METRICS])
    total = seg.select(F.count(F.lit(1))).scalar()
    return (names.join(F.broadcast(stats), "segment", "left")
            .select("segment",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.when(total > 0, F.coalesce("customers", F.lit(0)) / total)
                    .alias("share"),
                    "avg_recency", "avg_frequency", "avg_monetary"))


def top_customers_per_segment(seg: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers of each segment (ties by customer id).

    A segment can hold a large share of all customers.  Spark plans a
    row-number filter of this form as a group limit: each partition first
    keeps its own best ``n`` per segment, so at most partitions x ``n`` rows
    per segment cross the shuffle, however large the segment.
    """
    order = [F.col("monetary").desc(), F.col("customer_id").asc()]
    return (seg.withColumn("position", F.row_number().over(
        Window.partitionBy("segment").orderBy(*order)))
            .filter(F.col("position") <= n)
            .select("segment", F.col("position").cast("int"), "customer_id", "recency",
                    "frequency", "monetary"))


def home_country(clean: DataFrame, customer: str = "customer_id",
                 country: str = "country") -> DataFrame:
    """Each customer's country: the one on most of their clean lines (ties
    to the alphabetically first).  Counted per (customer, country) first, so
    a very large customer is a handful of rows by the time they meet."""
    per = (clean.groupBy(F.col(customer).alias("customer_id"), F.col(country).alias("country"))
           .agg(F.count(F.lit(1)).alias("_n")))
    return per.groupBy("customer_id").agg(
        F.min(F.struct(-F.col("_n"), F.col("country"))).alias("_best")) \
        .select("customer_id", F.col("_best.country").alias("country"))


def segment_country_mix(seg: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers and exact total spend per (home country, segment)."""
    joined = seg.join(home_country(clean), "customer_id", "inner")
    return joined.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary").cast("decimal(32,2)")).cast("double").alias("monetary"))


def centroids_in_raw_units(centers, ranges: dict, metrics=METRICS):
    """Cluster centres mapped back from [0, 1] to raw recency, frequency and
    monetary (a constant metric maps to its single value)."""
    rows = []
    for i, c in enumerate(centers):
        vals = []
        for j, m in enumerate(metrics):
            lo, hi = ranges[m]
            lo, hi = float(lo), float(hi)
            vals.append(lo + float(c[j]) * (hi - lo))
        rows.append((i, *vals))
    return rows
