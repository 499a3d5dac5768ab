"""Segmentations that replace an earlier one: clusters keep their numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.plans.history import kept_as_of
from segmint.plans.segmentation import OUTPUT_COLUMNS, segment_and_cluster
from segmint.session import stable


def best_matching(gain: np.ndarray) -> list[int]:
    """For each column of a square matrix of whole numbers, the row that it gets when the
    sum of the chosen cells is highest and every row is used once.

    Rows are added one by one.  Each takes a column along the cheapest chain of swaps,
    found on costs reduced by a price for every row and column (the Hungarian method).
    """
    size = len(gain)
    cost = gain.max(initial=0) - gain
    row_price, column_price = np.zeros(size, np.int64), np.zeros(size, np.int64)
    holder = np.full(size, -1)
    for new in range(size):
        reach = np.full(size, np.iinfo(np.int64).max)
        before, done = np.full(size, -1), np.zeros(size, bool)
        row, column, paid = new, -1, 0
        while row >= 0:
            through = paid + cost[row] - row_price[row] - column_price
            shorter = ~done & (through < reach)
            reach[shorter], before[shorter] = through[shorter], column
            column = int(np.where(done, np.iinfo(np.int64).max, reach).argmin())
            paid, done[column], row = reach[column], True, holder[column]
        row_price[new] += paid
        moved = done.copy()
        moved[column] = False
        row_price[holder[moved]] += paid - reach[moved]
        column_price[moved] -= paid - reach[moved]
        while column >= 0:
            earlier = before[column]
            holder[column] = holder[earlier] if earlier >= 0 else new
            column = earlier
    return holder.tolist()


def kept_numbers(pairs: list[tuple[int, int, int]], earlier: int, now: int) -> list[int]:
    """The number that each of ``now`` new clusters gets, so that most customers keep theirs.

    ``pairs`` has earlier cluster, new cluster and customers in both.  With more clusters
    than before the others get the numbers that follow.
    """
    gain = np.zeros((max(earlier, now),) * 2, np.int64)
    for old, new, customers in pairs:
        gain[old, new] = customers
    return best_matching(gain)[:now]


def refresh_segmentation(spark: SparkSession, partials: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """The segmentation over all invoice partials, its clusters numbered as in the
    segmentation at ``cutoff``; and each customer's segment and cluster in both.

    A cluster takes over the number of an earlier one so that, of all renumberings, this one
    leaves the most customers in a cluster of the same number.
    """
    runs = [segment_and_cluster(spark, kept_as_of(partials, day)) for day in (cutoff, "9999-12-31")]
    before, now = (stable(run.result) for run in runs)
    both = stable(before.select("customer_id", F.col("segment").alias("previous_segment"), F.col("cluster").alias("previous_cluster"))
                  .join(now.select("customer_id", "segment", "cluster"), "customer_id", "full_outer"))
    met = both.filter("previous_cluster IS NOT NULL AND cluster IS NOT NULL").groupBy("previous_cluster", "cluster").count()
    numbers = kept_numbers([tuple(row) for row in met.collect()], runs[0].k, runs[1].k)
    renumbered = F.element_at(F.array(*map(F.lit, numbers or [0])), F.col("cluster") + 1).cast("int")
    return (now.withColumn("cluster", renumbered).select(*OUTPUT_COLUMNS),
            both.select("customer_id", "previous_segment", "segment", "previous_cluster", renumbered.alias("cluster")))
