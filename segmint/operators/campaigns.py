"""Control groups for campaigns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.session import stable

#: A customer's draw is a 64-bit number; its upper bits say in which of 65,536 bins it lies.
BIN_SHIFT = 48


def hold_back(segments: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """``customer_id``, ``segment`` and ``control``: true for the customers who get no campaign.

    Of a segment's m customers exactly ``share`` * m are held back, rounded to a whole
    number, halves up: those with the lowest draws, a hash of seed and id.  The last of them
    is found through counts by bins of draws, so no segment is sorted as a whole.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, got {share!r}")
    drawn = stable(segments.select("customer_id", "segment", F.xxhash64(F.lit(seed), "customer_id").alias("draw")))
    binned = drawn.withColumn("bin", F.shiftright("draw", BIN_SHIFT))
    bins = binned.groupBy("segment", "bin").agg(F.count(F.lit(1)).alias("n"))
    segment = Window.partitionBy("segment")
    wanted = F.floor(F.lit(Decimal(str(share))) * F.sum("n").over(segment) + F.lit(Decimal("0.5")))
    before = F.sum("n").over(segment.orderBy("bin")) - F.col("n")
    edges = bins.withColumn("left", wanted - before).filter("left BETWEEN 1 AND n").select("segment", "bin", "left")
    # One row for each segment, as is the row of the last customer held back.
    ranked = binned.join(F.broadcast(edges), ["segment", "bin"]).select(
        "segment", "left", F.struct("draw", "customer_id").alias("last")).withColumn(
        "rank", F.row_number().over(segment.orderBy("last")))
    last = ranked.filter("rank = left").select("segment", "last")
    return drawn.join(F.broadcast(last), "segment", "left").select(
        "customer_id", "segment", F.coalesce(F.struct("draw", "customer_id") <= F.col("last"), F.lit(False)).alias("control"))
