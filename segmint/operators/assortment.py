"""What customers buy together, and which segment prefers which product."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.session import stable

RULE_COLUMNS = ("antecedent array<string>, consequent string, baskets bigint, support double, "
                "confidence double, lift double")


def least_baskets(min_support: float, baskets: int) -> int:
    """The fewest baskets whose share of all reaches ``min_support``."""
    least = max(1, math.floor(min_support * baskets) - 1)
    while least / baskets < min_support:
        least += 1
    return least


def basket_rules(clean: DataFrame, min_support: float = 0.01, invoice: str = "invoice",
                 product: str = "stock_code") -> DataFrame:
    """Association rules of all product sets bought together on at least ``min_support`` of
    the invoices: one row for each product of a set as ``consequent``, the others in
    ascending order as ``antecedent``.

    Repeated lines, quantities and prices don't matter.  The sets are mined by FP-growth,
    which splits the work by product; the measures follow from exact basket counts.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must be above 0 and at most 1, got {min_support!r}")
    spark = clean.sparkSession
    baskets = stable(clean.select(F.col(invoice).cast("string").alias("invoice"), F.col(product).alias("product")).distinct()
                     .groupBy("invoice").agg(F.collect_list("product").alias("items")).select("items"))
    total = baskets.count()
    if not total:
        return spark.createDataFrame([], RULE_COLUMNS)
    # Half a basket below the limit, so that rounding can't move it.
    growth = FPGrowth(itemsCol="items", minSupport=(least_baskets(min_support, total) - 0.5) / total,
                      numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    sets = stable(growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))
    rules = sets.filter(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_except("items", F.array("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("antecedent_baskets"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("consequent_baskets"))
    confidence = F.col("baskets") / F.col("antecedent_baskets")
    return rules.join(before, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(total)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("consequent_baskets") / F.lit(total))).alias("lift"))


def segment_product_affinity(clean: DataFrame, segments: DataFrame, customer: str = "customer_id",
                             product: str = "stock_code") -> DataFrame:
    """Buyers of each product in each segment, their share of the segment, and how that
    compares with the product's share of all segmented customers (``lift``).

    ``segments`` has one row per customer and is read twice.  A customer's lines become one
    row per product first, so neither a very large customer nor a product that everybody
    buys is gathered in one task.
    """
    bought = clean.select(F.col(customer).alias("customer_id"), F.col(product).alias("stock_code")).distinct()
    buyers = bought.join(segments.select("customer_id", "segment"), "customer_id").groupBy("segment", "stock_code").agg(
        F.count(F.lit(1)).alias("buyers"))
    # One row for each segment.
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("members")).withColumn(
        "customers", F.sum("members").over(Window.partitionBy()))
    share = F.col("buyers") / F.col("members")
    overall = F.sum("buyers").over(Window.partitionBy("stock_code")) / F.col("customers")
    return buyers.join(F.broadcast(sizes), "segment").select(
        "segment", "stock_code", "buyers", share.alias("segment_share"), overall.alias("overall_share")).withColumn(
        "lift", F.col("segment_share") / F.col("overall_share"))
