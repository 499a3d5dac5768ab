"""Cancelled units set against the purchases that they reverse.

A customer's units of one product form a stack: purchases lay units on it, and a
cancellation takes them off from the top, the latest ones first.  How high the stack is
after each event follows from running sums and minima; what a purchase keeps is what the
later lows of the stack leave of its units.  The running figures are built within each
month and carried over the months, so a product that one customer buys without end
is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.columns import AMOUNT_TYPE, exact_price, is_cancellation, is_complete
from segmint.operators.cleaning import clean_transactions
from segmint.session import stable

STACK = ["customer_id", "stock_code"]
PURCHASE = [*STACK, "invoice_ts", "price", "invoice"]


def _taken_units(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """``cancelled`` units of each purchase that lost any."""
    month = [*STACK, "month"]
    order = ["invoice_ts", "returned", "price", "invoice"]
    ahead = Window.partitionBy(*month).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*month).orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*STACK).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*STACK).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)

    laid = purchases.filter("quantity > 0").join(returns, STACK, "left_semi").select(
        *PURCHASE, F.lit(False).alias("returned"), F.col("quantity").alias("units"))
    events = stable(laid.unionByName(returns, allowMissingColumns=True)
                    .withColumn("month", F.trunc("invoice_ts", "month"))
                    .withColumn("total", F.sum("units").over(ahead)).withColumn("lowest", F.min("total").over(ahead)))
    months = (events.groupBy(*month).agg(F.sum("units").alias("units"), F.min("total").alias("low"))
              .withColumn("start", F.coalesce(F.sum("units").over(earlier), F.lit(0)))
              .withColumn("floor", F.min(F.col("start") + F.col("low")).over(earlier)).select(*month, "start", "floor"))
    # Units that find no purchase take nothing, so the stack is never lower than empty.
    heights = stable(events.join(months, month).withColumn("height", F.col("start") + F.col("total") - F.least(
        F.lit(0), "floor", F.col("start") + F.col("lowest"))).drop("start", "floor", "total", "lowest"))
    lows = heights.groupBy(*month).agg(F.min("height").alias("low")).select(*month, F.min("low").over(later).alias("later"))
    left = F.least(F.min("height").over(back), "later") - (F.col("height") - F.col("units"))
    return (heights.join(lows, month).withColumn("cancelled", F.col("units") - F.greatest(left, F.lit(0)))
            .filter("NOT returned AND cancelled > 0").select(*PURCHASE, "cancelled"))


def net_sales(lines: DataFrame) -> DataFrame:
    """One row per customer, invoice, time, product and price of the clean lines: units
    bought, units ``cancelled`` later, and ``net_amount``, the exact value of the rest.

    A cancelled line has a negative quantity and takes units from purchases of the same
    customer and product that are not later than itself: the latest first, then the highest
    price, then the highest invoice.  It takes no more than there is.  Lines with a
    missing value play no part, and cancelled lines' prices don't matter.
    """
    purchases = stable(clean_transactions(lines).groupBy(*PURCHASE).agg(F.sum("quantity").alias("quantity")))
    returns = lines.filter(is_complete(lines) & is_cancellation("invoice") & (F.col("quantity") < 0)).groupBy(
        *STACK, "invoice_ts").agg(F.sum("quantity").alias("units")).withColumn("returned", F.lit(True))
    kept = F.col("quantity") - F.col("cancelled")
    return purchases.join(_taken_units(purchases, stable(returns)), PURCHASE, "left").withColumn(
        "cancelled", F.coalesce("cancelled", F.lit(0))).select(
        "customer_id", "invoice", "invoice_ts", "stock_code", "price", "quantity", "cancelled",
        (kept.cast("decimal(19,0)") * exact_price("price")).cast(AMOUNT_TYPE).alias("net_amount"))
