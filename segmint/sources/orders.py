"""Order tables (line items joined to orders) seen as invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import CANCEL_MARKER


def lines_from_orders(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Map order lines onto the invoice-line columns.

    The invoice is the order key as text, prefixed with the cancellation
    marker for returned lines; the quantity is truncated to an integer and
    the extended price plays the price.  Both inputs are order-sized, so the
    join is a plain shuffle join on the order key; no column but the mapped
    ones is read from either table.
    """
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity",
                         "l_extendedprice", "l_returnflag")
    od = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    joined = li.join(od, li.l_orderkey == od.o_orderkey, "inner")
    key = F.col("o_orderkey").cast("string")
    return joined.select(
        F.when(F.col("l_returnflag") == "R", F.concat(F.lit(CANCEL_MARKER), key))
        .otherwise(key).alias("invoice"),
        F.col("l_partkey").cast("string").alias("description"),
        F.col("l_quantity").try_cast("int").alias("quantity"),
        F.col("o_orderdate").alias("invoice_ts"),
        F.col("l_extendedprice").alias("price"),
        F.col("o_custkey").alias("customer_id"),
    )
