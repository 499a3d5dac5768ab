"""CSV export of the segmentation for spreadsheet and dashboard users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header of the leading row-number column: blank, as spreadsheet exports of
# an indexed table have it.
INDEX_HEADER = ""


def export_csv(df: DataFrame, path: str, order_by: str = "customer_id",
               index: str = "row_index") -> None:
    """Write ``df`` as header CSV part files in ``order_by`` order, replacing
    whatever the folder held.

    The global sort range-partitions the rows, so part files read in name
    order list the rows in ascending ``order_by``; each part carries the
    header.  ``index`` is written under a blank header.
    """
    out = df.orderBy(order_by)
    if index in df.columns:
        out = out.withColumnRenamed(index, INDEX_HEADER)
    (out.write.mode("overwrite").option("header", True)
     .option("emptyValue", "").csv(path))


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType,
                      index: str = "row_index") -> DataFrame:
    """Read an export back with the given schema (first column = ``index``)."""
    raw = spark.read.option("header", True).schema(schema).csv(path)
    return raw.withColumn(index, F.col(index).cast("bigint")) if index in raw.columns else raw
