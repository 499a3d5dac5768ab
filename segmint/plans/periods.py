"""Figures by calendar month: activity of all customers, and of cohorts that started together.

Both read invoice partials (see :func:`segmint.plans.history.invoice_partials`), so the
lines are scanned once, and a very large customer is one row per invoice and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.session import stable

def _month() -> Column:
    return F.trunc("d", "month")


def monthly_figures(partials: DataFrame) -> DataFrame:
    """One row per month from the first to the last purchase: distinct customers, customers
    who bought for the first time, distinct invoices and exact spend.  Months without
    purchases are there with zeros."""
    months = partials.agg(F.min(_month()).alias("lo"), F.max(_month()).alias("hi")).filter("lo IS NOT NULL").select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    figures = partials.groupBy(_month().alias("month")).agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("invoice").alias("invoices"),
        F.sum("amount").cast("double").alias("monetary"))
    started = partials.groupBy("customer_id").agg(F.min(_month()).alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("new_customers"))
    return months.join(figures, "month", "left").join(started, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "new_customers", "invoices")],
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"))


def cohort_retention(partials: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: the cohort's size, how many of it
    bought in that month, and its exact spend.  Every cohort reaches to the last month with a
    purchase, months in which nobody of it bought included."""
    monthly = partials.groupBy("customer_id", _month().alias("month")).agg(F.sum("amount").alias("amount"))
    dated = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    # One row for each pair of months at most.
    cells = stable(dated.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("amount").cast("double").alias("monetary")))
    last = cells.select(F.max(F.add_months("cohort_month", F.col("months_since")))).scalar()
    grid = cells.filter("months_since = 0").select("cohort_month", F.col("active").alias("customers"), F.explode(F.sequence(
        F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias("months_since"))
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", active.alias("active"), (active / F.col("customers")).alias("retention"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"))
