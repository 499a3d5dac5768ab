"""Per-customer recency, frequency and monetary value.

All three metrics come from one grouping of the clean lines by customer.
The distinct invoice count is exact: Spark plans it as a partial aggregation
on (customer, invoice) followed by one on customer, so the lines of a very
large customer are spread over all tasks by invoice before they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.config import ANCHOR_OFFSET_DAYS, DEFAULT_ROLES, Roles
from segmint.functions.columns import calendar_date


def invoice_date(lines: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Invoice, timestamp and its calendar date (time of day discarded)."""
    return lines.select(roles.invoice, roles.date,
                        calendar_date(roles.date).alias("invoice_date"))


def customer_activity(clean: DataFrame, roles: Roles = DEFAULT_ROLES,
                      amount: str = "total_price") -> DataFrame:
    """One row per customer: last purchase date, distinct invoices, exact spend.

    ``monetary_exact`` keeps the decimal sum so that later comparisons (the
    positive-total filter, quintile edges) are exact.
    """
    return clean.groupBy(F.col(roles.customer).alias("customer_id")).agg(
        F.max(calendar_date(roles.date)).alias("last_date"),
        F.countDistinct(F.col(roles.invoice).cast("string")).alias("frequency"),
        F.sum(amount).alias("monetary_exact"),
    )


def anchor_date(activity: DataFrame, offset_days: int = ANCHOR_OFFSET_DAYS) -> Column:
    """Analysis date: the latest purchase date plus ``offset_days``, as a scalar
    subquery (computed once, then used as a constant)."""
    return activity.select(F.date_add(F.max("last_date"), offset_days)).scalar()


def rfm_from_activity(activity: DataFrame, anchor: Column | None = None,
                      offset_days: int = ANCHOR_OFFSET_DAYS) -> DataFrame:
    """Recency against the analysis date, plus frequency and monetary value."""
    if anchor is None:
        anchor = anchor_date(activity, offset_days)
    return activity.select(
        "customer_id",
        F.datediff(anchor, F.col("last_date")).cast("int").alias("recency"),
        "frequency",
        F.col("monetary_exact").cast("double").alias("monetary"),
        "monetary_exact",
    )


def rfm_metrics(clean: DataFrame, roles: Roles = DEFAULT_ROLES,
                amount: str = "total_price",
                offset_days: int = ANCHOR_OFFSET_DAYS) -> DataFrame:
    """Recency, frequency and monetary value per customer, any total sign.

    The grouped table is made durable once; the analysis date is read from
    it as a single value, so the lines are scanned once.
    """
    from segmint.session import stable

    activity = stable(customer_activity(clean, roles, amount))
    anchor = activity.agg(F.date_add(F.max("last_date"), offset_days)).first()[0]
    return rfm_from_activity(activity, anchor=F.lit(anchor).cast("date"),
                             offset_days=offset_days).drop("monetary_exact")


def positive_only(rfm: DataFrame) -> DataFrame:
    """Customers whose exact total spend is strictly positive."""
    return rfm.filter(F.col("monetary_exact") > 0)


def analysis_date(clean: DataFrame, roles: Roles = DEFAULT_ROLES,
                  offset_days: int = ANCHOR_OFFSET_DAYS) -> DataFrame:
    """One row: the latest clean purchase date and the analysis date after it."""
    return clean.agg(F.max(calendar_date(roles.date)).alias("last_date")).select(
        "last_date", F.date_add("last_date", offset_days).alias("analysis_date"))


def late_arrivals(lines: DataFrame, date: str = "invoice_ts",
                  arrival: str = "ingested_at", late_hours: int = 24) -> DataFrame:
    """Per invoice day: lines, lines arriving over ``late_hours`` late, worst delay.

    The delay is measured in microseconds between the two wall-clock
    timestamps and reported in hours.
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col(date), F.col(arrival))
    return (lines.filter(F.col(date).isNotNull() & F.col(arrival).isNotNull())
            .groupBy(calendar_date(date).alias("invoice_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(delay_us > late_hours * 3_600_000_000, 1)).alias("late_lines"),
                 (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours")))
