"""Cleaning of invoice lines before customer metrics.

A line is clean when it has no null in any column, its price is not NaN and
its invoice number does not contain the cancellation marker.  Removed lines
are not lost: :func:`quarantined_lines` returns them with the first rule that
removed them, and the two outputs together are exactly the input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import CANCEL_MARKER, DEFAULT_ROLES, Roles
from segmint.functions.columns import (
    has_missing,
    is_cancellation,
    is_complete,
    line_amount,
)

REASON_KEPT = "kept"
REASON_MISSING = "missing_value"
REASON_CANCELLED = "cancellation"
REASONS = (REASON_KEPT, REASON_MISSING, REASON_CANCELLED)


def line_total(lines: DataFrame, roles: Roles = DEFAULT_ROLES,
               name: str = "total_price") -> DataFrame:
    """Add the exact line amount, quantity times price, as ``decimal(22,2)``."""
    return lines.withColumn(name, line_amount(roles.quantity, roles.price))


def drop_incomplete(lines: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep lines with no null (and no NaN float) in any column of ``subset``.

    By default every column counts, including ones no later step reads.
    """
    return lines.filter(is_complete(lines, subset))


def drop_cancellations(lines: DataFrame, invoice: str = "invoice",
                       marker: str = CANCEL_MARKER) -> DataFrame:
    """Drop lines whose invoice contains ``marker``; nothing is netted."""
    return lines.filter(~is_cancellation(invoice, marker))


def clean_transactions(lines: DataFrame, roles: Roles = DEFAULT_ROLES,
                       subset: Iterable[str] | None = None,
                       marker: str = CANCEL_MARKER) -> DataFrame:
    """Line amount, then the completeness and cancellation filters.

    The filters are evaluated on the input columns, so Catalyst pushes the
    null tests into the scan; the amount is computed only for kept rows.
    """
    kept = drop_cancellations(drop_incomplete(lines, subset), roles.invoice, marker)
    return line_total(kept, roles)


def _reason(lines: DataFrame, roles: Roles, subset, marker):
    return (F.when(has_missing(lines, subset), F.lit(REASON_MISSING))
            .when(is_cancellation(roles.invoice, marker), F.lit(REASON_CANCELLED))
            .otherwise(F.lit(REASON_KEPT)))


def quarantined_lines(lines: DataFrame, roles: Roles = DEFAULT_ROLES,
                      subset: Iterable[str] | None = None,
                      marker: str = CANCEL_MARKER) -> DataFrame:
    """Every line cleaning removes, with ``reason`` the first rule that did."""
    tagged = lines.withColumn("reason", _reason(lines, roles, subset, marker))
    return tagged.filter(F.col("reason") != REASON_KEPT)


def line_quality_report(lines: DataFrame, roles: Roles = DEFAULT_ROLES,
                        subset: Iterable[str] | None = None,
                        marker: str = CANCEL_MARKER) -> DataFrame:
    """Lines and distinct customers per outcome: kept, missing_value, cancellation.

    All three outcomes are always present.  The counts are one grouped
    aggregation; the fixed list of outcomes is a three-row literal joined to
    the three-row result.
    """
    spark = lines.sparkSession
    tagged = lines.select(_reason(lines, roles, subset, marker).alias("reason"),
                          F.col(roles.customer).alias("_cust"))
    counts = tagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("_cust").alias("customers"))
    outcomes = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return (outcomes.join(F.broadcast(counts), "reason", "left")
            .select("reason",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))
