"""From invoice lines to the customer RFM segment table.

``clean -> per-customer metrics -> positive totals -> scores -> segment``.
The per-customer table is made durable once (checkpoint in the shared
checkpoint folder, or persisted) because the quintile selection reads it a
few times; everything before it is one scan and one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import ANCHOR_OFFSET_DAYS, CANCEL_MARKER, DEFAULT_ROLES, Roles
from segmint.functions.columns import calendar_date
from segmint.operators.cleaning import clean_transactions
from segmint.operators.metrics import customer_activity, positive_only, rfm_from_activity
from segmint.operators.scoring import add_scores, add_segment
from segmint.session import stable

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]
SEGMENT_COLUMNS = RFM_COLUMNS + ["recency_score", "frequency_score", "monetary_score",
                                 "segment"]


@dataclass
class KeptCustomers:
    """Customers with a positive total, durable, with their count."""

    table: DataFrame  # customer_id, recency, frequency, monetary, monetary_exact
    n: int


def kept_customers(clean: DataFrame, roles: Roles = DEFAULT_ROLES,
                   amount: str = "total_price",
                   offset_days: int = ANCHOR_OFFSET_DAYS) -> KeptCustomers:
    """Metrics of customers with a positive total.

    The analysis date is fixed over all clean lines before the positive-total
    filter drops anyone.
    """
    return kept_from_activity(customer_activity(clean, roles, amount),
                              offset_days=offset_days)


def kept_from_activity(activity: DataFrame, anchor=None,
                       offset_days: int = ANCHOR_OFFSET_DAYS,
                       durable: bool = False) -> KeptCustomers:
    """Kept customers from a per-customer activity table (customer_id,
    last_date, frequency, monetary_exact).

    The activity of every customer is made durable once (the only pass over
    the lines); the analysis date - latest date plus ``offset_days``, over
    all customers, before the positive-total filter - is read from it as a
    single value, and the kept customers are a filter of it.  Pass
    ``durable=True`` when ``activity`` already reads a written table.
    """
    durable = activity if durable else stable(activity)
    if anchor is None:
        anchor = durable.agg(F.date_add(F.max("last_date"), offset_days)).first()[0]
        anchor = F.lit(anchor).cast("date")
    kept = positive_only(rfm_from_activity(durable, anchor, offset_days))
    return KeptCustomers(kept, kept.count())


def lines_up_to(clean: DataFrame, cutoff, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Clean lines whose calendar date is on or before ``cutoff``."""
    return clean.filter(calendar_date(roles.date) <= F.lit(cutoff).cast("date"))


def segment_kept(kept: KeptCustomers) -> DataFrame:
    """Scores and segment of kept customers (RFM columns, scores, segment)."""
    scored = add_segment(add_scores(kept.table, kept.n))
    return scored.select(*SEGMENT_COLUMNS)


def rfm_segments(lines: DataFrame, roles: Roles = DEFAULT_ROLES,
                 subset: Iterable[str] | None = None, marker: str = CANCEL_MARKER,
                 cutoff=None, output: str | None = None) -> DataFrame:
    """Metrics, quintile scores and segment for every customer with positive spend.

    ``cutoff`` (a date) restricts the input to lines on or before it, giving
    the segments as they stood then.  With ``output`` the table is written
    there as Parquet and read back.
    """
    clean = clean_transactions(lines, roles, subset, marker)
    if cutoff is not None:
        clean = lines_up_to(clean, cutoff, roles)
    result = segment_kept(kept_customers(clean, roles))
    if output is not None:
        result.write.mode("overwrite").parquet(output)
        return lines.sparkSession.read.parquet(output)
    return result
