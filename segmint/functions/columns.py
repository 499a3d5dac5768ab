"""Column expressions for invoice lines: amounts, completeness, cancellations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.config import CANCEL_MARKER

# Exact type of one line amount and of a sum of line amounts.
AMOUNT_TYPE = "decimal(22,2)"


def exact_price(price: str) -> Column:
    """A unit price read at its value to the cent; null for null or NaN.

    Prices carry at most two decimals, so the decimal cast of the double's
    shortest representation is the exact price (a value that no decimal can
    hold, such as an infinity, also becomes null rather than failing the job).
    """
    p = F.col(price)
    return F.when(~F.isnan(p), p.try_cast("decimal(18,2)"))


def line_amount(quantity: str | None, price: str) -> Column:
    """Quantity times price as an exact ``decimal(22,2)``.

    With ``quantity=None`` the price column already holds the amount.
    """
    p = exact_price(price)
    if quantity is None:
        return p.cast(AMOUNT_TYPE)
    return (F.col(quantity).cast("decimal(10,0)") * p).cast(AMOUNT_TYPE)


def has_missing(df: DataFrame, subset: Iterable[str] | None = None) -> Column:
    """True when a row has a null in any (``subset``) column or a NaN float.

    Written as plain null tests so that the negation is pushed into the
    Parquet scan as ``IsNotNull`` filters.
    """
    names = list(subset) if subset is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts: list[Column] = []
    for name in names:
        c = F.col(name)
        parts.append(c.isNull())
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            parts.append(F.isnan(c))
    out = F.lit(False)
    for p in parts:
        out = out | p
    return out


def is_complete(df: DataFrame, subset: Iterable[str] | None = None) -> Column:
    """Negation of :func:`has_missing`, as a conjunction of ``IsNotNull`` tests."""
    names = list(subset) if subset is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    out = F.lit(True)
    for name in names:
        c = F.col(name)
        out = out & c.isNotNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            out = out & ~F.isnan(c)
    return out


def is_cancellation(invoice: str, marker: str = CANCEL_MARKER) -> Column:
    """True when the invoice text contains ``marker`` (case-sensitive).

    A null invoice is not a cancellation.
    """
    return F.coalesce(F.col(invoice).cast("string").contains(marker), F.lit(False))


def calendar_date(ts: str) -> Column:
    """The calendar date of a timestamp as written (no time-zone shift)."""
    return F.to_date(F.col(ts))


def round_hundredths(c: Column) -> Column:
    """Round a double to two decimals from its exact binary value.

    ``format_number`` rounds the exact binary expansion half-to-even, as
    Python's ``round(x, 2)`` does, where ``round``/``bround`` would first go
    through the shortest decimal text (so 0.025 would become 0.02, not 0.03).
    """
    return F.regexp_replace(F.format_number(c, 2), ",", "").cast("double")
