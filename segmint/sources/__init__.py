"""Readers that turn stored tables into invoice lines."""

from segmint.sources.transactions import (
    INVOICE_LINE_SCHEMA,
    read_invoice_lines,
    bind_roles,
)
from segmint.sources.orders import lines_from_orders
from segmint.sources.events import purchases_from_events

__all__ = [
    "INVOICE_LINE_SCHEMA",
    "read_invoice_lines",
    "bind_roles",
    "lines_from_orders",
    "purchases_from_events",
]
