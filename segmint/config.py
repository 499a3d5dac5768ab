"""Defaults shared by the whole package."""

from __future__ import annotations

from dataclasses import dataclass

# Letter whose presence anywhere in an invoice number marks a cancellation.
CANCEL_MARKER = "C"
# Days added to the latest purchase date to get the analysis date.
ANCHOR_OFFSET_DAYS = 2
# Number of quantile bins for the recency, frequency and monetary scores.
SCORE_BINS = 5
# Cluster counts of the manual cost curve and of the automatic elbow search.
MANUAL_K_RANGE = range(1, 30)
AUTO_K_RANGE = range(2, 20)
# Restarts and iteration cap of one k-means fit.
KMEANS_RESTARTS = 10
KMEANS_MAX_ITER = 300


@dataclass(frozen=True)
class Roles:
    """Which input columns play the customer, date, invoice and amount roles.

    ``quantity`` may be ``None`` when ``price`` already holds the line amount.
    """

    customer: str = "customer_id"
    date: str = "invoice_ts"
    invoice: str = "invoice"
    quantity: str | None = "quantity"
    price: str = "price"

    def columns(self) -> list[str]:
        cols = [self.customer, self.date, self.invoice, self.price]
        if self.quantity is not None:
            cols.append(self.quantity)
        return cols


DEFAULT_ROLES = Roles()
