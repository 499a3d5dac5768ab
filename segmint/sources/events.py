"""Purchase events of an event log, as transactions with other column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import Roles

# Roles of the event log: the user buys, the event id is the invoice and the
# event value is the whole amount (there is no quantity).
EVENT_ROLES = Roles(customer="user_id", date="ts", invoice="event_id",
                    quantity=None, price="value")


def purchases_from_events(events: DataFrame, purchase_type: str = "purchase") -> DataFrame:
    """Events whose type is exactly ``purchase_type`` (case and blanks matter)."""
    return (events.filter(F.col("event_type") == F.lit(purchase_type))
            .select("event_id", "ts", "user_id", "value"))
