"""Feature ranges, min-max scaling and rounding of the RFM values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.columns import round_hundredths

RAW = ("recency", "frequency", "monetary")
SCALED = ("recency_n", "frequency_n", "monetary_n")


def feature_ranges(kept: DataFrame, columns: Sequence[str] = RAW) -> DataFrame:
    """One row: ``<c>_min`` and ``<c>_max`` of each column (nulls when empty)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return kept.agg(*aggs)


def range_values(kept: DataFrame, columns: Sequence[str] = RAW) -> dict:
    """``{column: (min, max)}`` from one aggregation (a single row)."""
    row = feature_ranges(kept, columns).first()
    return {c: (row[f"{c}_min"], row[f"{c}_max"]) for c in columns}


def minmax_scale(kept: DataFrame, ranges: dict, columns: Sequence[str] = RAW,
                 names: Sequence[str] = SCALED) -> DataFrame:
    """Add ``(x - min) / (max - min)`` per column, 0.0 where max equals min.

    The minimum maps to exactly 0 and the maximum to exactly 1.  With ranges
    learned on other rows the values may leave [0, 1].
    """
    out = kept
    for c, name in zip(columns, names):
        lo, hi = ranges[c]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            scaled = F.lit(0.0)
        else:
            scaled = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        out = out.withColumn(name, scaled)
    return out


def round_features(df: DataFrame, names: Sequence[str] = SCALED) -> DataFrame:
    """Round scaled features to hundredths from their exact binary value."""
    for name in names:
        df = df.withColumn(name, round_hundredths(F.col(name)))
    return df
