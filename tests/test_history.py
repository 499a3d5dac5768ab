"""Month-end history: a rerun replaces a month's rows and nothing else."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from segmint import jobs
from segmint.plans.history import build_history, segments_as_of
from segmint.operators.cleaning import clean_transactions

from sqlcheck import rows_of


def test_rerun_replaces_one_month(spark, root, scratch):
    lines = jobs.lines(spark, os.path.join(root, "sf0.001"))
    history = os.path.join(scratch, "history")
    months = [dt.date(2024, 5, 31), dt.date(2024, 6, 30)]
    build_history(spark, lines, history, months)
    before = spark.read.parquet(history).select("as_of", "customer_id", "recency", "frequency",
                                                "monetary", "recency_score", "frequency_score",
                                                "monetary_score", "segment")
    may = rows_of(before.filter(F.col("as_of") == dt.date(2024, 5, 31)).toPandas())[0]
    # rerun June on fewer customers: dropped customers must disappear
    fewer = lines.filter(F.col("customer_id") % 2 == 0)
    out = build_history(spark, fewer, history, [dt.date(2024, 6, 30)])
    june = out.filter(F.col("as_of") == dt.date(2024, 6, 30)).toPandas()
    want = segments_as_of(clean_transactions(fewer), "2024-06-30").toPandas()
    assert rows_of(june)[0] == rows_of(want)[0]
    assert rows_of(out.filter(F.col("as_of") == dt.date(2024, 5, 31)).toPandas())[0] == may
