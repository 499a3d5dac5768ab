"""Results do not depend on row order or partitioning of the input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from segmint import jobs
from segmint.plans.rfm import rfm_segments
from segmint.plans.segmentation import run_segmentation

from sqlcheck import rows_of


def shuffled(lines, parts: int):
    return lines.withColumn("_r", F.rand(11)).repartition(parts).sortWithinPartitions("_r") \
        .drop("_r")


def test_segments_ignore_order_and_partitions(spark, root):
    lines = jobs.lines(spark, os.path.join(root, "odd"))
    base = rows_of(rfm_segments(lines).toPandas())[0]
    for parts in (1, 7):
        assert rows_of(rfm_segments(shuffled(lines, parts)).toPandas())[0] == base


def test_whole_job_ignores_order_and_partitions(spark, root):
    lines = jobs.lines(spark, os.path.join(root, "sf0.001"))
    first = run_segmentation(spark, lines, "auto").result.toPandas()
    second = run_segmentation(spark, shuffled(lines, 5), "auto").result.toPandas()
    assert rows_of(first)[0] == rows_of(second)[0]
