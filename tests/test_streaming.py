"""Streaming jobs give the batch answers and resume without repeats."""

from __future__ import annotations

import os
import shutil

import pytest

from segmint.operators.cleaning import clean_transactions
from segmint.operators.metrics import rfm_metrics
from segmint.plans.rfm import rfm_segments
from segmint.sources import read_invoice_lines
from segmint.streaming import clean_lines_stream, current_metrics, current_segments, rfm_state_stream

from sqlcheck import rows_of


def _landing(root, scratch):
    """A landing folder holding the small line table as two files."""
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    shutil.copy(os.path.join(root, "sf0.001", "invoice_lines.parquet"),
                os.path.join(land, "part-1.parquet"))
    return land


def test_stream_matches_batch_and_resumes(spark, root, scratch):
    land = _landing(root, scratch)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    rfm_state_stream(spark, land, state, ckpt, compact_every=1)
    # a second file arrives: the same lines again (repeated rows all count)
    shutil.copy(os.path.join(land, "part-1.parquet"), os.path.join(land, "part-2.parquet"))
    rfm_state_stream(spark, land, state, ckpt, compact_every=1)
    assert any(name.startswith("compact=") for name in os.listdir(state))
    # a third file after the compaction is read on top of it
    shutil.copy(os.path.join(land, "part-1.parquet"), os.path.join(land, "part-3.parquet"))
    rfm_state_stream(spark, land, state, ckpt, compact_every=0)
    rfm_state_stream(spark, land, state, ckpt)   # nothing new: no change
    lines = read_invoice_lines(spark, land)
    want = rfm_metrics(clean_transactions(lines)).toPandas()
    got = current_metrics(spark, state).toPandas()
    assert rows_of(got)[0] == rows_of(want)[0]
    seg_want = rfm_segments(lines).toPandas()
    seg_got = current_segments(spark, state).toPandas()
    assert rows_of(seg_got)[0] == rows_of(seg_want)[0]


def test_clean_stream_splits_lines(spark, root, scratch):
    land = _landing(root, scratch)
    kept, quarantine = os.path.join(scratch, "kept"), os.path.join(scratch, "q")
    ckpt = os.path.join(scratch, "ckpt")
    clean_lines_stream(spark, land, kept, quarantine, ckpt)
    clean_lines_stream(spark, land, kept, quarantine, ckpt)
    total = read_invoice_lines(spark, land).count()
    k = spark.read.parquet(kept).count()
    q = spark.read.parquet(quarantine).count()
    assert k + q == total
    assert k == clean_transactions(read_invoice_lines(spark, land)).count()
