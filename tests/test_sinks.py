"""Publishing replaces whole versions; CSV export is ordered with a header."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import types as T

from segmint.sinks.export import export_csv, read_exported_csv


def test_csv_export_header_and_order(spark, scratch):
    path = os.path.join(scratch, "csv")
    rows = [(i, cid, float(cid) / 7) for i, cid in enumerate([5, 9, 1000, 12, 3])]
    df = spark.createDataFrame(rows, "row_index long, customer_id long, monetary double") \
        .repartition(3)
    export_csv(df, path)
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    listed = []
    for p in parts:
        with open(p) as fh:
            lines = fh.read().splitlines()
        if lines:
            assert lines[0] == ",customer_id,monetary"
            listed += [int(line.split(",")[1]) for line in lines[1:]]
    assert listed == sorted(listed) == [3, 5, 9, 12, 1000]
    schema = T.StructType([T.StructField("row_index", T.LongType()),
                           T.StructField("customer_id", T.LongType()),
                           T.StructField("monetary", T.DoubleType())])
    back = read_exported_csv(spark, path, schema).collect()
    assert sorted(r["customer_id"] for r in back) == [3, 5, 9, 12, 1000]
    export_csv(df.limit(2), path)
    assert read_exported_csv(spark, path, schema).count() == 2


def test_segmentation_export_header_and_order(spark, root):
    from segmint import jobs

    data = os.path.join(root, "sf0.001")
    back = jobs.export_csv(spark, data)
    folder = jobs.output_dir(spark, "export", data)
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    ids = []
    for p in parts:
        with open(p) as fh:
            lines = fh.read().splitlines()
        if lines:
            assert lines[0] == (",customer_id,recency,frequency,monetary,segment,"
                                "recency_n,frequency_n,monetary_n,cluster")
            ids += [int(line.split(",")[1]) for line in lines[1:]]
    assert ids == sorted(ids) and len(ids) == back.count()
    rows = back.orderBy("customer_id").collect()
    assert [r["row_index"] for r in rows] == list(range(len(rows)))
