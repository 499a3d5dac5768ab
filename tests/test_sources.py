"""The line scan fails fast on missing or mistyped columns; role binding."""

from __future__ import annotations

import os

import pytest

from segmint.config import Roles
from segmint.sources.transactions import bind_roles, read_invoice_lines


def test_scan_keeps_every_row(spark, root):
    path = os.path.join(root, "odd", "invoice_lines.parquet")
    assert read_invoice_lines(spark, path).count() == spark.read.parquet(path).count()


def test_missing_column_fails_before_reading(spark, root, scratch):
    src = spark.read.parquet(os.path.join(root, "sf0.001", "invoice_lines.parquet"))
    path = os.path.join(scratch, "no_price")
    src.drop("price").write.parquet(path)
    with pytest.raises(ValueError, match="price"):
        read_invoice_lines(spark, path)


def test_mistyped_column_fails(spark, root, scratch):
    src = spark.read.parquet(os.path.join(root, "sf0.001", "invoice_lines.parquet"))
    path = os.path.join(scratch, "text_quantity")
    src.withColumn("quantity", src["quantity"].cast("string")).write.parquet(path)
    with pytest.raises(ValueError, match="quantity"):
        read_invoice_lines(spark, path)


def test_role_binding_checks_named_columns(spark):
    df = spark.createDataFrame([(1, "2024-01-01", 5.0)], "user_id long, ts string, value double")
    with pytest.raises(ValueError, match="date"):
        bind_roles(df, Roles(customer="user_id", date="ts", invoice="user_id", quantity=None,
                             price="value"))
    with pytest.raises(ValueError, match="missing"):
        bind_roles(df, Roles(customer="buyer"))
