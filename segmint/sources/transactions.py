"""Scan of the raw invoice-line table with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmint.config import DEFAULT_ROLES, Roles

# Declared schema of the shop's invoice-line export.
INVOICE_LINE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_DATELIKE = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _role_type_ok(role: str, dtype: T.DataType) -> bool:
    if role == "customer":
        return isinstance(dtype, _INTEGRAL)
    if role == "date":
        return isinstance(dtype, _DATELIKE)
    if role == "invoice":
        return isinstance(dtype, (T.StringType, *_INTEGRAL))
    return isinstance(dtype, _NUMERIC)


def bind_roles(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Check that every role column exists with a usable type; return ``df``.

    Raises ``ValueError`` naming the column before any job runs.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    wanted = {"customer": roles.customer, "date": roles.date,
              "invoice": roles.invoice, "price": roles.price}
    if roles.quantity is not None:
        wanted["quantity"] = roles.quantity
    for role, name in wanted.items():
        if name not in fields:
            raise ValueError(f"{role} column {name!r} is missing; have {sorted(fields)}")
        if not _role_type_ok(role, fields[name]):
            raise ValueError(
                f"{role} column {name!r} has type {fields[name].simpleString()}, "
                "which cannot play that role")
    return df


def read_invoice_lines(spark: SparkSession, path: str,
                       roles: Roles = DEFAULT_ROLES,
                       schema: T.StructType = INVOICE_LINE_SCHEMA) -> DataFrame:
    """Read invoice lines stored as Parquet under ``path`` with a declared schema.

    The file footers are checked first (a metadata-only read): a declared
    column that is absent, or stored with a type that does not read as
    declared, fails the call at once.  The data is then read with the
    declared schema so that no inference pass touches the rows, and filters
    and projections of later steps are pushed into the scan.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise ValueError(f"column {field.name!r} is missing from {path}")
        have = stored[field.name]
        if have != field.dataType and not _widens(have, field.dataType):
            raise ValueError(
                f"column {field.name!r} is stored as {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    df = spark.read.schema(schema).parquet(path)
    return bind_roles(df, roles)


def _widens(have: T.DataType, want: T.DataType) -> bool:
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    kinds = [type(have), type(want)]
    if all(k in order for k in kinds):
        return order.index(kinds[0]) <= order.index(kinds[1])
    if isinstance(have, T.FloatType) and isinstance(want, T.DoubleType):
        return True
    return False
