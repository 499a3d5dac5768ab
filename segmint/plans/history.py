"""Segments at past cut-off dates: back-tests, transitions and a monthly history."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.config import ANCHOR_OFFSET_DAYS, DEFAULT_ROLES, Roles

# Exact type of a customer's summed spend.
AMOUNT_SUM_TYPE = "decimal(32,2)"
# Month-ends scored at the same time (each is a few small Spark jobs).
MONTHS_IN_FLIGHT = 4
from segmint.functions.columns import calendar_date
from segmint.functions.segments import SEGMENT_NAMES
from segmint.operators.cleaning import clean_transactions
from segmint.operators.metrics import positive_only, rfm_from_activity
from segmint.plans.rfm import (
    SEGMENT_COLUMNS,
    KeptCustomers,
    kept_customers,
    kept_from_activity,
    lines_up_to,
    segment_kept,
)
from segmint.session import stable

NO_SEGMENT = "none"


def segments_as_of(clean: DataFrame, cutoff, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Segments computed from clean lines on or before ``cutoff`` alone, with
    ``as_of`` = cutoff."""
    kept = kept_customers(lines_up_to(clean, cutoff, roles), roles)
    return segment_kept(kept).select(F.lit(cutoff).cast("date").alias("as_of"),
                                     *SEGMENT_COLUMNS)


def kept_as_of(partials: DataFrame, cutoff) -> KeptCustomers:
    """Kept customers at ``cutoff`` from invoice partials (see
    :func:`invoice_partials`), exactly as from the lines up to that date."""
    upto = partials.filter(F.col("d") <= F.lit(cutoff).cast("date"))
    activity = upto.groupBy("customer_id").agg(
        F.max("d").alias("last_date"),
        F.countDistinct("invoice").alias("frequency"),
        F.sum("amount").alias("monetary_exact"))
    return kept_from_activity(activity, offset_days=ANCHOR_OFFSET_DAYS)


def segment_transitions(clean: DataFrame, first, second,
                        roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Customers per (segment at ``first``, segment at ``second``); a customer
    not kept at a date is in segment ``none`` there.

    Both dates are read from one durable table of invoice partials, so the
    lines are scanned once.
    """
    partials = stable(invoice_partials(clean, roles))
    a = segment_kept(kept_as_of(partials, first)).select(
        "customer_id", F.col("segment").alias("from_segment"))
    b = segment_kept(kept_as_of(partials, second)).select(
        "customer_id", F.col("segment").alias("to_segment"))
    return (a.join(b, "customer_id", "full_outer")
            .select(F.coalesce("from_segment", F.lit(NO_SEGMENT)).alias("from_segment"),
                    F.coalesce("to_segment", F.lit(NO_SEGMENT)).alias("to_segment"))
            .groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def segment_backtest(partials: DataFrame, cutoff) -> DataFrame:
    """What became of each segment at ``cutoff``: how many of its customers bought again
    afterwards, and for how much.  All ten segments are there, empty ones with null rates.

    ``partials`` are invoice partials; those after the cut-off only count as outcomes.
    """
    day = F.lit(cutoff).cast("date")
    later = partials.filter(F.col("d") > day).groupBy("customer_id").agg(F.sum("amount").alias("later"))
    outcomes = segment_kept(kept_as_of(partials, cutoff)).join(later, "customer_id", "left").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count("later").alias("returned"), F.sum("later").cast("double").alias("later"))
    names = partials.sparkSession.createDataFrame([(s,) for s in SEGMENT_NAMES], "segment string")
    customers, returned = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("customers", "returned"))
    spent = F.coalesce("later", F.lit(0.0))
    return names.join(F.broadcast(outcomes), "segment", "left").select(
        "segment", customers.alias("customers"), returned.alias("returned"), (returned / F.col("customers")).alias("return_rate"),
        spent.alias("later_monetary"), (spent / F.col("customers")).alias("avg_later_monetary"))


def month_ends(clean: DataFrame, roles: Roles = DEFAULT_ROLES) -> list[dt.date]:
    """Month-end dates from the first to the last month of the clean lines."""
    row = clean.agg(F.min(calendar_date(roles.date)).alias("lo"),
                    F.max(calendar_date(roles.date)).alias("hi")).first()
    if row["lo"] is None:
        return []
    out = []
    y, m = row["lo"].year, row["lo"].month
    while (y, m) <= (row["hi"].year, row["hi"].month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def invoice_partials(clean: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Clean lines summed per (customer, invoice, date): every as-of metric
    (latest date, distinct invoices, exact spend up to a cut-off) follows
    exactly from these, and they are far fewer than the lines."""
    return clean.groupBy(F.col(roles.customer).alias("customer_id"),
                         F.col(roles.invoice).cast("string").alias("invoice"),
                         calendar_date(roles.date).alias("d")).agg(
        F.sum("total_price").alias("amount"))


def month_end_activity(partials: DataFrame, last_month) -> DataFrame:
    """Every customer's activity as of every month-end from their first month
    to ``last_month``: (as_of, customer_id, last_date, frequency,
    monetary_exact), built in one pass.

    Per (customer, month): invoices first seen that month, spend and latest
    date.  Running sums and maxima over a window partitioned by customer
    (one row per month, so a very large customer is a short partition) give
    the as-of values exactly: an invoice counts from its first dated line,
    spend and latest date from the lines up to the month's end.
    """
    month = F.last_day("d")
    first = partials.groupBy("customer_id", "invoice").agg(F.min("d").alias("d"))
    new_inv = first.groupBy("customer_id", month.alias("as_of")).agg(
        F.count(F.lit(1)).alias("new_inv"))
    spend = partials.groupBy("customer_id", month.alias("as_of")).agg(
        F.sum("amount").alias("spend"), F.max("d").alias("last_d"))
    per_month = new_inv.join(spend, ["customer_id", "as_of"], "full_outer")
    starts = per_month.groupBy("customer_id").agg(F.min("as_of").alias("first_month"))
    grid = starts.select("customer_id", F.explode(F.sequence(
        F.trunc("first_month", "month"), F.trunc(F.lit(last_month).cast("date"), "month"),
        F.expr("interval 1 month"))).alias("_m")).select(
        "customer_id", F.last_day("_m").alias("as_of"))
    running = Window.partitionBy("customer_id").orderBy("as_of").rowsBetween(
        Window.unboundedPreceding, 0)
    return (grid.join(per_month, ["customer_id", "as_of"], "left")
            .select("as_of", "customer_id",
                    F.max("last_d").over(running).alias("last_date"),
                    F.sum(F.coalesce("new_inv", F.lit(0))).over(running).alias("frequency"),
                    F.sum(F.coalesce("spend", F.lit(0))).over(running)
                    .cast(AMOUNT_SUM_TYPE).alias("monetary_exact")))


def month_folder(history: str, month_end) -> str:
    """The partition folder of one month-end in the history table."""
    return f"{history.rstrip('/')}/as_of={dt.date.fromisoformat(str(month_end)).isoformat()}"


def build_history(spark: SparkSession, lines: DataFrame, history: str,
                  months: list | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Upsert every month-end (or the given ones) and return the history.

    The lines are reduced once to invoice partials and then, in one pass, to
    every customer's activity at every month-end.  That table is written
    partitioned by month-end in ``<history>_activity``, so scoring a month
    reads only that month's customers.
    """
    clean = clean_transactions(lines, roles)
    partials = stable(invoice_partials(clean, roles))
    if months is None:
        months = month_ends(partials, Roles(date="d"))
    if not months:
        if _exists(spark, history):
            return spark.read.parquet(history).select("as_of", *SEGMENT_COLUMNS)
        none = segment_kept(kept_customers(clean, roles)).limit(0)
        return none.select(F.lit(None).cast("date").alias("as_of"), *SEGMENT_COLUMNS)
    staged = f"{history.rstrip('/')}_activity"
    last = max(dt.date.fromisoformat(str(m)) for m in months)
    # lines after the last month-end asked for cannot change any snapshot
    relevant = partials.filter(F.col("d") <= F.lit(last))
    activity = month_end_activity(relevant, last).filter(
        F.col("as_of").isin([F.lit(m).cast("date") for m in months]))
    activity.write.mode("overwrite").partitionBy("as_of").parquet(staged)
    staged_rows = spark.read.parquet(staged)
    # Analysis date and kept-customer count of every month in one pass.
    stats = {r["as_of"]: r for r in staged_rows.groupBy("as_of").agg(
        F.date_add(F.max("last_date"), ANCHOR_OFFSET_DAYS).alias("anchor"),
        F.count(F.when(F.col("monetary_exact") > 0, 1)).alias("kept")).collect()}

    def one_month(month_end) -> None:
        day = dt.date.fromisoformat(str(month_end))
        rows = staged_rows.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        stat = stats.get(day)
        anchor = F.lit(stat["anchor"] if stat else None).cast("date")
        kept = KeptCustomers(positive_only(rfm_from_activity(rows, anchor)),
                             stat["kept"] if stat else 0)
        # Each month is its own partition folder: overwriting it replaces
        # exactly that month, and months can be written side by side.
        segment_kept(kept).write.mode("overwrite").parquet(month_folder(history, day))

    with ThreadPoolExecutor(max_workers=MONTHS_IN_FLIGHT) as pool:
        list(pool.map(one_month, months))
    out = spark.read.parquet(history)
    return out.select("as_of", *SEGMENT_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
