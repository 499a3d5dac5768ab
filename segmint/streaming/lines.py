"""Streaming cleaning and RFM maintenance.

Invoice-line files landing in a folder are read as a stream with the
declared schema.  Each micro-batch is handled by ``foreachBatch`` and written
to a folder named after its batch id with overwrite, so a batch replayed
after a failure replaces its own earlier output instead of adding to it; the
stream's checkpoint records which files and batches are done, so a stopped
job resumes where it left off.

RFM state has two parts, each with one folder per batch.  ``customers=<batch>``
holds every customer's latest date, invoice count and exact amount after that
batch; only customers with lines in the batch are grouped again.
``batch=<batch>`` holds the batch's (customer, invoice) pairs with their
partial aggregates.  They tell which invoices of a later batch are new, so
the count stays exact even when an invoice's lines arrive in different batches
(Structured Streaming has no distinct aggregation), and late lines simply
land in a later batch.  A batch reads only what earlier batches left, so a
replay after a failure counts nothing twice.  Every so many batches the pairs
are compacted: all up to a batch are regrouped into one ``compact=<batch>``
folder, and readers take the newest compaction plus the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmint.config import ANCHOR_OFFSET_DAYS, DEFAULT_ROLES, Roles
from segmint.functions.columns import calendar_date
from segmint.operators.cleaning import clean_transactions, quarantined_lines
from segmint.plans.rfm import SEGMENT_COLUMNS, kept_from_activity, segment_kept
from segmint.sinks.publish import committed_folders, latest_version, publish_table
from segmint.sources.transactions import INVOICE_LINE_SCHEMA

BATCH_PREFIX = "batch="
COMPACT_PREFIX = "compact="
CUSTOMER_PREFIX = "customers="
# Batches between two compactions of the RFM state.
COMPACT_EVERY = 20
STATE_SCHEMA = "customer_id bigint, invoice string, last_date date, amount decimal(32,2)"
CUSTOMER_SCHEMA = "customer_id bigint, last_date date, frequency bigint, monetary_exact decimal(38,2)"


def read_line_stream(spark: SparkSession, source: str, schema=INVOICE_LINE_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice-line Parquet files under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _batch_dir(root: str, batch_id: int, prefix: str = BATCH_PREFIX) -> str:
    return f"{root.rstrip('/')}/{prefix}{batch_id:012d}"


def clean_lines_stream(spark: SparkSession, source: str, kept_path: str,
                       quarantine_path: str, checkpoint: str, once: bool = True,
                       roles: Roles = DEFAULT_ROLES) -> StreamingQuery:
    """Append the clean lines of every micro-batch to ``kept_path`` and the
    removed ones, with their reason, to ``quarantine_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both outputs are written from one read
        try:
            clean_transactions(batch, roles).write.mode("overwrite").parquet(
                _batch_dir(kept_path, batch_id))
            quarantined_lines(batch, roles).write.mode("overwrite").parquet(
                _batch_dir(quarantine_path, batch_id))
        finally:
            batch.unpersist()

    return _run(read_line_stream(spark, source), handle, checkpoint, once)


def _partials(batch: DataFrame, roles: Roles) -> DataFrame:
    clean = clean_transactions(batch, roles)
    return clean.groupBy(F.col(roles.customer).alias("customer_id"),
                         F.col(roles.invoice).cast("string").alias("invoice")).agg(
        F.max(calendar_date(roles.date)).alias("last_date"),
        F.sum("total_price").cast("decimal(32,2)").alias("amount"))


def _update_customers(spark: SparkSession, state_path: str, batch_id: int) -> None:
    """Write every customer's activity as it is after a batch whose pairs are written.

    The batch is the small side of each join, so Spark can broadcast it and
    leave the earlier state where it lies.
    """
    pair = ["customer_id", "invoice"]
    batch = spark.read.schema(STATE_SCHEMA).parquet(_batch_dir(state_path, batch_id))
    seen = (read_state(spark, state_path, before=batch_id).select(*pair)
            .join(batch.select(*pair), pair, "left_semi").distinct().withColumn("seen", F.lit(True)))
    change = batch.join(seen, pair, "left").groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"), F.count_if(F.col("seen").isNull()).alias("frequency"),
        F.sum("amount").alias("monetary_exact"))
    known, ids = read_customers(spark, state_path, before=batch_id), batch.select("customer_id").distinct()
    touched = known.join(ids, "customer_id", "left_semi").union(change).groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"), F.sum("frequency").alias("frequency"),
        F.sum("monetary_exact").cast("decimal(38,2)").alias("monetary_exact"))
    (known.join(ids, "customer_id", "left_anti").union(touched)
     .write.mode("overwrite").parquet(_batch_dir(state_path, batch_id, CUSTOMER_PREFIX)))


def rfm_state_stream(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                     once: bool = True, roles: Roles = DEFAULT_ROLES,
                     segments_path: str | None = None,
                     metrics_path: str | None = None,
                     compact_every: int = COMPACT_EVERY,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Fold every micro-batch into the RFM state; with
    ``metrics_path`` / ``segments_path`` also publish the refreshed metrics /
    segment table after each batch (a new committed version each time)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _partials(batch, roles).write.mode("overwrite").parquet(_batch_dir(state_path, batch_id))
        _update_customers(spark, state_path, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_state(spark, state_path)
        if metrics_path is not None:
            publish_table(current_metrics(spark, state_path), metrics_path)
        if segments_path is not None:
            publish_table(current_segments(spark, state_path), segments_path)

    stream = read_line_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    query = _run(stream, handle, checkpoint, once)
    if once:
        # A run with no new files publishes nothing; make sure the tables
        # exist when state does (for example after a first run was stopped).
        for path, build in ((metrics_path, current_metrics), (segments_path, current_segments)):
            if path is not None and latest_version(spark, path) is None \
                    and latest_version(spark, state_path, prefix=CUSTOMER_PREFIX) is not None:
                publish_table(build(spark, state_path), path)
    return query


def _folder_id(name: str) -> int:
    return int(name.split("=", 1)[1])


def _folders(spark: SparkSession, state_path: str, prefix: str, before: int | None) -> list[str]:
    return [name for name in committed_folders(spark, state_path, prefix)
            if before is None or _folder_id(name) < before]


def read_customers(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame:
    """Every customer's activity after the newest batch, or the newest ``before`` a batch."""
    folders = _folders(spark, state_path, CUSTOMER_PREFIX, before)
    if not folders:
        return spark.createDataFrame([], CUSTOMER_SCHEMA)
    return spark.read.schema(CUSTOMER_SCHEMA).parquet(f"{state_path.rstrip('/')}/{folders[-1]}")


def read_state(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame:
    """The (customer, invoice) pairs: the newest compaction and every committed
    batch after it, or of these what was there ``before`` a batch."""
    root = state_path.rstrip("/")
    compacts = _folders(spark, state_path, COMPACT_PREFIX, before)
    upto = _folder_id(compacts[-1]) if compacts else -1
    folders = [f"{root}/{compacts[-1]}"] if compacts else []
    folders += [f"{root}/{b}" for b in _folders(spark, state_path, BATCH_PREFIX, before)
                if _folder_id(b) > upto]
    if not folders:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*folders)


def compact_state(spark: SparkSession, state_path: str) -> str | None:
    """Regroup the state up to the newest committed batch into one folder."""
    batches = committed_folders(spark, state_path, BATCH_PREFIX)
    if not batches:
        return None
    last = _folder_id(batches[-1])
    target = f"{state_path.rstrip('/')}/{COMPACT_PREFIX}{last:012d}"
    if f"{COMPACT_PREFIX}{last:012d}" in committed_folders(spark, state_path, COMPACT_PREFIX):
        return target  # the batch is replayed and already part of it
    state = read_state(spark, state_path)
    (state.groupBy("customer_id", "invoice")
     .agg(F.max("last_date").alias("last_date"),
          F.sum("amount").cast("decimal(32,2)").alias("amount"))
     .select(*[c.split(" ")[0] for c in STATE_SCHEMA.split(", ")])
     .write.mode("overwrite").parquet(target))
    return target


def current_metrics(spark: SparkSession, state_path: str,
                    offset_days: int = ANCHOR_OFFSET_DAYS) -> DataFrame:
    """Recency, frequency and monetary value of every customer in the state."""
    from segmint.operators.metrics import rfm_from_activity

    return rfm_from_activity(read_customers(spark, state_path),
                             offset_days=offset_days).drop("monetary_exact")


def current_segments(spark: SparkSession, state_path: str,
                     offset_days: int = ANCHOR_OFFSET_DAYS) -> DataFrame:
    """Scores and segments of the customers in the state with a positive total."""
    kept = kept_from_activity(read_customers(spark, state_path), offset_days=offset_days)
    return segment_kept(kept).select(*SEGMENT_COLUMNS)
