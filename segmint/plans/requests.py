"""Running the segmentation for every request of a request log."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import KMEANS_MAX_ITER, KMEANS_RESTARTS, MANUAL_K_RANGE
from segmint.operators.cleaning import clean_transactions
from segmint.operators.scoring import add_scores, add_segment
from segmint.plans.clustering import cluster_modes
from segmint.plans.rfm import kept_customers
from segmint.plans.segmentation import OUTPUT_COLUMNS, segment_and_cluster
from segmint.session import stable
from segmint.sinks.publish import publish_table

log = logging.getLogger(__name__)

K_LOW, K_HIGH = MANUAL_K_RANGE.start, MANUAL_K_RANGE.stop - 1


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalise and check each request before anything runs.

    The mode is trimmed and lower-cased; a missing mode means the default,
    automatic.  Any mode but ``auto`` or ``manual`` is rejected
    (``bad_mode``, mode and k null).  A manual request needs k written as
    decimal digits only (blanks around it and leading zeros allowed) with a
    value in 1..29, otherwise ``bad_k`` (k null).  An automatic request
    ignores k (k null).  Adds ``mode_used``, ``k_used``, ``valid`` and
    ``reason`` (null when valid).
    """
    mode = F.coalesce(F.lower(F.trim(F.col("mode"))), F.lit("auto"))
    k_text = F.trim(F.col("k"))
    digits = F.coalesce(k_text.rlike("^[0-9]+$"), F.lit(False))
    significant = F.regexp_replace(k_text, "^0+", "")
    # at most two significant digits, so the cast cannot overflow
    k_num = F.when(digits & (F.length(significant) <= 2),
                   F.when(significant == "", F.lit(0)).otherwise(significant.cast("int")))
    good_k = F.coalesce(k_num.between(K_LOW, K_HIGH), F.lit(False))
    bad_mode = ~mode.isin("auto", "manual")
    reason = (F.when(bad_mode, F.lit("bad_mode"))
              .when((mode == "manual") & ~good_k, F.lit("bad_k")))
    return requests.select(
        "*",
        F.when(~bad_mode, mode).alias("mode_used"),
        F.when((mode == "manual") & good_k, k_num).cast("int").alias("k_used"),
        reason.isNull().alias("valid"),
        reason.alias("reason"))


def run_requests(spark: SparkSession, lines: DataFrame, requests: DataFrame,
                 publish_root: str | None = None, log_path: str | None = None,
                 restarts: int = KMEANS_RESTARTS, max_iter: int = KMEANS_MAX_ITER) -> DataFrame:
    """Rows of every valid request's segmentation, tagged with ``request_id``.

    Customers are cleaned and measured once; each distinct (mode, k) among
    the valid requests is clustered once and shared by its requests.  Where a
    request asks for it, its rows replace the table ``publish_to`` under
    ``publish_root`` (requests publish in request order).  The outcome of
    every request is written to ``log_path``.
    """
    checked = validate_requests(requests)
    # The request log is configuration: its rows decide which jobs run.
    plan = checked.select("request_id", "requested_at", "mode_used", "k_used", "publish_to",
                          "upload", "valid", "reason").orderBy("requested_at",
                                                              "request_id").collect()
    valid = [r for r in plan if r["valid"]]
    kept = kept_customers(clean_transactions(lines))
    keys = list(dict.fromkeys(("auto", None) if r["mode_used"] == "auto"
                              else ("manual", r["k_used"]) for r in valid))
    modes = ["auto" if kind == "auto" else k for kind, k in keys]
    clusterings = cluster_modes(spark, kept, modes, restarts, max_iter) if modes else {}
    scored = add_segment(add_scores(kept.table, kept.n))
    runs = {key: segment_and_cluster(spark, kept, mode, restarts, max_iter,
                                     clustering=clusterings[mode], scored=scored)
            for key, mode in zip(keys, modes)}
    # Several requests can share one configuration: compute each result once.
    results = {key: stable(run.result) for key, run in runs.items()}
    parts = []
    outcome = []
    for r in plan:
        if not r["valid"]:
            outcome.append((r["request_id"], "rejected", r["reason"], None, None))
            continue
        key = ("auto", None) if r["mode_used"] == "auto" else ("manual", r["k_used"])
        run = runs[key]
        rows = results[key].select(F.lit(r["request_id"]).cast("bigint").alias("request_id"),
                                   *OUTPUT_COLUMNS)
        parts.append(rows)
        published = None
        if r["upload"] and r["publish_to"] and publish_root:
            published = publish_table(results[key],
                                      f"{publish_root.rstrip('/')}/{r['publish_to']}")
            log.info("request %s published to %s", r["request_id"], published)
        outcome.append((r["request_id"], "ran", None, run.k, published))
    if log_path is not None:
        spark.createDataFrame(outcome, "request_id bigint, status string, reason string, "
                                       "k int, published string") \
            .coalesce(1).write.mode("overwrite").parquet(log_path)
    if not parts:
        return spark.createDataFrame(
            [], "request_id bigint, " + ", ".join(
                f"{c} {t}" for c, t in zip(OUTPUT_COLUMNS, [
                    "bigint", "bigint", "int", "bigint", "double", "string", "double",
                    "double", "double", "int"])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
