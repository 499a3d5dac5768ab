"""The whole segmentation job.

``clean lines -> kept customers -> scores and segment -> scaled features ->
k (given, or at the elbow) -> clusters -> rounded features and row index``.

Segments and clusters are both projections of the one durable table of kept
customers, so the job carries the columns through instead of joining two
customer-sized tables.  Outputs (cost curve, chosen k, CSV export, published
table) are independent: a failed publish leaves the export in place.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import CANCEL_MARKER, DEFAULT_ROLES, KMEANS_MAX_ITER, KMEANS_RESTARTS, Roles
from segmint.operators.approx import approx_scores
from segmint.operators.cleaning import clean_transactions
from segmint.operators.features import SCALED, round_features
from segmint.operators.kmeans import assign_clusters
from segmint.operators.order_stats import global_rank
from segmint.operators.profiles import cluster_segment_profile
from segmint.operators.scoring import add_scores, add_segment
from segmint.operators.features import minmax_scale
from segmint.config import MANUAL_K_RANGE
from segmint.plans.clustering import (
    Clustering,
    cluster_kept,
    cluster_with_curve,
    curve_frame,
    parse_k,
)
from segmint.plans.rfm import KeptCustomers, kept_customers
from segmint.sinks.export import export_csv
from segmint.sinks.publish import publish_table

log = logging.getLogger(__name__)

OUTPUT_COLUMNS = ["row_index", "customer_id", "recency", "frequency", "monetary", "segment",
                  "recency_n", "frequency_n", "monetary_n", "cluster"]


@dataclass
class SegmentationRun:
    """Result of one run and what it decided."""

    result: DataFrame      # OUTPUT_COLUMNS
    unrounded: DataFrame   # the same rows with exact scaled features and scores
    segments: DataFrame    # the same customers without the row index (cheaper to profile)
    k: int
    fallback: bool
    curve: list
    clustering: Clustering
    published: str | None = None


def segment_and_cluster(spark: SparkSession, kept: KeptCustomers, mode="auto",
                        restarts: int = KMEANS_RESTARTS, max_iter: int = KMEANS_MAX_ITER,
                        seed: int = 0, clustering: Clustering | None = None,
                        scored: DataFrame | None = None,
                        approximate: bool = False) -> SegmentationRun:
    """Segments and clusters of kept customers, columns carried through.

    ``clustering`` and ``scored`` may be passed in when several runs share
    them (see :mod:`segmint.plans.requests`).  With ``approximate`` the
    scores use sketched quintile edges (one pass; a customer within about
    1% of ranks of an edge may score one away from the exact rule).
    """
    if clustering is None:
        clustering = cluster_kept(spark, kept, mode, restarts, max_iter, seed)
    if scored is None:
        scores = (approx_scores(kept.table, kept.n) if approximate
                  else add_scores(kept.table, kept.n))
        scored = add_segment(scores)
    scaled = minmax_scale(scored, clustering.ranges)
    if clustering.fit is not None:
        labelled = assign_clusters(scaled, clustering.fit.centers, SCALED)
    else:
        labelled = scaled.withColumn("cluster", F.lit(None).cast("int"))
    indexed = global_rank(labelled, "customer_id", name="_rank", n=kept.n).withColumn(
        "row_index", (F.col("_rank") - 1).cast("bigint"))
    unrounded = indexed.select(*OUTPUT_COLUMNS, "recency_score", "frequency_score",
                               "monetary_score")
    result = round_features(unrounded.select(*OUTPUT_COLUMNS))
    return SegmentationRun(result, unrounded, labelled, clustering.k, clustering.fallback,
                           clustering.curve, clustering)


def run_segmentation(spark: SparkSession, lines: DataFrame, mode="auto",
                     roles: Roles = DEFAULT_ROLES, subset=None, marker: str = CANCEL_MARKER,
                     restarts: int = KMEANS_RESTARTS, max_iter: int = KMEANS_MAX_ITER,
                     seed: int = 0, curve_path: str | None = None,
                     csv_path: str | None = None, publish_to: str | None = None,
                     upload: bool = False, profile_path: str | None = None,
                     approximate: bool = False) -> SegmentationRun:
    """Run the whole job on invoice lines.

    ``mode`` is ``"auto"`` (k at the elbow of the k = 2..19 curve, with the
    k = 2..19 curve written to ``curve_path``) or an integer 1..29 (the
    k = 1..29 curve is written for the user to choose from).  A manual k is
    validated before any data is read.
    """
    auto = isinstance(mode, str) and mode.strip().lower() == "auto"
    if not auto:
        mode = parse_k(mode, high=max(MANUAL_K_RANGE))
    clean = clean_transactions(lines, roles, subset, marker)
    kept = kept_customers(clean, roles)
    clustering = None
    if not auto and curve_path is not None:
        # The user's k comes out of the same sweep that draws the k = 1..29 curve.
        clustering = cluster_with_curve(spark, kept, mode, MANUAL_K_RANGE, restarts,
                                        max_iter, seed)
    run = segment_and_cluster(spark, kept, "auto" if auto else mode, restarts, max_iter, seed,
                              clustering=clustering, approximate=approximate)
    if curve_path is not None:
        write_curve(spark, run.curve, run.k, run.fallback, curve_path)
    if profile_path is not None:
        profile = cluster_segment_profile(run.segments)
        profile.write.mode("overwrite").parquet(profile_path)
    if csv_path is not None:
        export_csv(run.result, csv_path)
    if upload and publish_to:
        run.published = publish_table(run.result, publish_to)
        log.info("published segmentation to %s", run.published)
    return run


def write_curve(spark: SparkSession, curve, k: int, fallback: bool, path: str) -> None:
    """Write the cost curve (k, inertia) with the chosen k flagged."""
    frame = curve_frame(spark, curve).withColumn("chosen", F.col("k") == F.lit(k)) \
        .withColumn("fallback", F.lit(bool(fallback)))
    frame.coalesce(1).write.mode("overwrite").parquet(path)
    log.info("chosen k=%s fallback=%s curve=%s", k, fallback, json.dumps(curve))
