"""Ready-to-run jobs: each takes a session and the folder holding the tables
(one Parquet file per table, ``<folder>/<table>.parquet``) and returns the
job's result as a DataFrame.

Jobs that write (cleaned lines, segment tables, CSV exports, published
tables, ingest stores, histories) write under ``segmint-output/`` in the
session's checkpoint folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import hashlib
import logging
import os

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.config import AUTO_K_RANGE, DEFAULT_ROLES, MANUAL_K_RANGE
from segmint.functions.elbow import clean_curves, find_elbows
from segmint.operators import approx as approx_ops
from segmint.operators import assortment, campaigns, cleaning, lifetime, metrics, netting
from segmint.operators.features import SCALED, feature_ranges as ranges_of
from segmint.operators.features import minmax_scale as scale, range_values, round_features as rnd
from segmint.operators.kmeans import KMeansEngine, assign_by_group, assign_clusters
from segmint.operators.order_stats import global_rank
from segmint.operators.profiles import (
    cluster_profile as profile_clusters,
    cluster_segment_profile as profile_pairs,
    segment_distribution as distribution,
    top_customers_per_segment as top_customers,
)
from segmint.operators.scoring import (
    add_scores,
    add_segment,
    apply_rules_table,
    frequency_ranked,
    quintile_edge_table,
)
from segmint.operators.silhouette import cluster_silhouette as silhouettes
from segmint.plans import history as hist
from segmint.plans.clustering import (
    cluster_kept,
    distinct_points,
    elbow_of,
    parse_k,
    scaled_points,
    sweep_curve,
)
from segmint.plans.periods import cohort_retention as retention, monthly_figures
from segmint.plans.refresh import refresh_segmentation
from segmint.plans.requests import run_requests, validate_requests
from segmint.plans.rfm import RFM_COLUMNS, kept_customers, rfm_segments as rfm, segment_kept
from segmint.plans.segmentation import run_segmentation, segment_and_cluster, write_curve
from segmint.session import checkpoint_dir, stable
from segmint.sinks.export import read_exported_csv
from segmint.sinks.publish import publish_together, read_published
from segmint.sources import read_invoice_lines
from segmint.sources.events import EVENT_ROLES, purchases_from_events
from segmint.sources.incremental import ingest_new_workbooks, ingested_lines
from segmint.sources.orders import lines_from_orders
from segmint.sources.workbooks import decode_workbooks, lines_of, quarantine_of

log = logging.getLogger(__name__)

# Parameters of the ready-to-run jobs.
MANUAL_K = 5
FIT_K = 5
POINT_SET_K = 3
CUTOFF = "2024-06-30"
LATER_CUTOFF = "2024-12-31"
GIVEN_CENTROIDS = [(0, 0.05, 0.05, 0.05), (1, 0.5, 0.1, 0.05), (2, 0.9, 0.05, 0.02),
                   (3, 0.1, 0.5, 0.4)]

SEGMENTATION_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("recency", T.IntegerType()), T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()), T.StructField("segment", T.StringType()),
    T.StructField("recency_n", T.DoubleType()), T.StructField("frequency_n", T.DoubleType()),
    T.StructField("monetary_n", T.DoubleType()), T.StructField("cluster", T.IntegerType())])


# ------------------------------------------------------------------ inputs

def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice lines, read with the declared schema."""
    return read_invoice_lines(spark, f"{data_dir.rstrip('/')}/invoice_lines.parquet")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean invoice lines with their amount."""
    return cleaning.clean_transactions(lines(spark, data_dir))


def kept(spark: SparkSession, data_dir: str):
    """Durable metrics of the customers with a positive total, with their count."""
    return kept_customers(clean(spark, data_dir))


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder for a job's written outputs, in the shared checkpoint folder.

    It is keyed by the input folder too, so stateful outputs (stream
    checkpoints, the incremental ingest store) belong to one input.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    base = os.path.basename(data_dir.rstrip("/")) or "data"
    return f"{root.rstrip('/')}/segmint-output/{name}/{base}-{tag}"


# ------------------------------------------------------------ line level

def scan_transactions(spark, data_dir):
    """Invoice lines read with the declared schema; role columns checked first."""
    return lines(spark, data_dir)


def line_total(spark, data_dir):
    """Every line with its exact amount, quantity times price, as decimal(22,2)."""
    return cleaning.line_total(lines(spark, data_dir))


def drop_incomplete(spark, data_dir):
    """Lines with no null in any column and a price that is a number."""
    return cleaning.drop_incomplete(lines(spark, data_dir))


def drop_cancellations(spark, data_dir):
    """Lines whose invoice does not contain the cancellation marker C."""
    return cleaning.drop_cancellations(lines(spark, data_dir))


def clean_transactions(spark, data_dir):
    """Clean lines with their amount, written as a table and read back."""
    out = output_dir(spark, "clean_lines", data_dir)
    clean(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantined_lines(spark, data_dir):
    """Every line cleaning removes, with the first rule that removed it."""
    return cleaning.quarantined_lines(lines(spark, data_dir))


def line_quality_report(spark, data_dir):
    """Lines and distinct customers kept and removed per cleaning rule."""
    return cleaning.line_quality_report(lines(spark, data_dir))


def invoice_date(spark, data_dir):
    """Each line's invoice timestamp and its calendar date."""
    return metrics.invoice_date(lines(spark, data_dir))


def analysis_date(spark, data_dir):
    """Latest clean purchase date and the analysis date two days after it."""
    return metrics.analysis_date(clean(spark, data_dir))


def late_arrivals(spark, data_dir):
    """Per invoice day: lines, lines arriving over a day late, worst delay in hours."""
    return metrics.late_arrivals(lines(spark, data_dir))


# -------------------------------------------------------- customer level

def customer_recency(spark, data_dir):
    """Days from each customer's last purchase to the analysis date."""
    return metrics.rfm_metrics(clean(spark, data_dir)).select("customer_id", "recency")


def customer_frequency(spark, data_dir):
    """Distinct invoices per customer."""
    return metrics.rfm_metrics(clean(spark, data_dir)).select("customer_id", "frequency")


def customer_monetary(spark, data_dir):
    """Exact total spend per customer, any sign."""
    return metrics.rfm_metrics(clean(spark, data_dir)).select("customer_id", "monetary")


def rfm_metrics(spark, data_dir):
    """Recency, frequency and monetary value per customer in one grouping."""
    return metrics.rfm_metrics(clean(spark, data_dir))


def positive_monetary(spark, data_dir):
    """Metrics of the customers whose total spend is above zero."""
    return kept(spark, data_dir).table.select(*RFM_COLUMNS)


def rfm_segments(spark, data_dir):
    """Metrics, quintile scores and segment of every kept customer, also written as a table."""
    return rfm(lines(spark, data_dir), output=output_dir(spark, "customer_segments", data_dir))


def project_rfm(spark, data_dir):
    """The published shape of the segment table: key, metrics and segment."""
    return rfm(lines(spark, data_dir)).select("customer_id", "recency", "frequency",
                                              "monetary", "segment")


def rfm_segments_orders(spark, data_dir):
    """Segments of the order tables' customers, order lines seen as invoice lines."""
    order_lines = lines_from_orders(table(spark, data_dir, "lineitem"),
                                    table(spark, data_dir, "orders"))
    return rfm(order_lines)


def rfm_segments_events(spark, data_dir):
    """Segments of the event log's buyers, purchase events seen as invoices."""
    purchases = purchases_from_events(table(spark, data_dir, "events"))
    return rfm(purchases, roles=EVENT_ROLES)


def rfm_segments_as_of(spark, data_dir, cutoff=CUTOFF):
    """Segments as they stood at a cut-off date, from the lines up to it."""
    return hist.segments_as_of(clean(spark, data_dir), cutoff)


def quintile_edges(spark, data_dir):
    """Exact interpolated quintile edges of recency, monetary and frequency rank."""
    k = kept(spark, data_dir)
    return quintile_edge_table(spark, k.table, k.n)


def frequency_rank(spark, data_dir):
    """Unique 1..n rank by frequency, ties by customer id."""
    return frequency_ranked(kept(spark, data_dir).table).select(
        "customer_id", "frequency", F.col("frequency_rank").cast("bigint"))


def _scored(spark, data_dir):
    k = kept(spark, data_dir)
    return add_scores(k.table, k.n)


def recency_score(spark, data_dir):
    """Recency quintile score, 5 for the most recent buyers."""
    return _scored(spark, data_dir).select("customer_id", "recency", "recency_score")


def frequency_score(spark, data_dir):
    """Frequency quintile score from the unique frequency rank."""
    return _scored(spark, data_dir).select("customer_id", "frequency", "frequency_score")


def monetary_score(spark, data_dir):
    """Monetary quintile score, 5 for the highest spenders."""
    return _scored(spark, data_dir).select("customer_id", "monetary", "monetary_score")


def rfm_scores(spark, data_dir):
    """All three scores and the recency-frequency code."""
    return add_segment(_scored(spark, data_dir)).select(
        *RFM_COLUMNS, "recency_score", "frequency_score", "monetary_score", "rfm_code")


def rfm_code(spark, data_dir):
    """The two-digit recency-frequency code."""
    return add_segment(_scored(spark, data_dir)).select("customer_id", "rfm_code")


def segment_label(spark, data_dir):
    """The code and the segment it names under the built-in rules."""
    return add_segment(_scored(spark, data_dir)).select("customer_id", "rfm_code", "segment")


def segment_rules_apply(spark, data_dir):
    """Segments from the rules table: the lowest-numbered rule matching the code."""
    return apply_rules_table(_scored(spark, data_dir), table(spark, data_dir, "segment_rules")) \
        .select("customer_id", "rfm_code", "segment", "rule_no")


def ordered_row_index(spark, data_dir):
    """The segment table numbered from 0 in customer order."""
    seg = rfm(lines(spark, data_dir)).select("customer_id", "recency", "frequency",
                                            "monetary", "segment")
    return global_rank(seg, "customer_id", name="_r").select(
        (F.col("_r") - 1).cast("bigint").alias("row_index"),
        "customer_id", "recency", "frequency", "monetary", "segment")


def segment_distribution(spark, data_dir):
    """Customers, share and mean metrics for each of the ten segments."""
    return distribution(rfm(lines(spark, data_dir)))


def top_customers_per_segment(spark, data_dir, n: int = 10):
    """The n highest-spending customers of every segment."""
    return top_customers(rfm(lines(spark, data_dir)), n)


def segment_transitions(spark, data_dir, first=CUTOFF, second=LATER_CUTOFF):
    """Customers moving between segments from one cut-off date to another."""
    return hist.segment_transitions(clean(spark, data_dir), first, second)


def segment_history_upsert(spark, data_dir):
    """Month-end segment history, each month replaced as a whole on rerun."""
    return hist.build_history(spark, lines(spark, data_dir),
                              output_dir(spark, "segment_history", data_dir))


# ------------------------------------------------------ approximate forms

def approx_customer_frequency(spark, data_dir):
    """Distinct invoices per customer from sketches, exact for small counts."""
    return approx_ops.approx_customer_frequency(clean(spark, data_dir))


def approx_quintile_edges(spark, data_dir):
    """Quintile edges from quantile sketches, within 1% of rank."""
    k = kept(spark, data_dir)
    return approx_ops.approx_edge_table(spark, k.table, k.n)


def approx_rfm_scores(spark, data_dir):
    """Scores against sketched edges."""
    k = kept(spark, data_dir)
    return approx_ops.approx_scores(k.table, k.n).select(
        *RFM_COLUMNS, "recency_score", "frequency_score", "monetary_score")


def approx_rfm_segments(spark, data_dir):
    """Segments named from the sketched scores."""
    k = kept(spark, data_dir)
    return add_segment(approx_ops.approx_scores(k.table, k.n)).select(
        *RFM_COLUMNS, "recency_score", "frequency_score", "monetary_score", "segment")


# ------------------------------------------------------------- features

def feature_ranges(spark, data_dir):
    """Least and greatest recency, frequency and monetary of kept customers."""
    return ranges_of(kept(spark, data_dir).table)


def minmax_scale(spark, data_dir):
    """Kept customers' metrics scaled to 0..1."""
    k = kept(spark, data_dir)
    return scale(k.table, range_values(k.table)).select("customer_id", *SCALED)


def round_features(spark, data_dir):
    """The scaled metrics rounded to hundredths for publishing."""
    return rnd(minmax_scale(spark, data_dir))


# ----------------------------------------------------------- clustering

def kmeans_fit(spark, data_dir, k: int = FIT_K):
    """Centroids and sizes of a k-means fit on the scaled metrics."""
    fit = cluster_kept(spark, kept(spark, data_dir), k).fit
    if fit is None:
        return spark.createDataFrame([], "cluster int, x double, y double, z double, "
                                         "size bigint")
    rows = [(i, *map(float, c), int(s)) for i, (c, s) in enumerate(zip(fit.centers, fit.sizes))]
    return spark.createDataFrame(rows, "cluster int, x double, y double, z double, size bigint")


def kmeans_assign(spark, data_dir, centroids=None):
    """Every kept customer labelled with the nearest of the given centroids."""
    given = sorted(centroids or GIVEN_CENTROIDS)
    centers = np.array([c[1:] for c in given], dtype=float)
    labels = [c[0] for c in given]
    pts, _ = scaled_points(kept(spark, data_dir))
    out = assign_clusters(pts, centers, SCALED, label="_idx", distance="distance")
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])
    return out.select("customer_id", *SCALED, mapping[F.col("_idx")].cast("int").alias("cluster"),
                      "distance")


def inertia_curve(spark, data_dir):
    """Best-of-restarts cost for k = 1..29, the manual elbow chart's data."""
    pts, _ = scaled_points(kept(spark, data_dir))
    curve, _best = sweep_curve(pts, MANUAL_K_RANGE)
    return spark.createDataFrame(curve, "k int, inertia double")


def select_k(spark, data_dir):
    """Cost curve for k = 2..19 with the elbow row flagged."""
    pts, _ = scaled_points(kept(spark, data_dir))
    curve, _best = sweep_curve(pts, AUTO_K_RANGE)
    k, fallback = elbow_of(spark, curve) if curve else (1, True)
    return spark.createDataFrame([(kk, c, kk == k, fallback) for kk, c in curve],
                                 "k int, inertia double, elbow boolean, fallback boolean")


def kmeans_auto(spark, data_dir):
    """Clusters with k at the elbow; the curve and chosen k are written."""
    c = cluster_kept(spark, kept(spark, data_dir), "auto")
    write_curve(spark, c.curve, c.k, c.fallback, output_dir(spark, "kmeans_auto_curve", data_dir))
    return c.points.select("customer_id", *SCALED, "cluster",
                           F.lit(c.k).cast("int").alias("k"))


def cluster_points(spark, data_dir, k: int = FIT_K, seed: int = 0):
    """Seeded, reproducible clustering with a given k."""
    c = cluster_kept(spark, kept(spark, data_dir), k, seed=seed)
    return c.points.select("customer_id", *SCALED, "cluster")


def cluster_customers(spark, data_dir, mode="auto"):
    """Scaled metrics and cluster, k given or automatic."""
    c = cluster_kept(spark, kept(spark, data_dir), mode)
    return c.points.select("customer_id", *SCALED, "cluster")


def kmeans_best_of_restarts(spark, data_dir, k: int = FIT_K, restarts: int = 10):
    """One row per seeded restart with its converged cost; best flagged."""
    pts, _ = scaled_points(kept(spark, data_dir))
    k, fits, best = min(k, distinct_points(pts)), [], None
    if k:
        engine = KMeansEngine(pts, features=SCALED, id_col="customer_id")
        fits = sorted(engine.sweep([None], [k], range(restarts), exact=True).runs, key=lambda f: f.seed)
        best = min(fits, key=lambda f: (f.cost_units, f.seed))
    return spark.createDataFrame([(f.seed, f.inertia, f is best) for f in fits],
                                 "seed int, inertia double, best boolean")


def join_segments_clusters(spark, data_dir):
    """Each customer's metrics and segment joined with features and cluster."""
    k = kept(spark, data_dir)
    seg = add_segment(add_scores(k.table, k.n)).select("customer_id", "recency", "frequency",
                                                       "monetary", "segment")
    clusters = cluster_kept(spark, k, "auto").points
    return seg.join(clusters, "customer_id", "inner")


def segment_country_mix(spark, data_dir):
    """Customers and exact spend per (home country, segment)."""
    from segmint.operators.profiles import segment_country_mix as mix

    cl = clean(spark, data_dir)
    return mix(rfm(lines(spark, data_dir)), cl)


def cluster_centroids(spark, data_dir):
    """Automatic clusters' centres in scaled and raw units, with sizes."""
    from segmint.operators.profiles import centroids_in_raw_units

    c = cluster_kept(spark, kept(spark, data_dir), "auto")
    rows = [(i, float(x), float(y), float(z), int(size), r, f, m)
            for (i, r, f, m), (x, y, z), size in zip(
                centroids_in_raw_units(c.fit.centers, c.ranges), c.fit.centers, c.fit.sizes)] \
        if c.fit is not None else []
    return spark.createDataFrame(rows, "cluster int, recency_n double, frequency_n double, "
                                       "monetary_n double, customers bigint, recency double, "
                                       "frequency double, monetary double")


def _auto_run(spark, data_dir):
    return run_segmentation(spark, lines(spark, data_dir), "auto")


def cluster_segment_profile(spark, data_dir):
    """Mean and count of raw metrics per (cluster, segment) of an automatic run."""
    return profile_pairs(_auto_run(spark, data_dir).segments)


def cluster_profile(spark, data_dir):
    """Size, mean metrics and dominant segment of each cluster."""
    return profile_clusters(_auto_run(spark, data_dir).segments)


def assign_new_customers(spark, data_dir, cutoff=CUTOFF):
    """Current customers scored with ranges and centroids learned up to a cut-off."""
    from segmint.plans.history import invoice_partials, kept_as_of
    from segmint.session import stable

    cl = clean(spark, data_dir)
    partials = stable(invoice_partials(cl))
    train = kept_as_of(partials, cutoff)
    model = cluster_kept(spark, train, "auto")
    if model.fit is None:  # nobody bought up to the cut-off
        return model.points.limit(0)
    model_dir = output_dir(spark, "customer_model", data_dir)
    rows = [("range", name, None, float(lo), float(hi), None, None, None)
            for name, (lo, hi) in model.ranges.items()]
    rows += [("centroid", None, i, None, None, *map(float, c))
             for i, c in enumerate(model.fit.centers)]
    spark.createDataFrame(rows, "part string, feature string, cluster int, lo double, "
                                "hi double, x double, y double, z double") \
        .coalesce(1).write.mode("overwrite").parquet(model_dir)
    current = kept_as_of(partials, "9999-12-31")
    scaled = scale(current.table, model.ranges).select("customer_id", *SCALED)
    return assign_clusters(scaled, model.fit.centers, SCALED)


# ------------------------------------------------------ stored point sets

def _point_sets(spark, data_dir):
    pts = table(spark, data_dir, "feature_points").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    from segmint.session import stable
    return stable(pts.select("set_name", F.col("point_id").alias("pid"), "x", "y", "z"))


def cluster_feature_points(spark, data_dir, k: int = POINT_SET_K):
    """Each stored point set clustered on its own with a given k."""
    pts = _point_sets(spark, data_dir)
    groups = [r["set_name"] for r in pts.select("set_name").distinct().collect()]
    engine = KMeansEngine(pts, group_col="set_name")
    best = engine.sweep(groups, [k], range(10), exact=False).best()
    # a set with fewer distinct points than k is fitted at its cap
    missing = [g for g in groups if (g, k) not in best]
    for g in missing:
        cap = pts.filter(F.col("set_name") == g).select("x", "y", "z").distinct().count()
        more = engine.sweep([g], [min(k, cap)], range(10), exact=False).best()
        best.update({(g, k): fit for (_g, _k), fit in more.items()})
    # restarts stopped at the usual tolerance; each set's best runs on to a fixed point
    unfinished = {(g, fit.k, fit.seed): fit.centers for (g, _k), fit in best.items()
                  if not fit.converged}
    for fit in engine.lloyd(unfinished) if unfinished else []:
        best[(fit.group, k)] = fit
    centers = {g: best[(g, k)].centers for g in groups}
    return assign_by_group(pts, centers, "set_name").select(
        F.col("pid").alias("point_id"), "set_name", "cluster")


def feature_points_inertia_curve(spark, data_dir, ks=range(1, 11)):
    """Cost curve for k = 1..10 on each stored point set."""
    pts = _point_sets(spark, data_dir)
    groups = [r["set_name"] for r in pts.select("set_name").distinct().collect()]
    engine = KMeansEngine(pts, group_col="set_name")
    best = engine.sweep(groups, ks, range(10), exact=False).best()
    exact1 = {r["set_name"]: r["inertia"] for r in
              pts.groupBy("set_name").agg((F.count(F.lit(1)) * (
                  F.var_pop("x") + F.var_pop("y") + F.var_pop("z"))).alias("inertia")).collect()}
    rows = [(g, k, exact1[g] if k == 1 else fit.inertia) for (g, k), fit in sorted(best.items())]
    return spark.createDataFrame(rows, "set_name string, k int, inertia double")


def elbow_from_costs(spark, data_dir):
    """Elbow of each stored cost curve."""
    curves = clean_curves(table(spark, data_dir, "cost_curves"))
    return find_elbows(curves)


# ------------------------------------------------------------ whole jobs

def segmentation_auto(spark, data_dir, publish_to: str | None = None):
    """The whole default job; returns the CSV export as read back.  With
    ``publish_to`` the result also replaces the table at that location."""
    out = output_dir(spark, "segmentation_auto", data_dir)
    run = run_segmentation(spark, lines(spark, data_dir), "auto",
                           curve_path=f"{out}/cost_curve", csv_path=f"{out}/csv",
                           profile_path=f"{out}/profile", publish_to=publish_to,
                           upload=publish_to is not None)
    return read_exported_csv(spark, f"{out}/csv", SEGMENTATION_SCHEMA)


def segmentation_manual(spark, data_dir, k: int = MANUAL_K, publish_to: str | None = None):
    """The whole job with a given k; writes the k = 1..29 curve too.  With
    ``publish_to`` the result also replaces the table at that location."""
    k = parse_k(k, high=max(MANUAL_K_RANGE))
    out = output_dir(spark, "segmentation_manual", data_dir)
    run = run_segmentation(spark, lines(spark, data_dir), k, curve_path=f"{out}/cost_curve",
                           csv_path=f"{out}/csv", publish_to=publish_to,
                           upload=publish_to is not None)
    return read_exported_csv(spark, f"{out}/csv", SEGMENTATION_SCHEMA)


def segmentation_auto_orders(spark, data_dir):
    """The whole default job on the order tables."""
    out = output_dir(spark, "segmentation_auto_orders", data_dir)
    order_lines = lines_from_orders(table(spark, data_dir, "lineitem"),
                                    table(spark, data_dir, "orders"))
    run = run_segmentation(spark, order_lines, "auto", curve_path=f"{out}/cost_curve")
    return run.result


def _decoded(spark, data_dir):
    from segmint.session import stable
    return stable(decode_workbooks(table(spark, data_dir, "workbooks")))


def ingest_workbooks(spark, data_dir):
    """Lines decoded from the uploaded workbooks; unreadable files quarantined."""
    decoded = _decoded(spark, data_dir)
    out = output_dir(spark, "workbook_quarantine", data_dir)
    quarantine_of(decoded).write.mode("overwrite").parquet(out)
    return lines_of(decoded)


def ingest_workbooks_incremental(spark, data_dir):
    """Lines of every workbook ingested exactly once over reruns."""
    store = output_dir(spark, "workbook_store", data_dir)
    wb = table(spark, data_dir, "workbooks")
    ingest_new_workbooks(spark, wb, store)
    return ingested_lines(spark, store)


def segmentation_from_workbooks(spark, data_dir):
    """The whole default job fed by the uploaded workbooks."""
    out = output_dir(spark, "segmentation_from_workbooks", data_dir)
    decoded = _decoded(spark, data_dir)
    quarantine_of(decoded).write.mode("overwrite").parquet(f"{out}/quarantine")
    wb_lines = lines_of(decoded).drop("path", "row_number")
    run = run_segmentation(spark, wb_lines, "auto", csv_path=f"{out}/csv",
                           subset=["invoice", "stock_code", "description", "quantity",
                                   "invoice_ts", "price", "customer_id", "country"])
    return read_exported_csv(spark, f"{out}/csv", SEGMENTATION_SCHEMA)


def publish_segments(spark, data_dir, target: str = "segments_latest"):
    """Replaces the rows of the named reporting table with the latest segmentation."""
    run = run_segmentation(spark, lines(spark, data_dir), "auto")
    publish_together(spark, {target: run.result}, output_dir(spark, "published", data_dir))
    return spark.table(target)


def export_csv(spark, data_dir):
    """Writes the ordered CSV export and reads it back."""
    out = output_dir(spark, "export", data_dir)
    run_segmentation(spark, lines(spark, data_dir), "auto", csv_path=out)
    return read_exported_csv(spark, out, SEGMENTATION_SCHEMA)


def validate_run_requests(spark, data_dir):
    """Each logged request's normalised mode and k, or why it is rejected."""
    return validate_requests(table(spark, data_dir, "run_requests")).select(
        "request_id", F.col("mode_used").alias("mode"), F.col("k_used").alias("k"), "valid",
        "reason")


def run_requested_segmentations(spark, data_dir):
    """Rows of every valid request's run; publishes where asked."""
    out = output_dir(spark, "requested_runs", data_dir)
    return run_requests(spark, lines(spark, data_dir), table(spark, data_dir, "run_requests"),
                        publish_root=f"{out}/tables", log_path=f"{out}/request_log")


# -------------------------------------------------------------- streaming

def _line_files(data_dir: str) -> str:
    # The line table is one file; a one-character class makes the path a
    # pattern, which the file stream source takes as its input.
    return f"{data_dir.rstrip('/')}/invoice_line[s].parquet"


def streaming_clean_lines(spark, data_dir):
    """Clean lines appended by a resumable stream over the line files."""
    from segmint.streaming import clean_lines_stream

    out = output_dir(spark, "stream_clean", data_dir)
    clean_lines_stream(spark, _line_files(data_dir), f"{out}/kept", f"{out}/quarantine",
                       f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/kept").drop("batch")


def streaming_rfm_metrics(spark, data_dir):
    """Metrics kept current by a resumable stream; the published table."""
    from segmint.streaming import rfm_state_stream

    out = output_dir(spark, "stream_rfm_metrics", data_dir)
    rfm_state_stream(spark, _line_files(data_dir), f"{out}/state", f"{out}/_checkpoint",
                     metrics_path=f"{out}/metrics")
    return read_published(spark, f"{out}/metrics")


def streaming_rfm_segments(spark, data_dir):
    """Segments refreshed after every streamed batch; the published table."""
    from segmint.streaming import rfm_state_stream

    out = output_dir(spark, "stream_rfm_segments", data_dir)
    rfm_state_stream(spark, _line_files(data_dir), f"{out}/state", f"{out}/_checkpoint",
                     segments_path=f"{out}/segments")
    return read_published(spark, f"{out}/segments")


# ------------------------------------------------- follow-up of segments

def _partials(spark, data_dir, roles=DEFAULT_ROLES):
    """Durable clean lines summed per customer, invoice and day."""
    return stable(hist.invoice_partials(cleaning.clean_transactions(lines(spark, data_dir), roles), roles))


def _days_before_last(partials, days: int = 90):
    """The date that lies ``days`` before the latest purchase; None without purchases."""
    return partials.agg(F.date_sub(F.max("d"), days)).first()[0]


def dashboard_refresh(spark, data_dir, segments="dashboard_segments", clusters="dashboard_clusters",
                      general="dashboard_general", customers="dashboard_customers", roles=DEFAULT_ROLES):
    """Four dashboard tables filled from one segmentation and replaced together; returns the
    general one, figures by month."""
    partials = _partials(spark, data_dir, roles)
    run = segment_and_cluster(spark, hist.kept_as_of(partials, "9999-12-31"))
    rows = stable(run.result)
    publish_together(spark, {segments: distribution(rows), clusters: profile_clusters(rows),
                             general: monthly_figures(partials), customers: rows}, output_dir(spark, "dashboards", data_dir))
    return spark.table(general)


def segmentation_refresh(spark, data_dir, cutoff=None, target: str = "segments_latest"):
    """The segmentation on newer data, published under the cluster numbers of the one at
    ``cutoff`` (by default 90 days before the latest purchase), next to that one's."""
    partials = _partials(spark, data_dir)
    now, both = refresh_segmentation(spark, partials, cutoff or _days_before_last(partials))
    publish_together(spark, {target: now}, output_dir(spark, "published", data_dir))
    return both


def segment_backtest(spark, data_dir, cutoff=None):
    """Customers of each segment at a past date who bought again later, and for how much."""
    partials = _partials(spark, data_dir)
    return hist.segment_backtest(partials, cutoff or _days_before_last(partials))


def cohort_retention(spark, data_dir):
    """How many customers of each first month still buy in each later month."""
    return retention(_partials(spark, data_dir))


def basket_rules(spark, data_dir, min_support: float = 0.01):
    """Products bought together on one invoice, as association rules."""
    return assortment.basket_rules(clean(spark, data_dir), min_support)


def segment_product_affinity(spark, data_dir):
    """Products that each segment buys more or less often than customers at large."""
    bought = clean(spark, data_dir)
    return assortment.segment_product_affinity(bought, stable(segment_kept(kept_customers(bought))))


def cluster_silhouette(spark, data_dir):
    """How well each customer fits its automatic cluster, and the cluster that comes next."""
    return silhouettes(cluster_kept(spark, kept(spark, data_dir), "auto").points).select(
        "customer_id", *SCALED, "cluster", "neighbour", "silhouette")


def customer_value_forecast(spark, data_dir, horizon: float = 13):
    """Purchases and spend expected of each kept customer in the coming weeks."""
    partials = _partials(spark, data_dir)
    customers = stable(hist.kept_as_of(partials, "9999-12-31").table.select("customer_id", "monetary").join(
        lifetime.purchase_history(partials), "customer_id"))
    parameters = lifetime.fit_purchases(customers) or dict.fromkeys(lifetime.PARAMETERS, 1.0)
    return lifetime.forecast_purchases(customers, parameters, horizon)


def campaign_groups(spark, data_dir, share: float = 0.1, seed: int = 0):
    """Customers of each segment, with a random share held back from the next campaign."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, got {share!r}")
    return campaigns.hold_back(rfm_segments(spark, data_dir), share, seed)


def net_sales(spark, data_dir):
    """Purchases net of the units that customers cancelled later."""
    return netting.net_sales(lines(spark, data_dir))
