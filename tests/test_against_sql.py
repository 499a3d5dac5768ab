"""Each deterministic job equals an independent DuckDB statement of it, on
the smallest tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from segmint import jobs
from segmint.functions.elbow_sql import ELBOW_FROM_COSTS_SQL
from segmint.operators import cleaning_sql as line_sql
from segmint.plans import rfm_sql

from sqlcheck import assert_same

CASES = {
    "scan_transactions": (jobs.scan_transactions, line_sql.SCAN_TRANSACTIONS_SQL),
    "line_total": (jobs.line_total, line_sql.LINE_TOTAL_SQL),
    "drop_incomplete": (jobs.drop_incomplete, line_sql.DROP_INCOMPLETE_SQL),
    "drop_cancellations": (jobs.drop_cancellations, line_sql.DROP_CANCELLATIONS_SQL),
    "clean_transactions": (jobs.clean_transactions, line_sql.CLEAN_TRANSACTIONS_SQL),
    "quarantined_lines": (jobs.quarantined_lines, line_sql.QUARANTINED_LINES_SQL),
    "line_quality_report": (jobs.line_quality_report, line_sql.LINE_QUALITY_REPORT_SQL),
    "invoice_date": (jobs.invoice_date, line_sql.INVOICE_DATE_SQL),
    "analysis_date": (jobs.analysis_date, line_sql.ANALYSIS_DATE_SQL),
    "late_arrivals": (jobs.late_arrivals, line_sql.LATE_ARRIVALS_SQL),
    "customer_recency": (jobs.customer_recency, rfm_sql.CUSTOMER_RECENCY_SQL),
    "customer_frequency": (jobs.customer_frequency, rfm_sql.CUSTOMER_FREQUENCY_SQL),
    "customer_monetary": (jobs.customer_monetary, rfm_sql.CUSTOMER_MONETARY_SQL),
    "rfm_metrics": (jobs.rfm_metrics, rfm_sql.RFM_METRICS_SQL),
    "positive_monetary": (jobs.positive_monetary, rfm_sql.POSITIVE_MONETARY_SQL),
    "rfm_segments": (jobs.rfm_segments, rfm_sql.RFM_SEGMENTS_SQL),
    "project_rfm": (jobs.project_rfm, rfm_sql.PROJECT_RFM_SQL),
    "rfm_segments_orders": (jobs.rfm_segments_orders, rfm_sql.RFM_SEGMENTS_ORDERS_SQL),
    "rfm_segments_events": (jobs.rfm_segments_events, rfm_sql.RFM_SEGMENTS_EVENTS_SQL),
    "rfm_segments_as_of": (jobs.rfm_segments_as_of, rfm_sql.RFM_SEGMENTS_AS_OF_SQL),
    "quintile_edges": (jobs.quintile_edges, rfm_sql.QUINTILE_EDGES_SQL),
    "frequency_rank": (jobs.frequency_rank, rfm_sql.FREQUENCY_RANK_SQL),
    "recency_score": (jobs.recency_score, rfm_sql.RECENCY_SCORE_SQL),
    "frequency_score": (jobs.frequency_score, rfm_sql.FREQUENCY_SCORE_SQL),
    "monetary_score": (jobs.monetary_score, rfm_sql.MONETARY_SCORE_SQL),
    "rfm_scores": (jobs.rfm_scores, rfm_sql.RFM_SCORES_SQL),
    "rfm_code": (jobs.rfm_code, rfm_sql.RFM_CODE_SQL),
    "segment_label": (jobs.segment_label, rfm_sql.SEGMENT_LABEL_SQL),
    "segment_rules_apply": (jobs.segment_rules_apply, rfm_sql.SEGMENT_RULES_APPLY_SQL),
    "ordered_row_index": (jobs.ordered_row_index, rfm_sql.ORDERED_ROW_INDEX_SQL),
    "segment_distribution": (jobs.segment_distribution, rfm_sql.SEGMENT_DISTRIBUTION_SQL),
    "top_customers_per_segment": (jobs.top_customers_per_segment,
                                  rfm_sql.TOP_CUSTOMERS_PER_SEGMENT_SQL),
    "feature_ranges": (jobs.feature_ranges, rfm_sql.FEATURE_RANGES_SQL),
    "minmax_scale": (jobs.minmax_scale, rfm_sql.MINMAX_SCALE_SQL),
    "round_features": (jobs.round_features, rfm_sql.ROUND_FEATURES_SQL),
    "segment_transitions": (jobs.segment_transitions, rfm_sql.SEGMENT_TRANSITIONS_SQL),
    "elbow_from_costs": (jobs.elbow_from_costs, ELBOW_FROM_COSTS_SQL),
    "segment_country_mix": (jobs.segment_country_mix, rfm_sql.SEGMENT_COUNTRY_MIX_SQL),
}

SLOW = {"segment_history_upsert": (jobs.segment_history_upsert,
                                   rfm_sql.SEGMENT_HISTORY_UPSERT_SQL)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, folder, name):
    fn, sql = CASES[name]
    data_dir = os.path.join(root, folder)
    assert_same(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", ["rfm_segments", "quintile_edges", "frequency_rank",
                                  "segment_rules_apply", "elbow_from_costs"])
def test_job_matches_sql_larger(spark, root, name):
    fn, sql = CASES[name]
    data_dir = os.path.join(root, "sf0.01")
    assert_same(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_history_matches_sql(spark, root, name):
    fn, sql = SLOW[name]
    data_dir = os.path.join(root, "sf0.001")
    assert_same(fn(spark, data_dir), data_dir, sql)
