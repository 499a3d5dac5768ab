"""Physical plans: filters reach the scan, no Python in the segment job, and
no customer-sized data funnels into one partition."""

from __future__ import annotations

import os

from segmint import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_lines_push_filters_into_scan(spark, root):
    df = jobs.clean(spark, os.path.join(root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(invoice)" in text
    assert "BatchEvalPython" not in text


def test_segment_job_stays_in_the_jvm(spark, root):
    df = jobs.rfm_segments(spark, os.path.join(root, "sf0.001"))
    text = plan_text(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in text


def test_metrics_have_no_single_partition_exchange(spark, root):
    df = jobs.rfm_metrics(spark, os.path.join(root, "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert "SinglePartition" not in text.split("Subquery")[0]


def test_scoring_adds_no_shuffle(spark, root):
    kept = jobs.kept(spark, os.path.join(root, "sf0.001"))
    from segmint.operators.scoring import add_scores

    text = plan_text(add_scores(kept.table, kept.n))
    assert "Exchange" not in text


def test_top_customers_limit_before_shuffle(spark, root):
    df = jobs.top_customers_per_segment(spark, os.path.join(root, "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert "WindowGroupLimit" in text and "Partial" in text
