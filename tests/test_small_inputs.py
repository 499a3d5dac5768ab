"""Jobs on one customer, and on lines of which none is clean."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmint import jobs

JOBS = ["kmeans_fit", "kmeans_best_of_restarts", "assign_new_customers", "segment_history_upsert",
        "cluster_points", "rfm_segments"]


@pytest.fixture(scope="module")
def folders(spark, root, tmp_path_factory):
    lines = spark.read.parquet(f"{root}/sf0.001/invoice_lines.parquet")
    out = {}
    for name, rows in (("none", lines.filter(F.col("customer_id").isNull())),
                       ("one", lines.filter("customer_id = 77777"))):
        out[name] = str(tmp_path_factory.mktemp(name))
        rows.write.parquet(f"{out[name]}/invoice_lines.parquet")
    return out


@pytest.mark.parametrize("job", JOBS)
def test_no_clean_lines_give_an_empty_table(spark, folders, job):
    assert getattr(jobs, job)(spark, folders["none"]).count() == 0


def test_one_customer_is_one_cluster(spark, folders):
    assert [r.cluster for r in jobs.cluster_points(spark, folders["one"], k=40).collect()] == [0]
    assert jobs.kmeans_best_of_restarts(spark, folders["one"], k=5).filter("best").count() == 1
