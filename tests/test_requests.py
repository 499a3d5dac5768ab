"""Validation of logged segmentation requests."""

from __future__ import annotations

import datetime as dt

from segmint.plans.requests import validate_requests

# Made-up request log rows: (id, mode, k) as typed by users, then the expected
# normalised mode, k and rejection reason.
REQUESTS = [
    (1, "auto", None, "auto", None, None),
    (2, "manual", "6", "manual", 6, None),
    (3, " Manual ", "05", "manual", 5, None),
    (4, None, None, "auto", None, None),
    (5, "manual", "abc", "manual", None, "bad_k"),
    (6, "fast", None, None, None, "bad_mode"),
    (7, "manual", "", "manual", None, "bad_k"),
    (8, "manual", "2.5", "manual", None, "bad_k"),
    (9, "manual", "30", "manual", None, "bad_k"),
    (10, "manual", " 8", "manual", 8, None),
    (11, "manual", "-2", "manual", None, "bad_k"),
    (12, "auto", "7", "auto", None, None),
    (13, "manual", None, "manual", None, "bad_k"),
    (14, "manual", "29", "manual", 29, None),
    (15, "manual", "0", "manual", None, "bad_k"),
    (16, "manual", "0000000000012", "manual", 12, None),
    (17, "  ", None, None, None, "bad_mode"),
    (18, "manual", "99999999999999999999", "manual", None, "bad_k"),
]


def test_validation(spark):
    rows = [(i, dt.datetime(2025, 1, 1), m, k, None, False) for i, m, k, *_ in REQUESTS]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp, mode string, "
                                     "k string, publish_to string, upload boolean")
    got = {r["request_id"]: r for r in validate_requests(df).collect()}
    for rid, _m, _k, mode, k, reason in REQUESTS:
        r = got[rid]
        assert r["mode_used"] == mode, rid
        assert r["reason"] == reason, rid
        assert r["valid"] == (reason is None), rid
        assert r["k_used"] == k, rid
