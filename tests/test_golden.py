"""A hand-made table whose every score, segment and scaled value is known,
plus edge cases of the scoring rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmint.operators.cleaning import clean_transactions
from segmint.operators.features import minmax_scale, range_values, round_features
from segmint.operators.scoring import add_scores, add_segment
from segmint.plans.rfm import kept_customers, rfm_segments

SCHEMA = ("invoice string, description string, quantity int, invoice_ts timestamp_ntz, "
          "price double, customer_id bigint")

# Made-up invoice lines; ``description`` says what each row tests.
LINES = [
    ("1001", "time of day ignored", 1, "2011-12-08 23:59:00", 10.0, 101),
    ("1002", "duplicate line", 1, "2011-11-21 10:00:00", 10.0, 102),
    ("1002", "duplicate line", 1, "2011-11-21 10:00:00", 10.0, 102),
    ("c1003", "lower-case c kept", 3, "2011-02-14 10:00:00", 10.0, 103),
    ("1004", "recency on an edge", 5, "2011-12-01 10:00:00", 10.0, 104),
    ("1004", "negative line counts", -1, "2011-12-01 10:00:00", 10.0, 104),
    ("1005", "sale later cancelled", 5, "2011-11-01 10:00:00", 10.0, 105),
    ("1006", "plain", 6, "2011-10-22 10:00:00", 10.0, 106),
    ("1007", "plain", 7, "2011-09-02 10:00:00", 10.0, 107),
    ("1008", "two invoices in a day", 4, "2011-11-11 10:00:00", 10.0, 108),
    ("1009", "two invoices in a day", 4, "2011-11-11 11:00:00", 10.0, 108),
    ("1010", "plain", 4, "2010-12-01 10:00:00", 10.0, 109),
    ("1011", "plain", 5, "2010-12-11 10:00:00", 10.0, 109),
    ("1012", "plain", 5, "2011-01-10 10:00:00", 10.0, 110),
    ("1013", "plain", 5, "2011-05-25 10:00:00", 10.0, 110),
    ("1014", "plain", 1, "2011-03-01 10:00:00", 10.0, 111),
    ("1015", "plain", 20, "2011-08-01 10:00:00", 10.0, 111),
    ("1016", "plain", 20, "2011-12-06 10:00:00", 10.0, 111),
    ("1017", "zero total sets the anchor", 1, "2011-12-09 10:00:00", 0.0, 112),
    ("1018", "negative total", -2, "2011-06-01 10:00:00", 10.0, 113),
    ("C1005", "cancellation not netted", -5, "2011-12-20 10:00:00", 10.0, 105),
    ("10C19", "C in the middle", 9, "2011-12-21 10:00:00", 10.0, 106),
    ("1020", "no customer", 9, "2011-12-22 10:00:00", 10.0, None),
    ("1021", None, 9, "2011-12-23 10:00:00", 10.0, 107),
]

EXPECTED = {
    101: (3, 1, 10.0, 5, 1, 1, "new_customers", 0.0, 0.0, 0.0),
    102: (20, 1, 20.0, 4, 1, 1, "promising", 0.05, 0.0, 0.03),
    103: (300, 1, 30.0, 1, 1, 1, "hibernating", 0.82, 0.0, 0.05),
    104: (10, 1, 40.0, 5, 2, 2, "potential_loyalists", 0.02, 0.0, 0.07),
    105: (40, 1, 50.0, 3, 2, 2, "about_to_sleep", 0.1, 0.0, 0.1),
    106: (50, 1, 60.0, 3, 3, 3, "need_attention", 0.13, 0.0, 0.12),
    107: (100, 1, 70.0, 2, 3, 3, "at_risk", 0.27, 0.0, 0.15),
    108: (30, 2, 80.0, 4, 4, 4, "loyal_customers", 0.07, 0.5, 0.17),
    109: (365, 2, 90.0, 1, 4, 4, "at_risk", 1.0, 0.5, 0.2),
    110: (200, 2, 100.0, 2, 5, 5, "cant_loose", 0.54, 0.5, 0.23),
    111: (5, 3, 410.0, 5, 5, 5, "champions", 0.01, 1.0, 1.0),
}


def frame(spark, rows=LINES):
    out = []
    for inv, desc, q, ts, p, c in rows:
        out.append((inv, desc, q, dt.datetime.fromisoformat(ts), p, c))
    return spark.createDataFrame(out, SCHEMA)


def test_cleaning_counts(spark):
    lines = frame(spark)
    assert lines.na.drop().count() == 22
    assert clean_transactions(lines).count() == 20


def test_golden_segments_and_scaling(spark):
    kept = kept_customers(clean_transactions(frame(spark)))
    assert kept.n == 11
    seg = add_segment(add_scores(kept.table, kept.n))
    scaled = round_features(minmax_scale(seg, range_values(kept.table)))
    got = {r["customer_id"]: r for r in scaled.collect()}
    assert sorted(got) == sorted(EXPECTED)
    for cid, exp in EXPECTED.items():
        r = got[cid]
        assert (r["recency"], r["frequency"], r["monetary"], r["recency_score"],
                r["frequency_score"], r["monetary_score"], r["segment"]) == exp[:7], cid
        for name, want in zip(("recency_n", "frequency_n", "monetary_n"), exp[7:]):
            # a value on a rounding half may land either side of it
            assert r[name] == pytest.approx(want, abs=0.0100001), (cid, name)


def _single_column(spark, values, name):
    rows = [(i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"customer_id long, {name} long")


def test_equal_edges_leave_bins_empty(spark):
    # recency values 1,1,1,1,1,9: all inner edges are 1
    rows = [(i, r, 1, 10.0) for i, r in enumerate([1, 1, 1, 1, 1, 9], start=1)]
    kept = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, "
                                       "monetary double") \
        .withColumn("monetary_exact", F.col("monetary").cast("decimal(32,2)"))
    scores = {r["customer_id"]: r["recency_score"] for r in add_scores(kept).collect()}
    assert [6 - scores[i] for i in range(1, 7)] == [1, 1, 1, 1, 1, 5]


def test_frequency_score_is_not_ntile(spark):
    rows = [(i, 3, i, 10.0) for i in range(1, 8)]
    kept = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, "
                                       "monetary double") \
        .withColumn("monetary_exact", F.col("monetary").cast("decimal(32,2)"))
    got = sorted((r["customer_id"], r["frequency_score"]) for r in add_scores(kept).collect())
    assert [s for _c, s in got] == [1, 1, 2, 3, 4, 5, 5]


def test_ties_in_frequency_follow_customer_id(spark):
    rows = [(10, 3, 1, 10.0), (9, 3, 1, 10.0)]
    kept = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, "
                                       "monetary double") \
        .withColumn("monetary_exact", F.col("monetary").cast("decimal(32,2)"))
    got = {r["customer_id"]: r["frequency_score"] for r in add_scores(kept).collect()}
    assert got[9] <= got[10]


def test_single_customer(spark):
    kept = kept_customers(clean_transactions(frame(spark, [LINES[0]])))
    row = add_scores(kept.table, kept.n).first()
    assert (row["recency_score"], row["frequency_score"], row["monetary_score"]) == (5, 1, 1)


def test_month_end_anchor(spark):
    rows = [("1", "x", 1, "2011-12-31 12:00:00", 5.0, 1), ("2", "x", 1, "2012-02-28 12:00:00",
                                                            5.0, 2)]
    seg = rfm_segments(frame(spark, rows[:1])).first()
    assert seg["recency"] == 2
    seg2 = {r["customer_id"]: r["recency"] for r in rfm_segments(frame(spark, rows)).collect()}
    assert seg2 == {1: (dt.date(2012, 3, 1) - dt.date(2011, 12, 31)).days, 2: 2}


def test_nothing_left_gives_empty_result_with_schema(spark):
    rows = [("C1", "x", 1, "2011-12-01 10:00:00", 5.0, 1)]
    out = rfm_segments(frame(spark, rows))
    assert out.count() == 0
    assert out.columns == ["customer_id", "recency", "frequency", "monetary", "recency_score",
                           "frequency_score", "monetary_score", "segment"]


def test_nan_price_row_dropped(spark):
    rows = [("1", "x", 1, "2011-12-01 10:00:00", float("nan"), 1),
            ("2", "x", 1, "2011-12-01 10:00:00", 5.0, 1)]
    assert clean_transactions(frame(spark, rows)).count() == 1


def test_rounding_follows_binary_value(spark):
    df = spark.createDataFrame([(0.025,), (0.075,), (0.125,), (0.5,), (1.0,)], "v double")
    got = [r[0] for r in round_features(df, ["v"]).collect()]
    assert got == [round(0.025, 2), round(0.075, 2), round(0.125, 2), 0.5, 1.0]


def test_strict_scores_raise_on_equal_edges(spark):
    rows = [(i, r, 1, 10.0 * i) for i, r in enumerate([1, 1, 1, 1, 1, 9], start=1)]
    kept = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, "
                                       "monetary double") \
        .withColumn("monetary_exact", F.col("monetary").cast("decimal(32,2)"))
    with pytest.raises(ValueError):
        add_scores(kept, strict=True)
    assert add_scores(kept).count() == 6


def test_custom_rules_leave_unmatched_codes_null(spark):
    from segmint.functions.segments import segment_of

    df = spark.createDataFrame([("55",), ("11",), ("34",)], "rfm_code string")
    rules = [("5[4-5]", "champions"), ("[1-2][1-2]", "hibernating")]
    got = {r["rfm_code"]: r["s"] for r in
           df.select("rfm_code", segment_of(F.col("rfm_code"), rules).alias("s")).collect()}
    assert got == {"55": "champions", "11": "hibernating", "34": None}
