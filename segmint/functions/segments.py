"""Segment naming rules over the two-digit recency-frequency code."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Built-in segment rules, in rule order: a regular expression over the code
# "<recency score><frequency score>" and the segment it names.  The names are
# output values and keep their spelling (including "cant_loose").
SEGMENT_RULES = [
    ("[1-2][1-2]", "hibernating"),
    ("[1-2][3-4]", "at_risk"),
    ("[1-2]5", "cant_loose"),
    ("3[1-2]", "about_to_sleep"),
    ("33", "need_attention"),
    ("[3-4][4-5]", "loyal_customers"),
    ("41", "promising"),
    ("51", "new_customers"),
    ("[4-5][2-3]", "potential_loyalists"),
    ("5[4-5]", "champions"),
]

SEGMENT_NAMES = [name for _pattern, name in SEGMENT_RULES]


def all_codes(bins: int = 5) -> list[str]:
    """Every two-digit code the scores can form."""
    return [f"{r}{f}" for r, f in product(range(1, bins + 1), repeat=2)]


def code_to_segment(rules=SEGMENT_RULES, bins: int = 5) -> dict[str, str]:
    """Resolve the rules once for every possible code (first whole match wins)."""
    out = {}
    for code in all_codes(bins):
        for pattern, name in rules:
            if re.fullmatch(pattern, code):
                out[code] = name
                break
    return out


def rfm_code(recency_score: str = "recency_score",
             frequency_score: str = "frequency_score") -> Column:
    """Recency digit followed by frequency digit."""
    return F.concat(F.col(recency_score).cast("string"),
                    F.col(frequency_score).cast("string"))


def segment_of(code: Column, rules=SEGMENT_RULES) -> Column:
    """Segment name for a code column, as a lookup in a literal 25-entry map."""
    mapping = code_to_segment(rules)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code) if pairs else F.lit(None).cast("string")


def rules_code_map(rules: DataFrame, bins: int = 5) -> DataFrame:
    """From a rules table (rule_no, pattern, segment), the segment and rule
    number of every possible code: the lowest-numbered rule whose pattern
    matches the whole code.

    The rules are matched against the 25 possible codes, not against the
    customers, so the result is a 25-row table however large either side is.
    """
    spark = rules.sparkSession
    codes = all_codes(bins)
    usable = rules.filter(F.col("pattern").isNotNull() & F.col("segment").isNotNull()
                          & F.col("rule_no").isNotNull())
    # Each rule is tested against each possible code.
    tested = (usable.select("rule_no", "pattern", "segment",
                            F.explode(F.array(*[F.lit(c) for c in codes])).alias("rfm_code"))
              .filter(F.expr("rfm_code rlike concat('^(?:', pattern, ')$')"))
              .groupBy("rfm_code")
              .agg(F.min(F.struct("rule_no", "segment")).alias("_best")))
    every = spark.createDataFrame([(c,) for c in codes], "rfm_code string")
    return (every.join(tested, "rfm_code", "left")
            .select("rfm_code", F.col("_best.segment").alias("segment"),
                    F.col("_best.rule_no").cast("int").alias("rule_no")))
