"""Exact duplicates against plain grouping, and quotient filters against counting.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from segmint.llm import exact_dedup
from segmint.llm.exact_dedup import exact_duplicates, merge_filters, pack_filter, unpack_filter

SCHEMA = "doc_id long, text string, row string, digest int"


@pytest.mark.parametrize("width", [64, 61, 9, 3, 1])
def test_filters_keep_and_merge_counts(width):
    rng = np.random.default_rng(width)
    held, packed = collections.Counter(), []
    for size in (0, 1, 2, 300):
        values = rng.integers(0, 1 << min(width, 62), size, dtype=np.uint64)
        prints, counts = np.unique(values, return_counts=True)
        held.update(values.tolist())
        packed.append(pack_filter(prints, counts, width))
        back = unpack_filter(packed[-1])
        assert back[0].tolist() == prints.tolist() and back[1].tolist() == counts.tolist()
    prints, counts = merge_filters(packed)
    assert dict(zip(prints.tolist(), counts.tolist(), strict=True)) == held and prints.tolist() == sorted(held)


def grouped(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """Ids that stay are distinct within a group here."""
    content = [(i, (text or "").encode().lower()) for i, text in rows]
    groups = collections.defaultdict(list)
    for i, text in content:
        groups[text].append(i)
    return sorted((i, max(groups[text]), len(groups[text]), i == max(groups[text]), hashlib.sha256(text).hexdigest())
                  for i, text in content)


@pytest.mark.parametrize("range_rows", [1 << 20, 4])
def test_groups_equal_plain_grouping(spark, monkeypatch, range_rows):
    monkeypatch.setattr(exact_dedup, "RANGE_ROWS", range_rows)
    rng = random.Random(2)
    texts = ["", None, " ", "Ä", "ä", "Straße", "STRASSE", "a" * 200_000, "A" * 200_000,
             *(rng.choice(["some Words", "SOME words", "others", f"text {n}"]) for n in range(200))]
    rows = list(enumerate(texts))
    got = exact_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect())) == grouped(rows)


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    """With a bitmap of 8 bits almost every text is compared, and none is taken for another."""
    monkeypatch.setattr(exact_dedup, "ROUTE_BITS", 3)
    monkeypatch.setattr(exact_dedup.repeated_fingerprints, "__defaults__", (3,))
    rows = [(n, f"text {n % 90}") for n in range(100)]
    assert sorted(map(tuple, exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == grouped(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(7, "a"), (7, "A"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = collections.defaultdict(list)
    for row in got:
        groups[row.text_sha256].append(row)
    assert sorted((len(x), x[0].group_size, x[0].keep_id or 0, sum(row.kept for row in x)) for x in groups.values()) == [
        (1, 1, 0, 1), (2, 2, 0, 1), (4, 4, 7, 1)]
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
