"""Hard negatives against scoring and sorting all rows for every anchor."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmint.llm import hard_negatives
from segmint.llm.hard_negatives import first_in_windows, in_windows, mine_hard_negatives

LIMIT = (1 << 63) - 1
SCHEMA = "vec_id long, label int, embedding array<double>, id string, score int"


def mined(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    usable = [(i, label, tuple(math.floor(256 * x) for x in vector)) for i, label, vector in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for i, label, vector in {row for row in usable if row[0] % 10 == 0}:
        scored = sorted((-max(-LIMIT, min(LIMIT, sum(a * b for a, b in zip(vector, other, strict=True)))), j, kind)
                        for j, kind, other in usable if j != i and len(other) == len(vector))
        for best, positive, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [x for x in scored if x[2] != label and 30 * -best <= 100 * -x[0] <= 90 * -best]
            out += [(i, positive, rank, j, -best, -score) for rank, (score, j, _) in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "positives", "negatives"), [(2048, 5, 10), (16, 2, 3)])
def test_negatives_equal_sorting_all_pairs(spark, monkeypatch, block, positives, negatives):
    """Few distinct values, so most scores tie; ids and rows repeat."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(3)
    rows = [(n % 150, rng.choice([0, 1, 2, None]) if n % 9 else 1, [rng.choice([-1.0, 0.0, 0.5, 1.0, 2.0]) for _ in range(rng.choice([3, 3, 2]))])
            for n in range(300)]
    rows += [(10, 1, None), (20, 1, [math.nan, 1.0, 1.0]), (30, 1, [1.0, None, 2.0]), (40, 1, []), (41, 2, []), (42, 1, []),
             (None, 1, [1.0, 1.0, 1.0]), (50, 1, [1e12, 1e3, 1.0]), (51, 2, [1e6, 1e3, 1.0]), *[(60, 1, [1.0, 1.0, 1.0])] * 2]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives, negatives)
    assert sorted(map(tuple, got.collect())) == mined(rows, positives, negatives)


def test_anchors_are_not_broadcast(spark, capsys):
    """Many small blocks, so that tasks carry their lists over several tiles."""
    rng = random.Random(4)
    rows = [(n, n % 3, [rng.choice([0.5, 1.0, 2.0]) for _ in range(4)]) for n in range(200)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(12)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 2, 3)
    assert sorted(map(tuple, got.collect())) == mined(rows, 2, 3)
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_packing_leaves_out_unusable_vectors():
    vectors = [[1.0, 2.0], [math.nan, 1.0], [], [1.0, None], [0.5], [-1.0, 0.25], [math.inf, 1.0], [-math.inf]]
    batch = pa.record_batch({"id": pa.array(range(8), pa.int64()), "vector": pa.array(vectors, pa.list_(pa.float64()))})
    packed = [row for out in hard_negatives._pack([batch.slice(0, 3), batch.slice(3)]) for row in out.to_pylist()]
    assert [(row["width"], np.frombuffer(row["id"], np.int64).tolist(), np.frombuffer(row["vectors"]).tolist()) for row in packed] == [
        (0, [2], []), (2, [0], [256.0, 512.0]), (1, [4], [128.0]), (2, [5], [-256.0, 64.0])]


def test_anchors_with_unusable_vectors_have_no_rows(spark):
    rows = [(0, 1, [math.inf, 1.0]), (10, 1, [1.0, None]), (20, 1, [1.0, 1.0]), (21, 1, [2.0, 1.0]), (22, 2, [1.0, 0.5]),
            (23, 2, [-math.inf, 1.0]), (24, 2, [1.0, math.nan]), (30, None, [1.0, 1.0]), (None, 1, [1.0, 1.0]), (40, 1, None)]
    got = mine_hard_negatives(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows, 5, 10) != []


def test_full_windows_leave_out_lower_scores():
    """An equal score may still win by its id, so it stays; the second row's window isn't full."""
    windows = np.array([[[10, 50], [10, 30]], [[10, 50], [5, 1]]])
    pairs = np.array([[0, 0, 0, 0, 1], [50, 40, 30, 20, 20], [4, 3, 2, 1, 5]])
    kept, risen = first_in_windows(pairs, windows, 2)
    assert kept.tolist() == pairs.tolist()
    assert risen.tolist() == [[[40, 50], [20, 30]], [[10, 50], [5, 1]]]
    scores = np.array([[51, 40, 39, 30, 20, 19], [51, 40, 10, 9, 5, 1]])
    assert in_windows(scores, risen).tolist() == [[False, True, False, True, True, False], [False, True, True, False, False, False]]


def test_windows_block_by_block_equal_all_pairs_at_once():
    rng = np.random.default_rng(5)
    windows = np.sort(rng.integers(0, 30, (4, 3, 2)), axis=2)
    pairs = np.stack([rng.integers(0, 4, 600), rng.integers(0, 30, 600), rng.permutation(600)])
    best, risen = np.zeros((3, 0), np.int64), windows
    for at in range(0, 600, 50):
        best, risen = first_in_windows(np.concatenate([best, pairs[:, at:at + 50]], axis=1), risen, 4)
    assert best.tolist() == first_in_windows(pairs, windows, 4)[0].tolist()


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
