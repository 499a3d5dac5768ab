"""Hard negatives for contrastive training by a secondary-sort shuffle.

Every anchor is scored against all rows in tiles of two blocks.  Scored pairs are dealt out
by anchor and sorted by (anchor, descending score, id), so an anchor's pairs pass by one
after the other: a positive opens a window of scores below its own, and the negatives that
follow are written for each window they fall into.  No anchor's pairs are ever held together.

A task passes on only pairs that can still be among an anchor's first: a first round finds
the positives, whose windows then tell each task which of its negatives can be wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from segmint.session import ship_package, stable

BLOCK = 2048
#: Anchors scored at once against a block.
ANCHORS = 64
_HIGHEST = (1 << 63) - 1
_PAIR = "anchor long, print long, score long, negative boolean, id long"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of each component, as doubles without a fraction."""
    return np.floor(256 * vectors)


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; those beyond 64 bits are held at the limits."""
    largest = np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * one.shape[1]
    if largest < 2.0 ** 53:  # every partial sum is exact in a double
        return (one @ other.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(one) @ exact(other).T, -_HIGHEST, _HIGHEST).astype(np.int64)


def window_of(score: int, low: int, high: int) -> tuple[int, int]:
    """Least and greatest whole score from ``low`` to ``high`` percent of a positive's."""
    return -(-low * score // 100), high * score // 100


def in_windows(scores: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which scores lie in any window of their row."""
    return np.any([(scores >= low[:, None]) & (scores <= high[:, None]) for low, high in windows.transpose(1, 2, 0)], axis=0)


def first_in_windows(pairs: np.ndarray, windows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``pairs`` (row, score, id) those among their row's first ``count`` in any of its windows,
    and the windows, where a full one now begins at the last score it has room for."""
    pairs = pairs[:, np.lexsort((pairs[2], -pairs[1], pairs[0]))]
    row, score, _ = pairs
    kept, windows = np.zeros(len(row), bool), windows.copy()
    for n in range(windows.shape[1]):
        inside = np.flatnonzero((score >= windows[row, n, 0]) & (score <= windows[row, n, 1]))
        own = row[inside]
        place = np.arange(len(own)) - np.searchsorted(own, own)
        kept[inside[place < count]] = True
        last = inside[place == count - 1]
        windows[row[last], n, 0] = score[last]
    return pairs[:, kept], windows


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK rows whose vectors, the last column, have one width, as raw arrays.

    Vectors that hold a null or non-finite value are left out.
    """
    for batch in batches:
        vectors = batch.column("vector")
        # A null value becomes NaN.
        data, offsets = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
        starts, widths = offsets[:-1], np.diff(offsets)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            for at in range(0, len(rows), BLOCK):
                own = rows[at:at + BLOCK]
                values = data[starts[own][:, None] + np.arange(width)]
                usable = np.isfinite(values).all(axis=1)
                if not usable.any():
                    continue
                own = own[usable]
                out = {"width": pa.array([width], pa.int32())}
                for name, column in zip(batch.schema.names[:-1], batch.columns, strict=False):
                    kept = column.take(pa.array(own))
                    kept = kept.flatten() if pa.types.is_list(kept.type) else kept
                    out[name] = [kept.to_numpy().astype(np.int64).tobytes()]
                yield pa.record_batch({**out, "vectors": [whole_numbers(values[usable]).tobytes()]})


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of the
    positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    A score is the inner product of two vectors whose components became floor(256 * x);
    higher scores come first, equal ones by the smaller id.  An anchor with fewer positives
    or negatives has as many rows as there are; a positive that scores below 0 has none.
    Rows with a null id, label or vector, and vectors that hold a null or non-finite value
    take no part.  Vectors of different widths are not compared.  Where ids repeat, each row
    is a candidate of its own, an anchor ignores all rows of its own id, a repeated anchor row
    is answered once, and different anchor rows of one id are answered each.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = usable.select("id", "label", "vector").mapInArrow(_pack, "width int, id binary, label binary, vectors binary").select(
        "width", F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int").alias("lane"), F.struct("id", "label", "vectors").alias("block"))
    anchors = stable(usable.filter("asks").select(
        F.xxhash64("id", "label", "vector").alias("print"), "id", "label", "vector").distinct())

    def pairs(asked: DataFrame, negative: bool) -> DataFrame:
        """Pairs that each task can't rule out: positives, or negatives of the ``windows``."""
        count = negatives if negative else positives

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[bytes, tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]] = {}
            for batch in batches:
                for width, asked, block in zip(*(batch.column(x).to_pylist() for x in ("width", "asked", "block")), strict=True):
                    ids, labels = (np.frombuffer(block[x], np.int64) for x in ("id", "label"))
                    names, prints, own_labels = (np.frombuffer(asked[x], np.int64) for x in ("id", "print", "label"))
                    other, own = (np.frombuffer(x["vectors"]).reshape(-1 if width else len(y), width)
                                  for x, y in ((block, ids), (asked, names)))
                    key = asked["id"] + asked["print"]
                    if key not in held:
                        found = np.frombuffer(asked["scores"], np.int64).reshape(len(own), -1).tolist()
                        limits = np.array([[window_of(x, low, high) for x in row] if negative else [(-_HIGHEST, _HIGHEST)]
                                           for row in found], np.int64)
                        slices = range(0, len(own), ANCHORS)
                        held[key] = names, prints, [limits[at:at + ANCHORS] for at in slices], [np.zeros((3, 0), np.int64) for _ in slices]
                    _, _, windows, best = held[key]
                    for n in range(len(best)):
                        part = slice(n * ANCHORS, (n + 1) * ANCHORS)
                        scores = inner_products(own[part], other)
                        wanted = ((own_labels[part, None] == labels) != negative) & (names[part, None] != ids)
                        row, column = np.nonzero(wanted & in_windows(scores, windows[n]))
                        both = np.concatenate([best[n], [row, scores[row, column], ids[column]]], axis=1)
                        best[n], windows[n] = first_in_windows(both, windows[n], count)
            for names, prints, _, best in held.values():
                for n, (row, scores, ids) in enumerate(best):
                    row = row + n * ANCHORS
                    yield pa.record_batch([names[row], prints[row], scores, np.full(len(row), negative), ids],
                                          ["anchor", "print", "score", "negative", "id"])

        packed = asked.select("id", "print", "label", "scores", "vector").repartition(1 + lanes // 50).mapInArrow(
            _pack, "width int, id binary, print binary, label binary, scores binary, vectors binary").select(
            "width", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
            F.struct("id", "print", "label", "scores", "vectors").alias("asked"))
        # Every lane has its copy of the anchors, so they would be far too large to broadcast.
        return table.join(packed.hint("merge"), ["width", "lane"]).select("width", "asked", "block").mapInArrow(score, _PAIR)

    # Rows of one anchor that no tile could rule out: a few for each tile.
    place = F.row_number().over(Window.partitionBy("anchor", "print").orderBy(F.desc("score"), "id"))
    first = stable(pairs(anchors.withColumn("scores", F.array().cast("array<long>")), negative=False)
                   .withColumn("place", place).filter(F.col("place") <= positives).drop("place"))
    # A missing positive counts as -1, whose window is empty.
    found = first.groupBy(F.col("anchor").alias("id"), "print").agg(F.slice(F.concat(
        F.collect_list("score"), F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives).alias("scores"))
    wanted = pairs(anchors.join(found.hint("merge"), ["id", "print"]), negative=True)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for name, key, score, negative, other in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (name, key) != anchor:
                    anchor, windows = (name, key), []
                if not negative:
                    windows.append([0, *window_of(score, low, high), other, score])
                    continue
                for window in windows:
                    if window[0] < negatives and window[1] <= score <= window[2]:
                        window[0] += 1
                        out.append((name, window[3], window[0], other, window[4], score))
            if out:
                columns = [pa.array(x, pa.int32() if n == 2 else pa.int64()) for n, x in enumerate(zip(*out, strict=True))]
                yield pa.record_batch(columns, ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    # At equal scores positives go first, so that their windows are open.
    dealt = first.union(wanted).repartition("anchor", "print").sortWithinPartitions(
        "anchor", "print", F.desc("score"), "negative", "id")
    return dealt.mapInArrow(emit, "anchor_id long, positive_id long, rank int, negative_id long, "
                                  "positive_score long, negative_score long")
