"""Windows of a fixed length that occur more than once in a corpus.

Every window holds several shorter grams; the one with the smallest hash is its
anchor.  Equal windows have equal anchors, so windows whose anchor occurs once
need no further look.  Neighbouring windows mostly share an anchor and travel as
one run.  Runs with equal content are counted, and only one of them carries its
content on to the operator that settles which of its windows are repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from segmint.llm.batches import map_slices
from segmint.llm.word_hashes import power_tables, mix
from segmint.session import ship_package, stable

#: Runs of one anchor that are settled together; anchors with more kinds of runs
#: have their windows counted one by one, spread by the windows' hashes.
MOST_KINDS = 2000
GROUP_BYTES = 1 << 18
KEY = ["key_a", "key_b"]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` symbols, with anchors of ``gram`` symbols.

    ``symbols`` gives the 64-bit symbols of a text column end to end and their
    number for each text; ``content`` gives the same in the form that a run carries.
    """

    length: int
    gram: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    content: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def keyed_texts(documents: DataFrame, id_column: str, text_column: str, carried: Column | None = None) -> DataFrame:
    """``id``, ``text`` and a key that tells rows apart even where ids repeat or are null.
    ``carried`` takes the id's place in the result when more than the id is wanted."""
    i, text = F.col(id_column), F.col(text_column)
    return documents.select(F.xxhash64(i, text).alias("key_a"), F.hash(text, i).alias("key_b"),
                            (i if carried is None else carried).alias("id"), text.alias("text"))


class _Hashes:
    """Hashes of any span of a symbol sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        up, self.down = power_tables(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(mix(symbols) * up[:len(symbols)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _runs(part: pa.RecordBatch, kind: Windows) -> pa.RecordBatch | None:
    """Runs of windows with one anchor: the anchor's hash, the content's hash,
    the first window's start in its text and the number of windows."""
    symbols, counts = kind.symbols(part.column("text"))
    if len(symbols) < kind.length:
        return None
    hashes = _Hashes(symbols)
    places = np.arange(len(symbols) - kind.gram + 1)
    grams = hashes.of(places, places + kind.gram)
    least = grams >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    reach, span = kind.length - kind.gram + 1, 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:len(least) - (reach - span)], least[reach - span:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)[:len(anchor)]
    whole = places[:len(anchor)] + kind.length <= ends[text]
    starts = places[:len(anchor)][whole]
    if not len(starts):
        return None
    anchor, text = anchor[whole], text[whole]
    opens = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    number = np.diff(np.append(opens, len(starts)))
    low, text = starts[opens], text[opens]
    return pa.record_batch({
        "gram": grams[anchor[opens]].view(np.int64),
        "print": hashes.of(low, low + number + (kind.length - 1)).view(np.int64),
        "key_a": part.column("key_a").take(text), "key_b": part.column("key_b").take(text),
        "low": (low - (ends - counts)[text]).astype(np.int32), "windows": number.astype(np.int32)})


def _contents(part: pa.RecordBatch, kind: Windows) -> pa.RecordBatch:
    """The content of every run that a text stands for."""
    data, counts = kind.content(part.column("text"))
    offsets = np.cumsum(counts) - counts
    wanted = part.column("runs")
    text = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    runs = wanted.flatten()
    low = runs.field("low").to_numpy() + offsets[text]
    number = runs.field("windows").to_numpy() + (kind.length - 1)
    ends = np.append(0, np.cumsum(number))
    at = np.repeat(low - ends[:-1], number) + np.arange(ends[-1])
    content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(runs), [
        None, pa.py_buffer(ends * data.itemsize), pa.py_buffer(np.ascontiguousarray(data[at]))])
    return pa.record_batch({"gram": runs.field("gram"), "print": runs.field("print"), "n": runs.field("n"),
                            "content": content.cast(pa.binary())})


def _single_windows(part: pa.RecordBatch, kind: Windows) -> pa.RecordBatch:
    """Two hashes of every window of the runs that a text stands for."""
    symbols, counts = kind.symbols(part.column("text"))
    offsets = np.cumsum(counts) - counts
    wanted = part.column("runs")
    text = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    runs = wanted.flatten()
    number = runs.field("windows").to_numpy()
    ends = np.cumsum(number)
    nth = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - number, number)
    at = np.repeat(runs.field("low").to_numpy() + offsets[text], number) + nth
    row = np.repeat(np.arange(len(runs)), number)
    one, other = _Hashes(symbols), _Hashes(symbols ^ np.uint64(0x5DEECE66D))
    return pa.record_batch({
        "window_a": one.of(at, at + kind.length).view(np.int64),
        "window_b": other.of(at, at + kind.length).view(np.int64),
        "gram": runs.field("gram").take(row), "print": runs.field("print").take(row),
        "n": runs.field("n").take(row), "start": nth.astype(np.int32)})


def spans_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that come ordered by ``gram``, cut between grams about every GROUP_BYTES."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < GROUP_BYTES:
            continue
        whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        grams = whole.column("gram").to_numpy()
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        filled = np.cumsum([len(x) for x in whole.column("content").to_pylist()])
        begin = 0
        for start in starts[1:].tolist():
            if filled[start - 1] - (filled[begin - 1] if begin else 0) >= GROUP_BYTES:
                yield whole.slice(begin, start - begin)
                begin = start
        held = [whole.slice(begin)]
        size = int(filled[-1] - (filled[begin - 1] if begin else 0))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def repeated_window_starts(texts: DataFrame, kind: Windows,
                           settle: Callable[[list[bytes], int], list[np.ndarray]]) -> DataFrame:
    """``key_a``, ``key_b`` and ``spans`` (array of ``start``, ``stop``): where the
    windows start that occur more than once, for each text that has any.

    ``settle`` gets the contents of runs and returns, for each, which of its
    windows also start elsewhere among them.
    """
    ship_package(texts.sparkSession)
    runs = map_slices(texts.select(*KEY, "text"), lambda part: _runs(part, kind),
                      "gram long, print long, key_a long, key_b int, low int, windows int")
    # made durable, so that the join has no grouping in its stage and Spark can split a gram that many texts share
    often = stable(runs.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"))
    places = stable(runs.join(often, "gram"))
    kinds = stable(places.groupBy("gram", "print").agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "low", "windows")).alias("first")))
    crowded = stable(kinds.groupBy("gram").agg(F.count("*").alias("kinds")).filter(F.col("kinds") > MOST_KINDS))

    def fetched(chosen: DataFrame, work, schema: str) -> DataFrame:
        by_text = (chosen.select("first.key_a", "first.key_b",
                                 F.struct("gram", "print", "n", "first.low", "first.windows").alias("run"))
                   .groupBy(*KEY).agg(F.collect_list("run").alias("runs")))
        return map_slices(texts.join(by_text, KEY), lambda part: work(part, kind), schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches):
            found = settle(part.column("content").to_pylist(), kind.length)
            rows, starts, stops = [], [], []
            for n, (flags, copies) in enumerate(zip(found, part.column("n").to_pylist(), strict=True)):
                low, high = spans_of(np.ones(len(flags), bool) if copies > 1 else flags)
                rows.extend([n] * len(low))
                starts.append(low)
                stops.append(high)
            yield pa.record_batch({
                "gram": part.column("gram").take(pa.array(rows, pa.int64())),
                "print": part.column("print").take(pa.array(rows, pa.int64())),
                "start": pa.array(np.concatenate(starts), pa.int32()),
                "stop": pa.array(np.concatenate(stops), pa.int32())})

    usual = fetched(kinds.join(crowded, "gram", "left_anti"), _contents,
                    "gram long, print long, n long, content binary")
    repeated = usual.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        judge, "gram long, print long, start int, stop int")
    if not crowded.isEmpty():
        window = ["window_a", "window_b"]
        # not made durable: within one plan all users of the texts share their shuffle
        singles = fetched(kinds.join(crowded, "gram", "left_semi"), _single_windows,
                          "window_a long, window_b long, gram long, print long, n long, start int")
        again = singles.groupBy(*window).agg(F.sum("n").alias("total")).filter("total > 1")
        repeated = repeated.union(singles.join(again, window).select(
            "gram", "print", "start", (F.col("start") + 1).alias("stop")))
    return (places.join(repeated, ["gram", "print"])
            .select(*KEY, F.struct((F.col("low") + F.col("start")).alias("start"),
                                   (F.col("low") + F.col("stop")).alias("stop")).alias("span"))
            .groupBy(*KEY).agg(F.collect_set("span").alias("spans")))


def covered(starts: np.ndarray, stops: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in one of the spans."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops + (length - 1), -1)
    return np.cumsum(depth)[:size] > 0
