"""Removal of long byte strings that occur more than once in a corpus.

Runs of candidate windows are joined into one text whose Burrows-Wheeler
transform is searched breadth first.  Extending every interval of suffixes
backwards by one byte derives the common prefixes of neighbouring suffixes in
increasing order: those of length 0, then 1, and so on.  The search stops at the
minimum length; suffixes whose common prefix is still open then share at least
that many bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from segmint.llm.batches import map_slices, raw_bytes
from segmint.llm.repeated_runs import KEY, Windows, covered, keyed_texts, repeated_window_starts, spans_of


def suffix_ranks(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Rank of the suffix at each position, by its first ``length`` symbols at least.

    ``ends`` is the place of the stop mark (symbol 0) that closes each position's
    string.  Suffixes that agree up to their stop marks may come in any order.
    """
    n = len(text)
    bits = n.bit_length()
    place = np.arange(n)
    # As many symbols as fit are sorted in one number, with the position behind them.
    number = np.cumsum(np.bincount(text) > 0) - 1
    size = max(int(number[-1]).bit_length(), 1)
    width = min((63 - bits) // size, length)
    coded = np.append(number[text], np.zeros(width, np.int64))
    key = np.zeros(n, np.int64)
    for step in range(width):
        key = key << size | coded[step:step + n]
    key = np.sort(key << bits | place)
    moved, key = key & (1 << bits) - 1, key >> bits
    row, base = place.copy(), np.zeros(n, np.int64)
    rank, group = np.empty(n, np.int64), np.empty(n, np.int64)
    while True:
        # ``group`` is the first row of those that agree so far, ``row`` a suffix's own one
        opens = np.append(True, key[1:] != key[:-1])
        group[moved] = base + np.maximum.accumulate(np.where(opens, place[:len(key)], 0))
        rank[moved] = row
        if width >= length:
            return rank
        tied = ~(opens & np.append(opens[1:], True))
        moved, row = moved[tied], row[tied]
        going = moved + width <= ends[moved]
        moved, row = moved[going], row[going]
        if not len(moved):
            return rank
        old = group[moved]
        key = old << bits | group[moved + width]
        if 3 * bits <= 63:
            key = np.sort(key << bits | moved)
            moved, key = key & (1 << bits) - 1, key >> bits
        else:
            order = np.argsort(key)
            moved, key = moved[order], key[order]
        # ``moved`` came ordered by group, so the rows of a group are still its own
        base = row - place[:len(row)]
        width *= 2


def repeated_suffixes(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, which of its substrings of ``length`` bytes also start
    elsewhere in the strings."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    stops = np.cumsum(sizes + 1) - 1
    n = int(stops[-1]) + 1
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
    text[stops] = 0
    rank = suffix_ranks(text, np.repeat(stops, sizes + 1), length)

    # Row of the suffix one byte longer; none where a string begins.
    longer = np.full(n, -1, np.int64)
    inner = np.ones(n, bool)
    inner[stops[:-1] + 1] = inner[0] = False
    inside = np.flatnonzero(inner)
    longer[rank[inside]] = rank[inside - 1]
    initial = np.empty(n, np.int64)
    initial[rank] = text
    first = np.append(True, initial[1:] != initial[:-1]) | (initial == 0)
    is_open = np.append(~first, False)
    low = np.flatnonzero(first)
    high = np.append(low[1:], n)
    low, high = low[high < n], high[high < n]
    for _ in range(1, length):
        size = high - low
        ends = np.cumsum(size)
        if not len(ends):
            break
        rows = np.repeat(low - (ends - size), size) + np.arange(ends[-1])
        owner = np.repeat(np.arange(len(size)), size)
        to = longer[rows]
        reached = np.sort((to << 32 | owner)[to >= 0])
        if not len(reached):
            break
        to, owner = reached >> 32, reached & 0xFFFFFFFF
        begins = np.append(True, (np.diff(to) != 1) | (np.diff(owner) != 0)) | first[to]
        low = to[begins]
        high = to[np.append(begins[1:], True)] + 1
        fresh = is_open[high]
        low, high = low[fresh], high[fresh]
        is_open[high] = False
    again = is_open[:n] | is_open[1:]
    flags = again[rank]
    return [flags[stop - size:max(stop - length + 1, stop - size)]
            for stop, size in zip(stops.tolist(), sizes.tolist(), strict=True)]


def _byte_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, counts = raw_bytes(column)
    return data.astype(np.uint64), counts


def _covered_bytes(spans: pa.ListScalar, length: int, size: int) -> np.ndarray:
    flat = spans.values
    return covered(flat.field("start").to_numpy(), flat.field("stop").to_numpy(), length, size)


def remove_repeated_bytes(documents: DataFrame, length: int = 200, id_column: str = "doc_id",
                          text_column: str = "text", figures_only: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    anywhere else in the table, in the same text or another.

    One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and, unless ``figures_only``, ``removed`` (the runs'
    ``start`` and ``stop`` bytes) and ``kept`` (the remaining bytes, whose digest
    ``kept_sha256`` is).  Strings are judged on the input and never cross texts.  A null text is empty.  A repeated row is one more occurrence of
    its text.
    """
    kind = Windows(length, max(1, length // 3), _byte_symbols, raw_bytes)
    texts = keyed_texts(documents, id_column, text_column)
    starts = repeated_window_starts(texts, kind, repeated_suffixes)

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for data, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans"), strict=True):
            kept = data = data or b""
            low = high = np.zeros(0, np.int64)
            if spans.is_valid:
                gone = _covered_bytes(spans, length, len(data))
                low, high = spans_of(gone)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            row = (len(data), len(data) - len(kept), len(low), hashlib.sha256(kept).hexdigest())
            rows.append(row if figures_only else (
                *row, [{"start": a, "stop": b} for a, b in zip(low.tolist(), high.tolist(), strict=True)], kept))
        place = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), place, pa.binary()]
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "removed", "kept"]
        return pa.record_batch({"id": part.column("id"), **{
            name: pa.array(column, kind) for name, column, kind in zip(names, zip(*rows), kinds)}})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if not figures_only:
        schema += ", removed array<struct<start:int,stop:int>>, kept binary"
    return map_slices(texts.join(starts, KEY, "left"), cut, schema).withColumnRenamed("id", id_column)


def cut_repeated_text(documents: DataFrame, length: int = 200, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The same documents without the repeated strings that ``remove_repeated_bytes``
    finds.  A character goes when all its bytes are covered, so texts stay valid.
    Other columns and null texts are kept as they are."""
    kind = Windows(length, max(1, length // 3), _byte_symbols, raw_bytes)
    others = F.struct(*(name for name in documents.columns if name != text_column))
    texts = keyed_texts(documents, id_column, text_column, others)
    starts = repeated_window_starts(texts, kind, repeated_suffixes)

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        for n, spans in enumerate(part.column("spans")):
            if spans.is_valid:
                data = np.frombuffer(texts[n].encode(), np.uint8)
                gone = _covered_bytes(spans, length, len(data))
                begins = np.flatnonzero(data & 0xC0 != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, begins), np.diff(np.append(begins, len(data))))
                texts[n] = data[~gone].tobytes().decode()
        return pa.record_batch({"id": part.column("id"), "text": pa.array(texts, pa.string())})

    joined = texts.join(starts, KEY, "left")
    schema = StructType([texts.schema["id"], texts.schema["text"]])
    return map_slices(joined, cut, schema).select("id.*", F.col("text").alias(text_column)).select(documents.columns)
