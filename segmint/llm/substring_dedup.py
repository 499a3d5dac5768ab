"""Removal of long word sequences that occur more than once in a corpus.

The suffixes of the candidate runs are split by their prefixes: by the first
word, and a group that is still too large for memory by one word more, and so
on.  Each group then grows its part of the suffix tree from the top down.  Only
inner nodes are followed; the suffixes below an inner node as deep as the
minimum length begin with a repeated sequence.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmint.llm.batches import map_slices
from segmint.llm.repeated_runs import KEY, Windows, covered, keyed_texts, repeated_window_starts, spans_of
from segmint.llm.word_hashes import word_hashes

GROUP_SUFFIXES = 1 << 16


def _branches(words: np.ndarray, suffixes: np.ndarray, node: np.ndarray, depth: int
              ) -> tuple[np.ndarray, np.ndarray]:
    """Split the suffixes of each node by their word at ``depth``.  Gives those
    that still share their node with another, and their new node numbers."""
    key = node << 32 | words[suffixes + depth]
    order = np.argsort(key, kind="stable")
    key, suffixes = key[order], suffixes[order]
    node = np.cumsum(np.append(False, key[1:] != key[:-1]))
    inner = np.bincount(node)[node] > 1 if len(node) else np.zeros(0, bool)
    return suffixes[inner], node[inner]


def repeated_sequences(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each sequence of 64-bit words, which of its windows of ``length`` words
    also start elsewhere in the sequences."""
    sizes = np.fromiter(map(len, contents), np.int64, len(contents)) // 8
    words = np.unique(np.frombuffer(b"".join(contents), np.uint64), return_inverse=True)[1]
    begins = np.cumsum(sizes) - sizes
    windows = np.maximum(sizes - (length - 1), 0)
    ends = np.cumsum(windows)
    suffixes = np.repeat(begins - (ends - windows), windows) + np.arange(ends[-1] if len(ends) else 0)
    flags = np.zeros(len(words) + 1, bool)
    waiting = [(suffixes, np.zeros(len(suffixes), np.int64), 0)]
    while waiting:
        group, node, depth = waiting.pop()
        while depth < length and len(group):
            group, node = _branches(words, group, node, depth)
            depth += 1
            cuts = np.searchsorted(node, np.unique(node[GROUP_SUFFIXES::GROUP_SUFFIXES]))
            if len(cuts := cuts[cuts > 0]):
                parts = zip(np.split(group, cuts), np.split(node, cuts), strict=True)
                waiting.extend((*part, depth) for part in parts)
                break
        else:
            flags[group] = True
    return [flags[a:a + n] for a, n in zip(begins.tolist(), windows.tolist(), strict=True)]


def remove_repeated_words(documents: DataFrame, length: int = 50, id_column: str = "doc_id",
                          text_column: str = "text", figures_only: bool = False) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts
    anywhere else in the table, in the same text or another.

    One row per document: id, ``n_words``, ``n_removed``, ``kept_sha256`` and, unless
    ``figures_only``, ``removed`` (runs of removed words as ``start`` and ``stop``) and
    ``kept`` (the remaining words joined by one space, whose digest ``kept_sha256`` is).  Words are runs without ASCII white space, taken
    unchanged.  Windows are judged on the input and never cross texts.  A null text
    has no words.  A repeated row is one more occurrence of its text.
    """
    kind = Windows(length, (length + 1) // 2, word_hashes, word_hashes)
    texts = keyed_texts(documents, id_column, text_column)
    starts = repeated_window_starts(texts, kind, repeated_sequences)

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans"), strict=True):
            words = (text or b"").split()
            n, low, high = len(words), [], []
            if spans.is_valid:
                flat = spans.values
                gone = covered(flat.field("start").to_numpy(), flat.field("stop").to_numpy(), length, n)
                low, high = (x.tolist() for x in spans_of(gone))
                words = [w for w, out in zip(words, gone.tolist(), strict=True) if not out]
            kept = b" ".join(words)
            row = (n, n - len(words), hashlib.sha256(kept).hexdigest())
            rows.append(row if figures_only else (
                *row, [{"start": a, "stop": b} for a, b in zip(low, high, strict=True)], kept.decode()))
        place = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        kinds = [pa.int64(), pa.int64(), pa.string(), place, pa.string()]
        names = ["n_words", "n_removed", "kept_sha256", "removed", "kept"]
        return pa.record_batch({"id": part.column("id"), **{
            name: pa.array(column, kind) for name, column, kind in zip(names, zip(*rows), kinds)}})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string"
    if not figures_only:
        schema += ", removed array<struct<start:int,stop:int>>, kept string"
    return map_slices(texts.join(starts, KEY, "left"), cut, schema).withColumnRenamed("id", id_column)
