"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE (A) and a SentencePiece model (B) both encode every whole text.
Ends that the two tokenisations share and that come before a token with a leading
space in both cut a text into windows, mostly one word each.  What is linked inside a
window depends on its token ids alone, so each distinct window is aligned once and
remembered.

Corpus-wide counts of linked id pairs come from chunks of documents: a chunk sends each
of its distinct pairs once, with the number of its documents that hold it, so a pair
that every document has costs one row for each chunk.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from segmint.llm.batches import map_slices, slices
from segmint.llm.piece_model import BYTE, NORMAL, SPACE, parse_model, read_model_bytes
from segmint.session import ship_package, stable

#: The split pattern of the byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes of a chunk of documents; a longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20
#: Longer texts are encoded in parts of about this many characters, cut before a word.
PART_CHARACTERS = 1 << 19
KNOWN_WINDOWS = 400_000
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_CHUNK = ("ids array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, pairs array<long>, holders array<long>, places binary, times binary, ends array<long>")


def default_byte_bpe_path() -> str:
    """The 50k byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_level_vocabulary(data: bytes) -> dict[bytes, int]:
    """Bytes and id of each entry of a byte-level BPE file.

    In the file a printable Latin-1 character stands for its own byte, and the other
    bytes, in order, for the characters from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [n for n in range(256) if n not in own]
    byte_of = {chr(n): n for n in own} | {chr(256 + n): other for n, other in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, entry)): i for entry, i in json.loads(data)["model"]["vocab"].items()}


def text_parts(text: str) -> Iterator[str]:
    """A text cut at single spaces between words, without those spaces.

    No token of either tokenizer crosses such a place, and both encode a part as they
    would encode it inside the text, as either puts a space before it.
    """
    start = 0
    while len(text) - start > PART_CHARACTERS and (cut := _WORD_START.search(text, start + PART_CHARACTERS)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:] if start else text


class _Windows(dict[bytes, int]):
    """Numbers of windows by their ids, packed as 32-bit numbers; a new window is aligned first."""

    def __init__(self, align: Callable[[bytes], int]) -> None:
        self.align = align

    def __missing__(self, window: bytes) -> int:
        self[window] = number = self.align(window)
        return number


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes) -> None:
        ranks = byte_level_vocabulary(byte_bpe)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.bytes_a[i] = entry
        model = parse_model(piece_model)
        self.bytes_b = [piece.replace(SPACE, " ").encode() if kind == NORMAL else bytes([int(piece[3:5], 16)]) if kind == BYTE
                        else b"" for piece, kind in zip(model.pieces, model.kinds, strict=True)]
        self.sizes_a, self.sizes_b = (np.array([*map(len, x)], np.int64) for x in (self.bytes_a, self.bytes_b))
        # Inside windows the ids of B follow on those of A.
        self.moved = len(self.bytes_a)
        self.lengths = [*self.sizes_a.tolist(), *self.sizes_b.tolist()]
        self.spaced_a, self.spaced_b = (np.array([x[:1] == b" " for x in y]) for y in (self.bytes_a, self.bytes_b))
        self.digits = [*map(str, range(len(self.bytes_a))), *map(str, range(len(self.bytes_b)))]
        self.forget()

    def forget(self) -> None:
        self.known = _Windows(self._align)
        self.written: list[str] = []    # of each window: its groups as text,
        self.group_counts = array("q")  # their number,
        self.link_counts = array("q")   # its number of links
        self.links = array("q")         # and their pairs' numbers, window after window
        self.pairs = defaultdict[int, int](count().__next__)  # number of each pair of ids

    def encode(self, text: str | None) -> list[np.ndarray] | None:
        """Ids of both tokenizers, or None where there is no text or B's bytes differ from it.
        (A has an entry for each byte, so its bytes are always those of the text.)"""
        if not text:
            return None
        found: tuple[list[np.ndarray], ...] = [], []
        for part in text_parts(text):
            pieces = self.pieces.encode(part)
            if b"".join(map(self.bytes_b.__getitem__, pieces)) != b" " + part.encode():
                return None
            found[0].append(np.array(self.encoding.encode_ordinary(" " + part), np.int64))
            found[1].append(np.array(pieces, np.int64))
        return [np.concatenate(ids) for ids in found]

    def _align(self, packed: bytes) -> int:
        """Groups and links of a new window: ids of A, then those of B, moved on by the size of A."""
        window = memoryview(packed).cast("i").tolist()
        sizes, digits, pairs, link = self.lengths, self.digits, self.pairs, self.links.append
        cut = 1
        while window[cut] < self.moved:
            cut += 1
        i, j, groups, links, text = 0, cut, 0, 0, ""
        a, b = window[0], window[cut]
        left, right = digits[a], digits[b]
        ahead = sizes[a] - sizes[b]  # bytes by which A's token ends after B's
        while True:
            link(pairs[a << 32 | b])
            links += 1
            if ahead < 0:
                i += 1
                a = window[i]
                ahead += sizes[a]
                left += "," + digits[a]
            elif ahead:
                j += 1
                b = window[j]
                ahead -= sizes[b]
                right += "," + digits[b]
            else:
                groups += 1
                text += left + "|" + right
                i += 1
                if i == cut:
                    break
                j += 1
                a, b = window[i], window[j]
                ahead = sizes[a] - sizes[b]
                left, right = ";" + digits[a], digits[b]
        self.written.append(text)
        self.group_counts.append(groups)
        self.link_counts.append(links)
        return len(self.written) - 1

    def chunk(self, part: pa.RecordBatch) -> dict[str, list]:
        """One row for a slice of documents: figures of each, distinct id pairs with the
        number of documents that hold them, and each document's pairs."""
        if len(self.known) > KNOWN_WINDOWS:
            self.forget()
        rows = part.num_rows
        n_a, n_b = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
        all_a, all_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, text in enumerate(part.column("text")):
            if found := self.encode(text.as_py()):
                n_a[row], n_b[row] = map(len, found)
                all_a.append(found[0])
                all_b.append(found[1])

        numbers, window_ends = self._windows(np.concatenate(all_a), np.concatenate(all_b))
        holder = np.searchsorted(np.cumsum(n_a), window_ends, "left")  # the document of each window
        first = np.searchsorted(holder, np.arange(rows + 1))
        prints = [hashlib.sha256(";".join(map(self.written.__getitem__, numbers[start:stop].tolist())).encode()).hexdigest()
                  if start < stop else "" for start, stop in zip(first[:-1], first[1:], strict=True)]
        group_counts, link_counts = (np.array(x, np.int64) for x in (self.group_counts, self.link_counts))

        # Each document's distinct pairs, in order, and how often each is linked there.
        sizes = link_counts[numbers]
        at = np.arange(sizes.sum()) + np.repeat((np.cumsum(link_counts) - link_counts)[numbers] - np.cumsum(sizes) + sizes, sizes)
        keyed = np.sort(np.repeat(holder, sizes) << 40 | np.array(self.links, np.int64)[at])
        starts = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])) if len(keyed) else np.zeros(0, np.int64)
        times = np.diff(np.append(starts, len(keyed)))
        pair = keyed[starts] & ((1 << 40) - 1)
        holders = np.bincount(pair, minlength=len(self.pairs))
        used = holders > 0
        codes = np.fromiter(self.pairs, np.int64, len(self.pairs))[used]
        places = (np.cumsum(used) - 1)[pair]
        ends = np.searchsorted(keyed[starts] >> 40, np.arange(rows), "right")
        total = lambda x: np.bincount(holder, x[numbers], rows).astype(np.int64)
        return {"n_a": [n_a], "n_b": [n_b], "n_groups": [total(group_counts)],
                "n_links": [total(link_counts)], "groups_sha256": [prints], "pairs": [codes], "holders": [holders[used]],
                "places": [_packed(np.diff(places, prepend=0))], "times": [_packed(times)], "ends": [ends]}

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each window of the texts laid end to end, and its end among the tokens A."""
        if not len(a):
            return a, a
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        place = np.zeros(ends_a[-1] + 1, np.int32)
        place[ends_b] = np.arange(1, len(b) + 1)
        stop_a = np.flatnonzero(place[ends_a]) + 1
        stop_b = place[ends_a[stop_a - 1]]
        spaced = self.spaced_a[np.append(a, a[:1])[stop_a]] & self.spaced_b[np.append(b, b[:1])[stop_b]]
        stop_a, stop_b = stop_a[spaced], stop_b[spaced].astype(np.int64)
        # Each window's ids of A and then those of B.
        mixed = np.empty(len(a) + len(b), np.int32)
        mixed[np.arange(len(a)) + np.repeat(np.append(0, stop_b[:-1]), np.diff(stop_a, prepend=0))] = a
        mixed[np.arange(len(b)) + np.repeat(stop_a, np.diff(stop_b, prepend=0))] = b + self.moved
        stops = (4 * (stop_a + stop_b)).tolist()
        windows = map(mixed.tobytes().__getitem__, map(slice, [0, *stops], stops))
        return np.fromiter(map(self.known.__getitem__, windows), np.int64, len(stops)), stop_a


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int32).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.int32).astype(np.int64)


def _documents(chunk: dict) -> dict[str, list | np.ndarray]:
    """The result rows of a chunk whose pairs have got their counts over the corpus."""
    ends = np.array(chunk["ends"], np.int64)
    size = int(ends[-1])
    counts, best = np.zeros(len(chunk["pairs"]), np.int64), np.zeros(len(chunk["pairs"]), np.int64)
    if size:
        place, count, highest = (np.array([x[n] for x in chunk["counted"]]) for n in ("place", "count", "highest"))
        counts[place], best[place] = count, count == highest
    places, times = np.cumsum(_unpacked(chunk["places"], size)), _unpacked(chunk["times"], size)
    total = lambda x: np.diff(np.append(0, np.append(0, np.cumsum(x[places] * times))[ends]))
    return {"id": chunk["ids"], **{name: chunk[name] for name in ("n_a", "n_b", "n_groups", "n_links")},
            "n_best": total(best), "count_sum": total(counts), "groups_sha256": chunk["groups_sha256"]}


def align_tokenizers(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     byte_bpe_path: str | None = None, piece_model_path: str | None = None) -> DataFrame:
    """One row per document: id, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``.

    A encodes a space and the text, B the text, to which it adds the space itself.
    Groups are the shortest runs of tokens that begin and end at the same bytes in
    both; every pair of tokens whose bytes overlap is a link.  A pair of ids counts as
    often as there are documents that link it.  ``n_best`` has the links whose count is
    the highest of their A id, ``count_sum`` the sum of the counts over all links, and
    ``groups_sha256`` the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty, or that B doesn't give back byte by byte (those that hold
    its space mark U+2581) have zeros and an empty digest.  Strings of special tokens are
    ordinary text.  Repeated rows, also with one id or none, are documents of their own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(byte_bpe_path or default_byte_bpe_path(), "rb") as file:
        files = spark.sparkContext.broadcast((file.read(), read_model_bytes(piece_model_path)))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    kept: list[Aligner] = []

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        if not kept:
            kept.append(Aligner(*files.value))
        return pa.record_batch({"ids": pa.ListArray.from_arrays([0, part.num_rows], part.column("id")), **kept[0].chunk(part)})

    chunks = stable(map_slices(texts, work, _CHUNK.format(kind=kind), limit=CHUNK_BYTES)
                    .withColumn("chunk", F.monotonically_increasing_id()))
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held")).select(
        "chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pair", 32))
    counts = stable(counts)
    # One row for each entry of A's vocabulary at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    counted = held.join(counts.join(highest, "a"), "pair").groupBy("chunk").agg(
        F.collect_list(F.struct(F.col("place"), "count", "highest")).alias("counted"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "places", 1):
                row = {name: part.column(name)[0].as_py() for name in part.schema.names if name != "ids"}
                row["ids"] = part.column("ids").flatten()
                yield pa.record_batch(_documents(row))

    found = chunks.drop("holders").join(counted, "chunk", "left").mapInArrow(
        finish, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found.withColumnRenamed("id", id_column)
