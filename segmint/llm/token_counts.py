"""Token counts of whole texts under a SentencePiece BPE model.

A text falls into pre-tokens (a word with the spaces before it) that no piece
crosses.  New pre-tokens of a slice are held together as one ragged array of
symbols.  In each step every sequence merges its pair of lowest rank, all
sequences at once, until no pair is left; the symbols that remain are the
tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from segmint.llm.batches import byte_lengths, map_slices
from segmint.llm.piece_model import BPE, SPACE, PieceModel, parse_model, read_model_bytes

NO_PAIR = np.int64(1) << 40
APART = -2
CACHED_WORDS = 400_000
LONGEST_CACHED = 200
_SPACED = re.compile(f"{SPACE}+[^{SPACE}]*")


def split_words(text: str) -> list[str]:
    """Pre-tokens of a text, each without its first space mark."""
    if "  " in text or SPACE in text or text[:1] == " " or text[-1:] == " ":
        return [word[1:] for word in _SPACED.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ") if text else []


class RankMerger:
    """Counts the tokens of many pre-tokens at once."""

    def __init__(self, model: PieceModel) -> None:
        if model.model_type != BPE or not model.words_are_separate or not model.dummy_prefix:
            raise ValueError("needs a BPE model with a leading space mark and separate words")
        ids, scores = model.ids, model.scores
        order = {s: r for r, s in enumerate(sorted({scores[i] for i in ids.values()}, reverse=True))}
        rank = {i: order[scores[i]] for i in ids.values()}
        holders = np.bincount(list(rank.values()), minlength=len(order))
        # Ranks whose merges must go one at a time, leftmost first: several pieces
        # share the rank, or the new symbol can start a merge of a still lower rank.
        self.one_by_one = holders > 1
        merges, neighbours = [], set()
        for piece, i in ids.items():
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    merges.append((left << 32 | right, rank[i], i))
                for part in (left, right):
                    if part is not None and rank[part] > rank[i]:
                        self.one_by_one[rank[part]] = True
        merges.sort()
        self.keys, self.ranks, self.into = (np.array(x, np.int64) for x in zip(*merges))
        self.char_ids = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        # For two characters side by side: APART when no piece holds them so,
        # else the index of their merge or -1.  Row and column 0: other characters.
        inner = sorted({c for pair in neighbours for c in pair})
        place = {c: n for n, c in enumerate(inner, 1)}
        self.places = np.zeros(0x110000, np.int32)
        self.places[[ord(c) for c in inner]] = range(1, len(inner) + 1)
        self.first_pairs = np.full((len(inner) + 1,) * 2, APART, np.int32)
        for a, b in neighbours:
            self.first_pairs[place[a], place[b]] = self._pairs(
                self.char_ids[[ord(a)]], self.char_ids[[ord(b)]])[0]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of the merge of each pair, -1 where there is none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def counts(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token (given without its first mark)."""
        codes = np.frombuffer("".join([SPACE + w for w in words]).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.char_ids[codes]
        as_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        total = np.bincount(word, np.where(symbols < 0, as_bytes, 1), len(words)).astype(np.int64)

        # A sequence ends where no piece holds the two characters side by side.
        place = self.places[codes]
        pair = np.append(self.first_pairs[place[:-1], place[1:]], APART)
        pair[np.cumsum(lengths) - 1] = APART
        sequence = np.cumsum(pair == APART) - (pair == APART)

        while len(symbols):
            rank = np.where(pair >= 0, self.ranks[pair], NO_PAIR)
            starts = np.flatnonzero(np.concatenate([[True], sequence[1:] != sequence[:-1]]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            live = np.repeat(lowest < NO_PAIR, sizes)
            best = np.repeat(lowest, sizes)[live]
            symbols, sequence, word, pair, rank = (x[live] for x in (symbols, sequence, word, pair, rank))
            hits = np.flatnonzero(rank == best)
            if not len(hits):
                break
            # Of overlapping pairs (one symbol repeated) every second one merges.
            new_run = np.concatenate([[True], np.diff(hits) != 1])
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
            chosen = (np.arange(len(hits)) - run_start) % 2 == 0
            first = np.concatenate([[True], np.diff(sequence[hits]) != 0])
            hits = hits[np.where(self.one_by_one[rank[hits]], first, chosen)]
            total -= np.bincount(word[hits], minlength=len(words))
            symbols[hits] = self.into[pair[hits]]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            symbols, sequence, word, pair = (x[stay] for x in (symbols, sequence, word, pair))
            hits = hits - np.arange(len(hits))
            stale = np.concatenate([hits, hits[hits > 0] - 1])
            pair[stale] = -1
            stale = stale[stale + 1 < len(symbols)]
            stale = stale[sequence[stale] == sequence[stale + 1]]
            pair[stale] = self._pairs(symbols[stale], symbols[stale + 1])
        return total


class TokenCounter:
    """Counts tokens of texts, remembering the pre-tokens it has seen."""

    def __init__(self, model: PieceModel) -> None:
        self.merger = RankMerger(model)
        self.known: dict[str, int] = {}

    def count(self, texts: Iterable[str | None]) -> np.ndarray:
        split = [split_words(text or "") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        fresh = list(set().union(*split).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.merger.counts(fresh).tolist()))
        out = np.array([sum(map(self.known.__getitem__, words)) for words in split], np.int64)
        for word in fresh:
            if len(word) > LONGEST_CACHED:
                del self.known[word]
        return out


def count_tokens(documents: DataFrame, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text", model_path: str | None = None) -> DataFrame:
    """One row per document: id, UTF-8 bytes, tokens, and whether the tokens
    exceed ``limit``.

    No begin, end or other special token is counted, and the strings of such
    tokens inside a text are ordinary text.  A null or empty text has none.
    Repeated rows give repeated results; other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_model_bytes(model_path))
    kept: list[TokenCounter] = []

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        if not kept:
            kept.append(TokenCounter(parse_model(model.value)))
        counts = kept[0].count(part.column("text").to_pylist())
        return pa.record_batch({"id": part.column("id"), "n_bytes": byte_lengths(part.column("text")),
                                "n_tokens": counts, "over_limit": counts > limit})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_slices(texts, work, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean"
                      ).withColumnRenamed("id", id_column)
