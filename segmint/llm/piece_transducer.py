"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Three machines are compiled from the model: the normaliser (a space becomes a
mark, one mark goes in front), the piece machine (an arc for every piece, its
weight from the model) and the byte fallback (an arc for each character that no
piece covers).  An input composes with them into a lattice of positions; the
shortest path in the tropical semiring (weights add along a path, the least
path wins) is the encoding.

A unigram model weighs each piece by its negative score.  A BPE model allows
exactly one path: two pieces may follow each other only when merging their
joined text by rank gives just these two again.  Its arcs weigh 0 where that
holds and infinity elsewhere, so the shortest path equals the encoding by merges.
"""

from __future__ import annotations

import hashlib
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from segmint.llm.batches import map_slices
from segmint.llm.piece_model import (
    BPE, BYTE, CONTROL, SPACE, PieceModel, parse_model, read_model_bytes)
from segmint.llm.token_counts import split_words

START = -1
CACHED_WORDS = 200_000
CACHED_PAIRS = 1_000_000
#: Text encoded at once: its ids are Python lists until they become a column.
ENCODED_BYTES = 1 << 20
LONGEST_CACHED = 200
#: New words composed at once; their arcs take a few hundred bytes each.
TOGETHER = 10_000


class PieceTransducer:
    """Encodes texts to piece ids and decodes them again."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.size = len(model.pieces)
        self.is_bpe = model.model_type == BPE
        self.arcs = dict(model.ids)
        if self.is_bpe:
            self.weight = dict.fromkeys(model.ids.values(), 0.0)
            self.arcs = {p: i for p, i in model.ids.items() if self._merged(p) == [p]}
        else:
            self.weight = {i: -model.scores[i] for i in model.ids.values()}
        # the fallback costs more than any piece, so it is taken only where no piece fits
        self.fallback_weight = max(self.weight.values(), default=0.0) + 10.0
        # every prefix of a piece, with the piece's id where the prefix is one
        self.trie = {piece[:n]: -1 for piece in self.arcs for n in range(1, len(piece))} | self.arcs
        self.written = [bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
                        else piece.replace(SPACE, " ").encode()
                        for piece, kind in zip(model.pieces, model.kinds, strict=True)]
        self.by_word = model.dummy_prefix and model.words_are_separate
        self.known: dict[str, tuple[int, ...] | list[int]] = {}
        self.pairs: dict[int, bool] = {}
        nodes = {prefix: n for n, prefix in enumerate(self.trie)}
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), n) for p, n in nodes.items() if len(p) > 1)
        self.step_keys, self.step_nodes = (np.array(x, np.int64) for x in zip(*steps))
        self.node_piece = np.array(list(self.trie.values()), np.int64)
        self.first_node = np.full(0x110000, -1, np.int64)
        for prefix, n in nodes.items():
            if len(prefix) == 1:
                self.first_node[ord(prefix)] = n
        # the pairs met last, by a hash of their key: 2 * key + allowed
        self.recent_pairs = np.full(1 << 21, -1, np.int64)

    def _merged(self, text: str) -> list[str]:
        """Merge a short text by rank, leftmost first among equals."""
        ids, scores, parts = self.model.ids, self.model.scores, list(text)
        while len(parts) > 1:
            best, at = -inf, -1
            for n in range(len(parts) - 1):
                found = ids.get(parts[n] + parts[n + 1])
                if found is not None and scores[found] > best:
                    best, at = scores[found], n
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        pieces = self.model.pieces
        return self._merged(pieces[left] + pieces[right]) == [pieces[left], pieces[right]]

    def _leaving(self, text: str, at: int) -> list[tuple[int, int]]:
        """Arcs (piece, next position) that leave a position, shortest first; a
        character without a piece gives -2 minus its code point."""
        out, trie = [], self.trie
        for stop in range(at + 1, len(text) + 1):
            piece = trie.get(text[at:stop])
            if piece is None:
                break
            if piece >= 0:
                out.append((piece, stop))
        if text[at] not in self.arcs:
            out.insert(0, (-2 - ord(text[at]), at + 1))
        return out

    def _least_path(self, text: str) -> list[int]:
        """The path of least total weight, positions in order."""
        cost, back = [0.0] + [inf] * len(text), [(START, 0)] * (len(text) + 1)
        for at in range(len(text)):
            for piece, stop in self._leaving(text, at):
                total = cost[at] + (self.weight[piece] if piece >= 0 else self.fallback_weight)
                if total < cost[stop]:
                    cost[stop], back[stop] = total, (piece, at)
        path, at = [], len(text)
        while at:
            piece, at = back[at]
            path.append(piece)
        return path[::-1]

    def _finite_path(self, text: str) -> list[int]:
        """The path without an infinite arc.  All its weights are 0, so the first
        complete path is the shortest; long pieces are tried first.  The pieces
        up to a position are unique, so one that led nowhere is not entered again."""
        pairs, size, end, dead = self.pairs, self.size, len(text), set()
        path: list[int] = []
        above: list[tuple[int, int, list[tuple[int, int]]]] = []
        at, before, arcs = 0, START, self._leaving(text, 0)
        while True:
            if not arcs:
                dead.add(at)
                at, before, arcs = above.pop()
                path.pop()
                continue
            piece, stop = arcs.pop()
            if stop in dead:
                continue
            if piece >= 0 and before >= 0:
                key = before * size + piece
                allowed = pairs.get(key)
                if allowed is None:
                    allowed = pairs[key] = self._may_follow(before, piece)
                if not allowed:
                    continue
            path.append(piece)
            if stop == end:
                return path
            above.append((at, before, arcs))
            at, before, arcs = stop, piece, self._leaving(text, stop)

    def _allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the one on its left (negative: no piece)."""
        keys = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        slots = (keys * 0x9E3779B1 >> 8) & (len(self.recent_pairs) - 1)
        found = self.recent_pairs[slots]
        for at in np.flatnonzero((found >> 1 != keys) & (keys >= 0)).tolist():
            key = int(keys[at])
            if key not in self.pairs:
                self.pairs[key] = self._may_follow(*divmod(key, self.size))
            found[at] = self.recent_pairs[slots[at]] = key * 2 + self.pairs[key]
        return (keys < 0) | (found & 1 == 1)

    def _finite_paths(self, words: list[str]) -> list[list[int]]:
        """``_finite_path`` for many normalised words at once: the composition
        gives the arcs of all of them, then positions are settled in order."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
        limit = np.repeat(ends, lengths)
        first = self.first_node[codes]
        covered = first >= 0
        covered[covered] = self.node_piece[first[covered]] >= 0
        starts = [np.flatnonzero(~covered)]
        pieces, stops = [-2 - codes[starts[0]]], [starts[0] + 1]
        at = np.flatnonzero(first >= 0)
        node, stop = first[at], at + 1
        while len(at):
            piece = self.node_piece[node]
            ending = piece >= 0
            starts.append(at[ending])
            pieces.append(piece[ending])
            stops.append(stop[ending])
            inside = stop < limit[at]
            at, node, stop = at[inside], node[inside], stop[inside]
            wanted = node << 21 | codes[stop]
            found = np.minimum(np.searchsorted(self.step_keys, wanted), len(self.step_keys) - 1)
            goes_on = self.step_keys[found] == wanted
            at, node, stop = at[goes_on], self.step_nodes[found[goes_on]], stop[goes_on] + 1
        start, piece, stop = map(np.concatenate, (starts, pieces, stops))
        order = np.argsort(place[start].astype(np.int32), kind="stable")
        start, piece, stop = start[order], piece[order], stop[order]
        # The last piece before each position; positions of all words share one
        # array, so a word's end is told from the next one's start by a flag.
        back = np.full(len(codes) + 1, START, np.int64)
        origin = np.full(len(codes) + 1, -1, np.int64)
        cuts = np.searchsorted(place[start], np.arange(lengths.max(initial=0) + 1))
        for n, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            here, arc, to = start[low:high], piece[low:high], stop[low:high]
            before = back[here] if n else np.full(len(here), START)
            fine = (origin[here] >= 0) if n else np.ones(len(here), bool)
            fine[fine] = self._allowed(before[fine], arc[fine])
            back[to[fine]], origin[to[fine]] = arc[fine], here[fine]
        chosen = np.zeros(len(codes) + 1, bool)
        at, begin = ends, ends - lengths
        while len(at):
            chosen[at] = True
            at = origin[at]
            inner = at > begin
            at, begin = at[inner], begin[inner]
        where = np.flatnonzero(chosen)
        flat = back[where].tolist()
        cuts = np.searchsorted(where, ends, "right").tolist()
        return [flat[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words together and remember them."""
        for at in range(0, len(words), TOGETHER):
            part = words[at:at + TOGETHER]
            for word, path in zip(part, self._finite_paths([SPACE + word for word in part]), strict=True):
                # tuples of numbers cost the garbage collector nothing
                self.known[word] = tuple(path if min(path) >= 0 else self._with_bytes(path))

    def _with_bytes(self, path: list[int]) -> list[int]:
        """Write characters without a piece as the ids of their bytes."""
        out: list[int] = []
        for piece in path:
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(self.model.byte_ids[b] for b in chr(-2 - piece).encode())
        return out

    def _encode_part(self, text: str) -> list[int]:
        return self._with_bytes((self._finite_path if self.is_bpe else self._least_path)(text))

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """Piece ids of each text; null and empty texts have none."""
        if not self.by_word:
            return [self._encode_part(SPACE * self.model.dummy_prefix + text.replace(" ", SPACE))
                    if text else [] for text in texts]
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        split = [split_words(text or "") for text in texts]
        fresh = set().union(*split).difference(known)
        long = [word for word in fresh if len(word) > LONGEST_CACHED or not self.is_bpe]
        self._learn(list(fresh.difference(long)))
        known.update((word, self._encode_part(SPACE + word)) for word in long)
        out = [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]
        for word in long:
            if len(word) > LONGEST_CACHED:
                del known[word]
        return out

    def decode(self, ids: list[int] | None) -> str:
        """The text of piece ids: the reverse machines in reverse order.
        Control pieces are silent; bytes that form no character become U+FFFD."""
        if not ids:
            return ""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


def _transducers(df: DataFrame, model_path: str | None):
    """A function that gives each Python worker its compiled transducer."""
    model = df.sparkSession.sparkContext.broadcast(read_model_bytes(model_path))
    kept: list[PieceTransducer] = []

    def get() -> PieceTransducer:
        if not kept:
            kept.append(PieceTransducer(parse_model(model.value)))
        return kept[0]

    return get


def encode_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 model_path: str | None = None) -> DataFrame:
    """Add no special tokens; one row per document: id, ``token_ids``.

    Null and empty texts give an empty list; repeated rows repeat; other columns
    are ignored.
    """
    get = _transducers(documents, model_path)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        ids = get().encode_all(part.column("text").to_pylist())
        return pa.record_batch({"id": part.column("id"), "token_ids": pa.array(ids, pa.list_(pa.int32()))})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_slices(texts, work, f"id {kind}, token_ids array<int>", limit=ENCODED_BYTES).withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, id_column: str = "doc_id", tokens_column: str = "token_ids",
                  model_path: str | None = None) -> DataFrame:
    """The texts of encoded documents: id, ``text``.  A null list gives an empty text."""
    get = _transducers(encoded, model_path)

    def run(batches):
        for part in batches:
            texts = [get().decode(ids) for ids in part.column("tokens").to_pylist()]
            yield pa.record_batch({"id": part.column("id"), "text": pa.array(texts, pa.string())})

    rows = encoded.select(F.col(id_column).alias("id"), F.col(tokens_column).alias("tokens"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column)


def encode_and_check(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     model_path: str | None = None) -> DataFrame:
    """Encode, decode again, and report both: id, ``n_tokens``, ``token_ids``,
    ``decoded_sha256`` (of the decoded text) and ``restored`` (whether decoding
    gave the text back; a literal space mark in a text comes back as a space).
    """
    get = _transducers(documents, model_path)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        ids = get().encode_all(texts)
        back = [get().decode(x) for x in ids]
        return pa.record_batch({
            "id": part.column("id"), "n_tokens": pa.array(map(len, ids), pa.int64()),
            "token_ids": pa.array(ids, pa.list_(pa.int32())),
            "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in back],
            "restored": [text == (old or "") for text, old in zip(back, texts, strict=True)]})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_slices(texts, work, f"id {kind}, n_tokens long, token_ids array<int>, "
                      "decoded_sha256 string, restored boolean", limit=ENCODED_BYTES).withColumnRenamed("id", id_column)
