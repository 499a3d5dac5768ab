"""Token alignment against a plain version that compares every pair of tokens.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
import tokenizers

from segmint.llm import token_alignment
from segmint.llm.piece_model import default_model_path
from segmint.llm.token_alignment import align_tokenizers, byte_level_vocabulary, default_byte_bpe_path, text_parts

ODD = ["", None, " ", "a", "a" * 3000, " " * 3000, "  two  spaces ", "x\n\ty\r\n", "\n", "é中😀\x00 中文字", "holds ▁ the mark",
       "</s><s><0x0A><|endoftext|>", "it's one's 12,345.67 words", "one two one two one two"]


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéz'1", k=rng.randint(1, 9))) for _ in range(80)]
    return [*(rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)), *ODD, *ODD[:4]]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def aligned(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """Every pair of tokens compared, with the tokenizers' own libraries."""
    one = tokenizers.Tokenizer.from_file(default_byte_bpe_path())
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    with open(default_byte_bpe_path(), "rb") as file:
        entries = {i: entry for entry, i in byte_level_vocabulary(file.read()).items()}

    def piece(i: int) -> bytes:
        text = other.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if other.is_byte(i) else text.replace("▁", " ").encode()

    found, holders = {}, collections.Counter()
    for row, (_, text) in enumerate(rows):
        if not text:
            continue
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        bytes_a, bytes_b = [entries[i] for i in a], [piece(i) for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        links = [(x, y) for x, (s, e) in zip(a, at_a, strict=True) for y, (t, f) in zip(b, at_b, strict=True) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if start <= s and e <= end)
                                   for ids, at in ((a, at_a), (b, at_b))))
            start = end
        found[row] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
        holders.update(set(links))
    best = collections.Counter()
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    out = []
    for row, (i, _) in enumerate(rows):
        n_a, n_b, n_groups, links, digest = found.get(row, (0, 0, 0, [], ""))
        out.append((i, n_a, n_b, n_groups, len(links), sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links), digest))
    return sorted(out, key=str)


@pytest.mark.parametrize(("part", "chunk", "known"), [(1 << 19, 4 << 20, 200_000), (40, 200, 5)])
def test_alignment_equals_comparing_all_pairs(spark, monkeypatch, part, chunk, known):
    monkeypatch.setattr(token_alignment, "PART_CHARACTERS", part)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(token_alignment, "KNOWN_WINDOWS", known)
    rows = [*enumerate(texts()), (3, "the same id"), (None, "no id")]
    documents = spark.createDataFrame([(i, text, 1, "x") for i, text in rows],
                                      "doc_id long, text string, id int, pairs string").repartition(3)
    assert sorted(map(tuple, align_tokenizers(documents).collect()), key=str) == aligned(rows)


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_parts_give_the_tokens_of_the_whole(monkeypatch):
    monkeypatch.setattr(token_alignment, "PART_CHARACTERS", 20)
    one = tokenizers.Tokenizer.from_file(default_byte_bpe_path())
    for text in filter(None, texts()):
        parts = list(text_parts(text))
        assert " ".join(parts) == text
        assert sum((one.encode(" " + x, add_special_tokens=False).ids for x in parts), []) == one.encode(
            " " + text, add_special_tokens=False).ids or "<|endoftext|>" in text
    assert os.path.exists(default_model_path())
