"""Reading of SentencePiece model files: pieces, scores, kinds and settings.

Only models with the identity normaliser are read: a space becomes U+2581 and
one such mark is put before a non-empty text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """The content of a model file that encoding and decoding need."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    dummy_prefix: bool = True
    ids: dict[str, int] = field(default_factory=dict)
    byte_ids: dict[int, int] = field(default_factory=dict)
    unknown_id: int = 0

    def __post_init__(self) -> None:
        for i, (piece, kind) in enumerate(zip(self.pieces, self.kinds, strict=True)):
            if kind == NORMAL:
                self.ids[piece] = i
            elif kind == BYTE:
                self.byte_ids[int(piece[3:5], 16)] = i
            elif kind == UNKNOWN:
                self.unknown_id = i

    @property
    def words_are_separate(self) -> bool:
        """Whether no piece crosses from a word into the space after it."""
        return not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)


def default_model_path() -> str:
    """The 32k BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model_bytes(path: str | None = None) -> bytes:
    with open(path or default_model_path(), "rb") as file:
        return file.read()


def parse_model(data: bytes) -> PieceModel:
    """Parse a model file; ``ValueError`` for settings that are not supported."""
    pieces, scores, kinds, settings = [], [], [], {"model_type": UNIGRAM}
    for number, value in _fields(data):
        if number == 1:
            piece, score, kind = "", 0.0, NORMAL
            for part, content in _fields(value):
                if part == 1:
                    piece = content.decode()
                elif part == 2:
                    score = struct.unpack("<f", content)[0]
                elif part == 3:
                    kind = content
            pieces.append(piece)
            scores.append(score)
            kinds.append(kind)
        elif number == 2:
            trainer = dict(_fields(value))
            settings["model_type"] = trainer.get(3, UNIGRAM)
            settings["byte_fallback"] = bool(trainer.get(35, 0))
        elif number == 3:
            normaliser = dict(_fields(value))
            if normaliser.get(2) or normaliser.get(4, 1) or not normaliser.get(5, 1):
                raise ValueError("only the identity normaliser that keeps all spaces is supported")
            settings["dummy_prefix"] = bool(normaliser.get(3, 1))
    if USER_DEFINED in kinds:
        raise ValueError("user-defined symbols are not supported")
    if settings["model_type"] not in (UNIGRAM, BPE) or not settings.get("byte_fallback"):
        raise ValueError("only unigram and BPE models with byte fallback are supported")
    return PieceModel(pieces, scores, kinds, **settings)
