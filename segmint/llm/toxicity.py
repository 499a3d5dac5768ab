"""Toxic spans by a linear-chain conditional random field.

Documents are labelled, words are not.  Words and word beginnings that occur
almost only in toxic documents label the words of the training texts.  On these
a two-state chain (clean, toxic) is trained with a weight for every feature and
for every transition.  The forward-backward marginals give each word's
probability of being toxic; the expected number of toxic words in a document
gives its score.

Most words carry no feature.  A stretch of such words multiplies the same matrix
again and again, so it is crossed with that matrix's power, and only words with
a feature need a step of their own.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from segmint.llm.batches import map_slices

TRAINING_TEXTS = 6000
TRAINING_CHARS = 20_000
MOST_FEATURES = 5000
WINDOWS = 10
PURITY = 0.8
#: Share of the kept features that may owe their place to chance.
CHANCE_SHARE = 0.1
STEMS = (4, 5, 6)
WORD = re.compile(r"\w+")
CONTEXT = 6


def features_of(word: str) -> list[str]:
    """A word and its beginnings, which tell apart inflected forms."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Weights of the chain and of the document score."""

    features: dict[str, float]
    bias: float
    transitions: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, word: str) -> float:
        """Summed weights of a word's features; 0 for a word without any."""
        return sum(self.features.get(f, 0.0) for f in features_of(word))

    def marginals(self, places: np.ndarray, evidence: np.ndarray, size: int) -> np.ndarray:
        """Probability of the toxic state at the words ``places`` of a text of
        ``size`` words; all others have no evidence."""
        plain = np.exp(self.transitions) * np.exp([0.0, self.bias])
        values, vectors = np.linalg.eig(plain)
        inverse = np.linalg.inv(vectors)
        # relative to the larger eigenvalue, so that long stretches do not overflow
        values = values / values.max()
        gaps = np.diff(np.concatenate([[-1], places, [size]])) - 1
        cross = (vectors[None] * values ** gaps[:, None, None]) @ inverse
        steps = np.exp(self.transitions)[None] * np.exp(np.stack([np.zeros(len(places)), self.bias + evidence], 1))[:, None]
        ahead, seen = np.empty((len(places), 2)), np.ones(2) / 2
        for n in range(len(places)):
            seen = seen @ cross[n] @ steps[n]
            seen = ahead[n] = seen / seen.sum()
        behind, rest = np.empty((len(places), 2)), cross[-1] @ np.ones(2)
        for n in range(len(places) - 1, -1, -1):
            behind[n] = rest / rest.sum()
            rest = cross[n] @ (steps[n] @ behind[n])
        both = ahead * behind
        return both[:, 1] / both.sum(1)

    def score(self, expected: np.ndarray | float) -> np.ndarray:
        """Probability that a text with so many expected toxic words is toxic."""
        return 1 / (1 + np.exp(-(self.slope * np.log(np.asarray(expected) + 0.05) + self.offset)))


def _ascend(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Follow a gradient upwards with steps scaled by its recent size."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for n in range(1, rounds + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        at = at + rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
    return at


def fit(texts: list[str], labels: list[int], most_features: int = MOST_FEATURES,
        windows: int = WINDOWS, purity: float = PURITY) -> ToxicityModel:
    """Train on labelled texts.  Without examples of both labels every text gets
    the share of toxic ones as its score.

    A feature is a sign of toxic words when over ``purity`` of the texts that hold it
    are toxic; with less, subjects that toxic texts prefer pass for toxic words.  The
    chain learns the weights of at most ``most_features`` of them, those in the most
    toxic texts, from at most ``windows`` places of each text, drawn evenly from its
    beginning to its end, so that a few very long texts do not decide what is toxic.
    """
    words = [list(map(sys.intern, WORD.findall((text or "").lower()))) for text in texts]
    toxic = np.array(labels, bool)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3))
    blank = ToxicityModel({}, -5.0, np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    if toxic.all() or not toxic.any():
        return blank
    seen: dict[str, list[int]] = {}
    for wanted in (True, False):  # features of clean texts alone need no count
        for row, label in zip(words, toxic.tolist(), strict=True):
            if label is wanted:
                for feature in {f for word in set(row) for f in features_of(word)}:
                    if label or feature in seen:
                        seen.setdefault(feature, [0, 0])[label] += 1
    # Keep features whose share of toxic documents is far above the usual one.  How far
    # follows from how many pass: at most a tenth of those kept may get there by
    # chance, so words of languages with few texts stay, and the chain weighs them.
    surprises = {}
    for feature, (good, bad) in seen.items():
        part = bad / (good + bad)
        if part > purity:
            surprises[feature] = bad * np.log(part / share) + (
                good * np.log((1 - part) / (1 - share)) if good else 0.0)
    ranked = np.sort(list(surprises.values()))[::-1]
    passing = ranked[len(seen) * np.exp(-ranked) <= CHANCE_SHARE * np.arange(1, len(ranked) + 1)]
    chosen = [f for f, surprise in surprises.items() if len(passing) and surprise >= passing[-1]]
    chosen = sorted(chosen, key=lambda f: (-seen[f][1], f))[:most_features]
    if not chosen:
        return blank
    number = {f: n for n, f in enumerate(chosen)}

    # Windows around words with a feature, and as many from clean stretches.
    width = 2 * CONTEXT + 1
    slots = max(len(features_of("x" * 9)), 1)
    found, truth = [], []
    for row, label in zip(words, toxic.tolist(), strict=True):
        held = [[number[f] for f in features_of(word) if f in number] for word in row]
        centres = [n for n, h in enumerate(held) if h] or ([len(row) // 2] if row else [])
        if len(centres) > windows:
            centres = [centres[n * len(centres) // windows] for n in range(windows)]
        for centre in centres:
            ids = np.full((width, slots), len(chosen))
            tags = np.zeros(width, int)
            for k, at in enumerate(range(centre - CONTEXT, centre + CONTEXT + 1)):
                if 0 <= at < len(row) and held[at]:
                    ids[k, :len(held[at])] = held[at]
                    tags[k] = label
            found.append(ids)
            truth.append(tags)
    ids, tags = np.array(found), np.array(truth)
    count, size = len(ids), len(chosen)
    pairs = np.array([[np.mean((tags[:, :-1] == a) & (tags[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)]) * (width - 1)
    target = np.append(np.bincount(ids.ravel(), np.repeat(tags.ravel(), slots), size + 1)[:size] / count, tags.sum() / count)

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, bias, moves = np.append(at[:size], 0.0), at[size], np.exp(at[size + 1:].reshape(2, 2))
        lift = np.exp(np.stack([np.zeros(ids.shape[:2]), weights[ids].sum(2) + bias], 2))
        ahead, behind = np.empty_like(lift), np.ones_like(lift)
        ahead[:, 0] = lift[:, 0] / lift[:, 0].sum(1, keepdims=True)
        for n in range(1, width):
            step = ahead[:, n - 1] @ moves * lift[:, n]
            ahead[:, n] = step / step.sum(1, keepdims=True)
        for n in range(width - 2, -1, -1):
            step = (behind[:, n + 1] * lift[:, n + 1]) @ moves.T
            behind[:, n] = step / step.sum(1, keepdims=True)
        both = ahead * behind
        chance = both[:, :, 1] / both.sum(2)
        joint = ahead[:, :-1, :, None] * moves * (lift[:, 1:] * behind[:, 1:])[:, :, None, :]
        joint = (joint / joint.sum((2, 3), keepdims=True)).sum(1).mean(0)
        expected = np.append(np.bincount(ids.ravel(), np.repeat(chance.ravel(), slots), size + 1)[:size] / count,
                             chance.sum() / count)
        return np.concatenate([target - expected, (pairs - joint).ravel()]) - 1e-4 * at

    start = np.concatenate([np.full(size, 2.0), [-4.0], np.zeros(4)])
    at = _ascend(gradient, start, 150, 0.1)
    model = ToxicityModel(dict(zip(chosen, at[:size].tolist(), strict=True)), float(at[size]), at[size + 1:].reshape(2, 2))

    expected = np.array([expected_toxic_words(model, row, {})[0] for row in words])
    level = np.log(expected + 0.05)

    def fit_score(at: np.ndarray) -> np.ndarray:
        miss = toxic - 1 / (1 + np.exp(-(at[0] * level + at[1])))
        return np.array([(miss * level).mean(), miss.mean()]) - 1e-3 * at

    model.slope, model.offset = _ascend(fit_score, np.array([1.0, 0.0]), 600, 0.05).tolist()
    return model


def expected_toxic_words(model: ToxicityModel, words: list[str], known: dict[str, float]
                         ) -> tuple[float, np.ndarray, np.ndarray]:
    """Expected toxic words of a text; the words with evidence and their marginals."""
    for word in set(words).difference(known):
        known[word] = model.evidence(word)
    evidence = np.fromiter(map(known.__getitem__, words), float, len(words))
    places = np.flatnonzero(evidence)
    if not len(places):
        return 0.0, places, evidence[:0]
    chance = model.marginals(places, evidence[places], len(words))
    return float(chance.sum()), places, chance


def training_row(doc_id: Column) -> Column:
    """Whether an id's label may be learnt from; the others are held out for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def fit_from_tables(documents: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS,
                    chars: int = TRAINING_CHARS) -> ToxicityModel:
    """Train on at most ``texts`` labelled documents of at most ``chars`` characters,
    chosen by a hash of their ids.  Held-out ids are never used."""
    chosen = (labels.select("doc_id", "toxic").dropna().filter(training_row(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))
    rows = (documents.select("doc_id", "text").filter(F.length("text") <= chars)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").limit(2 * texts).collect())
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return fit([row.text for row in rows], [int(row.toxic > 0) for row in rows])


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1), ``predicted`` (1 from
    ``threshold`` on) and ``spans`` (``start`` and ``stop`` characters of the words
    more likely toxic than not).

    Null and empty texts have no toxic words and the lowest score.  Repeated rows
    repeat; columns other than the text play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    known: dict[str, float] = {}

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        chain, expected, spans = shared.value, [], []
        if len(known) > 500_000:
            known.clear()
        for text in part.column("text").to_pylist():
            lowered = (text or "").lower()
            total, places, chance = expected_toxic_words(chain, WORD.findall(lowered), known)
            expected.append(total)
            toxic = set(places[chance > 0.5].tolist())
            # lower-casing can lengthen a text; its words keep their order
            spans.append([{"start": m.start(), "stop": m.end()} for n, m in enumerate(WORD.finditer(
                text if len(text) == len(lowered) else lowered)) if n in toxic] if toxic else [])
        score = chain.score(expected)
        return pa.record_batch({"id": part.column("id"), "score": score, "predicted": (score >= threshold).astype(np.int32),
                                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_slices(texts, work, f"id {kind}, score double, predicted int, spans array<struct<start:int,stop:int>>"
                      ).withColumnRenamed("id", id_column)


def drop_toxic_texts(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3,
                     text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    known: dict[str, float] = {}

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        if len(known) > 500_000:
            known.clear()
        expected = [expected_toxic_words(shared.value, WORD.findall((text or "").lower()), known)[0]
                    for text in part.column(text_column).to_pylist()]
        return part.filter(pa.array(shared.value.score(expected) < threshold))

    return map_slices(documents, work, documents.schema, text_column)
