"""Exact duplicates by counting quotient filters and byte verification.

Every partition counts the fingerprints of its texts in quotient filters, one for each
range of fingerprints.  A filter keeps only the remainders, sorted within the run of their
quotient, so filters of one range merge without loss by merging sorted runs.  Texts whose
fingerprint counts more than one anywhere go on to be compared byte by byte; all others
are known to be unique without being moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from segmint.llm.batches import map_slices
from segmint.session import ship_package, stable

#: Fingerprints expected in the filters of one range, and counted by one task at least.
RANGE_ROWS = 1 << 20
#: Size of the bitmap that routes texts to verification, as a power of two of bits (8 MB).
ROUTE_BITS = 26


def pack_filter(prints: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """A counting quotient filter of distinct, ascending fingerprints of ``width`` bits.

    The high bits of a fingerprint are its quotient.  For each quotient in turn the
    filter has a one for every remainder and then a zero; the remainders follow in the
    same order, then a bit for each that tells whether it has a counter, and the counters.
    """
    quotient_bits = min(width, max(1, len(prints).bit_length()))
    rest = width - quotient_bits
    runs = np.zeros((1 << quotient_bits) + len(prints), bool)
    runs[_high_bits(prints, rest).astype(np.int64) + np.arange(len(prints))] = True
    remainders = prints & np.uint64((1 << rest) - 1)
    many = counts > 1
    head = np.array([width, quotient_bits, len(prints)], np.int64)
    return b"".join([head.tobytes(), np.packbits(runs).tobytes(),
                     remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)].tobytes(),
                     np.packbits(many).tobytes(), counts[many].astype(np.int64).tobytes()])


def unpack_filter(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints, ascending, and their counts."""
    width, quotient_bits, size = np.frombuffer(data, np.int64, 3).tolist()
    rest, at = width - quotient_bits, 24

    def take(count: int) -> np.ndarray:
        nonlocal at
        at += count
        return np.frombuffer(data, np.uint8, count, at - count)

    slots = (1 << quotient_bits) + size
    quotients = np.flatnonzero(np.unpackbits(take(-(-slots // 8)), count=slots)) - np.arange(size)
    wide, used = np.zeros((size, 8), np.uint8), -(-rest // 8)
    wide[:, :used] = take(size * used).reshape(size, used)
    many = np.unpackbits(take(-(-size // 8)), count=size).astype(bool)
    counts = np.ones(size, np.int64)
    counts[many] = np.frombuffer(data, np.int64, int(many.sum()), at)
    high = quotients.astype(np.uint64) << np.uint64(rest) if rest < 64 else np.uint64(0)
    return high | wide.view("<u8").ravel(), counts


def merge_filters(filters: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all filters of a range and their added counts."""
    prints, counts = (np.concatenate(x) for x in zip(*map(unpack_filter, filters), strict=True))
    order = np.argsort(prints, kind="stable")  # merges the filters' sorted runs
    return _counted(prints[order], counts[order])


def _counted(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ascending fingerprints and the sums of their counts."""
    if not len(prints):
        return prints, counts
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return prints[starts], np.add.reduceat(counts, starts)


def _high_bits(prints: np.ndarray, dropped: int) -> np.ndarray:
    return prints >> np.uint64(dropped) if dropped < 64 else np.zeros_like(prints)


def _prints(digests: Iterable[bytes]) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(b"".join(digest[:8] for digest in digests), ">u8").astype(np.uint64)


def repeated_fingerprints(digests: DataFrame, rows: int, route_bits: int = ROUTE_BITS) -> np.ndarray:
    """A bitmap in which the high bits of every fingerprint that counts more than one are set.

    Its size is fixed.  Where very many texts repeat, bits set by other fingerprints send
    unique texts to verification too, which costs time but changes no result.
    """
    range_bits = min(route_bits - 3, max(0, rows // RANGE_ROWS).bit_length())
    width = 64 - range_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_prints(batch.column("digest").to_pylist()) for batch in batches]
        prints = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
        prints, counts = _counted(prints, np.ones(len(prints), np.int64))
        number = _high_bits(prints, width).astype(np.int64)
        for part in np.unique(number):
            own = number == part
            inside = prints[own] & np.uint64((1 << width) - 1)
            yield pa.record_batch({"part": pa.array([part], pa.int64()), "filter": [pack_filter(inside, counts[own], width)]})

    def repeated(key: tuple[int], filters: pd.DataFrame) -> pd.DataFrame:
        prints, counts = merge_filters(filters["filter"])
        bits = np.zeros(1 << (route_bits - range_bits), bool)
        bits[_high_bits(prints[counts > 1], 64 - route_bits).astype(np.int64)] = True
        return pd.DataFrame({"part": [key[0]], "bits": [pa.compress(np.packbits(bits).tobytes(), "zstd", asbytes=True)]})

    tasks = max(digests.sparkSession.sparkContext.defaultParallelism, rows // RANGE_ROWS)
    size = 1 << (route_bits - range_bits - 3)
    out = np.zeros((1 << range_bits, size), np.uint8)
    for part, bits in digests.select("digest").coalesce(tasks).mapInArrow(count, "part long, filter binary").groupBy(
            "part").applyInPandas(repeated, "part long, bits binary").collect():
        out[part] = np.frombuffer(pa.decompress(bytes(bits), size, "zstd", asbytes=True), np.uint8)
    return out.ravel()


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same bytes after lower-casing A-Z; a null text is
    empty.  Of equal texts the row with the largest id stays (a null id only where there is
    no other), and ``keep_id`` names it.  Of rows that repeat both id and text one stays.
    ``text_sha256`` is the digest of the lower-cased text.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def contents(part: pa.RecordBatch) -> tuple[list[bytes], list[bytes]]:
        lowered = [(text or b"").lower() for text in part.column("text").to_pylist()]
        return lowered, [hashlib.sha256(text).digest() for text in lowered]

    rows = stable(map_slices(texts, lambda part: pa.record_batch({"id": part.column("id"), "digest": contents(part)[1]}),
                             f"id {kind}, digest binary").withColumn("row", F.monotonically_increasing_id()))
    routes = spark.sparkContext.broadcast(repeated_fingerprints(rows, rows.count()))

    def suspects(part: pa.RecordBatch) -> pa.RecordBatch:
        lowered, digests = contents(part)
        place = _high_bits(_prints(digests), 64 - ROUTE_BITS).astype(np.int64)
        chosen = np.flatnonzero(routes.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
        return pa.record_batch({"fingerprint": pa.array([digests[n][:8] for n in chosen], pa.binary()),
                                "content": pa.array([lowered[n] for n in chosen], pa.binary())})

    # Equal bytes meet within each partition first, so a text found everywhere moves once from each.
    verified = map_slices(texts.select("text"), suspects, "fingerprint binary, content binary").groupBy(
        "fingerprint", "content").agg(F.count("*").alias("copies")).filter("copies > 1").select(
        F.unhex(F.sha2("content", 256)).alias("digest"), "copies")
    # Durable groups leave the join with a large one free to be split.
    groups = stable(rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep")).join(verified, "digest"))
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_column), F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
