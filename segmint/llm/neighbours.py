"""Exact nearest neighbours by a block matrix join.

Vectors are packed into blocks.  Every query block meets every block of the table
in one tile, where a product of 8-bit matrices gives all distances with a bound on
their error.  Only pairs that can still be among the nearest by these bounds are
computed again in double precision.  A task carries each query's short list from tile
to tile, and the tasks' lists are merged by heaps.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from segmint.session import ship_package

BLOCK = 2048
#: Queries compared at once with a block.
QUERIES = 256
#: Products of 8-bit values summed over so many dimensions stay exact in 32-bit floats.
EXACT_DIMENSIONS = 1024
_PACKED = "width int, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK vectors of one width, as raw arrays."""
    held: dict[int, list[tuple[int, bytes]]] = {}

    def block(width: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        return pa.record_batch({"width": pa.array([width], pa.int32()),
                                "ids": [np.array([i for i, _ in rows], np.int64).tobytes()],
                                "vectors": [b"".join(vector for _, vector in rows)]})

    for batch in batches:
        vectors = batch.column("vector")
        data, offsets = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
        for n, i in enumerate(batch.column("id").to_pylist()):
            one = data[offsets[n]:offsets[n + 1]]
            rows = held.setdefault(len(one), [])
            rows.append((i, one.tobytes()))
            if len(rows) == BLOCK:
                yield block(len(one), rows)
                rows.clear()
    for width, rows in held.items():
        if rows:
            yield block(width, rows)


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, each row's scale, and the length of its error."""
    scale = np.abs(x).max(1) / 127
    whole = np.rint(x / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(x - whole * scale[:, None], axis=1)


#: Row numbers of the queries, neighbour ids and distances, in this order of each other.
Near = tuple[np.ndarray, np.ndarray, np.ndarray]
NONE_YET: Near = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, table: np.ndarray, table_ids: np.ndarray,
                    count: int, known: Near = NONE_YET) -> Near:
    """Each query's nearest rows among those of a tile and the ``known`` ones of earlier tiles."""
    q, q_scale, q_error = _quantised(queries)
    t, t_scale, t_error = _quantised(table)
    product = np.zeros((len(q), len(t)))
    for at in range(0, q.shape[1], EXACT_DIMENSIONS):
        product += q[:, at:at + EXACT_DIMENSIONS] @ t[:, at:at + EXACT_DIMENSIONS].T
    product *= q_scale[:, None] * t_scale
    q_size, t_size = np.linalg.norm(queries, axis=1), np.linalg.norm(table, axis=1)
    squared = q_size[:, None] ** 2 + t_size ** 2 - 2 * product
    # |xy - x'y'| <= |x||y - y'| + |y'||x - x'|, with room for rounding
    bound = 2 * (q_size[:, None] * t_error + (t_size + t_error) * q_error[:, None])
    bound += 1e-9 * (q_size[:, None] + t_size) ** 2
    same = query_ids[:, None] == table_ids
    highest = np.where(same, np.inf, squared + bound)
    limit = np.partition(highest, min(count, len(t)) - 1, axis=1)[:, min(count, len(t)) - 1]
    sizes = np.bincount(known[0], minlength=len(q))
    full = sizes == count  # nothing beyond the last of a full list is wanted
    limit[full] = np.minimum(limit[full], known[2][np.cumsum(sizes)[full] - 1] ** 2)
    row, column = np.nonzero((squared - bound <= limit[:, None]) & ~same)
    distance = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):
        part = slice(at, at + (1 << 16))
        distance[part] = np.sqrt(((queries[row[part]] - table[column[part]]) ** 2).sum(1))
    row, ids, distance = (np.concatenate(x) for x in zip(known, (row, table_ids[column], distance), strict=True))
    order = np.lexsort((ids, distance, row))
    row, ids, distance = row[order], ids[order], distance[order]
    starts = np.searchsorted(row, np.arange(len(q)))
    first = np.arange(len(row)) - starts[row] < count
    return row[first], ids[first], distance[first]


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``count`` rows nearest to each query row by Euclidean distance, itself
    excepted: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the distance).

    Nearest come first, equal distances by the smaller id.  Rows with a null id, and
    vectors that are null, empty, all zero, or hold a null or non-finite value take no
    part; vectors of different widths are not compared.  Where ids repeat, each row is
    a candidate of its own, and a query ignores all rows of its own id.  A repeated query
    row is answered once; different vectors under one query id get a ranking each.  The
    work is queries times rows, dealt out by blocks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    values = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))

    # A grid of tiles: each lane holds a share of the table's blocks and meets every query block.
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = usable.select("id", "vector").mapInArrow(_pack, _PACKED).select(
        "width", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int").alias("lane"),
        F.col("ids").alias("table_ids"), F.col("vectors").alias("table"))
    asked = usable.filter("asks").select("id", "vector").distinct().repartition(1 + lanes // 50).mapInArrow(_pack, _PACKED).select(
        "width", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[np.ndarray, np.ndarray, list[Near]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                width, q_ids, q, t_ids, t = (batch.column(name)[row].as_py() for name in (
                    "width", "query_ids", "queries", "table_ids", "table"))
                block = hashlib.blake2b(q_ids + q, digest_size=16).digest()
                q, t = (np.frombuffer(x).reshape(-1, width) for x in (q, t))
                q_ids, t_ids = np.frombuffer(q_ids, np.int64), np.frombuffer(t_ids, np.int64)
                if block not in held:
                    prints = np.array([int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "little", signed=True) for x in q])
                    held[block] = q_ids.copy(), prints, [NONE_YET] * -(-len(q) // QUERIES)
                near = held[block][2]
                for n in range(len(near)):
                    part = slice(n * QUERIES, (n + 1) * QUERIES)
                    near[n] = nearest_in_tile(q[part], q_ids[part], t, t_ids, count, near[n])
        for q_ids, prints, near in held.values():
            for n, (row, ids, distance) in enumerate(near):
                row = row + n * QUERIES
                yield pa.record_batch([q_ids[row], prints[row], ids, distance], ["query_id", "print", "vec_id", "score"])

    def merge(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(count, zip(rows["score"], rows["vec_id"], strict=True))
        return pd.DataFrame({"query_id": key[0], "rank": range(1, len(best) + 1),
                             "vec_id": [i for _, i in best], "score": [d for d, _ in best]})

    # Every lane has its copy of the queries, so they would be far too large to broadcast.
    tiles = table.join(asked.hint("merge"), ["width", "lane"]).select("width", "query_ids", "queries", "table_ids", "table")
    return tiles.mapInArrow(search, "query_id long, print long, vec_id long, score double").groupBy("query_id", "print").applyInPandas(
        merge, "query_id long, rank int, vec_id long, score double")
