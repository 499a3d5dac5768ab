"""Exact order statistics and global ranks without a single-task sort.

A global window (``row_number() over (order by ...)``) sends every row to one
task.  The quintile scores need only a handful of order statistics, so they
are found by selection instead:

* :func:`order_values` narrows a bracket around each wanted rank.  One pass
  computes approximate quantiles (Greenwald-Khanna sketches, merged from all
  partitions) inside each bracket; a second pass counts exactly how many
  values lie below each candidate.  Every round shrinks the bracket by about
  the sketch accuracy, so two or three rounds leave a bracket small enough to
  fetch (a fixed bound, not a share of the data).  Ties are resolved at once:
  a candidate whose run of equal values covers the rank is the answer.

* :func:`global_rank` numbers all rows in a total order.  Rows go to
  order-preserving buckets (one per value of a coarse column, with very large
  groups split further by approximate quantiles of the tie-break key), the
  small table of bucket sizes is prefix-summed, and each row's rank is its
  bucket offset plus its position inside the bucket.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Approximate-quantile accuracy used to place candidates (relative rank error
# is about 1 / accuracy of the bracket size).
SKETCH_ACCURACY = 10_000
# Largest bracket whose values are fetched to finish a selection.
FETCH_LIMIT = 4_096
# Target number of rows in one rank bucket.
BUCKET_ROWS = 1_000_000
# Largest bucket-offset table that is broadcast.
MAX_BROADCAST_BUCKETS = 1_000_000


def quintile_ranks(n: int, bins: int = 5) -> list[int]:
    """1-based ranks of the inner quantile edges v[floor(j (n-1) / bins)]."""
    return [1 + (j * (n - 1)) // bins for j in range(1, bins)]


def order_values(df: DataFrame, column: str, ranks: Iterable[int], n: int | None = None,
                 *, accuracy: int = SKETCH_ACCURACY, fetch_limit: int = FETCH_LIMIT) -> dict:
    """Exact values at 1-based ``ranks`` of the ascending order of ``column``.

    Nulls are ignored.  Returns ``{rank: value}``; each value keeps the
    column's type (decimals stay exact).
    """
    found = select_ranks(df, {"v": (F.col(column), list(ranks))},
                         None if n is None else {"v": n},
                         accuracy=accuracy, fetch_limit=fetch_limit)
    return {r: hit.value for r, hit in found["v"].items()}


@dataclass(frozen=True)
class RankHit:
    """The value at a rank, with how many values lie strictly below it and
    at or below it."""

    value: object
    below: int
    upto: int


def select_ranks(df: DataFrame, wanted: dict, sizes: dict | None = None, *,
                 accuracy: int = SKETCH_ACCURACY,
                 fetch_limit: int = FETCH_LIMIT) -> dict[str, dict[int, RankHit]]:
    """Exact order statistics of several value series in shared passes.

    ``wanted`` maps a name to ``(value column expression, ranks)``; the
    expression may be null on rows that are not part of that series (a
    filter).  ``sizes`` gives the non-null count of a series when known.
    Every round costs one sketch pass and one counting pass over ``df`` for
    all series together, and one fetch pass finishes all small brackets.
    """
    names = list(wanted)
    cols = {name: f"_s{i}" for i, name in enumerate(names)}
    data = df.select(*[wanted[name][0].alias(cols[name]) for name in names])
    sizes = dict(sizes or {})
    missing = [name for name in names if name not in sizes]
    if missing:
        row = data.agg(*[F.count(cols[name]).alias(cols[name]) for name in missing]).first()
        sizes.update({name: row[cols[name]] for name in missing})
    state: dict = {}
    for name in names:
        n = sizes[name]
        for r in sorted({int(r) for r in wanted[name][1]}):
            if not 1 <= r <= n:
                raise ValueError(f"rank {r} outside 1..{n} for {name}")
            # values strictly between lo and hi; ``below`` are <= lo, ``upto`` are < hi
            state[(name, r)] = (None, None, 0, n)
    found: dict = {}
    spread = [-3.0, -1.5, 0.0, 1.5, 3.0]
    while len(found) < len(state):
        brackets: dict[tuple, list] = {}
        for key, br in state.items():
            if key not in found:
                brackets.setdefault((key[0],) + br, []).append(key[1])
        small = {b: rs for b, rs in brackets.items() if b[4] - b[3] <= fetch_limit}
        large = {b: rs for b, rs in brackets.items() if b not in small}
        if small:
            _fetch(data, cols, small, found)
        if not large:
            continue
        aggs = []
        for i, ((name, lo, hi, below, upto), rs) in enumerate(large.items()):
            size = upto - below
            fracs = set()
            for r in rs:
                q = (r - below - 0.5) / size
                for sp in spread:
                    fracs.add(min(1.0, max(0.0, q + sp / accuracy)))
            v = F.col(cols[name])
            aggs.append(F.percentile_approx(F.when(_between(v, lo, hi), v), sorted(fracs),
                                            accuracy).alias(f"q{i}"))
        row = data.agg(*aggs).first()
        pivots: dict[str, set] = {}
        for i, (b, _rs) in enumerate(large.items()):
            pivots.setdefault(b[0], set()).update(p for p in (row[f"q{i}"] or []) if p is not None)
        counts, index = [], []
        for name, ps in pivots.items():
            v = F.col(cols[name])
            for p in sorted(ps):
                j = len(index)
                counts.append(F.count(F.when(v < F.lit(p), 1)).alias(f"lt{j}"))
                counts.append(F.count(F.when(v <= F.lit(p), 1)).alias(f"le{j}"))
                index.append((name, p))
        crow = data.agg(*counts).first()
        for (name, lo, hi, below, upto), rs in large.items():
            for r in rs:
                nlo, nhi, nbelow, nupto = lo, hi, below, upto
                for j, (pname, p) in enumerate(index):
                    if pname != name:
                        continue
                    lt, le = crow[f"lt{j}"], crow[f"le{j}"]
                    if lt < r <= le:
                        found[(name, r)] = RankHit(p, lt, le)
                        break
                    if le < r and le >= nbelow:
                        nlo, nbelow = p, le
                    if lt >= r and lt <= nupto:
                        nhi, nupto = p, lt
                if (name, r) not in found:
                    if (nlo, nhi, nbelow, nupto) == (lo, hi, below, upto):
                        raise RuntimeError("selection made no progress")
                    state[(name, r)] = (nlo, nhi, nbelow, nupto)
    out: dict[str, dict[int, RankHit]] = {name: {} for name in names}
    for (name, r), hit in found.items():
        out[name][r] = hit
    return out


def _between(v: Column, lo, hi) -> Column:
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v > F.lit(lo))
    if hi is not None:
        cond = cond & (v < F.lit(hi))
    return cond


def _fetch(data: DataFrame, cols: dict, small: dict, found: dict) -> None:
    """Fetch the (bounded) values of small brackets and read off the ranks."""
    tags = []
    for i, (name, lo, hi, _b, _u) in enumerate(small):
        v = F.col(cols[name])
        tags.append(F.when(_between(v, lo, hi), F.struct(F.lit(i).alias("b"),
                                                          v.cast("string").alias("t"))))
    rows = data.select(F.explode(F.array(*tags)).alias("x")).filter(F.col("x").isNotNull()) \
        .select("x.b", "x.t").collect()
    per: dict[int, list] = {}
    for row in rows:
        per.setdefault(row["b"], []).append(row["t"])
    for i, ((name, lo, hi, below, upto), rs) in enumerate(small.items()):
        vals = sorted(_typed(data.schema[cols[name]].dataType, t) for t in per.get(i, []))
        if len(vals) != upto - below:
            raise RuntimeError("bracket size changed between passes; input is not stable")
        for r in rs:
            v = vals[r - below - 1]
            lt = below + bisect.bisect_left(vals, v)
            le = below + bisect.bisect_right(vals, v)
            found[(name, r)] = RankHit(v, lt, le)


def _typed(dtype, text: str):
    """Parse a fetched value back to its Python type (values travel as text so
    that brackets of different types share one fetch)."""
    if isinstance(dtype, T.DecimalType):
        return Decimal(text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(text)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    return text


def composite_order_values(df: DataFrame, coarse: str, key: str, ranks: Iterable[int],
                           n: int | None = None) -> dict:
    """Rows at 1-based ``ranks`` of the order by (``coarse``, ``key``) as
    ``{rank: (coarse_value, key_value)}``; (coarse, key) must be unique.

    First the coarse value at each rank, then, among rows with that coarse
    value, the key at the remaining offset.  Large groups of equal coarse
    values (say, all one-time buyers) never meet in one task.
    """
    return composite_ranks(df, coarse, key, ranks, n)[0]


def composite_ranks(df: DataFrame, coarse: str, key: str, ranks: Iterable[int],
                    n: int | None = None, extra: dict | None = None,
                    sizes: dict | None = None) -> tuple[dict, dict]:
    """:func:`composite_order_values`, also selecting ``extra`` series
    (``select_ranks`` requests) in the same first-level passes; returns
    ``(pairs, extra_hits)``."""
    wanted = sorted({int(r) for r in ranks})
    level1 = dict(extra or {})
    level1["_coarse"] = (F.col(coarse), wanted)
    known = dict(sizes or {})
    if n is not None:
        known["_coarse"] = n
    hits = select_ranks(df, level1, known)
    coarse_hits = hits.pop("_coarse")
    groups: dict = {}
    for r in wanted:
        h = coarse_hits[r]
        groups.setdefault(h.value, (h, []))[1].append(r)
    level2 = {}
    group_sizes = {}
    for gi, (c, (h, rs)) in enumerate(groups.items()):
        level2[f"g{gi}"] = (F.when(F.col(coarse) == F.lit(c), F.col(key)),
                            [r - h.below for r in rs])
        group_sizes[f"g{gi}"] = h.upto - h.below
    keys = select_ranks(df, level2, group_sizes)
    out = {}
    for gi, (c, (h, rs)) in enumerate(groups.items()):
        for r in rs:
            out[r] = (c, keys[f"g{gi}"][r - h.below].value)
    return out, hits


def count_above(value: Column, edges: Sequence) -> Column:
    """Number of ``edges`` strictly below ``value`` (a JVM-side sum of tests)."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(value > F.lit(e), 1).otherwise(0)
    return total


def count_above_pairs(first: Column, second: Column, edges: Sequence[tuple]) -> Column:
    """Number of (a, b) ``edges`` lexicographically below (first, second)."""
    total = F.lit(0)
    for a, b in edges:
        above = (first > F.lit(a)) | ((first == F.lit(a)) & (second > F.lit(b)))
        total = total + F.when(above, 1).otherwise(0)
    return total


def global_rank(df: DataFrame, key: str, coarse: str | None = None,
                name: str = "rank", bucket_rows: int = BUCKET_ROWS,
                n: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order by
    (``coarse``, ``key``), which must be unique.

    Buckets are coarse values.  When some coarse values hold more than
    ``bucket_rows`` rows (at most n / bucket_rows of them, so their list is
    small), their rows are split further by ranges of ``key`` cut at
    approximate quantiles and found by binary search (``Bucketizer``), so no
    bucket holds much more than ``bucket_rows`` rows.  Bucket sizes (one row
    per bucket) are prefix-summed and joined back; positions inside a bucket
    come from a window partitioned by the bucket.  Without ``coarse``, pass
    the row count ``n`` when it is known, saving the measuring pass.
    """
    from pyspark.ml.feature import Bucketizer

    base = df if coarse is not None else df.withColumn("_coarse", F.lit(0))
    cc = coarse if coarse is not None else "_coarse"
    sizes = base.groupBy(cc).agg(F.count(F.lit(1)).alias("_n"))
    if coarse is None and n is not None:
        # one group of known size: nothing to measure
        largest, groups, hot_groups = n, 1, int(n > bucket_rows)
    else:
        stats = sizes.agg(F.max("_n"), F.count(F.lit(1)),
                          F.count(F.when(F.col("_n") > bucket_rows, 1))).first()
        largest, groups, hot_groups = (stats[0] or 0), stats[1], stats[2]
    parts = max(1, math.ceil(largest / bucket_rows))
    if parts > 1:
        hot = [r[0] for r in sizes.filter(F.col("_n") > bucket_rows).select(cc).collect()]
        in_hot = F.col(cc).isin(hot)
        keyd = F.col(key).cast("double")
        cuts = base.filter(in_hot).agg(F.percentile_approx(
            keyd, [i / parts for i in range(1, parts)], SKETCH_ACCURACY)).first()[0]
        splits = [-math.inf] + sorted(set(cuts)) + [math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_keyd", outputCol="_b")
        bucketed = (bucketizer.transform(base.withColumn("_keyd", keyd))
                    .withColumn("_sub", F.when(in_hot, F.col("_b").cast("int"))
                                .otherwise(F.lit(0)))
                    .drop("_keyd", "_b"))
    else:
        bucketed = base.withColumn("_sub", F.lit(0))
    counts = bucketed.groupBy(cc, "_sub").agg(F.count(F.lit(1)).alias("_cnt"))
    # Prefix sums over the bucket table (one row per bucket, not per row).
    running = Window.orderBy(cc, "_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(cc, "_sub", F.coalesce(F.sum("_cnt").over(running),
                                                   F.lit(0)).alias("_offset"))
    buckets = groups + hot_groups * (parts - 1)
    side = F.broadcast(offsets) if buckets <= MAX_BROADCAST_BUCKETS else offsets
    inner = Window.partitionBy(cc, "_sub").orderBy(key)
    ranked = (bucketed.join(side, [cc, "_sub"], "inner")
              .withColumn(name, F.col("_offset") + F.row_number().over(inner))
              .drop("_offset", "_sub"))
    if coarse is None:
        ranked = ranked.drop("_coarse")
    return ranked
