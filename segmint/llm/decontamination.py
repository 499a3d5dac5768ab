"""Overlap of documents with benchmark items, found by winnowing.

From each document only the smallest k-gram hash of every sliding window is kept.
Any sequence of ``window`` words that a document shares with an item contains one
of these, so a document without a common fingerprint has no overlap.  Documents
with one are compared in full: all their windows meet the items' windows.  Every
step is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from segmint.llm.repeated_runs import KEY, keyed_texts
from segmint.session import stable

#: Up to so many distinct benchmark hashes (16 bytes each) are sent to every task;
#: more are joined by a shuffle.
BROADCAST_HASHES = 500_000


def words_of(text: Column) -> Column:
    """Words in lower case (A-Z only): runs of digits, letters and characters
    beyond ASCII.  Null has none."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _slides(values: Column, length: int, each) -> Column:
    """``each`` of every slice of ``length`` neighbouring values."""
    return F.when(F.size(values) >= length, F.transform(
        F.sequence(F.lit(1), F.size(values) - (length - 1)),
        lambda at: each(F.slice(values, at, length)))).otherwise(F.array().cast("array<bigint>"))


def _sized(hashes: DataFrame) -> DataFrame:
    """Mark a table for broadcast when it is small enough."""
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes


def _overlap(texts: DataFrame, benchmark: DataFrame, window: int, percent: int, item_column: str,
             item_text_column: str) -> DataFrame:
    """What ``benchmark_overlap`` gives, with the rows' keys."""
    gram = max(1, window * 2 // 3)
    items = (benchmark.select(F.col(item_column).cast("string").alias("item"),
                              words_of(F.col(item_text_column)).alias("words"))
             .withColumn("length", F.least(F.size("words"), F.lit(window))).filter("length > 0"))
    items = stable(items)
    lengths = sorted(row.length for row in items.select("length").distinct().collect())  # at most `window` values
    if not lengths:
        lengths = [window]
    short = [n for n in lengths if n < window]

    def hashed(words: Column, length: int) -> Column:
        return _slides(words, length, F.xxhash64)

    item_windows = stable(items.select("item", "length", F.explode(F.array_distinct(F.coalesce(*(
        F.when(F.col("length") == n, hashed(F.col("words"), n)) for n in lengths)))).alias("window")))
    windows = _sized(stable(item_windows.select("length", "window").distinct()))
    long_items = items.filter(F.col("length") == window)
    prints = stable(long_items.select(F.explode(hashed(F.col("words"), gram)).alias("print"))
                    .union(item_windows.filter(F.col("length") < window).select("window")).distinct())

    words = texts.select(*KEY, words_of(F.col("text")).alias("words"))
    grams = words.select(*KEY, hashed(F.col("words"), gram).alias("grams"), *(
        hashed(F.col("words"), n).alias(f"short_{n}") for n in short))
    least = grams.select(*KEY, F.explode(F.array_distinct(F.concat(
        _slides(F.col("grams"), window - gram + 1, F.array_min), *(F.col(f"short_{n}") for n in short)))).alias("print"))
    suspects = stable(least.join(_sized(prints), "print", "left_semi").select(*KEY).distinct())

    found = words.join(suspects, KEY, "left_semi").select(*KEY, F.explode(F.array(*(
        F.struct(F.lit(n).alias("length"), hashed(F.col("words"), n).alias("windows")) for n in lengths))).alias("all"))
    hits = stable(found.select(*KEY, "all.length", F.posexplode("all.windows").alias("start", "window"))
                  .join(windows, ["length", "window"]).distinct())
    # Words in the union of the spans, taken in order of their starts.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda state, span: F.struct(
            F.greatest(state.end, span.stop).alias("end"),
            (state.total + F.greatest(F.lit(0), span.stop - F.greatest(state.end, span.start))).alias("total")),
        lambda state: state.total.cast("long"))
    hit = hits.groupBy(*KEY).agg(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))
                                 .alias("spans")).select(*KEY, covered.alias("n_hit"))
    named = (hits.select(*KEY, "length", "window").distinct().join(item_windows, ["length", "window"])
             .groupBy(*KEY).agg(F.array_sort(F.collect_set("item")).alias("items")))
    n_hit, n_words = F.coalesce("n_hit", F.lit(0)).cast("long"), F.col("n_words")
    return (texts.select("id", *KEY, F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(hit.join(named, KEY, "left"), KEY, "left")
            .select(*KEY, "id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated")))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                      id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside an occurrence
    of an item's window), ``items`` (ids of such items, sorted as strings) and
    ``contaminated`` (some words are hit, and at least ``percent`` of all).

    A window is ``window`` consecutive words of an item, or all words of an item
    that has fewer.  Null or empty texts have no words.  Repeated rows repeat; items
    with a null id count as hits but are not listed; other columns are ignored.
    """
    texts = keyed_texts(documents, id_column, text_column)
    return _overlap(texts, benchmark, window, percent, item_column, item_text_column).select(
        F.col("id").alias(id_column), "n_words", "n_hit", "items", "contaminated")


def drop_contaminated_texts(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                            id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that are not contaminated.  Each row is
    judged by its own text, whether its id is null or repeats."""
    texts = keyed_texts(documents, id_column, text_column)
    found = _overlap(texts, benchmark, window, percent, item_column, item_text_column).filter("contaminated")
    rows = keyed_texts(documents, id_column, text_column, F.struct(*documents.columns)).select(*KEY, F.col("id").alias("row"))
    return rows.join(found.select(*KEY), KEY, "left_anti").select("row.*")
