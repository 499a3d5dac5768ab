"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is the set of its word shingles.  Documents with equal sets form one
class, and one document stands for it.  Two classes whose similarity reaches the
threshold agree in a whole MinHash band almost surely (at 0.8 and the defaults
they miss with a chance of 4 in 100 million).  The MinHash samples are folded
into an odd sketch, a bitmap of parities; the population count of two sketches'
XOR estimates the similarity and drops most chance meetings.  It drops a pair at
0.8 as rarely as the bands miss one, so together they lose 7 in 100 million.  What
is left is confirmed on the full sets.

Members of a bucket are not paired with each other.  First each is compared with
the bucket's centre, the member that meets the most others in all its buckets,
which joins most true groups.  Documents that met the same centre but are still in
different components are then looked up by the shingles that tell them from the
centre: two sets that reach the threshold must share one of the first few shingles
in any common order, and in this order those that the centre lacks come first, the
rarest in the group before all others.  A document too far from the centre to be
linked to it has enough of these, so it meets only documents that differ from the
centre in the same way.  No link is lost, and a large group of near copies costs a
few rows for each copy.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from segmint.llm.batches import SLICE_BYTES, map_slices, slices
from segmint.llm.components import connected_components
from segmint.llm.repeated_runs import KEY, keyed_texts
from segmint.llm.word_hashes import mix, word_hashes
from segmint.session import ship_package, stable

BANDS, ROWS = 73, 7
#: MinHash samples of a set; the bands use the first BANDS * ROWS, the sketch all.
SAMPLES = 512
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
#: Pairs are dropped when their estimate is lower than the threshold by more than this.
SKETCH_MARGIN = 0.19
_HASH_BITS = np.uint64(48)
#: A group's shingles are counted in so many bins, by their hashes.
RARITY_BINS = 1 << 10
#: Sizes of sets fall into classes that are 10% wide.
_CLASSES = [1]
while _CLASSES[-1] < 1 << 31:
    _CLASSES.append(max(_CLASSES[-1] + 1, _CLASSES[-1] * 110 // 100))
_STEPS = np.random.default_rng(77).integers(1 << 31, size=(2, SAMPLES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text, ascending, and their number.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    hashes, counts = word_hashes(column, lower=True)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    total, steps = hashes.copy(), np.ones(len(hashes), np.int64)
    for n in range(1, words):
        more = np.flatnonzero(left > n)
        total[more] = total[more] * np.uint64(0x9E3779B97F4A7C15) + hashes[more + n]
        steps[more] += 1
    first = left == np.repeat(counts, counts)
    keep = (steps == words) | first
    keyed = np.sort(row[keep] << _HASH_BITS | mix(total[keep]) >> np.uint64(16))
    if len(keyed):
        keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    sizes = np.bincount((keyed >> _HASH_BITS).astype(np.int64), minlength=len(counts))
    return keyed & np.uint64((1 << 48) - 1), sizes


def min_hashes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MinHash samples (one row each) of the non-empty sets laid end to end."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    x = (mix(values) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((SAMPLES, len(starts)), np.uint32)
    for n, (factor, add) in enumerate(_STEPS.T):
        np.minimum.reduceat(x * factor + add, starts, out=out[n])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples: ``SKETCH_WORDS`` 64-bit words for each set."""
    count = samples.shape[1]
    place = np.arange(len(samples), dtype=np.uint64)[:, None] << np.uint64(32)
    bit = (mix(samples.astype(np.uint64) | place) % np.uint64(SKETCH_BITS)).astype(np.int64)
    hits = np.bincount((bit + np.arange(count) * SKETCH_BITS).ravel(), minlength=count * SKETCH_BITS)
    packed = np.packbits((hits & 1).astype(np.uint8).reshape(count, SKETCH_BITS), axis=1)
    return packed.view(np.int64)


def _signatures(part: pa.RecordBatch, words: int) -> pa.RecordBatch:
    values, sizes = shingle_sets(part.column("text"), words)
    full = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[full]
    prints = np.zeros((2, len(sizes)), np.uint64)
    bands = np.zeros((0, BANDS), np.int64)
    sketches = np.zeros((0, SKETCH_WORDS), np.int64)
    if len(starts):
        for n in range(2):
            prints[n, full] = np.add.reduceat(mix(values + np.uint64(n << 50)), starts)
        samples = min_hashes(values, sizes)
        sketches = odd_sketches(samples)
        bands = np.empty((len(starts), BANDS), np.int64)
        for n in range(BANDS):
            key = np.full(len(starts), n, np.uint64)
            for sample in samples[n * ROWS:(n + 1) * ROWS]:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + sample)
            bands[:, n] = key.view(np.int64)

    def lists(rows: np.ndarray) -> pa.Array:
        ends = np.append(0, np.cumsum(np.where(full, rows.shape[1], 0)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))

    return pa.record_batch({**{name: part.column(name) for name in (*KEY, "id")}, "n_shingles": sizes.astype(np.int64),
                            "print_a": prints[0].view(np.int64), "print_b": prints[1].view(np.int64),
                            "bands": lists(bands), "sketch": lists(sketches)})


def _packed_sets(part: pa.RecordBatch, words: int) -> pa.RecordBatch:
    values, sizes = shingle_sets(part.column("text"), words)
    ends = np.append(0, np.cumsum(sizes * 6))
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_pack(values))]).cast(pa.binary())
    return pa.record_batch({"id": part.column("id"), "members": packed})


def _pack(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(members: bytes) -> np.ndarray:
    wide = np.zeros((len(members) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(members, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _estimated_apart(one: Column, other: Column) -> Column:
    """Set bits in the XOR of two sketches."""
    return sum((F.bit_count(one[n].bitwiseXOR(other[n])) for n in range(SKETCH_WORDS)), F.lit(0))


def most_bits_apart(similarity: float) -> int:
    """XOR bits expected of two sketches whose sets have this similarity."""
    differing = 2 * SAMPLES * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the threshold."""
    ship_package(pairs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "set_b"):
                linked = []
                for one, other in zip(part.column("set_a"), part.column("set_b"), strict=True):
                    both = np.concatenate([_unpack(one.as_py()), _unpack(other.as_py())])
                    both.sort(kind="stable")
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    linked.append(100 * shared >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("members").alias("set_a"))
    other = sets.select(F.col("id").alias("b"), F.col("members").alias("set_b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        run, f"a {kind}, b {kind}")


def first_shingles(ordered: np.ndarray, size: int, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The shingles by which a set of ``size`` finds similar ones, given its first ones
    in an order that all sets share.

    For every class of sizes that a similar set can have: the smaller and the larger
    of the two sets' classes, and the shingles of which the two must share one.  Sets
    of n and m shingles that reach the threshold share at least
    percent * (n + m) / (100 + percent), so the first shared one comes early in both.
    """
    mine = bisect_right(_CLASSES, size) - 1
    least, most = -(-percent * size // 100), 100 * size // percent
    for other in range(bisect_right(_CLASSES, least) - 1, bisect_right(_CLASSES, most)):
        shared = -(-percent * (size + max(_CLASSES[other], least)) // (100 + percent))
        if shared <= size:
            yield min(mine, other), max(mine, other), ordered[:size - shared + 1]


def _rarity_bins(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) & np.uint64(RARITY_BINS - 1)).astype(np.int64)


def rarest_first(strange: np.ndarray, usual: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A set's shingles in the order of its centre's group: those that the centre lacks,
    the rarest first, and then those that it has.  ``levels`` holds a bin's level and number."""
    level = np.zeros(RARITY_BINS, np.int64)
    level[levels % RARITY_BINS] = levels // RARITY_BINS
    return np.concatenate([strange[np.lexsort((strange, level[_rarity_bins(strange)]))], usual])


def _lookups(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``key``, ``b``, ``component``, ``stray``, the set's ``size`` and the shingles ``left``
    from this one on, for every first shingle of the documents ``b`` near each ``centre``,
    in the order that the group's ``guide`` and the shingles' rarity in the group give."""
    kind = near.schema["b"].dataType.simpleString()
    member = ["centre", "b", "component", "stray"]

    def compare(part: pa.RecordBatch) -> pa.RecordBatch:
        sizes, strange, usual = [], [], []
        for own, core in zip(part.column("own"), part.column("core"), strict=True):
            mine, other = _unpack(own.as_py()), _unpack(core.as_py())
            lacked = np.isin(mine, other, assume_unique=True, invert=True)
            # as many as the smallest similar set asks for
            smallest = -(-percent * len(mine) // 100)
            most = len(mine) + 1 - -(-percent * (len(mine) + smallest) // (100 + percent))
            sizes.append(len(mine))
            strange.append(_pack(mine[lacked]))
            usual.append(_pack(mine[~lacked][:max(most - int(lacked.sum()), 0)]))
        return pa.record_batch({**{name: part.column(name) for name in member}, "size": np.array(sizes, np.int32),
                                "strange": pa.array(strange, pa.binary()), "usual": pa.array(usual, pa.binary())})

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        bins = [_rarity_bins(_unpack(x.as_py())) for x in part.column("strange")]
        places, group = np.unique(part.column("centre").to_numpy(), return_inverse=True)
        keyed, n = np.unique(np.repeat(group, [*map(len, bins)]) * RARITY_BINS + np.concatenate(bins), return_counts=True)
        return pa.record_batch({"centre": places[keyed // RARITY_BINS], "bin": keyed % RARITY_BINS, "n": n})

    def keys(part: pa.RecordBatch) -> pa.RecordBatch:
        found, rows, left = [], [], []
        sizes = part.column("size").to_numpy()
        salts = part.column("salt").to_numpy().view(np.uint64)
        for row, (strange, usual, levels) in enumerate(zip(*map(part.column, ("strange", "usual", "levels")), strict=True)):
            known = levels.values.to_numpy() if levels.is_valid else np.zeros(0, np.int64)
            ordered = rarest_first(_unpack(strange.as_py()), _unpack(usual.as_py()), known)
            for low, high, shingles in first_shingles(ordered, int(sizes[row]), percent):
                found.append(mix(mix(shingles ^ salts[row]) + np.uint64(low << 16 | high)))
                rows.append(np.full(len(shingles), row))
                left.append(sizes[row] - np.arange(len(shingles), dtype=np.int32))
        at = pa.array(np.concatenate(rows))
        return pa.record_batch({"key": np.concatenate(found).view(np.int64),
                                **{name: part.column(name).take(at) for name in (*member[1:], "size")},
                                "left": np.concatenate(left)})

    own = sets.select(F.col("id").alias("b"), F.col("members").alias("own"))
    core = sets.select(F.col("id").alias("guide"), F.col("members").alias("core"))
    compared = stable(map_slices(
        near.join(own, "b").join(core, "guide").select(*member, "own", "core"), compare,
        f"centre {kind}, b {kind}, component {kind}, stray boolean, size int, strange binary, usual binary", "own"))
    counts = map_slices(compared.select("centre", "strange"), count, f"centre {kind}, bin long, n long", "strange")
    # At most RARITY_BINS numbers for a group of any size.
    levels = stable(counts.groupBy("centre", "bin").agg(F.sum("n").alias("n")).filter("n > 1").groupBy("centre").agg(
        F.collect_list((F.log2("n") * 8).cast("long") * RARITY_BINS + F.col("bin")).alias("levels")))
    return map_slices(compared.join(levels, "centre", "left").withColumn("salt", F.xxhash64("centre")), keys,
                      f"key long, b {kind}, component {kind}, stray boolean, size int, left int", "strange", SLICE_BYTES // 4)


def _grouped_rows(documents: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """``key_a``, ``key_b``, ``id`` and ``n_shingles`` of every row, the number of its
    ``component`` (null without words) and the smallest id in it, ``component_id``."""
    source = keyed_texts(documents, id_column, text_column)
    kind = source.schema["id"].dataType.simpleString()
    signed = stable(map_slices(
        source, lambda part: _signatures(part, words), f"key_a long, key_b int, id {kind}, n_shingles long, "
        "print_a long, print_b long, bands array<long>, sketch array<long>"))
    prints = ["n_shingles", "print_a", "print_b"]
    # Classes are numbered, as document ids can repeat or be null.  From here to the
    # components, ``id`` is a class's number.  Sorted, a partition numbers them alike each time.
    classes = stable(signed.filter("n_shingles > 0").groupBy(*prints).agg(
        F.min(F.struct(*KEY, "bands", "sketch")).alias("first"), F.min("id").alias("least"))
        .sortWithinPartitions(*prints).select(F.monotonically_increasing_id().alias("id"), *prints, "least", "first.*"))

    # Links between classes through shared bands.
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = stable(bands.join(shared, "band").select("band", "n", F.col("id").alias("b")))
    company = stable(members.groupBy("b").agg(F.sum("n").alias("company")))
    centres = (members.join(company, "b").groupBy("band")
               .agg(F.max(F.struct("company", "b")).alias("centre"))
               .select("band", F.col("centre.b").alias("a"), "centre.company"))
    sketches = classes.select("id", "sketch")
    most = most_bits_apart(percent / 100 - SKETCH_MARGIN)

    def alike(pairs: DataFrame) -> DataFrame:
        one = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
        other = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
        return (pairs.join(one, "a").join(other, "b")
                .filter(_estimated_apart(F.col("sketch_a"), F.col("sketch_b")) <= most).select("a", "b"))

    first = stable(alike(members.join(centres, "band").filter("a != b")
                         .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
    involved = members.select(F.col("b").alias("id")).distinct()
    chosen = classes.join(involved, "id", "left_semi").select(*KEY, "id")
    sets = stable(map_slices(source.select(*KEY, "text").join(chosen, KEY).select("id", "text"),
                             lambda part: _packed_sets(part, words), "id long, members binary"))
    sets = sets.dropDuplicates(["id"])
    links = stable(_confirm(first, sets, percent))
    found = connected_components(links)

    # Documents near one centre that are still in several components.  Each has been
    # compared with the centre itself.
    near = (members.join(centres, "band").filter("a != b").select(F.col("a").alias("centre"), "b").distinct()
            .join(found.withColumnRenamed("id", "b"), "b", "left")
            .select("centre", "b", F.coalesce("component", "b").alias("component")))
    sizes = near.groupBy("centre", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("centre").agg(F.count("*").alias("parts"),
                                        F.max_by("component", F.struct("n", "component")).alias("largest")
                                        ).filter("parts > 1")
    # A centre may be an edited copy itself and lack what all others share, so its
    # group is ordered by the document with the most company that the centre met.
    guides = members.join(centres, "band").groupBy(F.col("b").alias("centre")).agg(
        F.max_by("a", F.struct("company", "a")).alias("guide"))
    near = near.join(mixed, "centre").join(guides, "centre").withColumn("stray", F.col("component") != F.col("largest"))
    lookups = stable(_lookups(near, sets, percent))
    strays = lookups.filter("stray").select("key", F.col("b").alias("a"), F.col("component").alias("component_a"),
                                            F.col("size").alias("size_a"), F.col("left").alias("left_a"))
    enough = percent * (F.col("size") + F.col("size_a")) <= (100 + percent) * F.least("left", "left_a")
    apart = F.col("component") != F.col("component_a")
    later = (strays.join(lookups, "key").filter(enough & apart & (~F.col("stray") | (F.col("a") < F.col("b"))))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
             .join(first, ["a", "b"], "left_anti"))
    later = alike(later)
    more = stable(_confirm(later, sets, percent))
    if not more.isEmpty():
        found = connected_components(links.union(more))

    # Durable names leave the join with a large component free to be split.
    names = stable(found.join(classes.select("id", "least"), "id").groupBy("component").agg(F.min("least").alias("name")))
    found = stable(found.join(names, "component"))
    named = classes.select(*prints, "id", "least").join(found, "id", "left").select(
        *prints, F.coalesce("component", "id").alias("component"), F.coalesce("name", "least").alias("component_id"))
    return signed.select(*KEY, "id", *prints).join(named, prints, "left").select(
        *KEY, "id", "n_shingles", "component", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_components(documents: DataFrame, words: int = 5, percent: int = 80,
                              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (the smallest id
    linked to it, directly or through others) and ``kept`` (whether it is that id).

    A-Z are lower-cased; a word is a run without ASCII white space.  Two documents
    are linked when 100 * shared >= ``percent`` * all distinct shingles.  Texts that
    are null or without words are linked with nothing.  Rows that repeat an id stay
    rows of their own and are linked by their texts, as are rows with a null id; a null
    id is no component's name unless nothing else is linked to it.
    """
    rows = _grouped_rows(documents, words, percent, id_column, text_column)
    return rows.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                       F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, but only one row of each component.

    The row with the smallest id stays; a null id comes last.  Of rows that repeat both
    id and text any one stays.  Texts without words are in no component: they go only
    where they repeat under an id.
    """
    keys = stable(_grouped_rows(documents, words, percent, id_column, text_column).groupBy(*KEY).agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.min("component").alias("component")))
    first = keys.filter("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", *KEY)).alias("first")).select("first.key_a", "first.key_b")
    stays = first.union(keys.filter("component IS NULL").select(*KEY))
    repeated = stable(keys.filter("n > 1 AND (component IS NOT NULL OR id IS NOT NULL)").select(*KEY)
                      .join(stays, KEY, "left_semi"))
    gone = stable(keys.select(*KEY).join(stays, KEY, "left_anti").union(repeated))
    rows = keyed_texts(documents, id_column, text_column, F.struct(*documents.columns)).select(*KEY, F.col("id").alias("row"))
    kept = rows.join(gone, KEY, "left_anti")
    if not repeated.isEmpty():
        kept = kept.union(rows.join(repeated, KEY, "left_semi").dropDuplicates(KEY))
    return kept.select("row.*")
