"""Corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from segmint.llm import near_dedup, repeated_runs
from segmint.llm.chat_format import ChatTemplate, conversation_digests, format_conversations, read_back
from segmint.llm.decontamination import benchmark_overlap
from segmint.llm.near_dedup import first_shingles, near_duplicate_components, rarest_first
from segmint.llm.neighbours import nearest_neighbours
from segmint.llm.piece_model import default_model_path
from segmint.llm.piece_transducer import decode_tokens, encode_texts
from segmint.llm.substring_dedup import remove_repeated_words, repeated_sequences
from segmint.llm.suffix_dedup import cut_repeated_text, remove_repeated_bytes, repeated_suffixes
from segmint.llm.token_counts import count_tokens
from segmint.llm.toxicity import ToxicityModel, fit, score_toxicity
from segmint.llm.warc import mark_revisits, normalise_archives, read_pages, write_archives

SCHEMA = "doc_id long, text string, key_a string, id string"
ODD = ["", None, " ", "a", "a" * 3000, "  two  spaces ", "x\n\ty\r\n", "é中😀\x00▁", "</s><s><0x0A>", "one two one two one two"]


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Random texts that share passages and words, exact copies, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéz", k=rng.randint(1, 6))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    out = [" ".join([*rng.choices(words, k=rng.randint(0, 40)), rng.choice(passages),
                     *rng.choices(words, k=rng.randint(0, 40))]) for _ in range(count)]
    return [*out, *out[:5], *ODD]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with other columns whose names clash with inner ones."""
    return spark.createDataFrame([(n, t, "x", None) for n, t in enumerate(texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def as_map(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select("doc_id", *columns).collect()}


def test_token_counts_and_ids_equal_the_library(documents, pieces):
    want = {n: pieces.encode(t or "") for n, t in enumerate(texts())}
    counts = as_map(count_tokens(documents, limit=50), "n_bytes", "n_tokens", "over_limit")
    assert counts == {n: (len((t or "").encode()), len(want[n]), len(want[n]) > 50) for n, t in enumerate(texts())}
    encoded = encode_texts(documents)
    assert {n: ids for n, (ids,) in as_map(encoded, "token_ids").items()} == want
    back = as_map(decode_tokens(encoded), "text")
    assert back == {n: ((t or "").replace("▁", " "),) for n, t in enumerate(texts())}


def removed(parts: dict[int, list | bytes], length: int, join) -> dict:
    """Brute force: cut every window that occurs more than once."""
    seen = collections.Counter(join(p[n:n + length]) for p in parts.values() for n in range(len(p) - length + 1))
    out = {}
    for i, p in parts.items():
        gone = [False] * len(p)
        for n in range(len(p) - length + 1):
            if seen[join(p[n:n + length])] > 1:
                gone[n:n + length] = [True] * length
        kept = join([x for x, cut in zip(p, gone, strict=True) if not cut])
        out[i] = (len(p), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("most_kinds", [2000, 1])
def test_repeats_equal_brute_force(documents, monkeypatch, most_kinds):
    monkeypatch.setattr(repeated_runs, "MOST_KINDS", most_kinds)
    data = {n: (t or "").encode() for n, t in enumerate(texts())}
    cut = remove_repeated_bytes(documents, 50)
    assert as_map(cut, "n_bytes", "n_removed", "kept_sha256") == removed(data, 50, bytes)
    for i, (kept, digest, runs, n_spans) in as_map(cut, "kept", "kept_sha256", "removed", "n_spans").items():
        assert hashlib.sha256(kept).hexdigest() == digest and len(runs) == n_spans
        assert len(data[i]) - len(kept) == sum(run.stop - run.start for run in runs)
    figures = remove_repeated_bytes(documents, 50, figures_only=True)
    assert sorted(figures.collect()) == sorted(cut.select(figures.columns).collect())
    words = {n: d.split() for n, d in data.items()}
    assert as_map(remove_repeated_words(documents, 9), "n_words", "n_removed", "kept_sha256") == removed(words, 9, b" ".join)


def test_cut_texts_keep_columns_and_whole_characters(spark):
    rows = [(1, "é" * 40 + "abc", "k", "i"), (2, "é" * 40 + "xyz", "k", None), (3, None, "k", "i")]
    out = cut_repeated_text(spark.createDataFrame(rows, SCHEMA), 20)
    assert out.columns == ["doc_id", "text", "key_a", "id"]
    assert as_map(out, "text", "id") == {1: ("abc", "i"), 2: ("xyz", None), 3: (None, "i")}


@pytest.mark.parametrize("length", [1, 3, 7])
def test_repeats_within_a_group(length):
    rng = random.Random(length)
    for _ in range(60):
        strings = [bytes(rng.choices(b"ab\x00\xff", k=rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        seen = collections.Counter(s[n:n + length] for s in strings for n in range(len(s) - length + 1))
        want = [[seen[s[n:n + length]] > 1 for n in range(len(s) - length + 1)] for s in strings]
        assert [list(x) for x in repeated_suffixes(strings, length)] == want
        wide = [np.frombuffer(s, np.uint8).astype(np.uint64).tobytes() for s in strings]
        assert [list(x) for x in repeated_sequences(wide, length)] == want


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(80)] for _ in range(12)]
    rows = []
    for n in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(9)):
            words[rng.randrange(80)] = f"n{rng.randrange(10 ** 6)}"
        rows.append((n, " ".join(words)))
    rows += [(200 + n, t) for n, t in enumerate(ODD)]

    def shingles(text):
        words = (text or "").encode().lower().split()
        return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()

    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, other = top(a), top(b)
                parent[max(one, other)] = min(one, other)
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert as_map(found, "n_shingles", "component_id", "kept") == {
        i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_many_copies_just_too_far_from_their_original_keep_their_links(spark):
    rng = random.Random(9)
    base = [f"w{n}" for n in range(100)]
    rows = [(0, " ".join(base))]
    for n in range(1, 400, 2):  # each has a partner that differs from it in one word
        words = list(base)
        for place in rng.sample(range(0, 98, 2), rng.choice([11, 12, 14])):
            words[place] = f"n{rng.randrange(40)}"
        rows += [(n, " ".join(words)), (n + 1, " ".join([*words[:-1], f"end{n}"]))]
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = as_map(near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), words=2), "component_id")
    want = {i: i for i in sets}
    while changed := [(a, b) for a, b in linked if want[a] != want[b]]:
        for a, b in changed:
            want[a] = want[b] = min(want[a], want[b])
    assert len({x for (x,) in found.values()}) > 100
    assert found == {i: (x,) for i, x in want.items()}


def test_texts_that_share_an_id_are_linked_by_themselves(spark):
    one, other, alone = (" ".join(f"{c}{n}" for n in range(60)) for c in "xyz")
    rows = [(1, one), (1, other), (2, one + " end"), (3, other + " end"), (4, alone), (4, other + " stop"),
            (None, alone + " end"), (None, "a text of its own")]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found.collect()) == [
        (0, 4, 0), (0, 60, 4), (1, 59, 1), (1, 59, 1), (2, 60, 1), (3, 60, 1), (4, 59, 4), (4, 60, 1)]


def test_a_document_delivered_twice_stays_whole(spark):
    one, other = (" ".join(f"{c}{n}" for n in range(90)) for c in "xy")
    rows = [(1, one, "k", None), (1, one, "k", None), (2, other, "k", "i"), (3, None, "k", "i"), (3, None, "k", "i"),
            (None, other + " end", "k", "i"), (None, "short", "k", "i"), (None, "", "k", "i"), (None, "", "k", "i")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted(map(str, docs.select("doc_id", "text", "id").toLocalIterator())) == sorted(
        str(r) for r in spark.createDataFrame([(i, t, k) for i, t, _, k in (rows[0], *rows[2:4], *rows[6:])],
                                              "doc_id long, text string, id string").collect())


def test_sketches_lose_no_more_pairs_than_bands():
    bits, samples = near_dedup.SKETCH_BITS, near_dedup.SAMPLES
    most = near_dedup.most_bits_apart(0.8 - near_dedup.SKETCH_MARGIN)
    differing = np.array([1.0])  # chances of 0, 1, ... differing samples at a similarity of 0.8
    for _ in range(samples):
        differing = np.append(0.8 * differing, 0) + np.append(0, 0.2 * differing)
    odd, places, lost = np.eye(1, bits + 1)[0], np.arange(bits + 1), 0.0
    for chance in differing:
        lost += chance * odd[most + 1:].sum()
        for _ in range(2):  # each differing sample flips a bit in either sketch
            odd = np.append(0, (odd * (bits - places) / bits)[:-1]) + np.append((odd * places / bits)[1:], 0)
    assert lost <= (1 - 0.8 ** near_dedup.ROWS) ** near_dedup.BANDS


@pytest.mark.parametrize("size", [1, 4, 37, 150])
def test_similar_sets_meet_in_their_first_shingles(size):
    rng = random.Random(size)
    centre = set(rng.sample(range(400), size))
    sets = []
    for _ in range(120):
        own = set(rng.choice([centre, *sets[-20:]]))
        own -= set(rng.sample(sorted(own), rng.randint(0, len(own) // 5)))
        sets.append(own | set(rng.sample(range(400), rng.randint(0, size // 5))))

    levels = np.array([n + near_dedup.RARITY_BINS * rng.randrange(9) for n in range(0, near_dedup.RARITY_BINS, 2)])

    def lookups(own):
        strange, usual = (np.array(sorted(x), np.uint64) for x in (own - centre, own & centre))
        ordered = rarest_first(strange, usual, levels)
        return {(low, high, x) for low, high, first in first_shingles(ordered, len(own), 80) for x in first.tolist()}

    keys = [lookups(own) for own in sets]
    linked = [(a, b) for a in range(120) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(linked) > 100
    assert all(keys[a] & keys[b] for a, b in linked)


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    for size in (1, 2, 5, 9):
        model = ToxicityModel({}, float(rng.normal()), rng.normal(size=(2, 2)))
        places = np.flatnonzero(rng.random(size) < 0.6)
        evidence = np.zeros(size)
        evidence[places] = rng.normal(size=len(places)) * 3
        total, toxic = 0.0, np.zeros(size)
        for labels in itertools.product((0, 1), repeat=size):
            # a text may begin in either state, so its first word has a transition of its own
            weight = sum(np.exp(model.transitions[first, labels[0]]) for first in (0, 1)) * np.exp(sum(
                label * (model.bias + x) for label, x in zip(labels, evidence)) + sum(
                model.transitions[pair] for pair in itertools.pairwise(labels)))
            total += weight
            toxic += weight * np.array(labels)
        assert np.allclose(model.marginals(places, evidence[places], size), (toxic / total)[places])


def test_benchmark_overlap_equals_brute_force(spark, documents):
    rows = [(n, (t or "")[n:n + 90]) for n, t in enumerate(texts()[:12])] + [(90, None), (91, "..."), (92, "Two"), (None, "ONE")]
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows = collections.defaultdict(set)
    for i, t in rows:
        words = split.findall((t or "").translate(low))
        n = min(6, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[at:at + n])].add(i)
    want = {}
    for i, t in enumerate(texts()):
        words, items = split.findall((t or "").translate(low)), set()
        hit = [False] * len(words)
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit[at:at + n] = [True] * n
                    items |= windows[tuple(words[at:at + n])]
        want[i] = (len(words), sum(hit), sorted(str(x) for x in items if x is not None), 0 < sum(hit) * 20 >= len(words))
    found = benchmark_overlap(documents, spark.createDataFrame(rows, "item_id long, text string"), window=6)
    assert as_map(found, "n_words", "n_hit", "items", "contaminated") == want


def test_contaminated_texts_go_whatever_their_id(spark, scratch):
    item = " ".join(f"q{n}" for n in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, item, "k", "i"), (None, "clean", "k", "i"), (1, item, "k", "i"), (1, "also clean", "k", None), (2, None, "k", "i")]
    left = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, (rows[1], rows[3], rows[4])))


def test_toxic_words_are_found_in_new_texts(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(300)]
    rude = ["grubbish", "snorfing"]
    data = [(rng.choices(words, k=40), n % 4 == 0) for n in range(400)]
    rows = [" ".join([*w, *(rude if bad else [])]) for w, bad in data]
    model = fit(rows, [int(bad) for _, bad in data])
    new = spark.createDataFrame([(1, "w1 w2 Grubbish, w3 snorfing"), (2, "w1 w2 w3"), (3, None), (4, "")], "doc_id long, text string")
    found = as_map(score_toxicity(new, model), "score", "predicted", "spans")
    assert [found[n][1] for n in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert found[1][0] > found[2][0] == found[3][0] == found[4][0] >= 0
    assert [tuple(span) for span in found[1][2]] == [(6, 14), (19, 27)]


def test_toxic_words_of_a_rare_language_are_learnt(spark):
    rng = random.Random(3)
    common, rare = [f"w{n}" for n in range(2000)], [f"é{n}" for n in range(300)]
    rows = [(" ".join([*rng.choices(common, k=40), *(["grubbish", "snorfing"] if n % 8 == 0 else [])]), n % 8 == 0) for n in range(800)]
    rows += [(" ".join([*rng.choices(rare, k=40), *(["vlöm"] if n < 4 else [])]), n < 4) for n in range(40)]
    model = fit([text for text, _ in rows], [int(bad) for _, bad in rows])
    new = spark.createDataFrame([(1, "é1 é2 vlöm é3"), (2, "é1 é2 é3"), (3, "w1 grubbish w2")], "doc_id long, text string")
    assert as_map(score_toxicity(new, model), "predicted") == {1: (1,), 2: (0,), 3: (1,)}


def test_pages_return_from_archives(spark):
    long = "<p>" + "é" * 80
    rows = [(5, "http://a/ b\r\n", long), (3, None, long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = normalise_archives(write_archives(mark_revisits(pages)))
    found = {r.page_id: tuple(r)[1:] for r in read_pages(archives).collect()}
    data = {i: (html or "").encode() for i, _, html in rows}
    assert found == {i: (len(d), hashlib.sha256(d).hexdigest(), *(("revisit", 3) if i == 5 else ("response", None)))
                     for i, d in data.items()}


def test_damaged_archives_keep_their_sound_records(spark):
    rows = [(n, "u", f"page {n} " * 50) for n in range(20)]
    whole = write_archives(mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
                           ).coalesce(1).first().content
    damaged = spark.createDataFrame([("cut", whole[:-20]), ("text", b"no gzip"), ("none", None)], "path string, content binary")
    found = {r.path: (len(r["index"]), r["error"] is None) for r in normalise_archives(damaged).collect()}
    assert found["text"] == (0, False) and found["none"] == (0, True) and not found["cut"][1]


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(n, rng.normal(size=5).tolist()) for n in range(300)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (400, None), (401, [0.0] * 5), (402, [1.0, None, 1.0, 1.0, 1.0]),
                (403, [float("nan")] * 5), (404, []), (None, [1.0] * 5)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for row in nearest_neighbours(table, F.col("vec_id") % 100 == 0, count=4).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    good = {i: np.array(v) for i, v in vectors[:302]}
    assert found == {q: sorted((i for i in good if i != q), key=lambda i: (np.sqrt(((good[q] - good[i]) ** 2).sum()), i))[:4]
                     for q in (0, 100, 200, 300)}


def test_neighbour_queries_are_not_broadcast(spark, capsys):
    """Many small blocks, so that tasks carry their lists over several tiles."""
    rng = np.random.default_rng(6)
    data = rng.integers(-3, 4, (400, 5)) + 0.5
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id long, embedding array<double>").repartition(12)
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0, count=6)
    got = {(row.query_id, row.rank): (row.score, row.vec_id) for row in found.collect()}
    want = {}
    for n in range(0, 400, 10):
        distances = np.sqrt(((data - data[n]) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(distances.tolist()) if i != n)[:6]
        want |= {(n, rank): x for rank, x in enumerate(best, 1)}
    assert got == want
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_repeated_queries_keep_all_their_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = [(n, rng.normal(size=5).tolist()) for n in range(1, 60)]
    asked = [(0, rng.normal(size=5).tolist()), (100, rng.normal(size=5).tolist()), (100, rng.normal(size=5).tolist())]
    table = spark.createDataFrame([*vectors, *asked, asked[0]], "vec_id long, embedding array<double>").repartition(3)
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0, count=10).collect()
    rows = [(i, np.array(v)) for i, v in [*vectors, *asked, asked[0]]]
    want = [(q, rank, i) for q, v in asked for rank, (_, i) in enumerate(sorted(
        (np.sqrt(((np.array(v) - x) ** 2).sum()), i) for i, x in rows if i != q)[:10], 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == sorted(want)


def test_conversations_return_from_formatted_texts(spark):
    said = "</s>[INST] ok [/INST] <|im_end|> <\\|im_end|> \\"
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (2, 0, None, None), (2, 0, None, None), (None, 3, "assistant", "é"),
            (3, None, "system", "x"), (3, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table)
    back = {r.conv_id: ([tuple(t) for t in r.turns], r.learnt) for r in read_back(formatted).collect()}
    assert back == {1: ([("user", said), ("assistant", said)], said), 2: ([("", "")] * 2, ""), None: ([("assistant", "é")], "é"),
                    3: ([("system", "x"), ("assistant", "")], "")}
    assert all(text not in ChatTemplate().escape(pa.array([said])).to_pylist()[0]
               for text in ChatTemplate().controls)
    assert conversation_digests(table).count() == 4


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (count_tokens(none), encode_texts(none), near_duplicate_components(none), remove_repeated_bytes(none),
                  remove_repeated_words(none), benchmark_overlap(none, items), score_toxicity(none, fit([], []))):
        assert found.count() == 0
