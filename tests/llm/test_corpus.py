"""Operators that relate documents to each other, against brute force on small corpora."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tickfeatures.llm import components, exchange, fingerprints, languages, lm_scores, near_duplicates, packing, repeats, tokens

SCHEMA = "doc_id bigint, text string, id string, n bigint"


@pytest.fixture(scope="module")
def corpus():
    """Random texts with copies, near copies, shared passages, runs of one word, and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randrange(1, 4))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(30), text(120)
    rows = [text(rng.randrange(1, 90)) for _ in range(40)]
    rows += [base, base, base.upper(), "new " + base, base + " end", base[:300] + " x " + base[300:]]
    rows += [text(10) + " " + passage + " " + text(10) for _ in range(5)]
    rows += ["la " * 40, "la " * 25 + "x", None, "", " \n", "...", "one", "one", text(3000)]
    order = rng.sample(range(1000), len(rows))
    return [(i, t, "clash", None) for i, t in zip(order, rows)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_brute_force(docs, corpus):
    sets = {}
    for i, text, *_ in corpus:
        w = plain_words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in classes:
                classes[x] = i
                todo += links[x]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.similar_documents(docs).collect()}
    assert got == {i: (classes[i], len(links[i])) for i in sets}
    assert sum(map(len, links.values())) >= 20


def test_large_groups_are_split_and_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_LIMIT", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK", 6)
    base = [f"w{k}" for k in range(100)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(30)] + [(99, "something else")]
    got = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, 0, 29) for i in range(30)} | {(99, 99, 0)}


def test_runs_follow_the_wanted_recall():
    assert near_duplicates.runs_needed(recall=0.999) > near_duplicates.runs_needed(recall=0.9) >= 1


@pytest.mark.parametrize("per_task", [5, 1000])
def test_components_of_a_random_graph_and_a_long_path(spark, per_task):
    rng = random.Random(per_task)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(30)] + [(100 + i, 101 + i) for i in range(12)] + [(None, 3)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in edges:
        if a is not None:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    want = {(x, root(x)) for a, b in edges if a is not None and a != b for x in (a, b)}
    got = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), per_task).collect()
    assert sorted((r.id, r.component) for r in got) == sorted(want)


def test_repeated_passages_equal_brute_force(docs, corpus):
    seen, want = set(), {}
    for i, text, *_ in sorted(corpus):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k : k + 13]) for k in range(len(w) - 12)]
        gone = {k + d for k, x in enumerate(windows) if x in seen for d in range(13)}
        seen.update(windows)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert sum(n for _, n, *_ in want.values()) > 300


def test_rows_that_repeat_a_key_take_nothing_from_each_other(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = [(5, text), (5, text), (5, "new " + text), (7, text), (None, text)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), with_text=False).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 20), (5, 0), (5, 0), (5, 0), (7, 20)]


def test_totals_beyond_32_bits_come_back_whole(spark):
    slices = exchange.slice_documents(spark.createDataFrame([(i, "text") for i in range(6)], "k bigint, t string").repartition(3), "k", "t")
    names = np.array([1, 2, 1 << 63], np.uint64)

    def ask(documents):
        return exchange.Questions(names, np.full(3, 3_000_000_000))

    def total(asked, numbers):
        _, name = np.unique(asked, return_inverse=True)
        return np.bincount(name, numbers)[name].astype(np.int64)

    def use(documents, totals):
        return pa.RecordBatch.from_arrays([pa.array([totals.tolist()])], ["totals"])

    rows = exchange.look_up(slices, ask, total, use, "totals array<bigint>").collect()
    assert {tuple(r.totals) for r in rows} == {(len(rows) * 3_000_000_000,) * 3} and len(rows) > 1


def test_language_model_scores_equal_brute_force(docs, corpus):
    lists = {i: plain_words(text) for i, text, *_ in corpus}
    count = collections.Counter(tuple(w[k : k + n]) for w in lists.values() for n in (1, 2, 3) for k in range(len(w) - n + 1))
    total = sum(map(len, lists.values()))

    def score(w, k):
        factor = 1.0
        for n in range(min(3, k + 1), 1, -1):
            run = tuple(w[k - n + 1 : k + 1])
            if count[run] >= 2:
                return factor * count[run] / count[run[:-1]]
            factor *= 0.4
        return factor * count[w[k],] / total

    for r in lm_scores.document_scores(docs).collect():
        w = lists[r.doc_id]
        assert r.n_words == len(w)
        want = sum(math.log(score(w, k)) for k in range(len(w))) if w else None
        assert r.log_score == (pytest.approx(want, rel=1e-9) if w else None)


def test_fingerprints_follow_the_contents(docs, corpus, spark):
    texts = sorted({t or "" for _, t, *_ in corpus})
    got = {r.text: r.f for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", fingerprints.fingerprint("text").alias("f")).collect()}
    for r in docs.select("text", fingerprints.fingerprint("text").alias("f")).collect():
        assert got[r.text or ""] == r.f
    long = max(texts, key=len)
    cases = [(long, long, 1.0), (long, long[:3000], 1.0), (long, "other words that stand nowhere else at all", 0.0), ("", None, 1.0), ("", long, 0.0)]
    near = spark.createDataFrame(cases, "a string, b string, want double").select(
        "want", fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("got")).collect()
    assert all(r.got == pytest.approx(r.want, abs=0.02) for r in near)


def test_likeness_equals_that_of_the_hashes(spark):
    rng = random.Random(6)
    sets = [sorted(rng.sample(range(40), k=rng.randrange(12))) for _ in range(80)]
    rows = ["".join(f"{h:08x}" for h in s) for s in sets]
    got = spark.createDataFrame(list(zip(range(79), rows, rows[1:])), "i int, a string, b string").select(
        "i", fingerprints.likeness("a", "b").alias("near")).collect()
    for r in got:
        a, b = set(sets[r.i]), set(sets[r.i + 1])
        assert r.near == (len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b)))


def test_merged_fingerprints_are_those_of_the_texts_together(spark):
    rng = random.Random(2)
    rows = [" ".join(rng.choices("abcdefghijklmnop", k=rng.choice([0, 4, 5, 6, 30]))) for _ in range(90)]

    def hashes(*texts):
        """The kept hashes of all shingles of several texts."""
        _, all_of_them = fingerprints.fingerprints(pa.array(texts), fraction=1)
        below = sorted({h for h in all_of_them.tolist() if h < fingerprints.FRACTION * 2**32})
        return "".join(f"{h:08x}" for h in below or sorted(all_of_them.tolist())[:1])

    triples = [(*rows[i : i + 3], *map(hashes, rows[i : i + 3])) for i in range(0, 90, 3)]
    df = spark.createDataFrame([*triples, ("", "", "", None, "", None)], "a string, b string, c string, x string, y string, z string")
    pairwise = fingerprints.merged(fingerprints.merged("x", "y"), "z").alias("pairwise")
    for r in df.select("*", fingerprints.merged("x", "y", "z").alias("all"), pairwise).collect():
        assert r.all == r.pairwise == hashes(r.a, r.b, r.c)


def test_packing_is_gapless_and_complete(docs, corpus):
    texts = {i: t for i, t, *_ in corpus}
    rows = packing.pack_documents(docs).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_document) == set(texts)
    for i, pieces in by_document.items():
        ids = packing.document_ids(texts[i], tokens.ranks_path())
        at = 0
        for n, p in enumerate(sorted(pieces, key=lambda p: p.piece)):
            assert (p.piece, p.start) == (n, at)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids) and (len(pieces) == 1 or len(ids) > 2048)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) <= sum(r.length for r in rows) / 2048 + 1


def test_the_string_of_an_added_token_is_one_id():
    assert packing.document_ids("a<|endoftext|>b", tokens.ranks_path()).tolist() == [64, 50256, 65, packing.CLOSING_ID]


def test_a_million_blanks_are_encoded():
    text = "a" + " " * 1_000_000 + "b<|endoftext|>"
    ids = packing.document_ids(text, tokens.ranks_path())
    assert ids[-2:].tolist() == [50256, packing.CLOSING_ID]
    assert tokens.load(tokens.ranks_path()).decode(ids[:-1].tolist()) == text


def test_sequences_hold_the_documents_tokens(docs, corpus):
    placed = packing.pack_documents(docs).checkpoint()
    sequences = {r.sequence_id: r.ids for r in packing.sequence_tokens(docs, placed).collect()}
    texts = {i: t for i, t, *_ in corpus}
    for r in placed.collect():
        ids = packing.document_ids(texts[r.doc_id], tokens.ranks_path())[r.start : r.start + r.length]
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == ids.tolist()
    assert sum(map(len, sequences.values())) == sum(r.length for r in placed.collect())


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(capacity=10, limit=2)
    assert [bins.place(n) for n in (7, 6, 8, 4, 3, 2)] == [(0, 0), (1, 0), (2, 0), (1, 6), (3, 0), (2, 8)]


# Syllables of two made-up languages.
LANGUAGES = {"aa": ["tion", "the", "ing", "wh"], "bb": ["öst", "sch", "keit", "un"]}


def made_up_text(lang, rng, words):
    return " ".join("".join(rng.choices(LANGUAGES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_on_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(lang, rng, rng.randrange(3, 60)), lang) for i, lang in enumerate(rng.choices("ab", k=300))
            for lang in [lang * 2]]
    train = spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "the", None)], "doc_id bigint, text string, lang string")
    model = languages.fit(train)
    mixed = made_up_text("aa", rng, 300) + " " + made_up_text("bb", rng, 100)
    tests = rows[200:] + [(902, None, "und"), (903, "12 … !", "und"), (904, "", "und"), (905, mixed, "aa")]
    found = spark.createDataFrame(tests, "doc_id bigint, text string, lang string").select(
        "doc_id", "lang", languages.identify("text", model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) >= 0.98
    by_id = {r.doc_id: r.f for r in found}
    assert [by_id[i].lang for i in (902, 903, 904, 905)] == ["und", "und", "und", "aa"]
    assert by_id[905].shares["bb"] == pytest.approx(0.25, abs=0.05)
    nothing = languages.fit(train.limit(0))
    assert train.select(languages.identify("text", nothing)["lang"].alias("l")).distinct().collect() == [("und",)]


@pytest.mark.parametrize("operator", [
    near_duplicates.similar_documents, repeats.remove_repeats, lm_scores.document_scores,
    packing.pack_documents,
])
def test_empty_table_and_repeated_rows(spark, docs, operator):
    assert operator(docs.limit(0)).count() == 0
    rows = [(1, "a b c d e f g", "x", 1)] * 2 + [(2, None, None, None)]
    got = operator(spark.createDataFrame(rows, SCHEMA)).select("doc_id").collect()
    assert collections.Counter(r.doc_id for r in got) == {1: 2, 2: 1}
