"""Secrets, leaked benchmark items, licences and page text.  All credentials are made up for the test."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from tickfeatures.llm import decontamination, licences, page_text, secret_scan, tokens
from tickfeatures.llm.words import ALPHANUMERIC, find_words, text_slices

KEY = "AKIA" + "ABCD1234" * 2
HEX = "0123456789abcdef" * 2
RANDOM = "q7Xz+9Lw2/Bv8Kd5Tn1Rf6Yh3Gs0"


@pytest.mark.parametrize("text, want", [
    ("", []),
    ("password = shorty", [("assign", 0, 17)]),
    ("password = tiny", []),
    ('é "Token": "abc.def-1"', [("assign", 3, 21)]),
    # The first match takes the second keyword as its value, so nothing is left for it.
    ("token = token: abcdefgh", []),
    (f"id {KEY}.", [("access", 3, 23)]),
    (f"sum {HEX}", [("hex", 4, 36)]),
    (f"secret={HEX}", [("assign", 0, 39), ("hex", 7, 39)]),
    (f"see {RANDOM} there", [("random", 4, 4 + len(RANDOM))]),
    ("an id 123E4567-E89B-12D3-A456-426614174000 is public", []),
    ("internationalisation/configuration_2024-documentation", []),
    ("aws_secret_access_key=oROcEodiulmcDyNLp5azrAh1xcNgIvL90A0PxjMK", [("random", 22, 62)]),
    ("services/T0AB12CD3/B0EF45GH6/b29mevgwfnaAsTyk73QnyBzb", [("random", 29, 53)]),
    ("see LTSWRTWXUKRRWSLEIGRUENVJCPJDHADL", [("random", 4, 36)]),
])
def test_secrets_of_a_text(text, want):
    assert secret_scan.text_spans(text, tokens.ranks_path()) == want


def test_redaction_keeps_all_else(spark):
    rows = [(1, f"a secret={HEX} b {KEY}", "x"), (2, None, None), (3, "clean", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kind string")
    got = {r.doc_id: (r.text, r.kind) for r in secret_scan.redact(docs).collect()}
    assert got == {1: ("a [secret] b [secret]", "x"), 2: (None, None), 3: ("clean", "x")}


def words_of(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def test_leaks_are_found_whole_and_edited_and_clean_texts_left_alone():
    items = [(i, " ".join(words_of(15 + 3 * i, i))) for i in range(20)]
    index = decontamination.build_index(items)
    rng = random.Random(5)
    texts, want = [], []
    for i, text in items:
        for edits in (0, len(text.split()) // 6):
            w = text.split()
            for _ in range(edits):
                w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(words_of(rng.randrange(50), 99 + i) + w + words_of(30, 77 + i)).upper())
            want.append(i)
        texts.append(" ".join(words_of(200, 1000 + i)))
        want.append(None)
    found = {}
    for start, _, data, offsets in text_slices(pa.array(texts)):
        w = find_words(data, offsets, ALPHANUMERIC)
        for (row, item), (edits, first, end) in decontamination.find_leaks(w.hashes, w.bounds, index).items():
            found[start + row] = item
            own = texts[start + row].lower().split()[first:end]
            assert edits or own == items[item][1].split()
    hits = [found.get(n) == i for n, i in enumerate(want)]
    assert all(h for h, i in zip(hits, want) if i is None)
    assert all(hits[::3])
    assert sum(hits) >= 0.95 * len(hits)


@pytest.mark.parametrize("length", [8, 11, 20, 35, 51])
def test_items_with_a_fifth_of_the_words_deleted_are_found_at_the_end_of_texts(length):
    items = [(i, " ".join(words_of(length, i))) for i in range(100)]
    rng = random.Random(length)
    texts = []
    for i, text in items:
        kept = sorted(rng.sample(range(length), length - length // 5))
        texts.append(" ".join(words_of(30 + i % 4, 500 + i) + [text.split()[k] for k in kept]))
    (_, _, data, offsets), = text_slices(pa.array(texts))
    words = decontamination.split_words(data, offsets)
    found = decontamination.find_leaks(words.hashes, words.bounds, decontamination.build_index(items))
    assert sum((i, i) in found for i in range(100)) >= 90


def test_short_items_and_items_without_spaces(spark):
    # Made-up questions; the second Chinese text has one character changed.
    long = "请问哪一条河流经过这座古老城市的北门"
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "天空是什么颜色？"), (3, long), (4, "?!")], "item_id bigint, text string")
    rows = [(1, "So: who WROTE it, then"), (2, "who wrote"), (3, "it who wrote"), (4, "问题：天空是什么颜色？答案：蓝色"),
            (5, "大家" + long.replace("古", "新") + "。"), (6, "wrote it"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.edits, r.first_word, r.end_word) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1, 0, 1, 4), (4, 2, 0, 2, 9), (5, 3, 1, 2, 20)}


def test_shared_words_are_counted_alike_for_short_and_long_items():
    rng = np.random.default_rng(1)
    for size in (0, 5, 60, 900):
        item, region = rng.integers(0, 1000, size).astype(np.uint64), rng.integers(0, 1000, 2 * size).astype(np.uint64)
        assert decontamination.words_shared(item, region) == sum(w in set(region.tolist()) for w in item.tolist())


def test_edit_distance_equals_the_plain_recurrence():
    import numpy as np

    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (8, 14))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.edit_distance(np.array(a), np.array(b))[0] == min(row)


def test_leaks_with_nulls_repeats_and_empty_tables(spark):
    item = " ".join(words_of(20, 3))
    docs = spark.createDataFrame([(1, "x " + item, "a"), (1, "x " + item, "a"), (2, None, None), (3, "", "b")],
                                 "doc_id bigint, text string, item string")
    items = spark.createDataFrame([(7, item), (7, item), (None, None), (8, "too short")], "item_id bigint, text string")
    got = decontamination.benchmark_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.edits, r.first_word, r.end_word) for r in got] == [(1, 7, 0, 1, 21)] * 2
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {2, 3}
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(docs.limit(0), items).count() == 0


def test_every_block_of_a_large_benchmark_is_searched(spark):
    items = spark.createDataFrame([(i, " ".join(words_of(20, i))) for i in range(12)], "item_id bigint, text string")
    blocks = list(decontamination.item_blocks(items, "item_id", "text", block_words=60))
    assert len(blocks) > 3
    assert sorted(i for b in blocks for i in b.ids) == list(range(12))


def test_reworded_notice_is_found_by_its_rare_words(spark):
    notice = "Permission was hereby granted free of charge to any person obtaining a copy of the software and documentation files"
    rows = [(1, "word " * 70 + notice + " word" * 40), (2, "any person obtaining a copy"), (3, None), (4, "The MIT License; mit-license")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marks = docs.select("doc_id", licences.licence_marks("text", licences.order_notices(docs)).alias("m"))
    got = {r.doc_id: r.m for r in marks.collect()}
    assert {b.label for b in got[1].blocks} == {"mit"} and got[1].blocks[0].containment >= 0.8
    assert (got[2].blocks, got[3].n_words, got[3].places) == ([], 0, [])
    assert [(p.label, p.start) for p in got[4].places] == [("mit", 1), ("mit", 3)]


def test_every_notice_is_known_from_its_relatives(spark):
    rows = [(label, "word " * 31 + notice + " word" * 40) for label, notice in licences.NOTICES.items()]
    rows.append(("cc-by,mit", licences.NOTICES["mit"] + " word" * 60 + licences.NOTICES["cc-by"]))
    docs = spark.createDataFrame(rows, "label string, text string")
    for r in docs.select("label", licences.licence_marks("text", licences.order_notices(docs))["blocks"].alias("blocks")).collect():
        assert ",".join(sorted({b.label for b in r.blocks})) == r.label


def test_notice_blocks_equal_a_search_of_all_blocks(spark):
    rng = random.Random(8)
    vocabulary = re.findall(r"\w+", licences.NOTICES["bsd"].lower()) + ["other", "words"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(120))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    notice = next(n for n in licences.order_notices(docs) if n.label == "bsd")
    own = set(re.findall(r"\w+", licences.NOTICES["bsd"].lower()))
    want = set()
    for row, text in enumerate(texts):
        w = text.split()
        for start in range(0, len(w), notice.length):
            if len(own & set(w[start : start + 2 * notice.length])) >= 0.8 * len(own):
                want.add((row, start))
    (_, _, data, offsets), = text_slices(pa.array(texts))
    got = licences.notice_blocks(find_words(data, offsets, ALPHANUMERIC), notice)
    assert want and {(r, s) for r, s, _ in got} == want


PAGE = """<html><body class="page"><header>Site</header><div id="main-menu"><a href="/">Home</a></div>
<div class="row"><div class="col-8 story"><h1>News &amp; views</h1><p>First par<b>agra</b>ph, which is long enough.
<p>Second&nbsp;one,
  on two lines.<div class="ad-slot">Buy!</div><ul><li>one<li>two</ul><script>var x = "</p>";</script></div>
<div class="sidebar">Latest</div></div><div class="comments"><p>A reader's comment of quite some length.</p></div></body></html>"""
TEXT = "News & views First paragraph, which is long enough. Second one, on two lines. one two"


def test_page_text_by_host(spark):
    pages = [(1, "https://A.example.org/x", PAGE), (2, "https://a.example.org/y?z", PAGE.replace("First", "Other")),
             (3, None, None), (4, "nonsense", ""), (5, "http://b.example.org", "just <b>text")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r.page_id: r.main_text for r in page_text.extract_text(df).collect()}
    assert got == {1: TEXT, 2: TEXT.replace("First", "Other"), 3: "", 4: "", 5: "just text"}


def test_host_votes_overrule_a_page_with_a_long_side_text(spark):
    story = "<html><body><div class='story'><p>{}</p></div><div class='box'><p>{}</p></div></body></html>"
    rows = [(i, "http://c.example.org/", story.format("main text " * 9, "aside")) for i in range(5)]
    rows.append((9, "http://c.example.org/9", story.format("main text", "a long aside " * 9)))
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.main_text for r in got.where("page_id = 9").collect()} == {"main text"}


LONG = "<p>" + "A sentence of the article. " * 30 + "</p>"


@pytest.mark.parametrize("body, want", [
    ("<article><h1>Head</h1><div class='entry-content'>{}</div><div class='end'>Close.</div></article><div>x</div>", "Head {} Close."),
    ("<div class='post'><h1>Head</h1><div class='intro'>Intro.</div><div class='text'>{}</div></div>", "Head Intro. {}"),
])
def test_headline_and_short_sections_belong_to_the_article(body, want):
    text = " ".join(LONG[3:-4].split())
    assert page_text.main_text(f"<html><body>{body.format(LONG)}</body></html>") == want.format(text)


def test_page_of_another_template_keeps_its_article(spark):
    usual = f"<body><div class='story'>{LONG}</div></body>"
    other = f"<body><div class='story'>Read on</div><div class='essay'>{LONG.replace('article', 'essay')}</div></body>"
    rows = [(i, "http://d.example.org/", usual) for i in range(5)] + [(9, "http://d.example.org/9", other)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert "of the essay" in got.where("page_id = 9").first().main_text


@pytest.mark.parametrize("wrapper", ["div class='site has-sidebar'", "main class='with-sidebar'", "form action='/'", "div id='widget'"])
def test_wrapper_of_the_whole_page_is_read(wrapper):
    page = f"<body><{wrapper}><div class='menu'>Other</div>{LONG}<div class='comments'>Nice</div></{wrapper.split()[0]}></body>"
    assert page_text.main_text(page) == " ".join(LONG[3:-4].split())


def test_long_comments_do_not_replace_the_article():
    page = f"<body><div>{LONG}</div><div class='comments'>{LONG.replace('article', 'reader') * 20}</div></body>"
    assert page_text.main_text(page) == " ".join(LONG[3:-4].split())


@pytest.mark.parametrize("name, content", [
    ("share-price", True), ("search-results", True), ("application-form", True), ("has-sidebar", True), ("story", True),
    ("share-buttons", False), ("main-menu", False), ("ad-slot-3", False), ("site_header", False), ("comments", False),
])
def test_parts_are_left_out_by_the_whole_name(name, content):
    html = f'<article><p>{"A long first part of the article. " * 9}</p><div class="{name}">Shares fell.</div><p>{"Its end. " * 9}</p></article>'
    assert ("Shares fell." in page_text.main_text(html)) == content


def test_headline_in_the_header_of_the_article_is_kept():
    html = "<body><header><h2>Site</h2></header><article><header><h1>News</h1><span>Share</span></header><p>What happened.</p></article></body>"
    assert page_text.main_text(html) == "News What happened."


@pytest.mark.parametrize("part", ["<div>", "<div>a", "<b>", "<p><h1>x", "<form>x", '<div class="ad">x', "<li>x", "</b><i>"])
def test_reading_takes_time_in_proportion_to_the_page(part):
    def seconds(count):
        best = float("inf")
        for _ in range(3):
            start = time.process_time()
            page_text.main_text(part * count + "text")
            best = min(best, time.process_time() - start)
        return best

    assert seconds(16_000) < 16 * seconds(2_000) + 0.05
