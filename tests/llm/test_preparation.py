"""Whitening, chat formatting and the audit of filters, against brute force on small tables."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickfeatures.llm import chat, filter_audit, whitening


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(1).standard_normal((12, 40))),
    np.diag([3.0, 3, 1, 1, 0]), np.eye(4), np.ones((5, 5)), np.diag([1e6, 1, 1e-6]), np.array([[2.0]]),
])
def test_spectrum_equals_that_of_a_standard_solver(matrix):
    values, vectors = whitening.spectrum(matrix)
    scale = np.linalg.norm(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-14 * scale)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-14


def test_whitening_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0], [], [1e300] * 6]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + [vectors[0]] * 100 + odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component string").repartition(5)
    got = whitening.whiten(df, components=4, origin=1000).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(64 * np.array(vectors + [vectors[0]] * 100)).astype(np.int64) + 1000
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ basis[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    white = got["whitened"].to_numpy().reshape(-1, 4)
    assert got["vec_id"].tolist() == np.repeat(np.arange(n), 4).tolist()
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert got["deviation"].tolist() == np.repeat(((n * x - s) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(got["explained"][:4], values[::-1][:4] / values.sum())
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [float("nan")])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(9)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(line, schema)).collect()} == {1}


def test_events_fold_into_final_messages(spark):
    # A made-up chat log.
    log = [
        (1, "a", 0, "message", "user", "helo"), (1, "a", 3, "edit", "user", "hello"),
        (1, "b", 1, "message", "assistant", ""), (1, "b", 2, "delta", None, "wrong"), (1, "b", 4, "regenerate", None, None),
        (1, "b", 5, "delta", None, "good "), (1, "b", 6, "delta", None, "day"), (1, "b", 6, "delta", None, "day"),
        (1, "b", 7, "read", None, "receipt"), (2, "a", 0, "delta", None, "only a piece"), (None, "a", None, "message", "user", None),
    ]
    df = spark.createDataFrame(log, "conversation bigint, message string, sequence bigint, event string, role string, text string")
    got = {(r.conversation, r.message): (r.position, r.role, r.text) for r in chat.final_messages(df.repartition(4)).collect()}
    assert got == {
        (1, "a"): (0, "user", "hello"), (1, "b"): (1, "assistant", "good day"), (2, "a"): (0, "", "only a piece"), (None, "a"): (None, "user", ""),
    }


def test_control_strings_in_texts_are_written_so_that_they_read_back(spark):
    rng = random.Random(3)
    # Made up: control strings of chat formats, whole and in pieces.
    pieces = [*chat.CONTROL, "<", "[", "\\", "|", "im_end|>", "/INST]", "s>", "$1", "\n", "é"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", "text", chat.escape("text").alias("written"))
    for r in df.select("*", chat.unescape("written").alias("back")).collect():
        assert r.back == r.text
        assert not any(c in r.written for c in chat.CONTROL)
        assert r.written == r.text or any(re.search(re.escape(c[0]) + r"\\*" + re.escape(c[1:]), r.text) for c in chat.CONTROL)


def test_digests_of_formatted_conversations(spark):
    # Made-up turns; the last conversation has more of them than one batch holds.
    turns = [(1, k, k, role, text) for k, (role, text) in enumerate([("system", "<s>"), ("user", ""), ("assistant", "[INST]é"), ("assistant", "b")])]
    turns += [(2, k, k, "user" if k % 2 else "assistant", f"turn {k}") for k in range(12_000)]
    messages = spark.createDataFrame(turns, "conversation int, message int, position int, role string, text string").repartition(3)
    formatted = chat.format_turns(messages)
    got = {r.conversation: r for r in chat.check_turns(formatted).collect()}
    for c in (1, 2):
        own = [(role, text) for conversation, _, _, role, text in turns if conversation == c]
        learned = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (got[c].n_turns, got[c].loss_chars) == (len(own), len(learned))
        assert got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[c].formatted_chars == formatted.where(F.col("conversation") == c).agg(F.sum(F.length("formatted"))).first()[0]
    assert chat.check_turns(formatted.where("false")).count() == 0


def plain_audit(rows):
    """``{(part, order, step): counts}`` by running the filters one after the other."""
    firsts, failing = {}, []
    for key, text, *_ in rows:
        k = float("inf") if key is None else key
        firsts[text or ""] = min(k, firsts.get(text or "", k))
    for key, text, part, good, toxic in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = firsts[text] < (float("inf") if key is None else key)
        tests = (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text), copy,
        )
        failing.append((part or "", {f for f, fails in zip("ABCDE", tests) if fails}, good, toxic))
    want, over_orders = {}, {}
    for part in {p for p, *_ in failing}:
        own = [x for x in failing if x[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                over_orders[part, f] = over_orders.get((part, f), 0) + len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in x[1] for x in own) - len(gone), sum(x[1] == {f} for x in own),
                    sum(x[2] for x in gone), sum(x[3] for x in gone),
                ]
    return {k: [*v, over_orders[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_audit_equals_running_the_filters_in_every_order(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(80)] + ["BIG", "50%", "a|b", "\xa0"]
    texts = [" ".join(rng.choices(words[: rng.choice([5, 40, 80, 84])], k=rng.choice([0, 20, 49, 50, 70, 200]))) for _ in range(60)]
    rows = [(i, rng.choice(texts + [None, " \n", ""]), rng.choice(["web", "book", None, ""])) for i in range(300)]
    rows += [rows[7], rows[7], (None, texts[0], "web"), (None, texts[0], "web"), (None, "nobody else has this", "web")]
    good, toxic = {i for i in range(0, 300, 3)}, {i for i in range(0, 300, 7)}
    labels = [(i, int(i in good), int(i in toxic) if i % 2 else None) for i in range(0, 280)] + [(None, 1, 1), (3, 1, 0)]
    toxic = {i for i in toxic if i % 2 and i < 280}
    docs = spark.createDataFrame([(*r, 0, "clash") for r in rows], "doc_id bigint, text string, source string, failed int, part string")
    got = filter_audit.audit_filters(docs.repartition(4), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    want = plain_audit([(*r, r[0] in good and r[0] < 280, r[0] in toxic) for r in rows])
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got.collect()} == want
    assert filter_audit.audit_filters(docs.where("false"), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).count() == 0
