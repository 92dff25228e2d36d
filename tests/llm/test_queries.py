"""Queries over whole tables, compared with plain Python over the same rows."""

import hashlib
import re
import zlib

import duckdb
import pytest

from tickfeatures.llm import queries

SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WINDOW = 13


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def documents(base, columns="doc_id, text"):
    return duckdb.sql(f"SELECT {columns} FROM '{base}/documents.parquet' ORDER BY doc_id").fetchall()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_document(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_secrets_by_form(spark, base):
    got = by_document(queries.document_secrets(spark, base))
    docs = documents(base)
    assert len(got) == len(docs)
    for i, text in docs:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (form, group, least)) in enumerate(SECRETS.items())
            for m in form.finditer(text or "") if len(m.group(group)) >= least
        ]
        base_spans = [s for _, _, s in sorted(spans)]
        counts = tuple(sum(s.startswith(kind) for s in base_spans) for kind in SECRETS)
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == (*counts, digest(",".join(base_spans)))
        assert set(base_spans) <= set(got[i].spans.split(",")) | {""}


def test_licence_phrases(spark, base):
    got = by_document(queries.document_licences(spark, base))
    docs = documents(base)
    assert len(got) == len(docs)
    for i, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [
            (at, label) for phrase, label in PHRASES.items() for own in [phrase.split()]
            for at in range(len(words)) if words[at : at + len(own)] == own
        ]
        starts, labels = [at for at, _ in places], sorted({label for _, label in places})
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(labels))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_repeated_passages(spark, base):
    got = by_document(queries.repeated_passages(spark, base))
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in documents(base)]
    assert len(got) == len(texts)
    first = {}
    for i, words in texts:
        for at in range(len(words) - WINDOW + 1):
            first.setdefault(tuple(words[at : at + WINDOW]), i)
    for i, words in texts:
        gone = {
            k for at in range(len(words) - WINDOW + 1) if first[tuple(words[at : at + WINDOW])] < i for k in range(at, at + WINDOW)
        }
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), len(gone), digest(kept))


def test_languages_of_documents_never_learned_from(spark, base):
    got = by_document(queries.document_languages(spark, base))
    docs = documents(base, "doc_id, text, lang")
    assert len(got) == len(docs)
    right = []
    for i, text, lang in docs:
        r = got[i]
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        if r.held_out and lang and r.lang_pred != "und":
            right.append(r.lang_pred == lang)
    assert len(right) > 100 and sum(right) >= 0.99 * len(right)
