"""Secrets in text: credentials by their form, and random strings by their cost in tokens.

Three kinds of span are found by pattern: ``assign`` (a password, secret, token
or API key given a value), ``access`` (an access key id) and ``hex`` (a long
run of hexadecimal digits).  The fourth, ``random``, rests on a tokenizer: its
vocabulary was learned from real text, so words and names take few tokens and
random characters take many.  A string with few characters per token is
reported, unless it is a digest or an identifier, which are random but public.
A name or path joined to a secret would hide it, so the parts of a string are
tested too.

A null text has no spans.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm import tokens

KINDS = ("assign", "access", "hex", "random")

SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Words of which one stands in every match of ASSIGN; a quick test before the pattern.
ASSIGN_WORDS = ("passw", "secret", "token", "api")

# Random but public: UUIDs, and digests in hexadecimal or after the name of their algorithm.
KNOWN = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|(md5|sha1|sha224|sha256|sha384|sha512)[-_=].*",
    re.IGNORECASE,
)
LETTER = re.compile(r"[A-Za-z]")
LEAST_CHARS = 20

# What joins names and paths to a secret, in the order in which a string is taken apart.
JOINTS = tuple(map(re.compile, ("[^=]+", "[^=/]+", "[^=/_-]+")))

# Characters per token: random strings stay below 1.6, words of natural text are above 2.
MAX_CHARS_PER_TOKEN = 1.7


def random_parts(
    text: str, start: int, end: int, by_form: list[tuple[str, int, int]], ranks: str, max_chars_per_token: float, joints: tuple = JOINTS
) -> list[tuple[str, int, int]]:
    """The span if it is random and apart from those found by form, else its random parts."""
    part = text[start:end]
    if end - start < LEAST_CHARS or not LETTER.search(part) or KNOWN.fullmatch(part):
        return []
    if all(end <= s or e <= start for _, s, e in by_form):
        if end - start < max_chars_per_token * len(tokens.load(ranks).encode_ordinary(part)):
            return [("random", start, end)]
    found = []
    if joints:
        for m in joints[0].finditer(text, start, end):
            found += random_parts(text, *m.span(), by_form, ranks, max_chars_per_token, joints[1:])
    return found


def text_spans(text: str, ranks: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """The secrets of one text, by start and then by kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    by_form = list(found)
    for m in CANDIDATE.finditer(text):
        found += random_parts(text, *m.span(), by_form, ranks, max_chars_per_token)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column | str, ranks: str | None = None) -> Column:
    """The secrets of a text column as an array of ``(kind, start, end)``; empty for null.

    ``ranks`` is the tokenizer's rank file, by default the one in TOKENIZER_DIR.
    """

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        path = ranks or tokens.ranks_path()
        return pa.array([text_spans(t.as_py() or "", path) for t in texts], kind)

    return spans(text)


def redact(docs: DataFrame, column: str = "text", mark: str = "[secret]", ranks: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``column`` replaced by ``mark``; overlapping spans get one mark.

    A null text stays null, and other columns stay as they are.
    """

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        path = ranks or tokens.ranks_path()
        plain = (t.as_py() for t in texts)
        return pa.array([None if t is None else _replace(t, text_spans(t, path), mark) for t in plain], pa.string())

    return docs.withColumn(column, cleaned(column))


def _replace(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
