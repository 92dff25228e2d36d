"""Words, shingles and tokens of many texts at once, against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickfeatures.llm import tokens, words

TEXTS = st.lists(st.one_of(st.none(), st.text("aAbz09 .\n\té€中", max_size=40), st.text(max_size=20)), max_size=8)


def all_words(texts, table, fold=True):
    out = []
    for start, end, data, offsets in words.text_slices(pa.array(texts, pa.string()), 30):
        found = words.find_words(data, offsets, table, fold)
        for a, b in zip(found.bounds, found.bounds[1:]):
            out.append([found.data[s:e].tobytes().decode() for s, e in zip(found.starts[a:b], found.ends[a:b])])
            assert [words.hash_of(w) for w in out[-1]] == found.hashes[a:b].tolist()
    return out


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_words_equal_those_of_a_pattern(texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    want = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t) for t in lower]
    assert all_words(texts, words.ALPHANUMERIC) == want
    assert all_words(texts, words.NOT_BLANK, fold=False) == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


def test_shingles_of_short_and_long_texts():
    texts = ["a b c d e f", "a b", "", None, "b c d e f", "a b c d e", "a b"]
    (_, _, data, offsets), = words.text_slices(pa.array(texts))
    hashes, bounds = words.shingles(words.find_words(data, offsets, words.ALPHANUMERIC), 5)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    assert [len(s) for s in sets] == [2, 1, 0, 0, 1, 1, 1]
    assert sets[0] == sets[4] | sets[5]
    assert sets[1] == sets[6]


def test_long_words_differ_by_their_last_letter():
    assert words.hash_of("x" * 500 + "y") != words.hash_of("x" * 500 + "z")
    assert len({words.hash_of("x" * n) for n in range(1, 200)}) == 199


@settings(max_examples=40, deadline=None)
@given(st.text(max_size=60))
def test_token_ids_equal_those_of_the_tokenizer_file(text):
    import os

    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    ids = tokens.load(tokens.ranks_path()).encode_ordinary(text)
    assert ids == reference.encode(text, add_special_tokens=False).ids


def test_mix_keeps_values_apart():
    assert len(np.unique(words.mix(np.arange(100_000, dtype=np.uint64)))) == 100_000
