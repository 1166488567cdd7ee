"""Repeated strings against a set of all strings seen. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pathlens.llm import repeats

DOCS = "doc_id long, text string, anchor string, gone int"


def by_hand(texts, length):
    """Kept bytes, removed bytes and runs of every text, in order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(string)
        kept = bytes(c for c, x in zip(data, gone) if not x)
        out.append((kept, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    return out


def removed(docs, **kw):
    rows = repeats.remove_repeats(docs, **kw).orderBy("doc_id").collect()
    return [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows]


@pytest.mark.parametrize("length,hot", [(5, 200), (5, 2), (12, 200), (12, 2), (1, 200)])
def test_strings_of_few_letters(spark, length, hot):
    rng = random.Random(length)
    texts = [None, "", "ab", "\0\0\0\0\0\0\0"]
    texts += ["".join(rng.choice("abä") for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["a" * 400, "ab\0" * 50, "a" * 400]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS).repartition(5)
    assert removed(docs, length=length, hot=hot, group=100) == by_hand(texts, length)


def test_passages_between_own_words(spark):
    rng = random.Random(4)
    own = lambda n: " ".join(f"{rng.randrange(10**9)}" for _ in range(n))
    passage = own(30)
    texts = [f"{own(rng.randrange(40))} {passage[rng.randrange(3) :]} {own(rng.randrange(40))}" for _ in range(60)]
    texts += [texts[5], texts[7][40:], passage + passage, own(60_000)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS).repartition(7)
    for hot in (200, 5):
        assert removed(docs, hot=hot) == by_hand(texts, 100)


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = [r.text for r in docs.select("text", "doc_id").orderBy("doc_id").collect()]
    assert removed(docs) == by_hand(texts, 100)


def test_odd_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
    text = "".join(f"{k} " for k in range(60))
    rows = [(None, text, "", 0), (None, text, "", 0), (1, text, "", 0), (1, None, "", 0), (1, text + "end", "", 0)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    kept = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in got)
    whole = len(text)
    # Rows that repeat id and text count as one; an id's other texts are told apart.
    assert kept == [(0, whole, whole)] * 2 + [(1, 0, 0), (1, whole, 0), (1, whole + 3, 3)]


def test_longest_previous_matches_loops():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 300):
        strings, place = rng.integers(0, 2, (n, 8)).astype(np.uint8), rng.permutation(n)
        want = [
            max((8 if (a == b).all() else int((a != b).argmax()) for b, q in zip(strings, place) if q < p), default=0)
            for a, p in zip(strings, place)
        ]
        assert repeats.longest_previous(strings, place).tolist() == want
