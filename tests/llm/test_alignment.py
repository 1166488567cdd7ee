"""Aligned tokens against both tokenizers run text by text. All texts here are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pathlens.llm import alignment

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def tokenizers(files):
    """Both tokenizers as functions from a text to pairs of id and bytes."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in plain}
    letters |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}

    def pieces(text):
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            yield i, bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def levels(text):
        for i in a.encode(" " + text, add_special_tokens=False).ids:
            yield i, bytes(letters[c] for c in a.id_to_token(i))

    return lambda text: list(levels(text)), lambda text: list(pieces(text))


def by_hand(texts, files):
    """The expected rows, from loops over tokens and bytes."""
    levels, pieces = tokenizers(files)
    found, seen = [], Counter()
    for text in texts:
        a, b = (levels(text), pieces(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if any(b"".join(x for _, x in t) != whole for t in (a, b)):
            found.append(None)
            continue
        cover = [[k for k, (_, x) in enumerate(t) for _ in x] for t in (a, b)]
        links = sorted(set(zip(*cover)))
        ends = [{sum(len(x) for _, x in t[: k + 1]) for k in range(len(t))} for t in (a, b)]
        groups, first = [], 0
        for end in sorted(ends[0] & ends[1]):
            ids = [dict.fromkeys(c[first:end]) for c in cover]
            groups.append("|".join(",".join(str(t[k][0]) for k in own) for t, own in zip((a, b), ids)))
            first = end
        pairs = [(a[i][0], b[j][0]) for i, j in links]
        seen.update(set(pairs))
        found.append((len(a), len(b), len(groups), pairs, sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (i, _), n in seen.items():
        most[i] = max(most[i], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if x is None else
        (*x[:3], len(x[3]), sum(seen[p] == most[p[0]] for p in x[3]), sum(seen[p] for p in x[3]), x[4])
        for x in found
    ]


def test_alignment_matches_loops_over_bytes(spark, files, monkeypatch):
    texts = [
        None, "", " ", "  two  spaces\t\n", "a▁b", "<s> text </s> <|endoftext|> <unk>", "\0", "日本語 und Äpfel", "😀😀",
        "unbelievably antidisestablishmentarian", "x" * 20_000, "same words here", "same words there", "same words here",
    ]
    docs = spark.createDataFrame(
        [(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, block int, links string"
    ).repartition(3)
    got = alignment.align_tokens(docs, *files).orderBy("doc_id").select(COLUMNS).collect()
    assert [tuple(r) for r in got] == by_hand(texts, files)


def test_alignment_of_given_documents(spark, sf001, files):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 3000")
    rows = docs.select("doc_id", "text").orderBy("doc_id").collect()
    got = alignment.align_tokens(docs, *files).orderBy("doc_id").select(COLUMNS).collect()
    assert [tuple(r) for r in got] == by_hand([r.text for r in rows], files)


def test_empty_and_repeated_rows(spark, files):
    kind = "doc_id long, text string"
    assert alignment.align_tokens(spark.createDataFrame([], kind), *files).count() == 0
    rows = alignment.align_tokens(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], kind), *files).collect()
    assert sorted((r.n_a, r.count_sum) for r in rows) == [(0, 0), (2, 4), (2, 4)]


def test_products_match_dense_matrices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        a, b = rng.random((6, 9)) < 0.3, rng.random((9, 5)) < 0.3
        rows = [
            alignment.Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (a, b)
        ]
        found, values = alignment.product(*rows)
        dense = np.zeros((6, 5), int)
        dense[np.repeat(np.arange(6), np.diff(found.starts)), found.columns] = values
        assert (dense == a.astype(int) @ b.astype(int)).all()
        assert (alignment.product_sizes(*rows) == (a.astype(int) @ b.astype(int)).sum(axis=1)).all()
        back = alignment.transposed(alignment.transposed(rows[0], 9), 6)
        assert (back.columns == rows[0].columns).all() and (back.starts == rows[0].starts).all()
