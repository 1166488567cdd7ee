"""Tokens of two tokenizers aligned by the bytes they cover.

Each tokenization of a text is an incidence matrix of tokens and bytes, kept as compressed sparse rows. The
product of one with the transpose of the other has an entry for every two tokens that overlap. Where both
tokenizers end a token at the same byte, the text falls into groups; the product of the incidence matrices
of tokens and groups has an entry for every two tokens of one group.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm.words import slices
from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

#: How byte-level tokenizers of this kind cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of about so many bytes share one list of linked id pairs.
BLOCK_BYTES = 16 << 20


class Files(NamedTuple):
    """Contents of the two vocabulary files, as the driver read them."""

    byte_level: bytes
    pieces: bytes


class Tokenizers(NamedTuple):
    """Both tokenizers, the bytes of every token, and their lengths."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    a_sizes: np.ndarray
    b_sizes: np.ndarray


@lru_cache(maxsize=1)
def _load(files: Files) -> Tokenizers:
    vocabulary = json.loads(files.byte_level)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printable}))}
    entries = {e: i for e, i in vocabulary["model"]["vocab"].items() if e not in special}
    ranks = {bytes(letters[c] for c in e): i for e, i in entries.items()}
    a_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        a_bytes[i] = token
    b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
    b_bytes = [
        bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for i in range(b.get_piece_size())
    ]
    a = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Tokenizers(a, b, a_bytes, b_bytes, *(np.array([len(x) for x in y]) for y in (a_bytes, b_bytes)))


class Incidence(NamedTuple):
    """A matrix of ones in compressed sparse rows: row k has ``columns[starts[k]:starts[k + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def spans(sizes: np.ndarray) -> Incidence:
    """Tokens of these sizes, one after the other, by the bytes they cover."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Incidence(starts, np.arange(starts[-1]))


def transposed(m: Incidence, columns: int) -> Incidence:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    if np.any(m.columns[1:] < m.columns[:-1]):
        rows = rows[np.argsort(m.columns, kind="stable")]
    return Incidence(np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=columns))]), rows)


def product_sizes(a: Incidence, b: Incidence) -> np.ndarray:
    """Terms that each row of the product ``a b`` sums: what has to be allocated for it."""
    terms = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.columns])])
    return np.diff(terms[a.starts])


def product(a: Incidence, b: Incidence) -> tuple[Incidence, np.ndarray]:
    """``a b`` row by row, after Gustavson: row k is the sum of the rows of ``b`` that row k of ``a`` names.

    Returns the entries that are not zero, and their values.
    """
    lengths = np.diff(b.starts)[a.columns]
    first = np.cumsum(lengths) - lengths
    # Every term's place in b: the start of its row there, and its number within the row.
    columns = b.columns[np.repeat(b.starts[a.columns] - first, lengths) + np.arange(lengths.sum())]
    rows = np.repeat(np.arange(len(a.starts) - 1), product_sizes(a, b))
    if np.any((columns[1:] < columns[:-1]) & (rows[1:] == rows[:-1])):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    kept = np.flatnonzero(new)
    starts = np.searchsorted(rows[kept], np.arange(len(a.starts)))
    return Incidence(starts, columns[kept]), np.diff(np.append(kept, len(rows)))


class Aligned(NamedTuple):
    """Texts end to end: ids of both tokenizers, where each text's begin, and the group of every token."""

    a: np.ndarray
    b: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_spans: Incidence
    b_spans: Incidence


def align(texts: list[str | None], files: Files) -> Aligned:
    """Tokenize texts, each with a space before it. A text that either tokenizer changes has no tokens."""
    t = _load(files)
    a, b = [], []
    for text, pieces in zip(texts, t.b.encode([x or "" for x in texts], num_threads=1)):
        data = b" " + (text or "").encode()
        ids = t.a.encode_to_numpy(" " + text) if text else ()
        same = text and b"".join([t.b_bytes[k] for k in pieces]) == data and t.a_sizes[ids].sum() == len(data)
        a.append(ids if same else np.zeros(0, np.uint32))
        b.append(pieces if same else [])
    a_starts, b_starts = (np.concatenate([[0], np.cumsum([len(x) for x in y])]) for y in (a, b))
    a = np.concatenate([*a, np.zeros(0, np.uint32)]).astype(np.int64)
    b = np.fromiter((k for ids in b for k in ids), np.int64, b_starts[-1])
    a_spans, b_spans = spans(t.a_sizes[a]), spans(t.b_sizes[b])
    size = a_spans.starts[-1] + 1
    ends = np.zeros(size, np.int8)
    ends[a_spans.starts] = 1
    ends[b_spans.starts] += 1
    before = np.cumsum(ends == 2) - 1
    return Aligned(a, b, a_starts, b_starts, before[a_spans.starts[:-1]], before[b_spans.starts[:-1]], a_spans, b_spans)


def _members(groups: np.ndarray) -> Incidence:
    return Incidence(np.arange(len(groups) + 1), groups)


def _written(t: Aligned, texts: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    # Tokens in writing order: those of one group together, a's before b's.
    order = np.argsort(np.concatenate([2 * t.a_group, 2 * t.b_group + 1]), kind="stable")
    ids = np.concatenate([t.a, t.b])[order]
    side = np.concatenate([2 * t.a_group, 2 * t.b_group + 1])[order]
    mark = np.full(len(ids), ord(","), np.uint8)
    last = np.flatnonzero(side[1:] != side[:-1])
    mark[last] = np.where(side[last] % 2, ord(";"), ord("|"))
    width = len(str(ids.max(initial=0)))
    digits = np.zeros((len(ids), width + 1), np.uint8)
    digits[:, width] = mark
    left, some = ids, np.ones(len(ids), bool)
    for k in range(width - 1, -1, -1):
        digits[:, k] = np.where(some, left % 10 + 48, 0)
        left = left // 10
        some = left > 0
    there = digits != 0
    data = digits[there].tobytes()
    ends = np.concatenate([[0], np.cumsum(there.sum(axis=1))])[t.a_starts + t.b_starts]
    return [sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:])]


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * size, codec="zstd"), np.int32)


class _Block:
    """Texts that share a list of linked pairs: one row for each text, then the pairs in parts."""

    def __init__(self, number: int, id_type: pa.DataType):
        self.number, self.id_type = number, id_type
        self.ids, self.totals, self.hashes, self.keys, self.times, self.bytes = [], [], [], [], [], 0

    def add(self, ids: pa.Array, texts: list[str | None], files: Files) -> None:
        t, n = align(texts, files), len(texts)
        links, _ = product(t.a_spans, transposed(t.b_spans, len(t.b_spans.columns)))
        count = int(max(t.a_group.max(initial=-1), t.b_group.max(initial=-1))) + 1
        shared = product_sizes(_members(t.a_group), transposed(_members(t.b_group), count))
        a = np.repeat(np.arange(len(t.a)), np.diff(links.starts))
        text = np.searchsorted(t.a_starts, a, "right") - 1
        keys = np.sort((t.a[a] << 32 | t.b[links.columns]) + (text << 52))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        self.keys.append(keys[new] & ((1 << 52) - 1))
        self.times.append(np.diff(np.append(new, len(keys))))
        per_text = lambda x, at: np.add.reduceat(np.append(x, 0), at[:-1]) * (np.diff(at) > 0)
        first = np.concatenate([t.a_group, [count]])[t.a_starts]
        self.totals.append(np.column_stack([
            np.diff(t.a_starts), np.diff(t.b_starts), np.diff(first), per_text(np.diff(links.starts), t.a_starts),
            per_text(shared, t.a_starts), np.bincount(keys[new] >> 52, minlength=n),
        ]))
        self.ids.append(ids)
        self.hashes += _written(t, n)

    def rows(self) -> Iterator[pa.RecordBatch]:
        keys, times, totals = (np.concatenate(x) for x in (self.keys, self.times, self.totals))
        pairs, at, texts = np.unique(keys, return_inverse=True, return_counts=True)
        ends = np.cumsum(totals[:, 5])[:-1]
        packed = [
            _packed(np.concatenate([np.diff(x, prepend=0), y])) for x, y in zip(np.split(at, ends), np.split(times, ends))
        ]
        n, none = len(totals), lambda kind, size: pa.nulls(size, kind)
        long, binary = pa.int64(), pa.binary()
        yield pa.record_batch([
            pa.array(np.full(n, self.number)), pa.concat_arrays(self.ids), *(pa.array(totals[:, k]) for k in range(6)),
            pa.array(self.hashes), pa.array(packed, binary), *(none(long, n) for _ in range(3)),
        ], names=_COLUMNS)
        for k in range(0, len(pairs), 10_000):
            part, m = pairs[k : k + 10_000], len(pairs[k : k + 10_000])
            yield pa.record_batch([
                pa.array(np.full(m, self.number)), none(self.id_type, m), *(none(long, m) for _ in range(6)),
                none(pa.string(), m), none(binary, m), pa.array(np.arange(k, k + m)), pa.array(part),
                pa.array(texts[k : k + m]),
            ], names=_COLUMNS)


_TOTALS = ["n_a", "n_b", "n_groups", "n_links", "n_shared", "n_pairs"]
_COLUMNS = ["block", "id", *_TOTALS, "groups_sha256", "links", "at", "pair", "texts"]


def _linked(files: Files, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their links, in blocks, and every block's linked pairs of ids."""
    task, number, block = TaskContext.get().partitionId() << 32, 0, None
    for batch in batches:
        texts = batch.column(1)
        for part in slices(texts):
            block = block or _Block(task + number, batch.column(0).type)
            rows = slice(part.first, part.last)
            block.add(batch.column(0)[rows], texts[rows].to_pylist(), files)
            block.bytes += len(part.data)
            if block.bytes >= BLOCK_BYTES:
                yield from block.rows()
                number, block = number + 1, None
    if block:
        yield from block.rows()


def _valued(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Texts of a block with what their links count corpus-wide."""
    value = np.zeros(pairs.num_rows, np.int64)
    value[pairs.column("at").to_numpy()] = pairs.column("value").to_numpy()
    best, total = [], []
    for links, n in zip(texts.column("links").to_pylist(), texts.column("n_pairs").to_pylist()):
        at, times = np.split(_unpacked(links, 2 * n), 2)
        own = value[np.cumsum(at)]
        best.append(int(times[own & 1 == 1].sum()))
        total.append(int((times * (own >> 1)).sum()))
    out = texts.select(["id", *_TOTALS[:-1]])
    out = out.append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))
    return out.append_column("groups_sha256", texts.column("groups_sha256"))


def _contents(spark: SparkSession, path: str) -> bytes:
    return spark.read.format("binaryFile").load(path).first()["content"]


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers lie against each other in every text of ``docs``.

    ``byte_level`` is the JSON file of a byte-level BPE vocabulary whose ids follow the order of its merges
    (A), ``pieces`` a sentencepiece model that puts a space before a text (B); A gets the same space. The
    names of special tokens are plain text. Columns: ``id_col``, tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` (pairs of tokens that overlap), ``n_shared`` (pairs of tokens of one group), ``n_best`` (links
    whose pair of ids is linked in as many texts as any of its A id), ``count_sum`` (texts in which the pair
    is linked, summed over the links) and ``groups_sha256`` (of the groups' ids, ``a1,a2|b1;a3|b2,b3``).

    A NULL or empty text, and one that a tokenizer would not give back byte for byte, has no tokens: zeros and
    an empty hash. Repeated rows count each. Other columns are not read.
    """
    spark = docs.sparkSession
    files = Files(_contents(spark, byte_level), _contents(spark, pieces))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    totals = ", ".join(f"{c} long" for c in _TOTALS)
    found = checkpointed(texts.mapInArrow(
        partial(_linked, files),
        f"block long, id {kind}, {totals}, groups_sha256 string, links binary, at long, pair long, texts long",
    ))
    pairs = found.where("pair is not null").select("block", "at", "pair", "texts")
    counts = pairs.groupBy("pair").agg(F.sum("texts").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    # One row for each id of A, so its size is bounded by the vocabulary.
    value = counts.join(F.broadcast(most), "a").select("pair", (2 * F.col("n") + (F.col("n") == F.col("most")).cast("long")).alias("value"))
    looked_up = pairs.join(value, "pair").select(F.col("block").alias("in_block"), "at", "value")
    own = found.where("links is not null").select("block", "id", *_TOTALS, "groups_sha256", "links")

    def valued(left: pa.Table, right: pa.Table) -> pa.Table:
        return _valued(left, right)

    out = own.groupBy("block").cogroup(looked_up.groupBy("in_block")).applyInArrow(
        valued, f"id {kind}, {', '.join(f'{c} long' for c in _TOTALS[:-1])}, n_best long, count_sum long, groups_sha256 string"
    )
    return out.withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of all documents under a byte-level and a piece vocabulary, aligned.

    The two vocabulary files lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(
        spark.read.parquet(table_path(source_dir, "documents")),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
    )
