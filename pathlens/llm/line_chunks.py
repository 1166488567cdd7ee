"""Repeated passages removed line by line.

A passage is a run of lines, or one long line. As every run is made of overlapping pairs of neighbouring
lines, a hash rolled over each pair finds all of it, however short it is and wherever it starts. Lines
of a passage that stands earlier in the corpus go; every line stays at its first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

#: A line of more words is a passage by itself.
LONG_LINE = 50


def _digest(data: bytes) -> bytes:
    """128 bits, so that equal digests mean equal lines."""
    return blake2b(data, digest_size=16).digest()


def pieces(text: str) -> Iterator[tuple[int, int, bytes]]:
    """First line, last line and digest of every two neighbouring lines and of every long line.

    Blank lines between two others are skipped, and line breaks do not count.
    """
    before, last = None, 0
    for k, line in enumerate(text.splitlines()):
        if not line or line.isspace():
            continue
        own = _digest(line.encode())
        if before:
            yield last, k, _digest(before + own)
        # So many words need twice as many characters.
        if len(line) > 2 * LONG_LINE and len(line.split(None, LONG_LINE)) > LONG_LINE:
            yield k, k, own
        before, last = own, k


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of every text, with its key."""
    for batch in batches:
        # In parts, as a batch may hold thousands of texts.
        for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
            found = [(row, *x) for row, text in enumerate(part.column(1).to_pylist()) for x in pieces(text or "")]
            rows, ats, lasts, digests = zip(*found) if found else ((),) * 4
            yield pa.record_batch([
                part.column(0).take(pa.array(rows, pa.int32())), pa.array(ats, pa.int32()),
                pa.array(lasts, pa.int32()), pa.array(digests, pa.binary()),
            ], names=["key", "at", "last", "digest"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the lines of the listed pieces."""
    for batch in batches:
        for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
            texts, removed = part.column(1).to_pylist(), []
            for row, listed in enumerate(part.column(2).to_pylist()):
                gone = {k for x in listed or () for k in range(x["at"], x["last"] + 1)}
                if gone:
                    texts[row] = "".join(x for k, x in enumerate(texts[row].splitlines(keepends=True)) if k not in gone)
                removed.append(sum(k - 1 not in gone for k in gone))
            yield pa.record_batch(
                [part.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "removed_chunks"],
            )


def _mark_possible(rows: DataFrame, members: DataFrame, column: str, filter_words: int) -> DataFrame:
    """``rows`` with ``possible``: false only where ``members`` does not hold the row's ``column``.

    A Bloom filter of at most ``filter_words`` 64-bit words is all that is broadcast.
    """
    h = F.xxhash64(column)
    word = F.pmod(h, F.lit(filter_words)).alias("word")
    bits = [F.shiftrightunsigned(h, k).bitwiseAND(63).cast("int").alias(f"bit{k}") for k in (52, 58)]
    words = members.select(word, *bits).groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, bit52) | shiftleft(1L, bit58))").alias("bits")
    )
    hit = F.coalesce(F.expr("getbit(bits, bit52) + getbit(bits, bit58) = 2"), F.lit(False))
    return rows.select("*", word, *bits).join(F.broadcast(words), "word", "left").select(
        *rows.columns, hit.alias("possible")
    )


def remove_repeated_chunks(docs: DataFrame, filter_words: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and ``removed_chunks`` of every row of ``docs``.

    A passage is two or more neighbouring lines, or one line of over 50 words. Its lines go where the
    same passage stands in a document with a smaller id (NULL first) or earlier in the same one.
    ``removed_chunks`` counts the runs of lines that went. Line breaks and blank lines do not count in
    the comparison. Rows that repeat both id and text count as one document. NULL texts stay NULL.
    Other columns are not read.

    Only texts that may lose a passage are shuffled; Bloom filters of ``filter_words`` 64-bit words
    tell them from the others. A small filter lets more through; the result is the same.
    """
    texts = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"))
    key, doc_id = (texts.schema[c].dataType.simpleString() for c in ("key", "doc_id"))
    place = F.struct("key", "at")
    every = texts.select("key", "text").mapInArrow(_pieces, f"key {key}, at int, last int, digest binary")
    again = checkpointed(
        every.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("final"))
        .where("first <> final").drop("final")
    )
    gone = checkpointed(
        _mark_possible(every, again, "digest", filter_words).where("possible").join(again, "digest")
        .where(F.col("first") != place).groupBy("key").agg(F.collect_set(F.struct("at", "last")).alias("gone"))
    )
    tested = _mark_possible(texts, gone, "key", filter_words)
    cut = tested.where("possible").join(gone, "key", "left").select("doc_id", "text", "gone").mapInArrow(
        _without, f"doc_id {doc_id}, text string, removed_chunks long"
    )
    whole = tested.where("not possible").select("doc_id", "text", F.lit(0).cast("long").alias("removed_chunks"))
    return whole.unionByName(cut)


def unique_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_chunks(spark.read.parquet(table_path(source_dir, "documents")))
