"""Toxic documents, and the sentences that make them so, learned from document labels.

Only whole documents are labelled. The model scores sentences and combines them by noisy-or: a
document is toxic unless every sentence is harmless. Training that combination on the document labels
teaches the sentence scores, which then point out the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm.words import PUNCTUATION, Slice, slices, words
from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

BUCKETS = 1 << 18
STEM_BYTES = 4
#: Standard deviations by which a feature's share of toxic documents must exceed, or fall below, the
#: overall share to be learned from; and the training documents it must occur in.
LEAST_DEVIATION, LEAST_DOCS = 4.0, 5
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n\r", np.uint8))


@dataclass(frozen=True)
class Model:
    """Log-odds of a sentence: ``bias`` plus the weight of each of its words."""

    weights: np.ndarray
    bias: float


def _sentences(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features, the first of each sentence, and each sentence's row, start and end.

    A word gives two features, itself and its stem, so that its forms share what is learned.
    """
    found = words(part, PUNCTUATION)
    stems = words(part, PUNCTUATION, STEM_BYTES).hash
    place = np.cumsum(_ENDS[part.data])[found.start] if len(found.start) else found.start
    bucket = (np.stack([found.hash, stems + np.uint64(1 << 62)], axis=1).ravel() >> np.uint64(46)).astype(np.int32)
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (found.row[1:] != found.row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    return bucket, 2 * first, found.row[first], found.start[first], found.end[last]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            bucket, first, row, _, _ = _sentences(part)
            rows = np.arange(part.last - part.first + 1)
            sentences = np.searchsorted(row, rows)
            lengths = np.diff(np.append(first, len(bucket)))
            until = np.append(first, len(bucket))[sentences]
            yield pa.record_batch([
                batch.column(0).slice(part.first, part.last - part.first),
                pa.ListArray.from_arrays(pa.array(until, pa.int32()), pa.array(bucket)),
                pa.ListArray.from_arrays(pa.array(sentences, pa.int32()), pa.array(lengths, pa.int32())),
            ], names=["label", "words", "lengths"])


def _fit(label: np.ndarray, bucket: np.ndarray, lengths: np.ndarray, sentences: np.ndarray,
         rounds: int = 200, rate: float = 0.1, decay: float = 1e-5) -> Model:
    """Gradient descent (Adam) on the likelihood of the labels under noisy-or."""
    keep = sentences > 0
    label, sentences = label[keep].astype(float), sentences[keep]
    if not len(label) or label.min() == label.max():
        # Nothing to tell apart: every sentence gets the one score that the labels suggest.
        return Model(np.zeros(BUCKETS, np.float32), 20.0 if len(label) and label[0] else -20.0)
    doc, start = np.repeat(np.arange(len(label)), sentences), np.cumsum(sentences) - sentences
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    known, feature = np.unique(bucket, return_inverse=True)
    theta = np.zeros(len(known) + 1)
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        z = np.clip(np.bincount(sentence, theta[feature], len(lengths)) + theta[-1], -50, 50)
        harmless = np.add.reduceat(np.logaddexp(0, z), start)
        odds = np.where(label > 0, -1 / np.expm1(np.clip(harmless, 1e-9, 700)), 1.0)
        slope = odds[doc] / (1 + np.exp(-z)) / len(label)
        gradient = np.append(np.bincount(feature, slope[sentence], len(known)), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-5)
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = theta[:-1]
    return Model(weights, float(theta[-1]))


def _only(telling: np.ndarray):
    """Leave out all features but the telling ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, until = batch.column(1).flatten().to_numpy(), batch.column(1).offsets.to_numpy()
            ends = np.cumsum(batch.column(2).flatten().to_numpy())
            keep = telling[bucket]
            kept = np.concatenate([[0], np.cumsum(keep)])
            yield pa.record_batch([
                batch.column(0), pa.ListArray.from_arrays(pa.array(kept[until - until[0]], pa.int32()), pa.array(bucket[keep])),
                pa.ListArray.from_arrays(
                    pa.array(batch.column(2).offsets.to_numpy() - batch.column(2).offsets[0].as_py(), pa.int32()),
                    pa.array(np.diff(kept[np.concatenate([[0], ends])]), pa.int32()),
                ),
            ], names=["label", "words", "lengths"])

    return run


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 6_000) -> Model:
    """Fit a model on at most ``max_docs`` labelled documents, chosen by a hash of their id.

    ``docs``: ``doc_id``, ``text``; ``labels``: ``doc_id``, ``toxic`` (0, 1 or NULL, which does
    not count; of several labels the highest does). Only the telling features of the chosen
    documents reach the driver. Without labels of both kinds the model scores every document alike.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    # At most max_docs ids and labels.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    schema = "label int, words array<int>, lengths array<int>"
    features = checkpointed(labelled.mapInArrow(_features, schema))
    share = features.agg(F.avg("label")).first()[0] or 0.0
    deviation = (F.col("toxic") - share * F.col("n")) / F.sqrt(F.col("n") * F.lit(share * (1 - share)))
    found = (
        # A feature counts once in a document. The result has a row per bucket at most.
        features.select("label", F.explode(F.array_distinct("words")).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
        .where((F.col("n") >= LEAST_DOCS) & (F.abs(deviation) >= LEAST_DEVIATION)).select("bucket").toArrow()
        if 0 < share < 1 else pa.table({"bucket": pa.array([], pa.int32())})
    )
    telling = np.zeros(BUCKETS, bool)
    telling[found.column(0).to_numpy()] = True
    table = features.mapInArrow(_only(telling), schema).toArrow()
    columns = [table.column(c).combine_chunks() for c in ("label", "words", "lengths")]
    return _fit(
        columns[0].to_numpy(zero_copy_only=False), columns[1].flatten().to_numpy(zero_copy_only=False),
        columns[2].flatten().to_numpy(zero_copy_only=False), columns[2].value_lengths().to_numpy(zero_copy_only=False),
    )


SCORED = "score double, offending array<struct<start:bigint,end:bigint,score:double>>"


def _scored(model: Model, part: Slice, offending_from: float) -> pa.StructArray:
    n = part.last - part.first
    bucket, first, row, start, end = _sentences(part)
    z = np.zeros(0)
    if len(first):
        z = np.clip(np.add.reduceat(model.weights[bucket].astype(float), first) + model.bias, -50, 50)
    harmless = np.bincount(row, np.logaddexp(0, z), n)
    chance = 1 / (1 + np.exp(-z))
    bad = np.flatnonzero(chance >= offending_from)
    # Positions count code points, so continuation bytes are left out.
    letters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    origin = letters[part.offsets[row[bad]]]
    spans = pa.StructArray.from_arrays([
        pa.array(letters[start[bad]] - origin, pa.int64()), pa.array(letters[end[bad]] - origin, pa.int64()),
        pa.array(chance[bad], pa.float64()),
    ], names=["start", "end", "score"])
    until = pa.array(np.searchsorted(row[bad], np.arange(n + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(-np.expm1(-harmless)), pa.ListArray.from_arrays(until, spans)], names=["score", "offending"]
    )


def toxicity(text: Column, model: Model, offending_from: float = 0.5) -> Column:
    """``score`` (0 to 1) of a text, and its ``offending`` sentences.

    ``offending``: start, end (exclusive, in code points) and score of each sentence that scores
    ``offending_from`` or more. A text without words, or NULL, scores 0.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_scored(model, part, offending_from) for part in slices(texts)])

    return F.arrow_udf(run, SCORED)(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of ids that is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones that are not held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    model = train(docs, labels.where(~held_out()))
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("t")).select(
        "doc_id", held_out().alias("held_out"), "t.score",
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.offending",
    )
