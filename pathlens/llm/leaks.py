"""Benchmark passages in documents, also with words changed, left out or put in.

An item that may have k edits is cut into k + 1 pieces. Each edit touches one piece at most, so at least
one piece stands unchanged wherever the item does: looking up the pieces finds every leak. Every hit is
checked by its edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm.words import PUNCTUATION, Words, mixed, slices, words
from pathlens.sources.tables import table_path

#: Words of a piece that are looked up at most.
LONGEST = 8
#: Items that are searched for at a time.
ITEMS = 20_000
#: Leading bits of a piece's hash that are tested before it is looked up.
TESTED = 20


class Index(NamedTuple):
    """Items as word hashes; by length, the sorted hashes of pieces, their items and places in them."""

    ids: list
    items: list[np.ndarray]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _hashes(texts: list) -> list[np.ndarray]:
    out = []
    for part in slices(pa.array(texts, pa.string())):
        found = words(part, PUNCTUATION)
        out += np.split(found.hash, np.searchsorted(found.row, np.arange(1, part.last - part.first)))
    return out


def _runs(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``, the hashes of all runs of so many words."""
    run = np.zeros(len(hashes), np.uint64)
    for size in range(1, min(longest, len(hashes)) + 1):
        run = mixed(run[: len(hashes) - size + 1] + hashes[size - 1 :])
        yield size, run


def build_index(ids: list, texts: list, max_edits: float) -> Index:
    """Index benchmark items; those without words are left out."""
    items = _hashes(texts)
    kept = [k for k, x in enumerate(items) if len(x)]
    ids, items = [ids[k] for k in kept], [items[k] for k in kept]
    found = {}
    for k, item in enumerate(items):
        runs = dict(_runs(item, LONGEST))
        number = min(int(max_edits * len(item)) + 1, len(item))
        bounds = [j * len(item) // number for j in range(number + 1)]
        for start, end in zip(bounds, bounds[1:]):
            size = min(end - start, LONGEST)
            found.setdefault(size, []).append((int(runs[size][start]), k, start))
    pieces = {}
    for size, rows in found.items():
        keys, item, place = zip(*sorted(rows))
        pieces[size] = np.array(keys, np.uint64), np.array(item), np.array(place)
    return Index(ids, items, pieces)


def best_match(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into a run of ``region``; the run's start and end."""
    cost, begin = np.arange(len(item) + 1), np.zeros(len(item) + 1, int)
    best = (len(item), 0, 0)
    ladder = np.arange(len(item) + 1)
    for k, word in enumerate(region):
        # Left out of the region, or matched or replaced.
        new, new_begin = cost + 1, begin.copy()
        swap = cost[:-1] + (item != word)
        better = swap <= new[1:]
        new[1:] = np.where(better, swap, new[1:])
        new_begin[1:] = np.where(better, begin[:-1], new_begin[1:])
        new[0], new_begin[0] = 0, k + 1
        # Words of the item that the region lacks: running minimum along the item.
        level = new - ladder
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, ladder, 0))
        cost, begin = lowest + ladder, new_begin[source]
        if cost[-1] < best[0]:
            best = (int(cost[-1]), int(begin[-1]), k + 1)
    return best


def _hits(index: Index, tested: dict[int, np.ndarray], found: Words) -> np.ndarray:
    """Item, row and supposed first word of the item, for each piece that stands in the texts."""
    out = [np.zeros((0, 3), int)]
    for size, run in _runs(found.hash, max(index.pieces)):
        if size not in index.pieces:
            continue
        keys, item, place = index.pieces[size]
        maybe = np.flatnonzero(tested[size][run >> np.uint64(64 - TESTED)])
        maybe = maybe[found.row[maybe] == found.row[maybe + size - 1]]
        low, high = (np.searchsorted(keys, run[maybe], side) for side in ("left", "right"))
        count = high - low
        at = np.repeat(maybe, count)
        k = np.arange(len(at)) + np.repeat(low - np.cumsum(count) + count, count)
        out.append(np.stack([item[k], found.row[at], at - place[k]], axis=1))
    return np.unique(np.concatenate(out), axis=0)


def _search(index: Index, max_edits: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tested = {size: np.zeros(1 << TESTED, bool) for size in index.pieces}
        for size, (keys, _, _) in index.pieces.items():
            tested[size][keys >> np.uint64(64 - TESTED)] = True
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, PUNCTUATION)
                if len(found.hash):
                    ids = batch.column(0).slice(part.first, part.last - part.first)
                    yield _checked(index, ids, part, found, _hits(index, tested, found), max_edits)

    return run


def _checked(index: Index, ids: pa.Array, part, found: Words, hits: np.ndarray, max_edits: float) -> pa.RecordBatch:
    """The best place of each item in each document, where few enough edits lead to it."""
    best, bounds = {}, np.searchsorted(found.row, np.arange(len(ids) + 1)).tolist()
    for item, row, at in hits.tolist():
        wanted = index.items[item]
        allowed = int(max_edits * len(wanted))
        if best.get((row, item), (allowed + 1,))[0] == 0:
            continue
        region = found.hash[max(at - allowed, bounds[row]) : min(at + len(wanted) + allowed, bounds[row + 1])]
        # Every word of the item that the region lacks costs an edit.
        if len(wanted) - (wanted[:, None] == region).any(axis=1).sum() > allowed:
            continue
        edits, begin, end = best_match(wanted, region)
        if edits <= allowed and end > begin:
            low = max(at - allowed, bounds[row])
            best[row, item] = min(best.get((row, item), (allowed + 1,)), (edits, low + begin, low + end - 1))
    rows = sorted(best)
    letters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)]) if rows else None

    def place(r: int, byte: int) -> int:
        return int(letters[byte] - letters[part.offsets[r]])

    return pa.record_batch([
        ids.take(pa.array([r for r, _ in rows], pa.int32())), pa.array([k for _, k in rows], pa.int32()),
        pa.array([best[x][0] for x in rows], pa.int32()),
        pa.array([place(x[0], found.start[best[x][1]]) for x in rows], pa.int64()),
        pa.array([place(x[0], found.end[best[x][2]]) for x in rows], pa.int64()),
    ], names=["doc_id", "item", "edits", "start", "end"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Documents that hold a benchmark item, up to ``max_edits`` word edits per word of the item.

    ``docs``: ``doc_id``, ``text``; ``benchmark``: ``item_id``, ``text``. Returns one row per row of
    ``docs`` and item found in it: ``doc_id``, ``item_id``, ``edits``, ``start`` and ``end``
    (exclusive, in code points) of the best place. Words are runs of ASCII letters and digits and of
    all other characters beyond ASCII; A-Z match a-z. NULL and empty texts hold nothing, and items
    without words are in no document. The benchmark is read in blocks of 20,000 items, each of which
    is searched for in all documents.
    """
    doc_id, item_id = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    blocks = max(1, -(-benchmark.count() // ITEMS))
    out = []
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        index = build_index(items.column(0).to_pylist(), items.column(1).to_pylist(), max_edits)
        names = docs.sparkSession.createDataFrame(list(enumerate(index.ids)), f"item int, item_id {item_id.simpleString()}")
        found = docs.select("doc_id", "text").mapInArrow(
            _search(index._replace(ids=[]), max_edits), f"doc_id {doc_id.simpleString()}, item int, edits int, start long, end long"
        ) if index.ids else docs.sparkSession.createDataFrame(
            [], f"doc_id {doc_id.simpleString()}, item int, edits int, start long, end long"
        )
        out.append(found.join(F.broadcast(names), "item").select("doc_id", "item_id", "edits", "start", "end"))
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(*(spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "benchmark")))
