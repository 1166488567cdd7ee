"""Repeated strings of bytes removed from a corpus, the first copy kept.

Every string of the given length holds an anchor: the run of bytes whose hash is the least in it. Equal
strings have equal anchors, so strings can only repeat within the neighbourhoods of one anchor. Whole
neighbourhoods that repeat are told by their hash. The rest, at the ends of repeated passages, is sorted
into suffix arrays, one for a bounded number of neighbourhoods, where the previous and the next smaller
position in suffix order give the longest earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlens.llm.words import mixed
from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

#: Strings are anchored in blocks of this many starts, which bounds a task's memory for texts of any length.
BLOCK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)
_FACTOR = 0xD1342543DE82EF95
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
#: Neighbourhoods sorted into one suffix array, and the most that may share an anchor there.
GROUP, HOT = 10_000, 200


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as one array of bytes, and where each row begins."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for base in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


def neighbourhoods(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes that share their anchor.

    Returns row, first start within the row, number of starts, hash of the anchor, and hash of all the bytes
    that the strings of the run cover.
    """
    gram = 1 << max(0, (length // 3).bit_length() - 1)
    # Starts whose string ends within its row.
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    powers, inverses = _powers(BLOCK + length)
    found = []
    for first in range(0, len(data) - length + 1, BLOCK):
        part = data[first : first + BLOCK + length - 1]
        fits = inside[first : first + len(part) - length + 1]
        if not fits.any():
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * powers[: len(part)], out=sums[1:])
        hashes = mixed((sums[gram:] - sums[:-gram]) * inverses[: len(part) - gram + 1])
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        wide, window = 1, length - gram + 1
        while 2 * wide <= window:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < window:
            least = np.minimum(least[: wide - window], least[window - wide :])
        anchor = (least & _PLACE).astype(np.int64)
        begins = fits.copy()
        begins[1:] &= (anchor[1:] != anchor[:-1]) | ~fits[:-1]
        start = np.flatnonzero(begins)
        ends = fits.copy()
        ends[:-1] &= (anchor[1:] != anchor[:-1]) | ~fits[1:]
        end = np.flatnonzero(ends)
        covered = mixed((sums[end + length] - sums[start]) * inverses[start])
        found.append((start + first, end - start + 1, hashes[anchor[start]], covered))
    if not found:
        return (np.zeros(0, np.int64),) * 5
    start, count, anchor, covered = (np.concatenate(x) for x in zip(*found))
    row = np.searchsorted(offsets, start, "right") - 1
    return row, start - offsets[row], count, anchor.view(np.int64), covered.view(np.int64)


def _order(*columns: pa.Array) -> np.ndarray:
    """Rank of every row by the columns, NULL first; equal rows share a rank."""
    table = pa.table([pc.rank(c, sort_keys="ascending", null_placement="at_start", tiebreaker="dense") for c in columns],
                     names=[str(k) for k in range(len(columns))])
    ranks = np.column_stack([c.to_numpy() for c in table.columns])
    return np.unique(ranks, axis=0, return_inverse=True)[1].reshape(-1)


def _again(place: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which entries have another with the same keys at a smaller place."""
    order = np.lexsort((place, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    least = place[order][new][np.cumsum(new) - 1]
    out = np.empty(len(order), bool)
    out[order] = place[order] > least
    return out


def _batch(keys: pa.RecordBatch, row, at, count, anchor, covered, order) -> pa.RecordBatch:
    """Neighbourhoods as rows. One that repeats within the batch needs no comparison: its hash is left out."""
    again = _again(order[row] * (np.int64(1) << 32) + at, covered, anchor)
    spread = mixed(row.astype(np.uint64) + np.uint64(len(order))).view(np.int64)
    return pa.record_batch([
        keys.column(0).take(pa.array(row)), keys.column(1).take(pa.array(row)), pa.array(at.astype(np.int32)),
        pa.array(count.astype(np.int32)), pa.array(np.where(again, spread, anchor)), pa.array(covered, mask=again),
    ], names=["id", "version", "at", "count", "anchor", "covered"])


def _anchored(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbourhoods of all texts."""
    for batch in batches:
        order = _order(batch.column(0), batch.column(1))
        yield _batch(batch, *neighbourhoods(*_bytes(batch.column(2)), length), order)


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of listed neighbourhoods: ``id, version, text, parts`` in, a row for each part out."""
    for batch in batches:
        data, offsets = _bytes(batch.column(2))
        parts = batch.column(3)
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        at, count, anchor = (pc.struct_field(parts.flatten(), k) for k in range(3))
        first = offsets[row] + at.to_numpy()
        last = first + count.to_numpy() + length - 1
        yield pa.record_batch([
            batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), at, count, anchor,
            pa.array([data[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
        ], names=["id", "version", "at", "count", "anchor", "bytes"])


def _single(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the listed neighbourhoods by itself, anchored by its own hash."""
    for batch in batches:
        order = _order(batch.column(0), batch.column(1))
        data, offsets = _bytes(batch.column(5))
        powers, inverses = _powers(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * powers[:-1])])
        count = batch.column(3).to_numpy()
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = offsets[row] + step
        hashes = mixed((sums[start + length] - sums[start]) * inverses[start]).view(np.int64)
        at = batch.column(2).to_numpy()[row] + step
        yield _batch(batch, row, at.astype(np.int64), np.ones(len(row)), hashes, hashes, order)


def _nearest_smaller(place: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For entries in suffix order, the longest match with the nearest smaller place before them.

    ``common[k]`` is the length of the match between entries k - 1 and k. Minima over ranges of doubling
    size let all entries step back at once.
    """
    n = len(place)
    lows, matches = [place], [common]
    while 2 << (len(lows) - 1) <= n:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][half:], lows[-1][:-half]))
        matches.append(np.minimum(matches[-1][half:], matches[-1][:-half]))
    at, match = np.arange(n), np.full(n, np.iinfo(common.dtype).max, common.dtype)
    for level in range(len(lows) - 1, -1, -1):
        back = at - (1 << level)
        free = np.flatnonzero(back >= 0)
        free = free[lows[level][back[free]] >= place[free]]
        match[free] = np.minimum(match[free], matches[level][back[free] + 1])
        at[free] = back[free]
    return np.where(at > 0, np.minimum(match, common[at]), 0)


def longest_previous(strings: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For every row of bytes, how much of it starts a row with a smaller place.

    Rows are suffixes cut to one length. In suffix order the best earlier match of a suffix is the nearest
    one with a smaller place, before or after it.
    """
    n, length = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"V{length}").ravel(), kind="stable")
    strings, place = strings[order], place[order]
    common = np.zeros(n + 1, np.int32)
    different = strings[1:] != strings[:-1]
    common[1:-1] = np.where(different.any(axis=1), different.argmax(axis=1), length)
    before = _nearest_smaller(place, common[:-1])
    after = _nearest_smaller(place[::-1], common[::-1][:-1])[::-1]
    out = np.empty(n, np.int32)
    out[order] = np.maximum(before, after)
    return out


def _earlier(length: int, group: pa.Table) -> pa.Table:
    """Runs of strings in one group of neighbourhoods that also start earlier."""
    group = group.combine_chunks()
    columns = {name: group.column(name).combine_chunks() for name in group.column_names}
    order = _order(columns["id"], columns["version"])
    data, offsets = _bytes(columns["bytes"])
    count = columns["count"].to_numpy()
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = columns["at"].to_numpy()[row] + step
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[offsets[row] + step]
    again = longest_previous(strings, order[row] * (np.int64(1) << 32) + at) >= length
    begins, ends = again.copy(), again.copy()
    begins[1:] &= ~again[:-1] | (row[1:] != row[:-1])
    ends[:-1] &= ~again[1:] | (row[1:] != row[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    rows = pa.array(row[first])
    return pa.table({
        "id": columns["id"].take(rows), "version": columns["version"].take(rows),
        "at": at[first].astype(np.int32), "count": (last - first + 1).astype(np.int32),
    })


def _without(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the bytes that the listed strings cover: ``id, text, gone`` in."""
    for batch in batches:
        data, offsets = _bytes(batch.column(1))
        gone = batch.column(2)
        row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(gone), 0).to_numpy())
        at, count = (pc.struct_field(gone.flatten(), k).to_numpy() for k in range(2))
        change = np.zeros(len(data) + 1, np.int32)
        first = offsets[row] + at
        np.add.at(change, first, 1)
        np.add.at(change, first + count + length - 1, -1)
        removed = np.cumsum(change)[:-1] > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = removed[offsets[:-1][np.diff(offsets) > 0]]
        totals = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (removed, begins)]
        left = offsets - totals[0]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~removed])]
        )
        yield pa.record_batch(
            [batch.column(0), kept.cast(pa.binary()), *(pa.array(np.diff(x)) for x in (offsets, *totals))],
            names=["id", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def _compared(found: DataFrame) -> DataFrame:
    """Neighbourhoods that repeat an earlier one (``again``) or only share their anchor with another."""
    same = Window.partitionBy("anchor", "covered").orderBy("id", "version", "at")
    near = Window.partitionBy("anchor")
    return (
        found.withColumn("again", F.col("covered").isNull() | (F.rank().over(same) > 1))
        .withColumn("varied", F.min("covered").over(near) != F.max("covered").over(near))
        .where("again or varied")
        .select("id", "version", "at", "count", "anchor", "again")
    )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
    group: int = GROUP, hot: int = HOT,
) -> DataFrame:
    """``docs`` without the bytes of any string of ``length`` bytes that also starts earlier.

    Texts count as UTF-8 bytes. Earlier means in a row with a smaller id (NULL first; of rows that share an
    id, the smaller hash of the text), or before in the same row; both copies may overlap. Strings are those
    of the input, not of what is left. Rows that repeat both id and text count as one row. Columns:
    ``id_col``, ``kept`` (the bytes left, in order), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    bytes removed). NULL and empty texts keep no bytes. Other columns are not read.

    Of neighbourhoods that share an anchor, at most ``hot`` are sorted together; beyond that each of their
    strings is looked up by its own hash. ``group`` is the aimed number in one suffix array.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("version"), text.alias("text"))
    kind = f"id {texts.schema['id'].dataType.simpleString()}, version int"
    hashed = f"{kind}, at int, count int, anchor long, covered long"
    found = checkpointed(_compared(texts.mapInArrow(partial(_anchored, length), hashed)))
    open_ = found.where("not again")
    crowds = open_.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > hot).select("anchor", F.lit(True).alias("crowd"))
    parts = open_.groupBy("id", "version").agg(F.collect_list(F.struct("at", "count", "anchor")).alias("parts"))
    key = [texts[c].eqNullSafe(parts[c]) for c in ("id", "version")]
    cut = texts.join(parts, key).select(texts["id"], texts["version"], "text", "parts").mapInArrow(
        partial(_cut, length), f"{kind}, at int, count int, anchor long, bytes binary"
    )
    cut = checkpointed(cut.join(crowds, "anchor", "left").select("id", "version", "at", "count", "anchor", "bytes", "crowd"))
    groups = max(1, -(-cut.count() // group))

    def earlier(rows: pa.Table) -> pa.Table:
        return _earlier(length, rows)

    sorted_ = (
        cut.where("crowd is null").withColumn("group", F.pmod("anchor", F.lit(groups))).drop("crowd", "anchor")
        .groupBy("group").applyInArrow(earlier, f"{kind}, at int, count int")
    )
    single = _compared(cut.where("crowd").drop("crowd").mapInArrow(partial(_single, length), hashed)).where("again")
    place = ["id", "version", "at", "count"]
    gone = found.where("again").select(place).unionByName(sorted_).unionByName(single.select(place))
    gone = gone.groupBy("id", "version").agg(F.collect_list(F.struct("at", "count")).alias("gone"))
    key = [texts[c].eqNullSafe(gone[c]) for c in ("id", "version")]
    out = texts.join(gone, key, "left").select(texts["id"], "text", "gone").mapInArrow(
        partial(_without, length),
        f"id {texts.schema['id'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long",
    )
    return out.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that an earlier place has."""
    left = remove_repeats(spark.read.parquet(table_path(source_dir, "documents")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
