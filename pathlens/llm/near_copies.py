"""Near copies: documents whose sets of word runs overlap, found with signature trees.

Documents that may be near copies are gathered under one root by repeated minimum hashes. Each root
spans a signature tree: a node holds the OR of its documents' bitmaps and the range of their set
sizes. Two nodes are compared from the root down, and a pair of them is left as soon as the largest
overlap that its bitmaps and sizes allow is too small. What remains is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm.components import components
from pathlens.llm.words import mixed, shingles, slices, words
from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

#: Chance at most that two documents just at the threshold never meet under a root.
MISS = 1e-4
MOST_HASHES = 128
#: Different sets that one task compares with each other at most.
TASK_SETS = 2000
#: Sets in a leaf, children of a node, and bits of a bitmap.
LEAF, FANOUT, BITS = 32, 8, 4096


def hash_plan(percent: int) -> tuple[int, int]:
    """Rows and bands of minimum hashes: the longest rows that keep to MISS and MOST_HASHES."""
    for rows in range(12, 0, -1):
        bands = math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** rows))) if percent < 100 else 1
        if rows * bands <= MOST_HASHES:
            return rows, bands
    raise ValueError(f"no plan for {percent} percent")


def _signatures(size: int, percent: int):
    rows, bands = hash_plan(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(1)
        factors = rng.integers(0, 1 << 32, rows * bands, np.uint32) | np.uint32(1)
        weights = rng.integers(0, 1 << 63, (rows, 1), np.uint64) | np.uint64(1)
        for batch in batches:
            for part in slices(batch.column(1)):
                n = part.last - part.first
                sets, starts = shingles(words(part), n, size)
                sizes = np.diff(starts)
                some = np.flatnonzero(sizes)
                fingerprint = np.zeros(n, np.uint64)
                keys = np.zeros((bands, len(some)), np.uint64)
                if len(some):
                    begin = starts[:-1][some]
                    spread = mixed(sets)
                    fingerprint[some] = np.add.reduceat(spread, begin)
                    short = (spread >> np.uint64(32)).astype(np.uint32)
                    least = np.stack([np.minimum.reduceat(short * f, begin) for f in factors])
                    least = least.reshape(bands, rows, -1).astype(np.uint64)
                    band = np.arange(bands, dtype=np.uint64)[:, None] << np.uint64(32)
                    keys = mixed((least * weights).sum(axis=1, dtype=np.uint64) + band)
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
                yield pa.record_batch([
                    batch.column(0).slice(part.first, n),
                    batch.column(2).slice(part.first, n),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(fingerprint.view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(offsets.astype(np.int32)), pa.array(np.ascontiguousarray(keys.T).ravel().view(np.int64))
                    ),
                ], names=["id", "version", "n", "set", "keys"])

    return run


class _Tree:
    """Levels of nodes over sets in a fixed order; the first level holds the leaves."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS), bool)
        for k, s in enumerate(sets):
            bits[k, s & np.uint64(BITS - 1)] = True
        # A set has at most this many members beyond its bits.
        beyond = sizes - bits.sum(axis=1)
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.sizes, self.beyond = sizes, beyond
        self.levels = []
        step, level = LEAF, (self.bitmaps, sizes, sizes, beyond)
        while True:
            cuts = np.arange(0, len(level[1]), step)
            level = (
                np.bitwise_or.reduceat(level[0], cuts, axis=0), np.minimum.reduceat(level[1], cuts),
                np.maximum.reduceat(level[2], cuts), np.maximum.reduceat(level[3], cuts),
            )
            self.levels.append(level)
            if len(cuts) == 1:
                return
            step = FANOUT


def _may_link(a: tuple, b: tuple, percent: int) -> np.ndarray:
    """Whether the largest overlap that two nodes allow can reach ``percent`` of their union.

    Linked sets overlap in ``percent`` of the larger one at least.
    """
    shared = np.bitwise_count(a[0] & b[0]).sum(axis=-1, dtype=np.int64) + np.minimum(a[3], b[3])
    overlap = np.minimum(shared, np.minimum(a[2], b[2]))
    return 100 * overlap >= percent * np.maximum(a[1], b[1])


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by overlaps of ``percent`` or more of the union.

    ``sets``: sorted arrays without repeats. Pairs that are already connected are not compared, so
    a large group of near copies costs little more than one comparison each.
    """
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sets = [sets[k] for k in order]
    tree, label, links = _Tree(sets), np.arange(len(sets)), []
    one = (tree.bitmaps, tree.sizes, tree.sizes, tree.beyond)
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        depth, a, b = todo.pop()
        level = tree.levels[depth]
        if not _may_link(tuple(x[a] for x in level), tuple(x[b] for x in level), percent):
            continue
        step = FANOUT if depth else LEAF
        below = len(tree.levels[depth - 1][1]) if depth else len(sets)
        left, right = (range(k * step, min((k + 1) * step, below)) for k in (a, b))
        if depth:
            todo += [(depth - 1, x, y) for x in left for y in right if x <= y]
            continue
        right = np.arange(right.start, right.stop)
        for x in left:
            near = right[(right > x) & (label[right] != label[x])]
            near = near[_may_link(tuple(v[x] for v in one), tuple(v[near] for v in one), percent)]
            for y in near:
                if label[x] != label[y]:
                    both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                        links.append((order[x], order[y]))
                        label[label == label[y]] = label[x]
    return links


def _link_texts(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = []
        for part in slices(table.column("text")):
            found, starts = shingles(words(part), part.last - part.first, size)
            sets += np.split(found, starts[1:-1])
        ids = table.column("set").to_pylist()
        links = link_sets(sets, percent)
        return pa.table({
            "a": pa.array([ids[x] for x, _ in links], pa.int64()),
            "b": pa.array([ids[y] for _, y in links], pa.int64()),
        })

    return run


def _linked(tasks: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the sets of each task; ``tasks``: ``task``, ``set``."""
    return tasks.join(texts.select("set", "text"), "set").groupBy("task").applyInArrow(
        _link_texts(size, percent), "a long, b long"
    )


def near_copies(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The group of near copies of every document.

    A document's set holds its distinct runs of ``shingle_words`` words (lower-cased in A-Z, split at
    ASCII white space). Two documents are linked when their sets share ``percent`` of their union.
    Returns a row per row of ``docs``: ``id_col``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id that links lead to. A text with fewer words counts as one
    run; one without words, or NULL, is linked with nothing. A row without id gets no component.
    Rows that share an id stand for one document. Other columns are not read.
    """
    read = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")
    )
    members = checkpointed(
        read.mapInArrow(_signatures(shingle_words, percent), "id long, version long, n long, set long, keys array<long>")
    )
    whole = members.where("n > 0 and id is not null")
    # Documents with equal sets are one set from here on, held by its first document.
    held = whole.groupBy("set").agg(F.min(F.struct("id", "version")).alias("first")).select("set", "first.*")
    keyed = whole.select("set", F.explode("keys").alias("key")).distinct()
    roots = keyed.groupBy("key").agg(F.min("set").alias("root"), F.count("*").alias("n")).where("n > 1")
    meeting = keyed.join(roots, "key").select(F.col("set").alias("a"), F.col("root").alias("b"))
    together = components(meeting)

    texts = checkpointed(
        read.join(together.withColumnRenamed("node", "set").join(held, "set"), ["id", "version"])
        .dropDuplicates(["set"])
    )
    # A root with more sets than a task takes is dealt out in parts, each compared with itself and
    # with the first part.
    split = texts.groupBy("component").agg(F.ceil(F.count("*") / TASK_SETS).alias("parts"))
    dealt = checkpointed(
        texts.select("set", "component").join(split, "component")
        .withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
    )
    also = dealt.where("parts > 1 and part = 0").withColumn(
        "part", F.explode(F.sequence(F.lit(1).cast("long"), F.col("parts") - 1))
    )
    first = dealt.unionByName(also).select("set", F.struct("component", "part").alias("task"))
    links = checkpointed(_linked(first, texts, shingle_words, percent))
    large = dealt.where("parts > 1")
    if not large.isEmpty():
        links = links.unionByName(_link_rest(large, links, texts, shingle_words, percent))
    joined = components(links)

    groups = (
        held.join(joined.withColumnRenamed("node", "set"), "set", "left")
        .withColumn("component", F.coalesce("component", "set"))
    )
    least = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(least, "component").select("set", "component_id")
    return (
        members.withColumn("set", F.when(F.expr("n > 0 and id is not null"), F.col("set")))
        .join(named, "set", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )


def _link_rest(large: DataFrame, links: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The links of large roots that the first comparisons left open.

    Only sets outside the largest group of their root are still compared with all of it.
    """
    groups = checkpointed(
        large.join(components(links).withColumnRenamed("component", "group").withColumnRenamed("node", "set"), "set", "left")
        .withColumn("group", F.coalesce("group", "set"))
    )
    largest = (
        groups.groupBy("component", "group").agg(F.count("*").alias("n"))
        .groupBy("component").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    )
    outside = (
        groups.join(largest, "component").where("group <> largest")
        .withColumn("from", F.pmod(F.xxhash64("set", F.lit(1)), "parts"))
    )
    tasks = outside.groupBy("component", "from").agg(F.first("parts").alias("parts")).select(
        "component", "from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    name = F.struct("component", "from", "part").alias("task")
    dealt = (
        outside.drop("part").join(tasks, ["component", "from"]).select("set", name)
        .unionByName(groups.join(tasks, ["component", "part"]).select("set", name))
        .distinct()
    )
    return _linked(dealt, texts, size, percent)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return near_copies(docs, shingle_words=4, percent=85)
