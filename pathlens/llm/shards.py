"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each document's hash. A bucket that exceeds the byte
limit is split on one more bit, and only such a bucket, until every shard fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

BITS = 62
ID_BITS = 40
ADDED = ("n_bytes", "shard", "shard_depth", "shard_rows", "shard_bytes")


def _hash(id_col: str) -> Column:
    """62 bits: the leading 40 from the id, the rest from the row's position in the input.

    Distinct ids part within the leading bits; rows that repeat one id part after them.
    """
    by_id = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - ID_BITS)
    by_row = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 64 - (BITS - ID_BITS)
    )
    return F.shiftleft(by_id, BITS - ID_BITS).bitwiseOR(by_row)


def _directory(cells: DataFrame, depth: int, above: int, max_bytes: int) -> DataFrame:
    """For each cell of ``depth`` bits the shallowest bucket, below ``above`` bits, that fits.

    ``cells``: ``cell``, ``n``, ``size``. A bucket of one row fits whatever its size. A cell
    without a fitting bucket gets a NULL ``shard_depth``.
    """
    buckets = (
        cells.select("cell", "n", "size", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("d"))
        .groupBy("d", F.expr(f"shiftright(cell, {depth} - d)").alias("prefix"))
        .agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
        .where((F.col("size") <= max_bytes) | (F.col("n") == 1) | (F.col("d") == BITS))
    )
    fits = buckets.select("d", "prefix", F.struct("d", "prefix", "n", "size").alias("bucket"))
    return (
        cells.select("cell", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("d"))
        .withColumn("prefix", F.expr(f"shiftright(cell, {depth} - d)"))
        .join(fits, ["d", "prefix"], "left")
        .groupBy("cell")
        .agg(F.min("bucket").alias("bucket"))
    )


def assign_shards(
    docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the shard of every row, no shard above ``max_bytes`` of UTF-8 text.

    Adds ``n_bytes`` (of the text; NULL counts 0), ``shard`` (the hash prefix as bits, empty when
    one shard holds all), ``shard_depth``, ``shard_rows`` and ``shard_bytes``; columns of ``docs``
    with these names are replaced. A text above the limit gets a shard of its own. Rows that
    repeat an id, or have none, are spread like any others. An empty table gives an empty result.
    """
    # The row travels as one value, so its columns may have any names.
    kept = [docs[c] for c in docs.columns if c not in ADDED]
    docs = docs.select(
        F.struct(*kept).alias("row"), F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes"),
        _hash(id_col).alias("_hash"),
    )
    sizes = checkpointed(docs.select("_hash", "n_bytes"))
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(BITS, max(0, math.ceil(math.log2(max(total, 1) / max_bytes))) + 3)
    above, shard = 0, F.lit(None)
    while True:
        cell = F.shiftright("_hash", BITS - depth)
        cells = sizes.groupBy(cell.alias("cell")).agg(
            F.count("*").alias("n"), F.sum("n_bytes").alias("size")
        )
        directory = checkpointed(_directory(cells, depth, above, max_bytes))
        found = directory.where("bucket is not null").select(
            F.col("cell").alias(f"_cell{depth}"), F.col("bucket").alias(f"_bucket{depth}")
        )
        docs = docs.withColumn(f"_cell{depth}", cell).join(found, f"_cell{depth}", "left")
        shard = F.coalesce(shard, F.col(f"_bucket{depth}")) if above else F.col(f"_bucket{depth}")
        oversized = directory.where("bucket is null").select("cell")
        if depth == BITS or oversized.isEmpty():
            break
        sizes = checkpointed(
            sizes.withColumn("cell", cell).join(oversized, "cell", "left_semi").drop("cell")
        )
        above, depth = depth + 1, min(BITS, depth + 8)
    bits = F.lpad(F.bin(F.col("_shard.prefix")), F.col("_shard.d"), "0")
    return docs.withColumn("_shard", shard).select(
        "row.*", "n_bytes", F.when(F.col("_shard.d") == 0, "").otherwise(bits).alias("shard"),
        F.col("_shard.d").alias("shard_depth"), F.col("_shard.n").alias("shard_rows"), F.col("_shard.size").alias("shard_bytes"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column as one folder, and by rule one file, for each shard."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, source_dir: str, max_bytes: int = 32 << 20) -> DataFrame:
    """The shard of every document, at most 32 MiB of text in each."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return assign_shards(docs.select("doc_id", "text"), max_bytes).drop("text")
