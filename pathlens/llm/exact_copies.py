"""Exact duplicates found with a two-pass Bloom filter.

Pass one hashes every text into a Bloom filter that remembers which bits were hit more than once.
Pass two tests every text against it: a text whose bits were all hit repeatedly may have a copy,
any other has none. Only the possible copies are shuffled and grouped by their digest.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case; NULL becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    # lower() equals the letter table on pure ASCII and is several times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_words: int = 1 << 20
) -> DataFrame:
    """One row per row of ``docs``, telling which row of each group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; a NULL text equals the empty
    one. The row with the largest id stays (a NULL id counts as the smallest; of rows that share
    the id, one stays). Columns: ``id_col``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``. Other columns of ``docs`` are not read. An empty table gives an empty result.

    ``filter_words`` is the size of the filter in 64-bit words, and so the bound of what is
    broadcast (2**20 words: 8 MB of bits). A filter that is small for the corpus lets more rows
    through to the exact grouping; the result is the same.
    """
    rows = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(fold_ascii(F.col(text_col)), 256).alias("sha"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    h = F.xxhash64("sha")
    rows = rows.select(
        "*",
        F.pmod(h, F.lit(filter_words)).alias("word"),
        F.shiftrightunsigned(h, 52).bitwiseAND(63).cast("int").alias("bit1"),
        F.shiftrightunsigned(h, 58).bitwiseAND(63).cast("int").alias("bit2"),
    )
    hit_again = (
        rows.select("word", F.explode(F.array_distinct(F.array("bit1", "bit2"))).alias("bit"))
        .groupBy("word", "bit")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )
    tested = rows.join(F.broadcast(hit_again), "word", "left").withColumn(
        "maybe", F.coalesce(F.expr("getbit(bits, bit1) + getbit(bits, bit2) = 2"), F.lit(False))
    )
    single = tested.where("not maybe").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha",
    )
    maybe = tested.where("maybe").select("id", "sha", "row")
    groups = maybe.groupBy("sha").agg(
        F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")
    )
    # A join and not a window: Spark splits the partition of a text that fills much of the corpus.
    grouped = maybe.join(groups, "sha").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "sha",
    )
    return single.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256")
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(spark.read.parquet(table_path(source_dir, "documents")))


EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS sha
  FROM documents
)
SELECT doc_id, max(doc_id) OVER (PARTITION BY sha) AS keep_id,
       count(*) OVER (PARTITION BY sha) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY sha) AS kept, sha AS text_sha256
FROM t
"""
