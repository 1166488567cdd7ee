"""From raw documents to shards of a training mix.

Each stage works on what the one before it kept. ``run`` writes every stage's result to the shared
scratch folder and reads it back, so a lost executor costs a re-read of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm.leaks import find_leaks
from pathlens.llm.mixture import mix
from pathlens.llm.near_copies import near_copies
from pathlens.llm.shards import assign_shards
from pathlens.llm.toxicity import held_out, toxicity, train
from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

SHARD_BYTES = 32 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic.

    Each gets a key of its own, ``_row``, by which the next stages drop rows: ids may be NULL or repeated.
    It is stable once the result is written.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    model = train(docs, labels)
    scored = docs.withColumn("_toxicity", toxicity(F.col("text"), model))
    return scored.where("_toxicity.score < 0.5").drop("_toxicity").withColumn("_row", F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by id, of every group that shares 80% of its runs of five words.

    A document without an id stays only where no other of its group has one.
    """
    groups = near_copies(docs, id_col="_row").join(docs.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return docs.join(first, "_row", "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed = docs.select(F.col("_row").alias("doc_id"), "text")
    leaks = find_leaks(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard, at most 32 MiB of text in each."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
