"""Paid-session table maintained incrementally as new event files arrive.

State is one row of flags per site session (click id seen, paid medium seen, LinkedIn paid,
greatest campaign id, greatest paid UTM campaign), partitioned by the day the session started
(its session id is the start time in epoch seconds). Each micro-batch reduces its own events to the
same flags once, merges them into the days it touches and rewrites only those days; new events belong
to recent sessions, so a batch rewrites a few small partitions. Every flag is an OR or a MAX, so copies
of an event and a replayed batch change nothing: a restart from the checkpoint never duplicates or
double-counts a session.
Labels and origins are derived from the merged flags when the table is read, so the campaign
ranking always reflects all sessions so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators import paid as pd
from pathlens.operators.pageviews import site_events
from pathlens.sources.store import scratch_path
from pathlens.sources.tables import read_table, stream_source
from pathlens.streaming.traffic import _exists, _overwrite_partitions, file_stream

# Columns of the state table; day is its partition column.
STATE_SCHEMA = (
    "sk string, has_click_id boolean, _paid boolean, linkedin_paid boolean, cid string, "
    "_ucamp string, day date"
)


def _session_day() -> F.Column:
    """UTC day of the session start, read from the session id part of the session key."""
    started = F.substring_index(F.col("sk"), "|", -1).try_cast("long")
    return F.coalesce(
        F.date_from_unix_date(F.floor(started / F.lit(86400)).cast("int")), F.lit("1970-01-01").cast("date")
    ).alias("day")


def merge_batch(batch: DataFrame, batch_id: int, state_path: str, staging: str, cfg: JourneyConfig) -> None:
    """Fold one micro-batch into the sessions of the days it touches."""
    spark = batch.sparkSession
    flags = pd.session_flags(site_events(batch, cfg, distinct=False), cfg)
    # Sessions without any signal contribute nothing to a merge and are not stored.
    flags = flags.where(
        F.col("has_click_id") | F.col("_paid") | F.col("cid").isNotNull()
    ).select("*", _session_day())

    def staged(rows: DataFrame, name: str) -> DataFrame:
        path = f"{staging}/batch={batch_id}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    merged = staged(flags, "arrived")
    if _exists(spark, state_path):
        # One value a day: as a filter they prune the partitions, so older sessions are not read.
        days = [r.day for r in merged.select("day").distinct().collect()]
        old = spark.read.schema(STATE_SCHEMA).parquet(state_path).where(F.col("day").isin(days))
        stacked = old.unionByName(merged)
        merged = staged(pd.merge_flags(stacked.drop("day")).select("*", _session_day()), "merged")
    _overwrite_partitions(merged, state_path, "day")


def run_paid_upsert(
    spark: SparkSession, source: str, latest: DataFrame, work: str,
    files_per_batch: int | None = None, cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Run the stream over the Parquet files at ``source`` until no input is left.

    Every batch rewrites the days it touches, so by default one batch takes all files that wait.
    """
    state_path, staging = f"{work}/state", f"{work}/staging"
    query = (
        file_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda df, i: merge_batch(df, i, state_path, staging, cfg))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if _exists(spark, state_path):
        state = spark.read.schema(STATE_SCHEMA).parquet(state_path).drop("day")
    else:
        state = spark.createDataFrame([], STATE_SCHEMA).drop("day")
    return pd.label_sessions(state, latest, cfg)


def paid_sessions_upsert(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Paid session table maintained by merging arriving ``web_events`` files by session key."""
    latest = pd.campaign_latest(read_table(spark, source_dir, "campaign_history"), cfg)
    work = scratch_path(spark, "streams/paid_sessions", source_dir)
    return run_paid_upsert(spark, stream_source(source_dir, "web_events"), latest, work, cfg=cfg)
