"""Daily traffic counts kept current while analytics events arrive as a stream.

Each micro-batch is added to an event table partitioned by ``event_date``, which is never rewritten,
and the counts of the dates it touches are recomputed. Copies of an event count once, whether it was
delivered again or its batch was replayed after a failure: with the stream's checkpoint this makes the
job exactly-once without keeping event ids in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.sources.schemas import WEB_EVENTS
from pathlens.sources.store import scratch_path
from pathlens.sources.tables import stream_source

EVENT_COLUMNS = ("event_id", "event_date", "device_web_hostname", "user_pseudo_id", "ga_session_id", "event_name")
# Schema of the event table; event_date is its partition column.
EVENTS_SCHEMA = (
    "event_id bigint, device_web_hostname string, user_pseudo_id string, ga_session_id bigint, event_name string, "
    "event_date date"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _overwrite_partitions(df: DataFrame, path: str, by: str) -> None:
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(by).parquet(path)
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Per (event_date, host): events, pageviews, distinct visitors and distinct sessions.

    Copies of an event count once. Only ids are compared event by event; visitors are counted from
    sessions, which are far fewer.
    """
    day = ["event_date", "host"]
    hosted = events.withColumn("host", F.coalesce(F.col("device_web_hostname"), F.lit("(none)")))
    once = hosted.select(*day, "event_id", (F.col("event_name") == "page_view").alias("view")).distinct()
    counted = once.groupBy(*day).agg(F.count(F.lit(1)).alias("events"), F.count_if("view").alias("pageviews"))
    known = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    sessions = hosted.select(*day, "user_pseudo_id", "ga_session_id").distinct()
    visitors = sessions.groupBy(*day, "user_pseudo_id").agg(F.count_if(known).alias("sessions"))
    people = visitors.groupBy(*day).agg(F.count("user_pseudo_id").alias("visitors"), F.sum("sessions").alias("sessions"))
    # Two rows for each day and host.
    return counted.unionByName(people, allowMissingColumns=True).groupBy(*day).agg(
        *[F.sum(c).alias(c) for c in ("events", "pageviews", "visitors", "sessions")]
    )


def merge_batch(batch: DataFrame, events_path: str, result_path: str) -> None:
    """Add one micro-batch to the event table and refresh the counts of the dates it touches."""
    batch.select(*EVENT_COLUMNS).write.mode("append").partitionBy("event_date").parquet(events_path)
    # One value a day: as a filter they prune the partitions, so the history is not read.
    days = [r.event_date for r in batch.select("event_date").distinct().collect()]
    touched = F.col("event_date").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("event_date").isNull()
    stored = batch.sparkSession.read.schema(EVENTS_SCHEMA).parquet(events_path).where(touched)
    _overwrite_partitions(daily_counts(stored), result_path, "event_date")


def file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Events of the Parquet files at ``source`` as a stream.

    A batch takes all files that wait, or ``files_per_batch`` of them at most.
    """
    reader = spark.readStream.schema(WEB_EVENTS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_daily_traffic(
    spark: SparkSession,
    source: str,
    work: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream over the Parquet files at ``source`` until no input is left.

    ``work`` holds the stream checkpoint, the event table and the result table. Restarting with the
    same ``work`` resumes from the checkpoint. Every batch counts the dates it touches anew, so by
    default one batch takes all files that wait.
    """
    events_path, result_path = f"{work}/events", f"{work}/daily_traffic"
    query = (
        file_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda df, _: merge_batch(df, events_path, result_path))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_traffic(spark, result_path)


# Columns of the result table; event_date is its partition column.
DAILY_TRAFFIC_SCHEMA = (
    "host string, events bigint, pageviews bigint, visitors bigint, sessions bigint, event_date date"
)


def read_daily_traffic(spark: SparkSession, result_path: str) -> DataFrame:
    """The result table; empty (not missing) before any event has arrived."""
    if _exists(spark, result_path):
        df = spark.read.schema(DAILY_TRAFFIC_SCHEMA).parquet(result_path)
    else:
        df = spark.createDataFrame([], DAILY_TRAFFIC_SCHEMA)
    return df.select("event_date", "host", "events", "pageviews", "visitors", "sessions")


def daily_traffic_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and host traffic counts, kept current as ``web_events`` arrives as a stream."""
    work = scratch_path(spark, "streams/daily_traffic", source_dir)
    return run_daily_traffic(spark, stream_source(source_dir, "web_events"), work)
