"""Streaming jobs over events that arrive in several files, with a restart in between."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from pathlens.operators import paid as pd
from pathlens.sources.tables import read_table
from pathlens.streaming import paid_upsert, traffic
from pathlens.streaming.streaming_sql import DAILY_TRAFFIC_STREAM_SQL
from tests.compare import diff, rows_of_spark


def arrivals(spark, sf001, folder):
    """Split web_events into files by event_date, late copies of some events in a later file."""
    ev = read_table(spark, sf001, "web_events")
    days = sorted(r[0] for r in ev.select("event_date").distinct().collect())
    half = days[len(days) // 2]
    early = ev.where(F.col("event_date") < half)
    late = ev.where(F.col("event_date") >= half)
    # Re-delivered copies of early events arrive again with the late file.
    redelivered = early.where(F.col("event_id") % 7 == 0)
    return early, late.unionByName(redelivered), folder


def files_under(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_traffic_adds_events_without_rewriting_earlier_ones(spark):
    # Made up for the test: two deliveries of one day, the second with a copy from the first.
    columns = "event_id long, event_date date, event_name string, device_web_hostname string, user_pseudo_id string, ga_session_id long"
    day = date(2026, 3, 1)
    first = [(1, day, "page_view", "a", "v", 5), (2, day, "click", "a", "v", None)]
    second = [first[0], (3, day, "page_view", "a", "w", 5), (4, day, "page_view", None, None, 5)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, work = os.path.join(folder, "in", "*", "*.parquet"), os.path.join(folder, "work")
    spark.createDataFrame(first, columns).write.parquet(os.path.join(folder, "in", "a"))
    traffic.run_daily_traffic(spark, source, work)
    stored = files_under(os.path.join(work, "events"))
    spark.createDataFrame(second, columns).write.parquet(os.path.join(folder, "in", "b"))
    got = {tuple(r) for r in traffic.run_daily_traffic(spark, source, work).collect()}
    assert got == {(day, "a", 3, 2, 2, 2), (day, "(none)", 1, 1, 0, 0)}
    assert stored and stored <= files_under(os.path.join(work, "events"))


def test_paid_sessions_take_all_waiting_files_in_one_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, sf001, "web_events").repartition(4).write.parquet(os.path.join(folder, "in"))
    latest = pd.campaign_latest(read_table(spark, sf001, "campaign_history"))
    source = os.path.join(folder, "in", "*.parquet")
    whole = paid_upsert.run_paid_upsert(spark, source, latest, os.path.join(folder, "whole"))
    assert [f for f in os.listdir(os.path.join(folder, "whole", "checkpoint", "commits")) if f.isdigit()] == ["0"]
    # Smaller batches merge into the same sessions.
    parts = paid_upsert.run_paid_upsert(spark, source, latest, os.path.join(folder, "parts"), files_per_batch=2)
    assert rows_of_spark(whole) and diff(rows_of_spark(whole), rows_of_spark(parts)) is None
