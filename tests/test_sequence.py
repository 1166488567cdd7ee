"""The ordered-sequence primitive against a brute-force walk, with hot keys split into ranges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pathlens.operators.sequence import assign_splits, neighbours


def build_rows(seed: int = 7):
    """Made-up sessions for the test, random but seeded."""
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows, eid = [], 0
    # Small sessions, one large "robot" session, ties in time, NULL values, a one-row session.
    for key, n in [("a", 3), ("b", 1), ("robot", 60), ("c", 7), ("d", 2)]:
        for _ in range(n):
            eid += 1
            ts = base + dt.timedelta(seconds=rnd.choice([0, 1, 1, 2, 5, 30]) * rnd.randint(0, 40))
            page = rnd.choice(["/", "/pricing", None, "/x", "/x"])
            rows.append((key, eid, ts, page))
    return rows


def brute(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: (r[2], r[1]))
        for i, r in enumerate(rs):
            out[r[1]] = dict(
                pos=i + 1, total=len(rs),
                prev_page=rs[i - 1][3] if i > 0 else None,
                next_page=rs[i + 1][3] if i + 1 < len(rs) else None,
                first_page=rs[0][3], last_page=rs[-1][3],
                any_pricing=any(x[3] == "/pricing" for x in rs),
            )
    return out


@pytest.mark.parametrize("rows_per_split", [1_000_000, 10, 3])
def test_neighbours_match_brute_force(spark, rows_per_split):
    rows = build_rows()
    df = spark.createDataFrame(rows, "sk string, event_id long, event_ts timestamp, page string")
    split = assign_splits(df, "sk", "event_ts", rows_per_split, F.col("event_id"))
    if rows_per_split == 3:
        assert split.where(F.col("_split").isNotNull()).select("sk").distinct().count() == 2
    got = neighbours(
        split, "sk", ["event_ts", "event_id"], prev=["page"], nxt=["page"], edges=["page"],
        flags={"any_pricing": F.col("page") == "/pricing"},
    ).collect()
    expected = brute(rows)
    assert len(got) == len(rows)
    for r in got:
        e = expected[r["event_id"]]
        for k, v in e.items():
            assert r[k] == v, (r["event_id"], k, r[k], v)


@pytest.mark.parametrize("rows_per_split", [1_000_000, 3])
def test_running_values_match_brute_force(spark, rows_per_split):
    from pathlens.operators.sequence import running

    rows = build_rows(11)
    df = spark.createDataFrame(rows, "sk string, event_id long, event_ts timestamp, page string")
    split = assign_splits(df, "sk", "event_ts", rows_per_split, F.col("event_id"))
    got = running(
        split, "sk", ["event_ts", "event_id"],
        sums={"n_pricing": F.when(F.col("page") == "/pricing", 1).otherwise(0)},
        mins={"first_x": F.when(F.col("page") == "/x", F.col("event_id"))},
        lasts={"last_page": F.col("page")},
    ).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    expected = {}
    for rs in by_key.values():
        rs = sorted(rs, key=lambda r: (r[2], r[1]))
        n, first_x, last = 0, None, None
        for r in rs:
            n += r[3] == "/pricing"
            if r[3] == "/x":
                first_x = r[1] if first_x is None else min(first_x, r[1])
            last = r[3] if r[3] is not None else last
            expected[r[1]] = (n, first_x, last)
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_pricing"], r["first_x"], r["last_page"]) == expected[r["event_id"]], r["event_id"]


def test_bursts_are_cut_by_rows(spark):
    start = dt.datetime(2026, 3, 2)
    # 10,000 events of one instant within a quiet day, and some of an unknown number.
    rows = [("bot", k, start + dt.timedelta(hours=12), "/") for k in range(10_000)]
    rows += [("bot", 10**12 + k, start + dt.timedelta(minutes=k), "/x") for k in range(1_400)]
    rows += [("bot", None, start + dt.timedelta(hours=12), "/y")] * 20 + [("calm", k, start, "/") for k in range(500)]
    df = spark.createDataFrame(rows, "sk string, event_id long, event_ts timestamp, page string").repartition(4)
    split = assign_splits(df, "sk", "event_ts", 500, F.col("event_id"))
    ranges = split.groupBy("sk", "_split").agg(
        F.count("*").alias("n"), F.min(F.struct("event_ts", F.coalesce("event_id", F.lit(10**15)))).alias("lo"),
        F.max(F.struct("event_ts", F.coalesce("event_id", F.lit(10**15)))).alias("hi"),
    ).orderBy("_split").collect()
    hot = [r for r in ranges if r["sk"] == "bot"]
    assert [r["_split"] for r in ranges if r["sk"] == "calm"] == [None]
    assert len(hot) == 23 and max(r["n"] for r in hot) <= 550
    assert all(tuple(a["hi"]) < tuple(b["lo"]) for a, b in zip(hot, hot[1:]))
