"""Gravity by channel and credit rule, monthly index and source health against cases worked by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from pathlens.operators import traffic
from pathlens.operators.sequence import exact_percentile
from pathlens.plans import builds, markov, reports, site
from pathlens.sources import files


def gravity(walks, kappa=2.0):
    """Gravity of every page from ``(pages, booked)`` walks, by a dense solution."""
    pages = sorted({p for walk, _ in walks for p in walk})
    at = {p: k for k, p in enumerate(pages)}
    steps, booked, out = np.zeros((len(pages),) * 2), np.zeros(len(pages)), np.zeros(len(pages))
    for walk, won in walks:
        for a, b in zip(walk, walk[1:]):
            steps[at[a], at[b]] += 1
        booked[at[walk[-1]]] += won
        for p in walk:
            out[at[p]] += 1
    base = sum(won for _, won in walks) / len(walks)
    x = np.linalg.solve(np.eye(len(pages)) - steps / (out + kappa)[:, None], (booked + kappa * base) / (out + kappa))
    return dict(zip(pages, x))


def test_booking_credit_gravity(spark, sf001):
    leads = {r.lead_id: r for r in spark.read.parquet(f"{sf001}/routed_leads.parquet").collect()}
    journeys = reports.journey_before_submission(spark, sf001).collect()
    booked, last = defaultdict(bool), set()
    for r in journeys:
        won = bool(leads[r.lead_id].booked)
        booked[leads[r.lead_id].user_pseudo_id] |= won
        if won:
            last.add(r.submit_sk)
    walks = {"event": [], "last_session": [], "fate": []}
    for r in site.session_paths(spark, sf001).collect():
        if r.visitor in booked:
            walks["event"].append((r.pages, booked[r.visitor] and r.pages[-1] == "/enterprise-plan"))
            walks["last_session"].append((r.pages, r.sk in last))
            walks["fate"].append((r.pages, booked[r.visitor]))
    want = {rule: gravity(w) for rule, w in walks.items()}
    visits = Counter(p for walk, _ in walks["fate"] for p in walk)
    got = {r.page: r for r in markov.booking_credit_gravity(spark, sf001).collect()}
    assert {p: r.visits for p, r in got.items()} == dict(visits) and any(booked.values())
    for page, r in got.items():
        assert all(r[rule] == pytest.approx(want[rule][page], rel=1e-8, abs=1e-12) for rule in want)
        assert r.last_session <= r.fate + 1e-12


def test_channel_gravity(spark, sf001):
    channels = {r.sk: r.origin for r in site.session_channels(spark, sf001).collect()}
    walks = defaultdict(dict)
    for r in site.load_site(spark, sf001).walk.collect():
        walks[r.sk][r.pos] = (r.node, r.booked)
    per = defaultdict(list)
    for sk, steps in walks.items():
        ordered = [steps[k] for k in sorted(steps)]
        per[channels[sk]].append(([node for node, _ in ordered], ordered[0][1]))
    rows = markov.channel_gravity(spark, sf001).collect()
    got = {(r.channel, r.page): r for r in rows if r.chain_id == "site/all/reach"}
    want = {(c, p): g for c, own in per.items() for p, g in gravity(own).items()}
    assert set(got) == set(want)
    assert all(got[k].gravity == pytest.approx(g, rel=1e-8, abs=1e-12) for k, g in want.items())
    whole = {(r.chain_id, r.page): r.gravity for r in markov.page_gravity(spark, sf001).collect()}
    assert all(r.overall == pytest.approx(whole[r.chain_id, r.page]) for r in rows)
    visits = Counter()
    for r in rows:
        visits[r.chain_id, r.page] += r.visits
    known = {(r.chain_id, r.page): r.visits for r in markov.load_chains(spark, sf001).visits.collect()}
    assert visits == known
    silent = {(r.chain_id, r.channel) for r in rows if r.beta == 0}
    assert all(r.gravity == 0 for r in rows if (r.chain_id, r.channel) in silent)


def test_monthly_index(spark):
    day = lambda month, d=3: dt.datetime(2026, month, d, 12, tzinfo=dt.timezone.utc)
    views = spark.createDataFrame([(day(3), "v"), (day(3, 9), "v"), (day(3), "w"), (day(5), "v")], "event_ts timestamp, user_pseudo_id string")
    signups = spark.createDataFrame([(day(2),), (day(3),), (None,)], "created_at timestamp")
    leads = spark.createDataFrame([(day(3), None), (day(4), True), (day(6), False)], "submitted_at timestamp, booked boolean")
    rows = sorted(tuple(r) for r in traffic.monthly_index(views, signups, leads).collect())
    assert rows == [
        (dt.date(2026, 2, 1), None, 1, None, None, None), (dt.date(2026, 3, 1), 2, 1, 0, 500.0, 0.0),
        (dt.date(2026, 4, 1), 0, None, 1, None, None), (dt.date(2026, 5, 1), 1, None, 0, None, 0.0),
        (dt.date(2026, 6, 1), None, None, 0, None, None),
    ]
    assert traffic.monthly_index(views.limit(0), signups.limit(0), leads.limit(0)).count() == 0


def test_source_health(spark, data_root):
    fresh = spark.createDataFrame(
        [("web_events", 9, 0, False), ("a", 9, 1, True), ("b", 9, 2, False), ("c", 9, 8, False), ("d", 0, None, False)],
        "source string, rows long, lag_days int, at_cap boolean",
    ).selectExpr("*", "date'2026-04-12' AS last_date")
    capture = spark.createDataFrame([(0.5, 1.0, 0.0)], "session_id_rate double, visitor_id_rate double, utm_rate double")
    runs = spark.createDataFrame([("a", dt.datetime(2026, 4, 12))], "source string, last_run timestamp")
    rows = {r.source: r for r in traffic.source_health(fresh, capture, runs).collect()}
    assert {k: r.status for k, r in rows.items()} == {"web_events": "green", "a": "amber", "b": "amber", "c": "red", "d": "red"}
    assert rows["web_events"].session_id_rate == 0.5 and rows["b"].utm_rate is None and rows["a"].last_run and not rows["b"].last_run
    source = os.path.join(data_root, "sf0.001")
    built = builds.export_build(spark, source).first()["built_at"]
    assert {r.source: r.last_run for r in reports.source_health(spark, source).collect()}["visitor_exports"] == built


def test_recent_capture_counts_events_once(spark):
    kind = "event_id long, event_ts timestamp, event_name string, device_web_hostname string, ga_session_id long, user_pseudo_id string, param_source string, param_medium string, param_campaign string"
    last = dt.datetime(2026, 4, 12, 23, tzinfo=dt.timezone.utc)
    view = lambda k, days, session, utm, name="page_view": (k, last - dt.timedelta(days=days), name, "www.example.com", session, "v", "", utm, None)
    rows = [view(1, 0, 5, "x")] * 3 + [view(2, 6, None, ""), view(3, 7, None, None), view(4, 0, None, None, "click")]
    got = traffic.recent_capture(spark.createDataFrame(rows, kind), dt.date(2026, 4, 12)).first()
    assert tuple(got) == (0.5, 1.0, 0.5)


def test_exact_percentile(spark):
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 101, 1000):
        values = rng.choice([0.5, 1.25, *rng.random(50)], n)
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(3)
        for share in (0.5, 0.75):
            want = float(np.percentile(values, 100 * share)) if n else None
            assert exact_percentile(df, "x", share) == (pytest.approx(want) if n else None)


def test_files_of_one_layout_are_read_together(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for k in range(12):
        # Made-up lead lines, in two column orders.
        names = ("email", "status", "heard_about") if k % 3 else ("status", "email", "heard_about")
        values = {"status": "Booked", "email": f"{k}@x.example", "heard_about": "x"}
        paths.append(f"{folder}/{k:02d} é.csv")
        with open(paths[-1], "w", encoding="utf-8") as f:
            f.write("﻿" + ",".join(names) + "\n" + "".join(",".join(values[n] for n in names) + "\n" for _ in range(3)))
    leads = files.read_leads_csv(spark, paths)
    assert leads._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 2
    rows = leads.orderBy("line_no").collect()
    assert [r.email for r in rows] == [f"{k}@x.example" for k in range(12) for _ in range(3)]
    assert {r.status for r in rows} == {"Booked"} and len({r.line_no for r in rows}) == 36
