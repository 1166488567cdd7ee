"""Hand-worked sessions through the four funnels.

H = '/', P = '/pricing', G = the gate, C = the confirmation page. The rows are made up for the
test: one visitor per session, timestamps one minute apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pathlens.config import DEFAULT
from pathlens.operators import exports as ex
from pathlens.operators import funnel as fn
from pathlens.operators import leads as ld
from pathlens.operators import paid as pd
from pathlens.operators import site as so

H, P, G, C = "/", "/pricing", "/enterprise-plan", "/thank-you-demo-call"
SESSIONS = {
    "s1": [H, H, P, G],
    "s2": [H, G, P],
    "s3": [H, G, C, P],
    "s4": [C, H],
    "s5": [H, P, H, P, H, P],
    "s6": [H, P, H, P, H, P, G],
    "s7": [H, P, H, P, H, P, G, C],
}
T0 = dt.datetime(2026, 3, 3, 10, 0, 0)


def pageviews(spark, sessions=SESSIONS):
    rows, eid = [], 0
    for sk, pages in sessions.items():
        for i, p in enumerate(pages):
            eid += 1
            rows.append((eid, sk, "v" + sk, 1, T0 + dt.timedelta(minutes=i), T0.date(), p))
    schema = "event_id long, sk string, user_pseudo_id string, ga_session_id long, event_ts timestamp, event_date date, path string"
    return spark.createDataFrame(rows, schema)


def ends(funnel):
    return {
        (r["c"], r["src"], r["dst"], r["truncated"]): r["n"]
        for r in funnel.where(F.col("kind") == "end").collect()
    }


def test_site_funnel_ends(spark):
    pv = pageviews(spark)
    channels = pv.select("sk").distinct().withColumn("origin", F.lit("direct / untagged"))
    f = so.site_funnel(pv, channels)
    fn.check_conservation(f, "site")
    e = ends(f)
    assert e[(3, G, "booked", False)] == 1                 # H H P G
    assert e[(3, P, "exit", False)] == 1                   # H G P
    assert e[(4, P, "exit", False)] == 1                   # H G C P
    assert e[(2, "homepage", "exit", False)] == 1          # C H
    assert e[(6, P, "exit", False)] == 1                   # six steps
    assert e[(6, P, "booked", True)] == 1                  # ends on the gate after step 6
    assert e[(6, P, "exit", True)] == 1                    # ends on the confirmation
    bal = fn.balance(f).collect()
    assert all(r["balanced"] for r in bal)
    assert not f.where((F.col("kind") == "flow") & (F.col("c") >= 6)).count()


def test_paid_funnel_ends(spark):
    pv = pd.mark_confirmation(pageviews(spark).withColumn("origin", F.lit("campaign a")))
    f = pd.paid_funnel(pv, False, DEFAULT)
    fn.check_conservation(f, "paid")
    e = ends(f)
    assert e[(3, G, "exit", False)] == 1                   # H H P G: no confirmation
    assert e[(2, G, "booked", False)] == 1                 # H G C P: cut at C
    assert e[(6, P, "exit", True)] == 1                    # H P H P H P G
    assert e[(6, P, "booked", True)] == 1                  # ... G C
    origins = f.where(F.col("kind") == "origin").agg(F.sum("n")).first()[0]
    assert origins == len(SESSIONS) - 1                    # C H is confirmation-only
    reach = pd.form_reach(pv, DEFAULT).first()
    assert reach["confirmation_only"] == 1 and reach["submitted"] == 3


def test_export_funnel_ends(spark):
    rows = []
    for sk, pages in SESSIONS.items():
        urls = ", ".join("https://www.example.com" + p for p in pages)
        rows.append((sk, "Co", "X", "a", "b", len(pages), urls, "utm_source=google"))
    # A visit on other hosts only is excluded.
    rows.append(("s9", "Co", "X", "a", "b", 1, "https://dashboard.example.com/x,https://docs.example.com", ""))
    schema = "visit_ref string, company_name string, country string, first_seen string, last_seen string, page_count long, pages_viewed string, utm_params string"
    recs = ex.dedupe_exports(spark.createDataFrame(rows + rows[:2], schema))
    assert recs.agg(F.sum(F.col("copies") - 1)).first()[0] == 2
    sessions = ex.export_sessions(recs)
    assert sessions.where("excluded").count() == 1
    f = ex.export_funnel(sessions)
    fn.check_conservation(f, "export")
    e = ends(f)
    assert e[(2, G, "booked", False)] == 1                 # H G C P, cut, confirmed
    assert e[(0, "google organic", "booked", False)] == 1  # starts on C
    assert e[(6, P, "booked", True)] == 1                  # long, ends on the gate
    assert e[(6, P, "booked", False)] == 1                 # long and confirmed


def test_lead_funnel_app_runs(spark):
    app = "dashboard.example.com/home"
    # app P app P app: app origin, one interior hop, app outcome; then a docs-only session.
    rows = [
        (1, "a@x.example", "1", T0, app, 0), (2, "a@x.example", "1", T0 + dt.timedelta(minutes=1), P, 0),
        (3, "a@x.example", "1", T0 + dt.timedelta(minutes=2), app, 0),
        (4, "a@x.example", "1", T0 + dt.timedelta(minutes=3), P, 0),
        (5, "a@x.example", "1", T0 + dt.timedelta(minutes=4), app, 0),
        (6, "b@x.example", "2", T0, app, 0), (7, "b@x.example", "2", T0 + dt.timedelta(minutes=1), "docs.example.com/a", 0),
    ]
    pages = spark.createDataFrame(rows, "line_no long, email string, session string, ts timestamp, page string, dwell long")
    pages = pages.withColumn("prop", F.when(F.col("page").startswith("dashboard."), "dashboard")
                             .when(F.col("page").startswith("docs."), "docs").otherwise("www"))
    leads = spark.createDataFrame([("a@x.example", True, "google", 1)], "email string, booked boolean, origin string, line_no long")
    walk = ld.lead_walk(pages, leads)
    f, hops = ld.lead_funnel(walk)
    assert hops.first()["app_hops_elided"] == 1
    e = ends(f)
    assert e == {(2, P, "app", False): 1}
    o = f.where(F.col("kind") == "origin").first()
    assert o["src"] == ld.APP_ORIGIN
    assert {r["reason"]: r["n"] for r in ld.inclusion(walk).collect()} == {"included": 1, "docs, no site": 1}


def test_dropped_page_between_repeats_is_one_step(spark):
    from pathlens.operators.pageviews import site_pageviews
    from pathlens.sources.schemas import WEB_EVENTS

    # Made-up raw events: P, /careers, P in one session, with a locale prefix and a re-delivered copy.
    rows = [
        (1, "v1", 1, T0, T0.date(), "page_view", "www.example.com", "/pricing/", None, None, None, None, None, None),
        (2, "v1", 1, T0 + dt.timedelta(minutes=1), T0.date(), "page_view", "www.example.com", "/careers", None, None, None, None, None, None),
        (3, "v1", 1, T0 + dt.timedelta(minutes=2), T0.date(), "page_view", "www.example.com", "/es/pricing", None, None, None, None, None, None),
        (3, "v1", 1, T0 + dt.timedelta(minutes=2), T0.date(), "page_view", "www.example.com", "/es/pricing", None, None, None, None, None, None),
    ]
    ev = spark.createDataFrame(rows, WEB_EVENTS)
    pv = site_pageviews(ev)
    assert sorted(r["path"] for r in pv.collect()) == [P, P]
    channels = pv.select("sk").distinct().withColumn("origin", F.lit("direct / untagged"))
    e = ends(so.site_funnel(pv, channels))
    assert e == {(1, P, "exit", False): 1}


def test_funnel_leaks_law_with_filters(spark, sf001):
    from pathlens.plans import site

    leaks = site.funnel_leaks(spark, sf001, first_date="2026-03-09", last_date="2026-04-05",
                              origins=["google organic", "direct / untagged"])
    rows = leaks.collect()
    assert rows
    by_c = {}
    for r in rows:
        s, x = by_c.get(r["c"], (0, 0))
        by_c[r["c"]] = (s + r["sessions"], x + r["exits"])
        assert abs(r["exit_rate"] - r["exits"] / r["sessions"]) < 1e-12
    # Sessions at step c+1 are those at step c minus every session that ended at c, so at most
    # those at c minus the exits at c; the filters only remove sessions.
    full = site.funnel_leaks(spark, sf001)
    assert sum(r["sessions"] for r in full.where("c = 1").collect()) >= by_c[1][0]
    for c in range(1, 6):
        if c + 1 in by_c:
            assert by_c[c + 1][0] <= by_c[c][0] - by_c[c][1]
