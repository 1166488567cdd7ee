"""Queries against their reference SQL, on the small odd tables and at sf0.01."""

from __future__ import annotations

import os

import pytest

from pathlens.plans import  lead, lead_sql, reports, reports_sql, site
from tests.compare import diff, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_site_top_pages(spark, sf001, duck_sf001):
    from pathlens.plans.site_sql import SITE_TOP_PAGES_SQL

    problem = diff(rows_of_spark(site.site_top_pages(spark, sf001)), rows_of_duck(duck_sf001, SITE_TOP_PAGES_SQL))
    assert problem is None, problem


def test_site_visitors_approx_within_five_percent(spark, sf001, duck_sf001):
    from pathlens.plans.site_sql import SITE_VISITORS_EXACT_SQL

    got = {r["event_date"]: r for r in reports.site_visitors_approx(spark, sf001).collect()}
    exact = duck_sf001.execute(SITE_VISITORS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for day, visitors, sessions, pageviews in exact:
        r = got[day]
        assert abs(r["visitors"] - visitors) <= 0.05 * visitors
        assert abs(r["sessions"] - sessions) <= 0.05 * sessions
        assert r["pageviews"] == pageviews


def test_site_visitors_approx_keeps_sketches_per_day_only(spark, sf001):
    plan = reports.site_visitors_approx(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    sketching = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    keys = [line.split("keys=[")[1].split("], functions=")[0] for line in sketching]
    assert keys and all(k.startswith("event_date") and "," not in k for k in keys)


def test_dates_do_not_depend_on_session_zone(spark, sf001, duck_sf001):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        for fn, sql in [
            (reports.journey_coverage, reports_sql.JOURNEY_COVERAGE_SQL),
            (reports.weekly_leads, reports_sql.WEEKLY_LEADS_SQL),
            (reports.new_paying_accounts, reports_sql.NEW_PAYING_ACCOUNTS_SQL),
            (lead.lead_meta, lead_sql.LEAD_META_SQL),
        ]:
            problem = diff(rows_of_spark(fn(spark, sf001)), rows_of_duck(duck_sf001, sql))
            assert problem is None, (fn.__name__, problem)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_over_week_by_channel_adds_up(spark, sf001):
    from pyspark.sql import functions as F

    total = reports.week_over_week(spark, sf001).where("metric <> 'chatgpt_sessions'")
    split = reports.week_over_week_by_channel(spark, sf001)
    summed = split.groupBy("metric", "week").agg(F.sum("value").alias("value"))
    a = {(r["metric"], r["week"]): r["value"] for r in total.collect()}
    b = {(r["metric"], r["week"]): r["value"] for r in summed.collect()}
    assert a == b
    assert split.select("channel").distinct().count() > 2
