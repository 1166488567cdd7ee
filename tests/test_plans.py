"""Physical plans: filters reach the Parquet scan and only the needed columns are read."""

from __future__ import annotations

import os
import tempfile

from pathlens.operators import pageviews as pvs
from pathlens.operators import traffic
from pathlens.plans import site
from pathlens.sources.tables import read_table


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    # Show the scan's filter and column lists in full instead of cut at 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_pageview_scan_is_pushed_down_and_pruned(spark, sf001):
    plan = plan_text(pvs.site_pageviews(read_table(spark, sf001, "web_events")))
    assert "PushedFilters: [" in plan
    for pushed in ("EqualTo(event_name,page_view)", "EqualTo(device_web_hostname,www.example.com)",
                   "IsNotNull(user_pseudo_id)", "IsNotNull(ga_session_id)", "IsNotNull(page_path)"):
        assert pushed in plan, pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("gclid", "param_source", "param_medium", "param_campaign", "gad_campaign_id"):
        assert unused not in read_schema, unused


def test_first_touch_reads_only_its_columns(spark, sf001):
    plan = plan_text(pvs.session_channels(read_table(spark, sf001, "web_events")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "page_path" not in read_schema and "param_medium" not in read_schema
    assert "EqualTo(device_web_hostname,www.example.com)" in plan


def test_site_build_reads_the_events_twice(spark, data_root, monkeypatch):
    from pathlens.operators import pageviews, sessions
    from pathlens.plans import builds, site

    source, reads = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    read_table(spark, os.path.join(data_root, "sf0.001"), "web_events").write.parquet(f"{source}/web_events.parquet")
    for module, name in ((pageviews, "site_views"), (site, "site_sessions")):
        build = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, build=build: reads.append(build) or build(*a))
    assert sessions.site_sessions and builds.site_build(spark, source).count() == 1
    assert len(reads) == 2
    for table in ("pageviews", "collapsed", "walk", "channels"):
        assert "web_events" not in plan_text(getattr(site.load_site(spark, source), table))


def test_walk_and_collapsed_steps_come_from_one_pass(spark, data_root):
    from pathlens.operators.site import collapsed_site_steps

    inputs = site.load_site(spark, os.path.join(data_root, "sf0.001"))
    assert set(inputs.collapsed.inputFiles()) == set(inputs.walk.inputFiles())
    rows = ["event_id", "sk", "event_ts", "event_date", "path"]
    got, expected = inputs.collapsed.select(rows), collapsed_site_steps(inputs.pageviews).select(rows)
    assert 0 < got.count() < inputs.walk.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_distinct_counts_do_not_repeat_events(spark, sf001):
    plan = plan_text(traffic.traffic_totals(read_table(spark, sf001, "web_events")))
    assert "Expand" not in plan
    assert "Expand" not in plan_text(site.load_site(spark, sf001).meta())
