"""Column functions on hand-picked values, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pathlens.functions.campaigns import clean_campaign
from pathlens.functions.channels import event_channel, observed_channel, reported_origin, utm_origin
from pathlens.functions.paths import canonical_path, content_group, mask_agent_ids, property_of, section
from pathlens.functions.text import first_digits, parse_utc, strip_ws, utc_date, utc_week


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_canonical_path(spark):
    cases = {
        "/es/pricing/": "/pricing", "/ar": "/", "": "/", "/espanol": "/espanol", "/fr/x": "/fr/x",
        "/es/de/x": "/de/x", "/": "/", "/pricing/": "/pricing", "/ES/pricing": "/ES/pricing",
        "/de/": "/", "//": "/",
    }
    got = one_col(spark, list(cases), canonical_path)
    assert got == list(cases.values())
    assert one_col(spark, [None], canonical_path) == [None]


def test_content_group_and_section(spark):
    assert one_col(spark, ["/features", "/customers", "/blog/x", "/", "/careers/x"], content_group) == [
        "landing", "other", "blog", "core", "careers",
    ]
    assert one_col(spark, ["/features", "/customers", "/features/x", "/ai-agents"], section) == [
        "(other pages)", "(other customers)", "(other features)", "(other solutions)",
    ]


def test_mask_agent_ids_and_property(spark):
    pages = [
        "dashboard.example.com/agents/agent_0af", "dashboard.example.com/agents/agent_0af/edit",
        "dashboard.example.com/agents/agent_0AF", "dashboard.example.com/agents/agent_0af/",
    ]
    assert one_col(spark, pages, mask_agent_ids) == [
        "dashboard.example.com/agents/:agent", pages[1], pages[2], pages[3],
    ]
    assert one_col(spark, ["dashboard.example.com/x", "docs.example.com/y", "/pricing"], property_of) == [
        "dashboard", "docs", "www",
    ]


def test_event_channel(spark):
    rows = [
        ("abc", "chatgpt.com", None, "google ads"),
        (None, "(none)", None, "direct / untagged"),
        ("", "(Direct)", None, "other referral"),
        (None, "", "Google", "google organic"),
        (None, None, None, "direct / untagged"),
        (None, "LinkedIn.com", None, "linkedin"),
        (None, "", "", "direct / untagged"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "g string, s string, f string")
    got = [r[0] for r in df.select(event_channel("g", "s", "f")).collect()]
    assert got == [r[3] for r in rows]


def test_utm_origin_and_observed(spark):
    cases = {
        "?": "untagged / direct", "": "untagged / direct",
        "utm_source=AdWords&x=1": "google ads", "utm_medium=cpc": "other tagged",
        "  ??utm_source=google_news ": "google organic", "utm_source=brevo,x": "email",
        "utm_source=my%20linkedin": "linkedin",
    }
    assert one_col(spark, list(cases), utm_origin) == list(cases.values())
    assert one_col(spark, [None, " AdWords ", "sendinblue", "x"], observed_channel) == [
        "untagged / direct", "google ads", "email", "other tagged",
    ]
    assert one_col(spark, [" google_search", "Chatgpt", None, "recommendation"], reported_origin) == [
        "google", "other / unlisted", "other / unlisted", "recommendation",
    ]


def test_clean_campaign(spark):
    cases = {
        "Kestrel | Search - Brand | 27 March 2026": "Search - Brand",
        "Kestrel | Brand - Two Words | 27 July 2026": "Brand - Two Words",
        "Kestrel|Search - X|3 Mar 2026": "Kestrel|Search - X|3 Mar 2026",
        "Kestrel | Video | March 2026": "Video",
        "Display | 1 Jan 2026 | March 2026": "Display | 1 Jan 2026",
        "Plain": "Plain",
    }
    assert one_col(spark, list(cases), clean_campaign) == list(cases.values())


def test_text_helpers(spark):
    assert one_col(spark, ["\t a b \n", "", None], strip_ws) == ["a b", "", None]
    assert [None if x is None else int(x) for x in one_col(spark, ["1,000+", "2-5k", "about 200", "n/a"], first_digits)] == [
        1, 2, 200, None,
    ]
    df = spark.createDataFrame([("2025-11-01T23:30:00",), ("bad",)], "s string")
    got = df.select(utc_date(parse_utc("s")).alias("d"), utc_week(parse_utc("s")).alias("w")).collect()
    assert str(got[0]["d"]) == "2025-11-01" and str(got[0]["w"]) == "2025-10-27"
    assert got[1]["d"] is None


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_utc_dates_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2026-03-08T23:59:59",)], "s string")
        r = df.select(utc_date(parse_utc("s")).alias("d"), utc_week(parse_utc("s")).alias("w")).first()
        assert str(r["d"]) == "2026-03-08" and str(r["w"]) == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
