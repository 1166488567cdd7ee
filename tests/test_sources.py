"""Readers of raw export files and of published payloads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pathlens.functions.paths import display_label
from pathlens.operators.exports import dedupe_exports
from pathlens.operators.leads import read_leads
from pathlens.operators.payload import latest_payloads, redact_identifiers
from pathlens.sources import files


def write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_export_files_bind_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export rows: one record appears in both files, with the columns reordered.
    a = os.path.join(folder, "a.csv")
    b = os.path.join(folder, "b.csv")
    write_text(a, "﻿Visit Ref;Company Name;Country;First Seen;Last Seen;Page Count;Pages Viewed;UTM Params\n"
                  "v1;Co;X;2026-03-02T10:00:00;2026-03-02T10:05:00;2;https://www.example.com/,https://www.example.com/pricing;utm_source=google\n")
    write_text(b, "﻿Pages Viewed;UTM Params;Visit Ref;Company Name;Country;First Seen;Last Seen;Page Count\n"
                  "https://www.example.com/,https://www.example.com/pricing;utm_source=google;v1;Co;X;2026-03-02T10:00:00;2026-03-02T10:05:00;2\n"
                  "https://www.example.com/blog;;v2;Other;Y;2026-03-03T10:00:00;2026-03-03T10:01:00;1\n")
    assert files.expand_paths(spark, os.path.join(folder, "*.csv")) == ["file:" + a, "file:" + b]
    rows = files.read_visitor_exports_csv(spark, files.expand_paths(spark, os.path.join(folder, "*.csv")))
    assert rows.count() == 3
    recs = dedupe_exports(rows).collect()
    assert len(recs) == 2
    assert {r["visit_ref"]: r["copies"] for r in recs} == {"v1": 2, "v2": 1}
    assert {r["visit_ref"]: r["page_count"] for r in recs} == {"v1": 2, "v2": 1}


def test_lead_file_keeps_latest_line(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "leads.csv")
    # Made-up lead lines: the same e-mail twice in different case, a blank e-mail.
    write_text(path, '﻿status,email,heard_about\n"Not Scheduled",A@X.example ,google_search\n'
                     '"Meeting Scheduled ",a@x.example,chatgpt\n"Cancelled",   ,recommendation\n')
    leads = read_leads(files.read_leads_csv(spark, [path])).collect()
    assert len(leads) == 1
    assert leads[0]["email"] == "a@x.example" and leads[0]["booked"] and leads[0]["origin"] == "chatgpt"


def test_latest_payloads_fall_back_per_key(spark):
    good = '{"funnel":[{"kind":"end","c":1,"src":"/","dst":"booked","n":2},{"kind":"end","c":1,"src":"/","dst":"exit","n":3}]}'
    rows = [("a", 1, "{}"), ("a", 2, good), ("b", 1, good[:-1]), ("c", 1, '{"funnel":7}'), ("d", 1, '{"funnel":[]}')]
    published = spark.createDataFrame(rows, "key string, t int, payload string").selectExpr(
        "key", "timestamp_seconds(t) AS built_at", "payload"
    )
    got = {r["key"]: r for r in latest_payloads(published, "abcde", {"b": good}).collect()}
    assert {k: (r["live"], r["included"], r["successes"]) for k, r in got.items()} == {
        "a": (True, 5, 2), "b": (False, 5, 2), "c": (False, None, None), "d": (True, 0, 0), "e": (False, None, None),
    }
    assert got["a"]["payload"] == good and got["b"]["built_at"] is None and got["c"]["payload"] is None


def test_redaction_keeps_the_rest_of_a_page(spark):
    # Made-up pages that hold identifiers.
    pages = {
        "/agents/agent_0A1b2C3d/edit": "/agents/:agent/edit", "/invite/a@b.co?x=1": "/invite/:email?x=1", "/@": "/:email",
    }
    df = spark.createDataFrame([(p,) for p in pages], "p string")
    assert [r[0] for r in df.select(redact_identifiers(F.col("p"))).collect()] == list(pages.values())


def test_display_label(spark):
    df = spark.createDataFrame([("/",), ("dashboard.example.com/agents/:agent",), ("/pricing",)], "p string")
    assert [r[0] for r in df.select(display_label("p")).collect()] == ["homepage", "app/agents/:agent", "/pricing"]
