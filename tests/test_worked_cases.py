"""Every report over one small set of tables whose results were worked out by hand.

All visitors, leads, companies and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pathlens.plans import builds, funnels, lead, markov, paid, reports, site
from pathlens.sources.schemas import TABLES
from tests.test_journey_reports import gravity

GATE, THANKS, APP = "/enterprise-plan", "/thank-you-demo-call", "dashboard.example.com"
DOCS = "docs.example.com/a@b.example"


def at(day: int, hour: int = 10, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)


def views(first_id: int, visitor: str, pages: list[str], gclid=None, cid=None, source=None, medium=None):
    """A session's pageviews; its first event carries the tags."""
    for k, page in enumerate(pages):
        tags = (gclid, cid, source, medium) if k == 0 else (None,) * 4
        yield (
            first_id + k, visitor, first_id, at(2, 10, k), dt.date(2026, 3, 2), "page_view", "www.example.com", page,
            *tags, None, None,
        )


ROWS = {
    "web_events": [
        *views(10, "v1", ["/", "/pricing", GATE], gclid="g", cid="7"),
        *views(20, "v2", ["/", "/", "/blog/a"], source="ChatGPT.com"),
        *views(30, "v3", ["/pricing"]),
        *views(40, "v4", [GATE, THANKS], source="linkedin", medium="CPC"),
        (50, None, None, at(3), dt.date(2026, 3, 3), "click", *[None] * 8),
    ],
    "campaign_history": [(7, "Kestrel | Search | 3 March 2026", at(1)), (8, "Kestrel | Idle", at(1))],
    "campaign_stats": [
        (7, dt.date(2026, 3, 2), "s", 2_000_000, 4, 9), (8, dt.date(2026, 3, 2), "s", 0, 5, 9), (9, dt.date(2026, 3, 2), "s", 0, 0, 9),
    ],
    "leads": [(1, "a@x.example", "Meeting Scheduled", "google_search"), (2, "b@x.example", "No Show", "chatgpt")],
    "journey_pages": [
        (k, email, session, f"2026-03-02T10:00:{k:02d}", page, "1") for k, (email, session, page) in enumerate([
            ("a@x.example", "s1", "/"), ("a@x.example", "s1", GATE), ("a@x.example", "s2", f"{APP}/x"),
            ("b@x.example", "t1", "/"), ("b@x.example", "t1", f"{APP}/y"), ("b@x.example", "t2", DOCS),
            ("b@x.example", "t3", f"{APP}/y"), ("b@x.example", "t3", "/"),
        ])
    ],
    "visitor_exports": [],
    "routed_leads": [
        (1, "v1", 10, at(2, 12), True, False, None, "Enterprise ", None, "google_search", "AdWords", "Retail", "1,000+", "/"),
        (2, "v2", None, at(9), False, True, True, "unknown", None, "chatgpt", None, None, "2-5k", "/es/x"),
        (3, None, 11, at(15), None, None, None, "partner", "enterprise", None, "newsletter", None, "about 200", None),
        (4, None, 12, at(15), True, True, None, None, " Enterprise", "other", "google", None, "about 200", "/"),
    ],
    "meetings": [
        (1, 1, at(10), True, "Yes"), (2, 1, at(11), False, " "), (3, 4, at(12), None, None), (4, 99, at(13), True, None),
        (5, 2, at(16), True, " "),
    ],
    "deals": [
        (1, 1, "SMB ", 10.0, "won", at(1)), (2, 1, None, None, "won", at(2)), (3, 2, "SMB", 5.0, "won", at(3)),
        (4, 4, "SMB", 1.0, "won", at(7)),
    ],
    "account_visits": [
        (1, 10, at(2), 60, 300, ["/es/pricing/", "/blog/x", "/"]), (2, 13, at(2), 100, 251, ["/", None, "/customers"]),
        (3, 14, at(2), 59, 9000, ["/", "/", "/"]), (4, 10, at(2), 500, None, ["/pricing", "/", "/"]),
    ],
    "signups": [],
    "charges": [],
}


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in TABLES.items():
        spark.createDataFrame(ROWS[name], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


BOTH = ("www", "all")
THIRD = 1 / 3
CASES = {
    site.page_labels: ("path, content_group, group_label, section, pageviews", {
        ("/", "core", "(other site pages)", "(other pages)", 3), ("/pricing", "core", "(other site pages)", "(other pages)", 2),
        (GATE, "core", "(other site pages)", "(other pages)", 2), (THANKS, "core", "(other site pages)", "(other pages)", 1),
        ("/blog/a", "blog", "(blog & content)", "(other blog)", 1),
    }),
    site.depth_survival: ("depth, reaching, share, ending", {
        (1, 4, 1.0, 1), (2, 3, 0.75, 2), (3, 1, 0.25, 1), (4, 0, 0.0, 0), (5, 0, 0.0, 0), (6, 0, 0.0, 0),
    }),
    site.conversion_by_population: ("population, sessions, successes, rate, ratio", {
        ("(all)", 4, 1, 0.25, 1.0), ("google ads", 1, 1, 1.0, 4.0), ("chatgpt", 1, 0, 0.0, 0.0),
        ("direct / untagged", 1, 0, 0.0, 0.0), ("linkedin", 1, 0, 0.0, 0.0),
    }),
    site.site_entry_origins: ("origin, node, scope, n", {
        (origin, node, scope, 1) for scope in BOTH for origin, node in (
            ("google ads", "homepage"), ("chatgpt", "homepage"), ("direct / untagged", "/pricing"), ("linkedin", GATE),
        )
    }),
    paid.click_reconciliation: ("label, clicks, sessions, sessions_per_click", {
        ("Search", 4, 1, 0.25), ("Idle", 5, 0, 0.0), ("campaign 9", 0, 0, None),
    }),
    paid.paid_origin_outcome: ("origin, sessions, reached, submitted", {("Search", 1, 1, 0), ("linkedin ads", 1, 1, 1)}),
    funnels.success_by_step: ("funnel, c, booked, share", {
        ("site", 3, 1, 1.0), ("paid", 1, 1, 1.0), ("paid_form", 1, 1, 1.0), ("lead", 2, 1, 1.0),
    }),
    lead.lead_inclusion: ("reason, n", {("included", 3), ("pure app", 1), ("docs, no site", 1)}),
    lead.app_crossover: ("kind, sessions, share", {
        ("never app", 2, 0.4), ("pure app", 1, 0.2), ("enter and stay", 1, 0.2), ("return to site", 1, 0.2),
    }),
    lead.lead_graph_edges: ("scope, src, dst, n", {
        (scope, src, dst, n) for scope in BOTH for src, dst, n in (
            ("__START__", "/", 2), ("__START__", f"{APP}/y", 1), ("/", GATE, 1), (GATE, "__BOOKED__", 1), ("/", f"{APP}/y", 1),
            (f"{APP}/y", "__LOST__", 1), (f"{APP}/y", "/", 1), ("/", "__LOST__", 1),
        )
    } | {
        ("all", "__START__", f"{APP}/x", 1), ("all", f"{APP}/x", "__BOOKED__", 1), ("all", "__START__", DOCS, 1),
        ("all", DOCS, "__LOST__", 1),
    }),
    reports.classify_icp: ("lead_id, icp, basis", {(1, True, "rule"), (2, True, "crm"), (3, False, "rule"), (4, True, "crm")}),
    reports.lead_totals: ("population, routed, booked, canceled, booking_rate", {("all", 4, 2, 2, 0.5), ("icp", 3, 2, 2, 2 / 3)}),
    reports.lead_breakdown: ("dim, value, leads, booked, share, rank", {
        ("team", "(none)", 1, 1, 0.25, 1), ("team", "Enterprise", 1, 1, 0.25, 2), ("team", "partner", 1, 0, 0.25, 3),
        ("team", "unknown", 1, 0, 0.25, 4),
    }),
    reports.size_bands: ("ord, band, n", {(1, "1-9", 2), (2, "10-49", 0), (3, "50-99", 0), (4, "100-499", 1), (5, "500+", 0)}),
    reports.meeting_chain: ("population, submitted, booked, kept, attendance_logged, attendance_share", {("all", 4, 2, 2, 1, THIRD)}),
    reports.deal_segments: ("segment, deals, contacts, share, with_amount, amount", {
        ("SMB", 2, 2, 2 / 3, 2, 15.0), ("(no segment)", 1, 1, THIRD, 0, 0.0),
    }),
    reports.attribution_gap: ("channel, observed_share, reported_share, gap, booking_rate", {
        ("google ads", 0.25, 0.0, -0.25, 1.0), ("untagged / direct", 0.25, 0.0, -0.25, 0.0), ("other tagged", 0.25, 0.0, -0.25, 0.0),
        ("google organic", 0.25, 0.0, -0.25, 1.0), ("google", 0.0, 0.25, 0.25, None), ("chatgpt", 0.0, 0.25, 0.25, None),
        ("other / unlisted", 0.0, 0.5, 0.5, None),
    }),
    reports.content_share: ("content_group, pageviews, share", {("core", 9, 9 / 11), ("blog", 1, 1 / 11), ("other", 1, 1 / 11)}),
    reports.unconverted_accounts: ("companies, submitted, never, never_share", {(2, 1, 1, 0.5)}),
    reports.landing_pages: ("landing, leads, booked, rank", {("/", 2, 1, 1)}),
    reports.journey_shape: (
        "n, median_pages, p75_pages, median_sessions, multi_session_share, same_day_share, median_days",
        {(2, 3.0, 3.0, 1.0, 0.0, 0.5, (7 + 2 / 24) / 2)},
    ),
    reports.account_landing: ("cohort, landing, n, share", {
        ("engaged", "/pricing", 2, 2 / 3), ("engaged", "/", 1, THIRD), ("submitters", "/", 2, 1.0),
    }),
    reports.capture_rates: ("host, events, session_id_rate, visitor_id_rate, utm_rate, campaign_id_rate", {
        ("www.example.com", 9, 1.0, 1.0, 2 / 9, 1 / 9), ("(none)", 1, 0.0, 0.0, 0.0, 0.0),
    }),
    reports.stage_rates: ("stage, weekly", {
        ("site sessions", 28), ("confirmations", 7), ("leads routed", 2), ("meetings booked", 1), ("meetings kept", 3), ("deals", 4),
    }),
}


def rounded(row) -> tuple:
    return tuple(round(float(x), 9) if isinstance(x, float) else x for x in row)


@pytest.mark.parametrize("job", list(CASES), ids=[job.__name__ for job in CASES])
def test_worked_case(spark, source, job):
    columns, want = CASES[job]
    got = [rounded(r) for r in job(spark, source).select(columns.split(", ")).collect()]
    assert len(got) == len(want) and set(got) == {rounded(r) for r in want}


def test_source_freshness(spark, source):
    rows = {r["source"]: tuple(r)[1:] for r in reports.source_freshness(spark, source, dt.date(2026, 3, 20), 4).collect()}
    assert rows["routed_leads"] == (4, dt.date(2026, 3, 2), dt.date(2026, 3, 15), 5, False)
    assert rows["visitor_exports"] == (0, None, None, None, False) and rows["web_events"][0] == 10 and len(rows) == 10


def test_identifier_scan(spark, source):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in builds.identifier_scan(spark, source).collect()}
    assert rows["lead_graph_pages", "page", "email"] == (5, 1) and rows["lead_graph_pages", "page", "agent"] == (5, 0)
    assert rows["lead_graph_edges", "src", "email"] == rows["lead_graph_edges", "dst", "email"] == (20, 1)
    assert rows["lead_funnel", "src", "email"][1] == 0


def test_kappa_sweep(spark, source):
    walks = [(["homepage", "/pricing", GATE], True), (["homepage", "homepage", "/blog/a"], False), (["/pricing"], False), ([GATE, THANKS], False)]
    rows = [r for r in markov.kappa_sweep(spark, source).collect() if r.chain_id == "site/all/reach"]
    for kappa in (0.0, 2.0, 20.0):
        want = gravity(walks, kappa)
        order = sorted(want, key=lambda page: (-round(want[page], 12), page))
        got = {r.page: r for r in rows if r.kappa == kappa}
        assert {p: r["rank"] for p, r in got.items()} == {p: k + 1 for k, p in enumerate(order)}
        assert all(got[p].gravity == pytest.approx(g, abs=1e-10) for p, g in want.items())
