"""Channels and routes that lead to bookings, against plain loops over sessions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pathlens.plans import lead, markov, reports, site


def test_channel_attribution(spark, sf001):
    channels = {r.sk: r.origin for r in site.session_channels(spark, sf001).collect()}
    began = defaultdict(dict)
    for r in site.site_pageviews(spark, sf001).collect():
        first = (r.event_ts, r.event_id)
        began[r.user_pseudo_id][r.sk] = min(first, began[r.user_pseudo_id].get(r.sk, first))
    leads = {r.lead_id: r for r in spark.read.parquet(f"{sf001}/routed_leads.parquet").collect()}
    want, covered = defaultdict(lambda: [0, 0, 0, 0.0]), 0
    for r in reports.journey_before_submission(spark, sf001).collect():
        own = leads[r.lead_id]
        if not own.booked:
            continue
        covered += 1
        touches = {sk: t for sk, t in began[own.user_pseudo_id].items() if t[0] <= own.submitted_at}
        counts = Counter(channels[sk] for sk in touches)
        for channel, n in counts.items():
            want[channel][0] += 1
            want[channel][3] += n / len(touches)
        want[channels[min(touches, key=touches.get)]][1] += 1
        want[channels[r.submit_sk]][2] += 1
    got = {r.channel: tuple(r)[1:] for r in reports.channel_attribution(spark, sf001).collect()}
    assert covered and set(got) == set(want)
    assert all(got[c] == pytest.approx(tuple(v)) for c, v in want.items())
    assert sum(v[3] for v in got.values()) == pytest.approx(covered)


def test_route_fates(spark, sf001):
    sessions = defaultdict(dict)
    for r in site.load_site(spark, sf001).walk.collect():
        sessions["site/all/reach", r.sk][r.pos] = (r.node, "__BOOKED__" if r.booked else "__LOST__")
    for r in lead.load_leads(spark, sf001).walk.collect():
        for scope in ("all", "www") if r.in_www else ("all",):
            sessions[f"lead/{scope}/fate", r.email, r.session][r.pos] = (r.page, "__BOOKED__" if r.booked else "__LOST__")
            last = "__BOOKED__" if r.booked and r.last_page == "/enterprise-plan" else (
                "__APP__" if r.last_page.startswith("dashboard.") else "__EXIT__"
            )
            sessions[f"lead/{scope}/event", r.email, r.session][r.pos] = (r.page, last)
    walks, taken, ends, every = Counter(), Counter(), Counter(), Counter()
    for (chain, *_), steps in sessions.items():
        pages, outcome = ["__START__", *[steps[k][0] for k in sorted(steps)]], steps[1][1]
        ends[chain, outcome] += 1
        every[chain] += 1
        for a, b in set(zip(pages, pages[1:])):
            walks[chain, a, b, outcome] += 1
            taken[chain, a, b] += 1
    got = {tuple(r)[:4]: tuple(r)[4:] for r in markov.route_fates(spark, sf001).collect()}
    assert set(got) == set(walks)
    for (chain, a, b, outcome), n in walks.items():
        assert got[chain, a, b, outcome] == pytest.approx((n, n / taken[chain, a, b], ends[chain, outcome] / every[chain]))
