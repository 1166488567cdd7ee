"""Published payloads against the results they are made of."""

from __future__ import annotations

import json
import os

from pathlens.plans import builds, funnels, markov


def test_published_payloads_agree_with_the_funnels(spark, data_root):
    source = os.path.join(data_root, "odd")
    got = {r["key"]: r for r in builds.latest_payload(spark, source).collect()}
    summary = {r[0]: r for r in funnels.funnel_summary(spark, source).collect()}
    assert set(got) == {"site", "paid", "paid_form", "lead", "export"} and all(r["live"] for r in got.values())
    for key, row in got.items():
        assert (row["included"], row["successes"]) == (summary[key]["included"], summary[key]["successes"])
    for key, lists in {
        "site": {"pages": "visits", "edges": "n", "entries": "n"},
        "lead": {"pages": "visits", "edges": "n", "edgesWww": "n", "entryOrigins": "n"},
    }.items():
        document = json.loads(got[key]["payload"])
        for name, count in lists.items():
            counts = [r[count] for r in document[name]]
            assert counts and counts == sorted(counts, reverse=True)
    assert "app dashboard" in json.loads(got["lead"]["payload"])["origins"]


def test_folded_lead_chains_keep_their_visits(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = markov.lead_chain_folded_gravity(spark, source).collect()
    edges = markov.chain_edges(spark, source).where("src <> '__START__' and chain_id like 'lead/%'")
    visits = {r[0]: r[1] for r in edges.groupBy("chain_id").sum("n").collect()}
    assert {c: sum(r["visits"] for r in rows if r["chain_id"] == c) for c in visits} == visits
    assert all(0 <= r["gravity"] <= 1 for r in rows)
    assert {r["label"] for r in rows if r["node"] == "/"} == {"homepage"}
