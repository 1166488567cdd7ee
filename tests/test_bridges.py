"""Bridge pages against paths written out one by one."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathlens.operators import attribution as at
from pathlens.operators import bridges
from pathlens.plans import markov


def by_hand(links: set[tuple[str, str]], pages: set[str]) -> dict[str, float]:
    follow, total = defaultdict(set), dict.fromkeys(pages, 0.0)
    for a, b in links:
        follow[a].add(b)
    for s, t in itertools.permutations(pages, 2):
        paths, seen = [[s]], {s}
        while paths and not any(p[-1] == t for p in paths):
            seen |= {p[-1] for p in paths}
            paths = [[*p, n] for p in paths for n in follow[p[-1]] if n not in seen]
        short = [p for p in paths if p[-1] == t]
        for p in short:
            for v in p[1:-1]:
                total[v] += 1 / len(short)
    n = len(pages)
    return {p: x / ((n - 1) * (n - 2)) if n > 2 else 0.0 for p, x in total.items()}


def walk_of(spark, sessions):
    rows = [
        (str(k), page, pages[i + 1] if i + 1 < len(pages) else None, i + 1, len(pages), booked)
        for k, (pages, booked) in enumerate(sessions) for i, page in enumerate(pages)
    ]
    return spark.createDataFrame(rows, "sk string, node string, next_node string, pos long, total long, booked boolean")


@pytest.mark.parametrize("starts", [1, 256])
def test_bridges_match_paths_written_out(spark, monkeypatch, starts):
    monkeypatch.setattr(bridges, "STARTS", starts)
    rng = np.random.default_rng(4)
    random = [(list(rng.choice(list("ABCDEFGHI"), rng.integers(1, 6))), bool(k % 4)) for k in range(12)]
    for sessions in ([(["A", "B", "C"], True), (["A", "D", "C"], True), (["B", "D"], False)], random, [(["A"], True)], []):
        sessions = [([str(p) for p in pages], booked) for pages, booked in sessions]
        walk = walk_of(spark, sessions)
        got = bridges.bridge_pages(bridges.booked_pages(walk, ["sk"], "node", at.site_ends()), at.site_routes(walk)).collect()
        own = [pages for pages, booked in sessions if booked]
        links = {(a, b) for pages in own for a, b in zip(pages, pages[1:]) if a != b}
        want = by_hand(links, {p for pages in own for p in pages})
        assert {r.page: r.betweenness for r in got} == pytest.approx(want)
        assert {r.page: (r.sessions, r.ends) for r in got} == {
            p: (sum(p in pages for pages in own), sum(pages[-1] == p for pages in own)) for p in want
        }


def test_ends_sum_to_booked_sessions(spark, sf001):
    rows = markov.bridge_pages(spark, sf001)
    ends = {r[0]: r[1] for r in rows.groupBy("chain_id").agg(F.sum("ends")).collect()}
    totals = markov.outcome_totals(spark, sf001).where("outcome = '__BOOKED__'").collect()
    assert ends == {r.chain_id: r.sessions for r in totals} and len(ends) == 5
    assert rows.where("betweenness not between 0 and 1").count() == 0
    assert rows.where("chain_id like 'site%' and betweenness > 0").count() > 0
