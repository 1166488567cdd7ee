"""The absorbing-chain solver against exact values and a dense solve on the test tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathlens.operators import markov as mk
from pathlens.operators.solver import solve

# Worked case, made up for the test: five sessions with their dwell seconds; base rate 2/5.
SESSIONS = [
    (["H", "H", "P", "G"], True, [10, 20, 30, 0]),
    (["H", "P"], False, [40, 0]),
    (["P", "G"], True, [1800, 0]),
    (["H"], False, [0]),
    (["G", "H"], False, [60, 0]),
]
EXPECTED = {
    0.0: {"gravity": (0.25, 0.5, 0.75), "pageviews": (2.34375, 2.1875, 1.78125),
          "seconds": (370.3125, 705.625, 143.4375)},
    2.0: {"gravity": (0.268493, 0.405479, 0.613699), "pageviews": (1.678082, 1.534247, 1.335616),
          "seconds": (228.424658, 636.273973, 65.684932)},
    20.0: {"gravity": (0.365585, 0.387015, 0.450678)},
}


def worked_edges(spark, drop_self_loops=False):
    rows = []
    for pages, booked, _ in SESSIONS:
        rows.append(("x", "__START__", pages[0]))
        rows += [("x", a, b) for a, b in zip(pages, pages[1:]) if not (drop_self_loops and a == b)]
        rows.append(("x", pages[-1], "__BOOKED__" if booked else "__LOST__"))
    df = spark.createDataFrame(rows, "chain_id string, src string, dst string")
    return mk.count_edges(df)


def worked_dwell(spark):
    tot = {}
    for pages, _, dwell in SESSIONS:
        for p, d in zip(pages, dwell):
            s, n = tot.get(p, (0, 0))
            tot[p] = (s + d, n + 1)
    return spark.createDataFrame([("x", p, s / n) for p, (s, n) in tot.items()], "chain_id string, page string, w double")


def test_worked_case(spark):
    solved = mk.absorb(mk.transition_probs(worked_edges(spark), [0.0, 2.0, 20.0]), worked_dwell(spark))
    got = {(r["kappa"], r["page"]): r for r in solved.collect()}
    for kappa, cols in EXPECTED.items():
        for col, values in cols.items():
            for page, v in zip("HPG", values):
                assert abs(got[(kappa, page)][col] - v) <= 1e-6 * max(1.0, abs(v)), (kappa, page, col)
    starts = mk.start_prediction(
        solved, worked_edges(spark), spark.createDataFrame([], "chain_id string, origin string, page string, n long")
    ).collect()
    by_kappa = {r["kappa"]: r for r in starts}
    assert abs(by_kappa[0.0]["predicted"] - 0.4) < 1e-9
    assert abs(by_kappa[2.0]["predicted"] - 0.364932) < 1e-6


def test_self_loops_leave_gravity_at_kappa_zero(spark):
    a = mk.absorb(mk.transition_probs(worked_edges(spark), [0.0]))
    b = mk.absorb(mk.transition_probs(worked_edges(spark, drop_self_loops=True), [0.0]))
    ga = {r["page"]: r["gravity"] for r in a.collect()}
    gb = {r["page"]: r["gravity"] for r in b.collect()}
    assert all(abs(ga[p] - gb[p]) < 1e-9 for p in ga)


def test_profile_totals_and_folding(spark):
    e = worked_edges(spark)
    totals = {r["outcome"]: r["sessions"] for r in mk.outcome_totals(e).collect()}
    assert totals == {"__BOOKED__": 2, "__LOST__": 3}
    prof = {r["page"]: r for r in mk.page_profile(e).collect()}
    assert prof["H"]["out_n"] == 5 and prof["H"]["entries"] == 3 and prof["G"]["booked_ends"] == 2
    assert abs(sum(prof["H"]["next_share"].values()) - 1.0) < 1e-12
    prop = spark.createDataFrame([("x", p, "www") for p in "HPG"], "chain_id string, page string, prop string")
    folded = mk.fold_minor_pages(e, prop, 4)
    assert folded.agg(F.sum("n")).first()[0] == e.agg(F.sum("n")).first()[0]
    assert {r["src"] for r in folded.collect()} == {"__START__", "H", "(other site pages)"}


def dense_solve(probs_rows):
    chains = {}
    for r in probs_rows:
        chains.setdefault((r["chain_id"], r["kappa"]), []).append(r)
    out = {}
    for key, rows in chains.items():
        pages = sorted({r["src"] for r in rows})
        idx = {p: i for i, p in enumerate(pages)}
        q = np.zeros((len(pages), len(pages)))
        b = np.zeros(len(pages))
        for r in rows:
            if r["kind"] == "page":
                q[idx[r["src"]], idx[r["dst"]]] += r["p"]
            else:
                b[idx[r["src"]]] = r["p"]
        g = np.linalg.solve(np.eye(len(pages)) - q, b)
        out.update({(key[0], key[1], p): g[idx[p]] for p in pages})
    return out


def test_solver_matches_dense_solve_on_tables(spark, sf001):
    from pathlens.plans.markov import load_chains

    ch = load_chains(spark, sf001)
    probs = mk.transition_probs(ch.edges, [0.0, 2.0])
    expected = dense_solve(probs.collect())
    got = mk.absorb(probs).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r["chain_id"], r["kappa"], r["page"])]
        assert 0.0 <= r["gravity"] <= 1.0 + 1e-12
        assert abs(r["gravity"] - e) <= 1e-10 * max(abs(e), 1e-3), (r["chain_id"], r["page"])


@pytest.mark.parametrize("block_pages", [1, 7, 1000])
def test_blocks_of_any_size_give_the_same_solution(spark, block_pages):
    rng = np.random.default_rng(block_pages)
    rows, right = [], []
    for chain, n in (("a", 40), ("b", 3), ("c", 1)):
        q = rng.random((n, n)) * (rng.random((n, n)) < 0.3)
        q *= 0.8 / np.maximum(q.sum(axis=1, keepdims=True), 0.8)
        rows += [(chain, 2.0, f"p{i}", f"p{j}", float(q[i, j])) for i, j in zip(*np.nonzero(q))]
        r = rng.random((n, 2))
        x = np.linalg.solve(np.eye(n) - q, r)
        right += [(chain, 2.0, f"p{i}", *map(float, r[i]), *map(float, x[i])) for i in range(n)]
    probs = spark.createDataFrame(rows, "chain_id string, kappa double, src string, dst string, p double")
    known = spark.createDataFrame(right, "chain_id string, kappa double, page string, u double, v double, x double, y double")
    got = solve(probs, known, ["u", "v"], block_pages=block_pages).withColumnsRenamed({"u": "got_x", "v": "got_y"})
    rows = known.join(got, ["chain_id", "kappa", "page"]).collect()
    assert len(rows) == 44
    assert all(r.got_x == pytest.approx(r.x, rel=1e-10) and r.got_y == pytest.approx(r.y, rel=1e-10) for r in rows)


def test_a_walk_without_an_end_is_refused(spark):
    probs = spark.createDataFrame([("a", 0.0, "p", "p", 1.0)], "chain_id string, kappa double, src string, dst string, p double")
    right = spark.createDataFrame([("a", 0.0, "p", 1.0)], "chain_id string, kappa double, page string, one double")
    with pytest.raises(Exception, match="does not end"):
        solve(probs, right, ["one"]).count()


def test_close_gravities_are_ranked_by_value(spark):
    solved = spark.createDataFrame(
        [("c", 2.0, "a", 0.1234561), ("c", 2.0, "b", 0.1234564), ("c", 2.0, "d", 0.5), ("c", 2.0, "e", 0.5 + 1e-16)],
        "chain_id string, kappa double, page string, gravity double",
    )
    ranks = {r.page: r["rank"] for r in mk.rank_pages(solved, None, 0, True, "/gate").collect()}
    assert ranks == {"d": 1, "e": 2, "b": 3, "a": 4}


def test_chain_invariants_on_tables(spark, sf001):
    from pathlens.plans.markov import load_chains

    ch = load_chains(spark, sf001)
    e = ch.edges
    starts = {r["chain_id"]: r["n"] for r in e.where(F.col("src") == "__START__").groupBy("chain_id").agg(F.sum("n").alias("n")).collect()}
    absorbed = {
        r["chain_id"]: r["n"]
        for r in e.where(F.col("dst").isin(*mk.ABSORBING)).groupBy("chain_id").agg(F.sum("n").alias("n")).collect()
    }
    assert starts == absorbed and len(starts) == 5
    booked_from = {r["src"] for r in e.where(F.col("chain_id").endswith("/event") & (F.col("dst") == "__BOOKED__")).collect()}
    assert booked_from <= {"/enterprise-plan"}
    # Edges out of a page sum to its visits in the chain's page table.
    out = e.where(F.col("src") != "__START__").groupBy("chain_id", F.col("src").alias("page")).agg(F.sum("n").alias("out"))
    mismatched = out.join(ch.visits, ["chain_id", "page"]).where(F.col("out") != F.col("visits")).count()
    assert mismatched == 0


def test_strong_prior_pulls_gravity_to_base_rate(spark):
    solved = mk.absorb(mk.transition_probs(worked_edges(spark), [1e7])).collect()
    assert all(abs(r["gravity"] - r["beta"]) < 1e-5 for r in solved)


def test_chains_are_solved_once_and_folding_keeps_the_base_rate(spark, sf001, monkeypatch):
    from pathlens.plans import markov as jobs

    first = {(r.chain_id, r.page): r.gravity for r in jobs.page_gravity(spark, sf001).collect()}
    folded = jobs.folded_gravity(spark, sf001, min_visits=1)
    assert {(r.chain_id, r.page): r.gravity for r in folded.collect()} == pytest.approx(first, abs=1e-6)

    def refuse(*_, **__):
        raise AssertionError("solved again")

    monkeypatch.setattr(mk, "absorb", refuse)
    again = {(r.chain_id, r.page) for r in jobs.expected_pageviews(spark, sf001).collect()}
    assert again == set(first) and jobs.gravity_ranking(spark, sf001, min_visits=0).count() == len(first)
