"""Absorbing Markov chains over journey transitions.

Pages are transient states and session ends are absorbing (``__BOOKED__``, ``__LOST__``,
``__EXIT__``, ``__APP__``). With ``n_ij`` transitions from page i to page j, ``n_i`` all
transitions out of i, ``B_i`` those into ``__BOOKED__`` and ``beta`` the chain's booked share of
sessions, a prior of strength kappa gives

    Q_ij = n_ij / (n_i + kappa)        b_i = (B_i + kappa * beta) / (n_i + kappa)

Gravity ``g = b + Q g`` is the probability that a walk from a page ends booked; ``t = 1 + Q t``
is the expected number of pageviews until absorption and ``T = w + Q T`` the expected seconds,
with ``w`` a page's mean dwell.

Many chains (scopes, absorption modes, prior strengths) are solved together: every table is
keyed by ``(chain_id, kappa)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators.solver import KEY, solve

START, BOOKED, LOST, EXIT, APP = "__START__", "__BOOKED__", "__LOST__", "__EXIT__", "__APP__"
ABSORBING = (BOOKED, LOST, EXIT, APP)
#: Separates a chain's id from the channel whose sessions form a part of it.
PART = "\n"


def _edges(walk: DataFrame, chain_id: Column, node: str, next_node: str, end: Column) -> DataFrame:
    start = walk.where(F.col("pos") == 1).select(
        chain_id.alias("chain_id"), F.lit(START).alias("src"), F.col(node).alias("dst")
    )
    inner = walk.where(F.col(next_node).isNotNull()).select(
        chain_id.alias("chain_id"), F.col(node).alias("src"), F.col(next_node).alias("dst")
    )
    ends = walk.where(F.col("pos") == F.col("total")).select(
        chain_id.alias("chain_id"), F.col(node).alias("src"), end.alias("dst")
    )
    return start.unionByName(inner).unionByName(ends)


def _within(chain: Column, channel: str | None) -> Column:
    """The id of a chain, or of the part of it that one channel's sessions form."""
    return chain if channel is None else F.concat(chain, F.lit(PART), F.col(channel))


def lead_chain_edges(walk: DataFrame, cfg: JourneyConfig = DEFAULT, channel: str | None = None) -> DataFrame:
    """Edge rows of the four lead chains: scopes all and www, modes fate and event.

    With ``channel``, a column of ``walk``, every chain is split by it.
    """
    app_prefix = cfg.app_host.split(".")[0] + "."
    fate = F.when(F.col("booked"), F.lit(BOOKED)).otherwise(F.lit(LOST))
    event = (
        F.when(F.col("booked") & (F.col("page") == cfg.gate), F.lit(BOOKED))
        .when(F.col("page").startswith(app_prefix), F.lit(APP))
        .otherwise(F.lit(EXIT))
    )
    scopes = F.explode(
        F.when(F.col("in_www"), F.array(F.lit("all"), F.lit("www"))).otherwise(F.array(F.lit("all")))
    )
    w = walk.select("*", scopes.alias("_scope"))
    out = None
    for mode, end in (("fate", fate), ("event", event)):
        cid = F.concat(F.lit("lead/"), F.col("_scope"), F.lit("/" + mode))
        e = _edges(w, _within(cid, channel), "page", "next_page", end)
        out = e if out is None else out.unionByName(e)
    return out


def site_chain_edges(walk: DataFrame, channel: str | None = None) -> DataFrame:
    """Edge rows of the site chain over its folded nodes, reach mode; ``channel`` as for the lead chains."""
    end = F.when(F.col("booked"), F.lit(BOOKED)).otherwise(F.lit(LOST))
    return _edges(walk, _within(F.lit("site/all/reach"), channel), "node", "next_node", end)


def credit_edges(walk: DataFrame, credits: Sequence[str]) -> DataFrame:
    """Counted edges of one chain per credit rule, named after the boolean column that tells its booked sessions.

    The chains share their steps and differ only in how sessions end.
    """
    chains = F.explode(F.array(*[F.lit(c) for c in credits])).alias("chain_id")
    start = walk.where("pos = 1").select(F.lit(START).alias("src"), F.col("path").alias("dst"))
    inner = walk.where("next_path is not null").select(F.col("path").alias("src"), F.col("next_path").alias("dst"))
    steps = start.unionByName(inner).groupBy("src", "dst").agg(F.count("*").alias("n")).select(chains, "src", "dst", "n")
    ends = walk.where("pos = total").select("path", F.explode(F.array(*[
        F.struct(F.lit(c).alias("chain_id"), F.when(F.col(c), F.lit(BOOKED)).otherwise(F.lit(EXIT)).alias("dst"))
        for c in credits
    ])).alias("end")).groupBy("end.chain_id", F.col("path").alias("src"), "end.dst").agg(F.count("*").alias("n"))
    return steps.unionByName(ends)


def count_edges(edge_rows: DataFrame) -> DataFrame:
    return edge_rows.groupBy("chain_id", "src", "dst").agg(F.count(F.lit(1)).alias("n"))


def transition_probs(edges: DataFrame, kappas: Sequence[float] = (2.0,)) -> DataFrame:
    """Smoothed page-to-page and booking probabilities of every chain, one block per kappa."""
    beta = edges.groupBy("chain_id").agg(
        (
            F.sum(F.when(F.col("dst") == BOOKED, F.col("n")).otherwise(0))
            / F.sum(F.when(F.col("src") == START, F.col("n")).otherwise(0))
        ).alias("beta")
    )
    out_n = (
        edges.where(F.col("src") != START)
        .groupBy("chain_id", F.col("src"))
        .agg(
            F.sum("n").alias("n_i"),
            F.sum(F.when(F.col("dst") == BOOKED, F.col("n")).otherwise(0)).alias("b_i"),
        )
    )
    # Each page row is repeated once per prior strength (a handful of values from the caller).
    kappa = F.explode(F.array(*[F.lit(float(x)) for x in kappas])).alias("kappa")
    pages = out_n.join(beta, "chain_id").select("*", kappa)
    page_rows = (
        edges.where((F.col("src") != START) & ~F.col("dst").isin(*ABSORBING))
        .join(pages, ["chain_id", "src"])
        .select(
            "chain_id", "kappa", "src", "dst", F.lit("page").alias("kind"),
            (F.col("n") / (F.col("n_i") + F.col("kappa"))).alias("p"), "beta",
        )
    )
    booked_rows = pages.select(
        "chain_id", "kappa", "src", F.lit(BOOKED).alias("dst"), F.lit("booked").alias("kind"),
        ((F.col("b_i") + F.col("kappa") * F.col("beta")) / (F.col("n_i") + F.col("kappa"))).alias("p"),
        "beta",
    )
    return page_rows.unionByName(booked_rows)


def rhs_table(probs: DataFrame, dwell: DataFrame | None = None) -> DataFrame:
    """Right-hand sides per page: ``b`` (booked probability), ``one`` and ``w`` (mean dwell).

    ``dwell`` has ``(chain_id, page, w)``; pages without it get ``w = 0``.
    """
    r = probs.where(F.col("kind") == "booked").select(
        *KEY, F.col("src").alias("page"), F.col("p").alias("b"), F.lit(1.0).alias("one"), "beta"
    )
    if dwell is None:
        return r.withColumn("w", F.lit(0.0))
    return r.join(dwell.select("chain_id", "page", "w"), ["chain_id", "page"], "left").withColumn(
        "w", F.coalesce(F.col("w").cast("double"), F.lit(0.0))
    )


def absorb(probs: DataFrame, dwell: DataFrame | None = None, **kw) -> DataFrame:
    """Gravity, expected pageviews and expected seconds of every page of every chain."""
    r = rhs_table(probs, dwell)
    q = probs.where(F.col("kind") == "page")
    x = solve(q, r.select(*KEY, "page", "b", "one", "w"), ["b", "one", "w"], **kw)
    beta = r.select(*KEY, "page", "beta")
    return x.join(beta, [*KEY, "page"]).select(
        *KEY, "page", F.col("b").alias("gravity"), F.col("one").alias("pageviews"),
        F.col("w").alias("seconds"), "beta",
    )


def start_prediction(solved: DataFrame, edges: DataFrame, entries: DataFrame) -> DataFrame:
    """Entry-weighted mean gravity per chain: overall from START edges, and per origin.

    ``entries`` has ``(chain_id, origin, page, n)``.
    """
    g = solved.select(*KEY, "page", "gravity", "beta")
    overall = edges.where(F.col("src") == START).select(
        "chain_id", F.lit("(all)").alias("origin"), F.col("dst").alias("page"), "n"
    )
    both = overall.unionByName(entries.select("chain_id", "origin", "page", "n"))
    j = both.join(g, ["chain_id", "page"])
    return j.groupBy(*KEY, "origin").agg(
        F.sum("n").cast("long").alias("entries"),
        (F.sum(F.col("n") * F.col("gravity")) / F.sum("n")).alias("predicted"),
        F.first("beta").alias("beta"),
    )


def rank_pages(solved: DataFrame, visits: DataFrame | None, min_visits: int, include_gate: bool,
               gate: str) -> DataFrame:
    """Rank pages by gravity within each (chain, kappa), ties by page, numbered without gaps.

    Gravities that agree to twelve decimals, the accuracy of the solver, are ties.

    ``visits`` has ``(chain_id, page, visits)``; pages below ``min_visits`` are left out.
    """
    s = solved
    if visits is not None:
        s = s.join(visits, ["chain_id", "page"], "left").withColumn(
            "visits", F.coalesce(F.col("visits"), F.lit(0)).cast("long")
        )
        s = s.where(F.col("visits") >= min_visits)
    if not include_gate:
        s = s.where(F.col("page") != gate)
    # One chain's pages are its state space, a dimension of the site rather than of the traffic.
    w = Window.partitionBy(*KEY).orderBy(F.desc(F.round("gravity", 12)), F.asc("page"))
    return s.withColumn("rank", F.row_number().over(w).cast("int"))


def fold_minor_pages(edges: DataFrame, prop: DataFrame, min_visits: int) -> DataFrame:
    """Merge pages with fewer than ``min_visits`` outgoing edges into one node per property.

    ``prop`` has ``(chain_id, page, prop)`` with prop ``www``, ``dashboard`` or ``docs``.
    """
    visits = edges.where(F.col("src") != START).groupBy("chain_id", F.col("src").alias("page")).agg(
        F.sum("n").alias("visits")
    )
    label = (
        F.when(F.col("prop") == "dashboard", F.lit("(other app pages)"))
        .when(F.col("prop") == "docs", F.lit("(other docs pages)"))
        .otherwise(F.lit("(other site pages)"))
    )
    folded = visits.join(prop, ["chain_id", "page"], "left").where(F.col("visits") < min_visits).select(
        "chain_id", F.col("page").alias("_p"), label.alias("_to")
    )
    src_map = folded.select("chain_id", F.col("_p").alias("src"), F.col("_to").alias("_src_to"))
    dst_map = folded.select("chain_id", F.col("_p").alias("dst"), F.col("_to").alias("_dst_to"))
    e = edges.join(src_map, ["chain_id", "src"], "left").join(dst_map, ["chain_id", "dst"], "left")
    return e.groupBy(
        "chain_id",
        F.coalesce("_src_to", "src").alias("src"),
        F.coalesce("_dst_to", "dst").alias("dst"),
    ).agg(F.sum("n").cast("long").alias("n"))


def page_profile(edges: DataFrame) -> DataFrame:
    """Per page: outgoing distribution, entries, arrivals, booked and other ends, booked share."""
    out = edges.where(F.col("src") != START)
    per = out.groupBy("chain_id", F.col("src").alias("page")).agg(
        F.sum("n").cast("long").alias("out_n"),
        F.map_from_entries(F.collect_list(F.struct("dst", F.col("n").cast("double")))).alias("_next"),
        F.sum(F.when(F.col("dst") == BOOKED, F.col("n")).otherwise(0)).cast("long").alias("booked_ends"),
        F.sum(F.when(F.col("dst").isin(LOST, EXIT, APP), F.col("n")).otherwise(0)).cast("long").alias("other_ends"),
    )
    entries = edges.where(F.col("src") == START).groupBy("chain_id", F.col("dst").alias("page")).agg(
        F.sum("n").cast("long").alias("entries")
    )
    arrivals = out.where(~F.col("dst").isin(*ABSORBING)).groupBy("chain_id", F.col("dst").alias("page")).agg(
        F.sum("n").cast("long").alias("arrivals")
    )
    booked = edges.where(F.col("dst") == BOOKED).groupBy("chain_id").agg(F.sum("n").alias("_all_booked"))
    j = (
        per.join(entries, ["chain_id", "page"], "left")
        .join(arrivals, ["chain_id", "page"], "left")
        .join(booked, "chain_id", "left")
    )
    return j.select(
        "chain_id", "page", "out_n",
        F.transform_values("_next", lambda k, v: v / F.col("out_n")).alias("next_share"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        "booked_ends", "other_ends",
        F.when(F.col("_all_booked") > 0, F.col("booked_ends") / F.col("_all_booked")).alias("booked_share"),
    )


def outcome_totals(edges: DataFrame) -> DataFrame:
    """Sessions absorbed by each outcome per chain and their share of the chain's sessions."""
    ends = edges.where(F.col("dst").isin(*ABSORBING)).groupBy("chain_id", F.col("dst").alias("outcome")).agg(
        F.sum("n").cast("long").alias("sessions")
    )
    starts = edges.where(F.col("src") == START).groupBy("chain_id").agg(F.sum("n").alias("_s"))
    return ends.join(starts, "chain_id").select(
        "chain_id", "outcome", "sessions", (F.col("sessions") / F.col("_s")).cast("double").alias("share")
    )
