"""Absorbing-chain jobs over the lead journeys and the site graph.

The chain edge table is written once per job; probabilities, solves, rankings and profiles all
read the written table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.paths import display_label
from pathlens.operators import attribution as at
from pathlens.operators import bridges as br
from pathlens.operators import markov as mk
from pathlens.operators import site as so
from pathlens.operators.accounts import journey_before_submission
from pathlens.operators.leads import UNKNOWN_ORIGIN
from pathlens.operators.pageviews import SESSION_ORDER
from pathlens.operators.sequence import neighbours
from pathlens.plans.lead import load_leads
from pathlens.plans.site import load_site
from pathlens.sources.store import checkpointed, shared_table
from pathlens.sources.tables import read_table, table_path


@dataclass
class ChainInputs:
    edges: DataFrame      # (chain_id, src, dst, n)
    dwell: DataFrame      # (chain_id, page, w)
    visits: DataFrame     # (chain_id, page, visits)
    entries: DataFrame    # (chain_id, origin, page, n)
    prop: DataFrame       # (chain_id, page, prop)
    source_dir: str
    cfg: JourneyConfig


def _inputs(source_dir: str) -> list[str]:
    """The tables that the chains are built from."""
    return [table_path(source_dir, t) for t in ("web_events", "leads", "journey_pages")]


def _lead_per_scope(walk: DataFrame) -> DataFrame:
    scopes = F.explode(
        F.when(F.col("in_www"), F.array(F.lit("all"), F.lit("www"))).otherwise(F.array(F.lit("all")))
    )
    return walk.select("*", scopes.alias("_scope"))


def load_chains(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> ChainInputs:
    """Build and write the chain edges of the lead and site journeys, plus per-page side tables."""
    lead = load_leads(spark, source_dir, cfg)
    site = load_site(spark, source_dir, cfg)
    swalk = site.walk
    edges = shared_table(
        spark, "chain_edges", source_dir, _inputs(source_dir),
        lambda: mk.count_edges(
            mk.lead_chain_edges(lead.walk, cfg).unionByName(mk.site_chain_edges(swalk))
        ),
        repr(cfg),
    )
    modes = F.explode(F.array(F.lit("fate"), F.lit("event")))
    lw = _lead_per_scope(lead.walk)
    chain = F.concat(F.lit("lead/"), F.col("_scope"), F.lit("/"), F.col("_mode")).alias("chain_id")
    lead_pages = lw.groupBy("_scope", "page").agg(
        F.sum("dwell").alias("_d"), F.count(F.lit(1)).alias("visits"), F.first("prop").alias("prop")
    ).select("*", modes.alias("_mode")).select(
        chain, "page", (F.col("_d") / F.col("visits")).alias("w"), "visits", "prop",
    )
    site_pages = swalk.groupBy(F.col("node").alias("page")).agg(
        F.sum("dwell").alias("_d"), F.count(F.lit(1)).alias("visits")
    ).select(
        F.lit("site/all/reach").alias("chain_id"), "page", (F.col("_d") / F.col("visits")).alias("w"),
        "visits", F.lit("www").alias("prop"),
    )
    pages = lead_pages.unionByName(site_pages)
    lead_entries = (
        lw.where(F.col("pos") == 1)
        .groupBy("_scope", "origin", "page").agg(F.count(F.lit(1)).alias("n"))
        .select("*", modes.alias("_mode"))
        .select(chain, "origin", "page", "n")
    )
    site_entries = so.entry_origins(swalk, site.channels).where(F.col("scope") == "all").select(
        F.lit("site/all/reach").alias("chain_id"), "origin", F.col("node").alias("page"), "n"
    )
    return ChainInputs(
        edges=edges,
        dwell=pages.select("chain_id", "page", "w"),
        visits=pages.select("chain_id", "page", "visits"),
        entries=lead_entries.unionByName(site_entries),
        prop=pages.select("chain_id", "page", "prop"),
        source_dir=source_dir,
        cfg=cfg,
    )


def chain_edges(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Transition counts of every journey chain, with session ends labelled by absorption mode."""
    return load_chains(spark, source_dir, cfg).edges


def transition_probs(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                     cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Smoothed transition and booking probabilities of each page under prior strength kappa."""
    return mk.transition_probs(load_chains(spark, source_dir, cfg).edges, [kappa])


def _solved(ch: ChainInputs, kappas: Sequence[float], edges: DataFrame | None = None,
            graph: str = "whole") -> DataFrame:
    """Gravity, pageviews and seconds of every page, solved once and shared by the jobs that read them.

    ``graph`` names ``edges`` that differ from the chains' own.
    """
    return shared_table(
        ch.edges.sparkSession, "chain_solution", ch.source_dir, _inputs(ch.source_dir),
        lambda: mk.absorb(mk.transition_probs(ch.edges if edges is None else edges, kappas), ch.dwell),
        f"{ch.cfg!r}|{graph}|{[float(k) for k in kappas]}",
    )


def page_gravity(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                 cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Probability that a walk from each page ends in a booking."""
    s = _solved(load_chains(spark, source_dir, cfg), [kappa])
    return s.select("chain_id", "kappa", "page", "gravity")


def expected_pageviews(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                       cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Expected remaining pageviews from each page until the walk is absorbed."""
    s = _solved(load_chains(spark, source_dir, cfg), [kappa])
    return s.select("chain_id", "kappa", "page", "pageviews")


def expected_time(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                  cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Expected remaining seconds from each page until absorption, mean dwell as holding time."""
    s = _solved(load_chains(spark, source_dir, cfg), [kappa])
    return s.select("chain_id", "kappa", "page", "seconds")


def start_prediction(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                     cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Entry-weighted booking prediction per chain, overall and per origin, beside its base rate."""
    ch = load_chains(spark, source_dir, cfg)
    return mk.start_prediction(_solved(ch, [kappa]), ch.edges, ch.entries)


def gravity_ranking(spark: SparkSession, source_dir: str, kappa: float = 2.0, min_visits: int = 8,
                    include_gate: bool = True, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Pages ranked by gravity with points and multiple over the base rate."""
    ch = load_chains(spark, source_dir, cfg)
    ranked = mk.rank_pages(_solved(ch, [kappa]), ch.visits, min_visits, include_gate, cfg.gate)
    return ranked.select(
        "chain_id", "page", "visits", "gravity", "rank",
        ((F.col("gravity") - F.col("beta")) * 100).alias("points"),
        F.when(F.col("beta") != 0, F.col("gravity") / F.col("beta")).alias("multiple"),
        (F.col("gravity") < F.col("beta")).alias("below_base"),
    )


def kappa_sweep(spark: SparkSession, source_dir: str, kappas: Sequence[float] = (0.0, 2.0, 20.0),
                cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Gravity and rank of every page under several prior strengths, solved together."""
    ch = load_chains(spark, source_dir, cfg)
    ranked = mk.rank_pages(_solved(ch, kappas), None, 0, True, cfg.gate)
    return ranked.select("chain_id", "kappa", "page", "gravity", "rank")


def gravity_without_reloads(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                            cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Gravity, pageviews and seconds after removing page reloads (self-loops) from the chains."""
    ch = load_chains(spark, source_dir, cfg)
    s = _solved(ch, [kappa], ch.edges.where(F.col("src") != F.col("dst")), "without reloads")
    return s.select("chain_id", "kappa", "page", "gravity", "pageviews", "seconds")


def folded_gravity(spark: SparkSession, source_dir: str, kappa: float = 2.0, min_visits: int = 8,
                   cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Gravity on the smaller graph in which low-traffic pages are merged into one node per property."""
    return _folded(load_chains(spark, source_dir, cfg), kappa, min_visits)[1].select(
        "chain_id", "kappa", "page", "gravity"
    )


def _folded(ch: ChainInputs, kappa: float, min_visits: int) -> tuple[DataFrame, DataFrame]:
    """Edges of the folded graph, and their solution."""
    edges = mk.fold_minor_pages(ch.edges, ch.prop, min_visits)
    return edges, _solved(ch, [kappa], edges, f"folded below {min_visits} visits")


def lead_chain_folded_gravity(spark: SparkSession, source_dir: str, kappa: float = 2.0, min_visits: int = 8,
                              cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Gravity on the folded lead chains with visits, base rate and a display name, as charts show it."""
    edges, solved = _folded(load_chains(spark, source_dir, cfg), kappa, min_visits)
    visits = edges.groupBy("chain_id", F.col("src").alias("page")).agg(F.sum("n").alias("visits"))
    return solved.where(F.col("chain_id").startswith("lead/")).join(visits, ["chain_id", "page"]).select(
        "chain_id", F.col("page").alias("node"), display_label("page", cfg).alias("label"), "visits", "gravity", "beta"
    )


def fold_minor_pages(spark: SparkSession, source_dir: str, min_visits: int = 8,
                     cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Chain edges with low-traffic pages merged into one node per property."""
    ch = load_chains(spark, source_dir, cfg)
    return mk.fold_minor_pages(ch.edges, ch.prop, min_visits)


def page_profile(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Per page: where walks go next, entries against arrivals, and its share of booked ends."""
    return mk.page_profile(load_chains(spark, source_dir, cfg).edges)


def outcome_totals(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Sessions absorbed by each outcome per chain and their share."""
    return mk.outcome_totals(load_chains(spark, source_dir, cfg).edges)


def channel_gravity(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                    cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Page gravity within each channel's own sessions, beside that of all sessions.

    Shows whether channels shape journeys or only their volume. Lead sessions go by what the lead reports,
    site sessions by their first touch.
    """
    ch = load_chains(spark, source_dir, cfg)
    lead, site = load_leads(spark, source_dir, cfg), load_site(spark, source_dir, cfg)
    reported = lead.walk.join(lead.leads.select("email", F.col("origin").alias("_reported")), "email", "left")
    reported = reported.withColumn("channel", F.coalesce("_reported", F.lit(UNKNOWN_ORIGIN)))
    tracked = site.walk.join(site.channels.withColumnRenamed("origin", "channel"), "sk")
    edges = checkpointed(mk.count_edges(
        mk.lead_chain_edges(reported, cfg, "channel").unionByName(mk.site_chain_edges(tracked, "channel"))
    ))
    solved = _solved(ch, [kappa], edges, "by channel")
    visits = edges.groupBy("chain_id", F.col("src").alias("page")).agg(F.sum("n").alias("visits"))
    whole = _solved(ch, [kappa]).select("chain_id", "page", F.col("gravity").alias("overall"))
    parts = solved.join(visits, ["chain_id", "page"]).select(
        F.substring_index("chain_id", mk.PART, 1).alias("chain_id"),
        F.substring_index("chain_id", mk.PART, -1).alias("channel"), "page", "visits", "gravity", "beta",
    )
    return parts.join(whole, ["chain_id", "page"]).select(
        "chain_id", "channel", "page", "visits", "gravity", "beta", "overall"
    )


def booking_credit_gravity(spark: SparkSession, source_dir: str, kappa: float = 2.0,
                           cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Gravity of the pages that lead visitors view on the site, under three rules of what counts as booked.

    ``event``: sessions of booked visitors that end on the sales form; ``last_session``: the session from which
    a booked lead was submitted; ``fate``: every session of a booked visitor.
    """
    leads = read_table(spark, source_dir, "routed_leads")
    site = load_site(spark, source_dir, cfg)
    journeys = checkpointed(
        journey_before_submission(leads, site.pageviews, cfg).select("lead_id", "submit_sk")
        .join(leads.select("lead_id", "user_pseudo_id", F.coalesce("booked", F.lit(False)).alias("booked")), "lead_id")
    )
    visitors = journeys.groupBy("user_pseudo_id").agg(F.bool_or("booked").alias("fate"))
    last = journeys.where("booked").select(F.col("submit_sk").alias("sk"), F.lit(True).alias("_last")).distinct()
    views = site.pageviews.join(visitors, "user_pseudo_id")
    walk = checkpointed(
        neighbours(views, "sk", SESSION_ORDER, nxt=["path"], edges=["path"]).join(last, "sk", "left").select(
            "path", "next_path", "pos", "total", "fate", F.coalesce("_last", F.lit(False)).alias("last_session"),
            (F.col("fate") & (F.col("last_path") == cfg.gate)).alias("event"),
        )
    )
    rules = ("event", "last_session", "fate")
    solved = mk.absorb(mk.transition_probs(checkpointed(mk.credit_edges(walk, rules)), [kappa]))
    visits = walk.groupBy(F.col("path").alias("page")).agg(F.count("*").alias("visits"))
    gravities = solved.groupBy("page").agg(
        *[F.max(F.when(F.col("chain_id") == r, F.col("gravity"))).alias(r) for r in rules]
    )
    return visits.join(gravities, "page").select("page", "visits", *rules)


def route_fates(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """How the sessions that take each page-to-page transition end: the routes that lead to bookings."""
    lead, site = load_leads(spark, source_dir, cfg), load_site(spark, source_dir, cfg)
    routes = at.lead_routes(lead.walk, cfg).unionByName(at.site_routes(site.walk))
    return at.route_fates(routes, outcome_totals(spark, source_dir, cfg))


def bridge_pages(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Which pages are bridges that booked journeys pass through rather than destinations."""
    lead, site = load_leads(spark, source_dir, cfg), load_site(spark, source_dir, cfg)
    pages = br.booked_pages(lead.walk, ["email", "session"], "page", at.lead_ends(cfg)).unionByName(
        br.booked_pages(site.walk, ["sk"], "node", at.site_ends())
    )
    return br.bridge_pages(pages, at.lead_routes(lead.walk, cfg).unionByName(at.site_routes(site.walk)))
