"""Site funnel, site transition graph and the reports derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators.funnel import funnel_rows, mark_top, site_node, top_paths
from pathlens.operators.pageviews import SESSION_ORDER, collapse_repeats, with_splits
from pathlens.operators.sequence import SPLIT, neighbours

START, BOOKED, LOST = "__START__", "__BOOKED__", "__LOST__"


def collapsed_site_steps(pv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Site pageviews with repeats dropped, still carrying ``_split`` for the next pass."""
    return collapse_repeats(with_splits(pv, cfg), "sk", SESSION_ORDER, "path")


def number_steps(collapsed: DataFrame, top: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """One row per collapsed step: ``sk, pos, total, node, next_node, path, last_path, event_date``."""
    named = mark_top(collapsed, "path", top)
    named = named.withColumn("node", site_node(F.col("path"), F.col("is_top"), cfg))
    return neighbours(named, "sk", SESSION_ORDER, nxt=["node"], edges=["path", "event_date"])


def site_funnel(pv: DataFrame, channels: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Step funnel over all site sessions.

    Repeats are collapsed, the 12 most frequent collapsed paths are named, other pages fold to
    their section, and a session is ``booked`` when its last page is the gate.
    """
    return funnel_from_collapsed(collapsed_site_steps(pv, cfg), channels, cfg)


def funnel_from_collapsed(collapsed: DataFrame, channels: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """The site funnel from already collapsed steps (see :func:`site_funnel`)."""
    steps = number_steps(collapsed, top_paths(collapsed, "path", cfg.funnel_top), cfg)
    steps = steps.withColumn(
        "end_dst", F.when(F.col("last_path") == cfg.gate, "booked").otherwise("exit")
    )
    return funnel_rows(steps, channels, cfg.max_step)


def site_top_pages(
    pv: DataFrame, n: int = 12, basis: str = "collapsed", cfg: JourneyConfig = DEFAULT
) -> DataFrame:
    """Most viewed canonical pages with their rank, plus the homepage and gate if not among them.

    ``basis`` is ``collapsed`` (repeats in a session counted once) or ``raw``. The two always
    listed pages are ranked among all paths by counting the paths ahead of them, two scalar
    subqueries over the per-path counts; no global window is needed.
    """
    if basis not in ("collapsed", "raw"):
        raise ValueError("basis must be 'collapsed' or 'raw'")
    rows = collapsed_site_steps(pv, cfg) if basis == "collapsed" else pv
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.desc("views"), F.asc("path")).limit(n)
    # At most n rows: numbering them in one partition is bounded.
    top = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("views"), F.asc("path")))
    )
    extras = []
    for page in ("/", cfg.gate):
        v = F.coalesce(counts.where(F.col("path") == page).select("views").scalar(), F.lit(0))
        ahead = counts.where(
            (F.col("views") > v) | ((F.col("views") == v) & (F.col("path") < F.lit(page)))
        ).select(F.count(F.lit(1))).scalar()
        extras.append(
            counts.sparkSession.range(1).select(
                F.lit(page).alias("path"), v.cast("long").alias("views"), (ahead + 1).alias("rank")
            )
        )
    # Listed pages that are among the top ones already are not repeated.
    listed = extras[0].unionByName(extras[1]).join(top.select("path"), "path", "left_anti")
    return top.unionByName(listed).select(
        "path", F.col("views").cast("long"), F.col("rank").cast("int")
    )


def site_steps(pv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Every site pageview with its neighbours in the session, from one pass over the sessions.

    Holds the rows of :func:`site_walk` and, where ``turned`` is true, those of :func:`collapsed_site_steps`.
    """
    named = mark_top(with_splits(pv, cfg), "path", top_paths(pv, "path", cfg.graph_top))

    def node(path: str, is_top: str) -> Column:
        return (
            F.when(F.col(path) == "/", F.lit(cfg.homepage_label))
            .when((F.col(path) == cfg.gate) | F.col(is_top), F.col(path))
            .when(F.col(path).isNotNull(), F.lit(cfg.site_tail_label))
        )

    # Nodes follow from paths, so they are named after the shuffle.
    seq = neighbours(named, "sk", SESSION_ORDER, prev=["path"], nxt=["path", "is_top", "event_ts"], edges=["path"])
    gap = F.unix_timestamp("next_event_ts") - F.unix_timestamp("event_ts")
    return seq.select(
        "event_id", "sk", "user_pseudo_id", "path", node("path", "is_top").alias("node"),
        node("next_path", "next_is_top").alias("next_node"), "pos", "total",
        F.least(F.greatest(F.coalesce(gap, F.lit(0)), F.lit(0)), F.lit(cfg.dwell_cap))
        .cast("long").alias("dwell"),
        (F.col("last_path") == cfg.gate).alias("booked"),
        "event_ts", "event_date", SPLIT,
        (F.col("prev_path").isNull() | (F.col("path") != F.col("prev_path"))).alias("turned"),
    )


def walk_of(steps: DataFrame) -> DataFrame:
    """The walk (see :func:`site_walk`) from written steps."""
    return steps.drop("event_ts", "event_date", SPLIT, "turned")


def collapsed_of(steps: DataFrame) -> DataFrame:
    """The pageviews that are no repeats of the one before, from written steps."""
    return steps.where("turned").select("event_id", "sk", "event_ts", "event_date", "path", SPLIT)


def site_walk(pv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Every site pageview, uncollapsed, with its graph node, the next node, dwell and outcome.

    Nodes: ``/`` is homepage; the gate and the 60 most viewed paths keep their path; every
    other path is ``(other site pages)``. ``booked`` is true when the session's last page is the
    gate.
    """
    return walk_of(site_steps(pv, cfg))


def graph_pages(walk: DataFrame) -> DataFrame:
    """Per node: visits, dwell, distinct visitors, entries, visits in booked and lost sessions."""
    return walk.groupBy("node").agg(
        F.lit("www").alias("prop"),
        F.count(F.lit(1)).alias("visits"),
        F.sum("dwell").cast("long").alias("dwell"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count_if(F.col("pos") == 1).alias("entries"),
        F.count_if(F.col("booked")).alias("visits_booked"),
    ).withColumn("visits_lost", F.col("visits") - F.col("visits_booked"))


def walk_edges(walk: DataFrame, booked: str = BOOKED, lost: str = LOST) -> DataFrame:
    """Edge rows of a walk: START to the first node, node to next node, last node to its end."""
    start = walk.where(F.col("pos") == 1).select(F.lit(START).alias("src"), F.col("node").alias("dst"))
    inner = walk.where(F.col("next_node").isNotNull()).select(
        F.col("node").alias("src"), F.col("next_node").alias("dst")
    )
    end = walk.where(F.col("pos") == F.col("total")).select(
        F.col("node").alias("src"),
        F.when(F.col("booked"), F.lit(booked)).otherwise(F.lit(lost)).alias("dst"),
    )
    return start.unionByName(inner).unionByName(end)


def graph_edges(walk: DataFrame) -> DataFrame:
    """Weighted transitions of the site graph: one row per (src, dst) with its count."""
    return walk_edges(walk).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def entry_origins(walk: DataFrame, channels: DataFrame) -> DataFrame:
    """Sessions per (origin, entry node), listed under scope ``www`` and again under ``all``."""
    entries = walk.where(F.col("pos") == 1).select("sk", "node").join(channels, "sk")
    counted = entries.groupBy("origin", "node").agg(F.count(F.lit(1)).alias("n"))
    scopes = F.explode(F.array(F.lit("www"), F.lit("all"))).alias("scope")
    return counted.select("origin", "node", scopes, "n")


def depth_survival(collapsed: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Sessions reaching each funnel depth 1..max_step, their share, and sessions ending there.

    ``collapsed`` holds the pageviews with repeats dropped (:func:`collapsed_site_steps`).
    """
    totals = collapsed.groupBy("sk").agg(F.count(F.lit(1)).alias("total"))
    m = cfg.max_step
    aggs = [F.count(F.lit(1)).alias("all")]
    for d in range(1, m + 1):
        aggs.append(F.count_if(F.col("total") >= d).alias(f"r{d}"))
        end_cond = F.col("total") >= d if d == m else F.col("total") == d
        aggs.append(F.count_if(end_cond).alias(f"e{d}"))
    wide = totals.agg(*aggs)
    stack = "stack({m}, {items}) as (depth, reaching, ending)".format(
        m=m, items=", ".join(f"{d}, r{d}, e{d}" for d in range(1, m + 1))
    )
    return wide.selectExpr("all", stack).select(
        F.col("depth").cast("int"),
        F.col("reaching").cast("long"),
        F.try_divide(F.col("reaching"), F.col("all")).cast("double").alias("share"),
        F.col("ending").cast("long"),
    )


def funnel_leaks(
    pv: DataFrame,
    channels: DataFrame,
    first_date=None,
    last_date=None,
    origins: Sequence[str] = (),
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Exits and exit rate per (step, node) for site sessions of a date window and audience.

    Sessions are chosen by their first pageview's ``event_date`` and first-touch origin before
    the top pages are ranked, so nodes are those of a funnel over just these sessions.
    """
    if first_date is not None or last_date is not None or origins:
        first = pv.groupBy("sk").agg(
            F.min_by("event_date", F.struct(*SESSION_ORDER)).alias("first_date")
        )
        cond = F.lit(True)
        if first_date is not None:
            cond = cond & (F.col("first_date") >= F.lit(first_date).cast("date"))
        if last_date is not None:
            cond = cond & (F.col("first_date") <= F.lit(last_date).cast("date"))
        chosen = first.where(cond).select("sk")
        if origins:
            chosen = chosen.join(channels.where(F.col("origin").isin(*origins)), "sk", "left_semi")
        pv = pv.join(chosen, "sk", "left_semi")
    collapsed = collapsed_site_steps(pv, cfg)
    steps = number_steps(collapsed, top_paths(collapsed, "path", cfg.funnel_top), cfg)
    m = cfg.max_step
    at_end = F.col("pos") == F.least(F.col("total"), F.lit(m))
    exit_end = at_end & (F.col("last_path") != cfg.gate)
    return (
        steps.where(F.col("pos") <= m)
        .groupBy(F.col("pos").cast("int").alias("c"), "node")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(exit_end).alias("exits"))
        .withColumn("exit_rate", F.try_divide(F.col("exits"), F.col("sessions")).cast("double"))
    )
