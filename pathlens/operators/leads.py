"""Lead journeys: cleaned leads and pageviews, the lead graph, scopes and the lead funnel.

Lead pageviews cover the marketing site (bare paths), the docs and the product app (pages
prefixed with their host). A session is ``(email, session)`` ordered by time, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.channels import reported_origin
from pathlens.functions.paths import content_group, group_label, mask_agent_ids, property_of
from pathlens.functions.text import parse_utc, strip_ws, utc_date
from pathlens.operators.funnel import funnel_rows, mark_top, top_paths
from pathlens.operators.sequence import assign_splits, neighbours

KEY = ("email", "session")
ORDER = ("ts", "line_no")
BOOKED, LOST, START = "__BOOKED__", "__LOST__", "__START__"
APP_ORIGIN = "app dashboard"
UNKNOWN_ORIGIN = "other / unlisted"


def read_leads(leads: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """One row per lead email: the latest line's booking outcome and self-reported origin.

    Emails are stripped of white space and lower-cased; blank ones are skipped. Among lines of
    one email the greatest ``line_no`` supplies every field (``max_by``, a partial aggregate).
    """
    e = F.lower(strip_ws("email"))
    latest = (
        leads.select(e.alias("email"), "line_no", "status", "heard_about")
        .where(F.col("email") != "")
        .groupBy("email")
        .agg(F.max_by(F.struct("line_no", "status", "heard_about"), F.col("line_no")).alias("r"))
    )
    return latest.select(
        "email",
        F.coalesce(strip_ws("r.status").isin(*cfg.booked_statuses), F.lit(False)).alias("booked"),
        reported_origin("r.heard_about").alias("origin"),
        F.col("r.line_no").alias("line_no"),
    )


def read_journey_pages(pages: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Typed lead pageviews: normalised email, UTC time, masked agent ids, dwell and property."""
    page = mask_agent_ids(strip_ws("page"), cfg)
    dwell = F.coalesce(strip_ws("dwell_s").try_cast("bigint"), F.lit(0))
    return pages.select(
        "line_no",
        F.lower(strip_ws("email")).alias("email"),
        "session",
        parse_utc("ts_utc").alias("ts"),
        page.alias("page"),
        dwell.alias("dwell"),
    ).withColumn("prop", property_of("page", cfg))


def _is_app(cfg: JourneyConfig):
    return F.col("page").startswith(cfg.app_host.split(".")[0] + ".")


def lead_walk(pages: DataFrame, leads: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Every lead pageview (uncollapsed) with its session position, next page and scope flags.

    Adds ``pos``, ``total``, ``next_page``, ``first_page``, ``last_page``, ``in_www`` (the
    session has a site page), ``any_other`` (it has a page that is not an app page), the
    visitor's ``booked`` and the session ``origin``.
    """
    split = assign_splits(pages, list(KEY), "ts", cfg.rows_per_split, F.col("line_no"))
    is_app = _is_app(cfg)
    walk = neighbours(
        split, list(KEY), ORDER, prev=["page"], nxt=["page"], edges=["page"],
        flags={"in_www": F.col("prop") == "www", "any_other": ~is_app},
    )
    lk = leads.select(F.col("email").alias("_e"), F.col("booked").alias("_b"), F.col("origin").alias("_o"))
    walk = walk.join(lk, F.col("email") == F.col("_e"), "left")
    app_first = F.col("first_page").startswith(cfg.app_host.split(".")[0] + ".")
    return walk.withColumn("booked", F.coalesce("_b", F.lit(False))).withColumn(
        "origin", F.when(app_first, F.lit(APP_ORIGIN)).otherwise(F.coalesce("_o", F.lit(UNKNOWN_ORIGIN)))
    ).drop("_e", "_b", "_o")


def graph_pages(walk: DataFrame) -> DataFrame:
    """Per page: visits, dwell, visitors, booked and lost visits, entries, in-scope visits."""
    return walk.groupBy("page").agg(
        F.first("prop").alias("prop"),
        F.count(F.lit(1)).alias("visits"),
        F.sum("dwell").cast("long").alias("dwell"),
        F.count_distinct("email").alias("visitors"),
        F.count_if("booked").alias("visits_booked"),
        F.count_if(~F.col("booked")).alias("visits_lost"),
        F.count_if(F.col("pos") == 1).alias("entries"),
        F.count_if("in_www").alias("visits_www"),
    )


def walk_edges(walk: DataFrame, end_label) -> DataFrame:
    """START to the first page, page to next page, last page to ``end_label`` (a Column)."""
    start = walk.where(F.col("pos") == 1).select(
        F.lit(START).alias("src"), F.col("page").alias("dst"), "in_www"
    )
    inner = walk.where(F.col("next_page").isNotNull()).select(
        F.col("page").alias("src"), F.col("next_page").alias("dst"), "in_www"
    )
    end = walk.where(F.col("pos") == F.col("total")).select(
        F.col("page").alias("src"), end_label.alias("dst"), "in_www"
    )
    return start.unionByName(inner).unionByName(end)


def graph_edges(walk: DataFrame) -> DataFrame:
    """Transitions per scope: ``all`` counts every session, ``www`` only in-scope sessions."""
    e = walk_edges(walk, F.when(F.col("booked"), F.lit(BOOKED)).otherwise(F.lit(LOST)))
    scopes = F.explode(
        F.when(F.col("in_www"), F.array(F.lit("all"), F.lit("www"))).otherwise(F.array(F.lit("all")))
    )
    return (
        e.select(scopes.alias("scope"), "src", "dst")
        .groupBy("scope", "src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def entry_origins(walk: DataFrame) -> DataFrame:
    """Sessions per (origin, entry page, scope)."""
    firsts = walk.where(F.col("pos") == 1)
    scopes = F.explode(
        F.when(F.col("in_www"), F.array(F.lit("all"), F.lit("www"))).otherwise(F.array(F.lit("all")))
    )
    return (
        firsts.select("origin", "page", scopes.alias("scope"))
        .groupBy("origin", "page", "scope")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sessions(walk: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """One row per lead session: its start, scope flags and inclusion reason."""
    firsts = walk.where(F.col("pos") == 1)
    reason = (
        F.when(F.col("in_www"), F.lit("included"))
        .when(~F.col("any_other"), F.lit("pure app"))
        .otherwise(F.lit("docs, no site"))
    )
    return firsts.select(
        "email", "session", F.col("ts").alias("start_ts"), "in_www", "any_other", "booked",
        reason.alias("reason"),
    )


def inclusion(walk: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Sessions included in the marketing scope and those excluded, by reason."""
    return sessions(walk, cfg).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def meta(walk: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Date range of session starts, sessions, pageviews, visitors and booked visitors.

    One aggregation over the walk: a session's start is its first line (position 1).
    """
    start = F.when(F.col("pos") == 1, utc_date("ts"))
    return walk.agg(
        F.min(start).alias("first_date"),
        F.max(start).alias("last_date"),
        F.count_if(F.col("pos") == 1).alias("sessions"),
        F.count(F.lit(1)).alias("pageviews"),
        F.count_distinct("email").alias("visitors"),
        F.count_distinct(F.when(F.col("booked"), F.col("email"))).alias("visitors_booked"),
    )


def lead_funnel(walk: DataFrame, cfg: JourneyConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Step funnel over in-scope lead sessions with the app as origin or outcome only.

    Repeats are collapsed first. The app's leading run becomes the ``app dashboard`` origin and
    a trailing run the ``app`` outcome; interior app runs are removed and counted. Returns the
    funnel rows and a one-row frame with ``app_hops_elided``.
    """
    app_prefix = cfg.app_host.split(".")[0] + "."
    is_app = _is_app(cfg)
    collapsed = walk.where(F.col("prev_page").isNull() | (F.col("page") != F.col("prev_page")))
    included = collapsed.where("in_www").select(
        *KEY, *ORDER, "page", "prop", "booked", "origin", "_split",
        F.col("last_page").alias("session_last"),
    )

    # Interior app runs: every app run followed by a non-app page, minus the leading run
    # (a leading run is always followed by a site page, since included sessions have one).
    seq = neighbours(included, list(KEY), ORDER, nxt=["page"])
    run_ends = is_app & F.col("next_page").isNotNull() & ~F.col("next_page").startswith(app_prefix)
    hops_df = seq.agg(
        (F.count_if(run_ends) - F.count_if((F.col("pos") == 1) & is_app)).alias("app_hops_elided")
    )

    top = top_paths(walk.where(~is_app), "page", cfg.funnel_top)
    named = mark_top(included.where(~is_app), "page", top)
    node = (
        F.when(F.col("page") == "/", F.lit(cfg.homepage_label))
        .when((F.col("page") == cfg.gate) | F.col("is_top"), F.col("page"))
        .when(F.col("prop") == "docs", F.lit("(other docs pages)"))
        .otherwise(group_label(content_group("page", cfg)))
    )
    steps = neighbours(named.withColumn("node", node), list(KEY), ORDER, nxt=["node"], edges=["page"])
    end_dst = (
        F.when(F.col("session_last").startswith(app_prefix), F.lit("app"))
        .when(F.col("booked") & (F.col("last_page") == cfg.gate), F.lit("booked"))
        .otherwise(F.lit("exit"))
    )
    return funnel_rows(steps.withColumn("end_dst", end_dst), None, cfg.max_step), hops_df


def app_crossover(walk: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Sessions that stay in the app, never enter it, enter and stay, or return to the site."""
    app_prefix = cfg.app_host.split(".")[0] + "."
    is_app = F.col("page").startswith(app_prefix)
    back = is_app & F.col("next_page").isNotNull() & ~F.col("next_page").startswith(app_prefix)
    per = walk.groupBy(*KEY).agg(
        F.bool_and(is_app).alias("all_app"),
        F.bool_or(is_app).alias("any_app"),
        F.bool_or(back).alias("back"),
    )
    kind = (
        F.when(F.col("all_app"), F.lit("pure app"))
        .when(~F.col("any_app"), F.lit("never app"))
        .when(F.col("back"), F.lit("return to site"))
        .otherwise(F.lit("enter and stay"))
    )
    counted = per.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("sessions"))
    total = per.select(F.count(F.lit(1))).scalar()
    return counted.withColumn("share", (F.col("sessions") / total).cast("double"))
