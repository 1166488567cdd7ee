"""Paid-campaign attribution: paid sessions, campaign labels, spend and the paid funnels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.campaigns import clean_campaign
from pathlens.functions.text import non_empty
from pathlens.operators.funnel import funnel_rows, mark_top, site_node, top_paths
from pathlens.operators.pageviews import SESSION_ORDER, collapse_repeats, site_events, with_splits
from pathlens.operators.sequence import assign_splits, neighbours, running


def campaign_latest(history: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Newest name of each campaign id and its cleaned label.

    The newest ``updated_at`` wins; among ties the greatest name (NULL lowest). Taking one row
    per id before any join keeps later sums from multiplying by the history length.
    """
    w = Window.partitionBy("id").orderBy(F.desc("updated_at"), F.desc_nulls_last("name"))
    latest = (
        history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    )
    label = F.when(F.col("name").isNull(), F.concat(F.lit("campaign "), F.col("id").cast("string")))
    return latest.select(
        "id",
        F.col("name").alias("raw_name"),
        "updated_at",
        label.otherwise(clean_campaign("name", cfg)).alias("label"),
    )


def _paid_medium(cfg: JourneyConfig):
    return F.lower(F.col("param_medium")).isin(*cfg.paid_mediums)


def flag_columns(cfg: JourneyConfig = DEFAULT) -> list[Column]:
    """Paid flags of a session: click id, paid medium, LinkedIn paid, campaign id, UTM campaign.

    Every one is an OR or a MAX, so flags of two sets of events merge by aggregating their flags again,
    and merging the same events twice is harmless.
    """
    paid = _paid_medium(cfg)
    return [
        F.bool_or(non_empty("gclid").isNotNull()).alias("has_click_id"),
        F.bool_or(F.coalesce(paid, F.lit(False))).alias("_paid"),
        F.bool_or(
            F.coalesce(paid & F.lower(F.col("param_source")).contains("linkedin"), F.lit(False))
        ).alias("linkedin_paid"),
        F.max(non_empty("gad_campaign_id")).alias("cid"),
        F.max(F.when(paid, non_empty("param_campaign"))).alias("_ucamp"),
    ]


def session_flags(ev: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Paid flags of every session of some site events; a hot session is reduced map-side."""
    return ev.groupBy("sk").agg(*flag_columns(cfg))


def merge_flags(flags: DataFrame) -> DataFrame:
    """Re-aggregate stacked per-session flags (old state and new events) into one row per session."""
    return flags.groupBy("sk").agg(
        F.bool_or("has_click_id").alias("has_click_id"),
        F.bool_or("_paid").alias("_paid"),
        F.bool_or("linkedin_paid").alias("linkedin_paid"),
        F.max("cid").alias("cid"),
        F.max("_ucamp").alias("_ucamp"),
    )


def label_sessions(flags: DataFrame, latest: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Paid site sessions with their campaign label and origin, from the flags of all sessions.

    A session is paid when it has an ad click id or a paid-medium event (a campaign id alone is
    not enough). The label comes from the greatest campaign id (its latest cleaned name, else
    ``campaign <id>``) or, without one, the cleaned UTM campaign. The 8 labels with most sessions
    keep their name; others become ``other campaigns``; unlabelled sessions fall back to
    ``linkedin ads``, ``google ads (untagged)`` or ``other paid``.
    """
    flags = flags.where(F.col("has_click_id") | F.col("_paid"))
    # The campaign dimension is joined without a broadcast hint: Spark broadcasts it only when
    # its measured size is under the threshold and sort-merges otherwise.
    lab = flags.join(
        latest.select(F.col("id").alias("_id"), F.col("label").alias("_name")),
        F.col("cid").try_cast("bigint") == F.col("_id"),
        "left",
    )
    label = (
        F.when(F.col("cid").isNotNull(), F.coalesce("_name", F.concat(F.lit("campaign "), "cid")))
        .when(F.col("_ucamp").isNotNull(), clean_campaign("_ucamp", cfg))
    )
    lab = lab.select("sk", "cid", label.alias("label"), "has_click_id", "linkedin_paid")
    top = top_paths(lab.where(F.col("label").isNotNull()), "label", cfg.campaign_top)
    lab = mark_top(lab, "label", top)
    origin = (
        F.when(F.col("label").isNotNull() & F.col("is_top"), F.col("label"))
        .when(F.col("label").isNotNull(), F.lit("other campaigns"))
        .when(F.col("linkedin_paid"), F.lit("linkedin ads"))
        .when(F.col("has_click_id"), F.lit("google ads (untagged)"))
        .otherwise(F.lit("other paid"))
    )
    return lab.select("sk", "cid", "label", origin.alias("origin"), "has_click_id", "linkedin_paid")


def campaign_spend(stats: DataFrame, latest: DataFrame, first_date, last_date) -> DataFrame:
    """Spend (whole currency units, half away from zero) and clicks per cleaned label.

    Rows are taken as they are, repeats included; campaigns sharing a label are summed together
    and labels whose cost is not positive are left out.
    """
    per_label = clicks_by_label(stats, latest, first_date, last_date)
    return per_label.where(F.col("_micros") > 0).select("label", "spend", "clicks")


def clicks_by_label(stats: DataFrame, latest: DataFrame, first_date, last_date) -> DataFrame:
    s = stats.where(F.col("date").between(F.lit(first_date), F.lit(last_date)))
    j = s.join(latest.select("id", F.col("label").alias("_name")), "id", "left")
    label = F.coalesce("_name", F.concat(F.lit("campaign "), F.col("id").cast("string")))
    g = j.groupBy(label.alias("label")).agg(
        F.sum("cost_micros").alias("_micros"), F.sum("clicks").alias("clicks")
    )
    spend = F.round(F.col("_micros").cast("decimal(38,0)") / F.lit(1_000_000), 0).cast("long")
    return g.select("label", spend.alias("spend"), F.col("clicks").cast("long"), "_micros")


def click_reconciliation(
    stats: DataFrame, latest: DataFrame, sessions: DataFrame, first_date, last_date
) -> DataFrame:
    """Ad-reported clicks against observed paid sessions per label (full outer join)."""
    clicks = clicks_by_label(stats, latest, first_date, last_date).select("label", "clicks")
    seen = (
        sessions.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    both = clicks.join(seen, "label", "full")
    c = F.coalesce("clicks", F.lit(0)).cast("long")
    s = F.coalesce("sessions", F.lit(0)).cast("long")
    return both.select(
        "label", c.alias("clicks"), s.alias("sessions"),
        F.when(c != 0, s / c).alias("sessions_per_click"),
    )


def paid_pageviews(pv: DataFrame, sessions: DataFrame) -> DataFrame:
    """Site pageviews of paid sessions with their origin (an equi-join on the unique ``sk``)."""
    return pv.join(sessions.select("sk", "origin"), "sk")


def paid_meta(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Date range, sessions and pageviews of all site pageviews (any path) of paid sessions."""
    per = views.groupBy("sk").agg(
        F.min("event_date").alias("lo"), F.max("event_date").alias("hi"), F.count(F.lit(1)).alias("n")
    ).join(sessions.select("sk"), "sk", "left_semi")
    return per.agg(
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("n"), F.lit(0)).alias("pageviews"),
    )


def origin_outcome(ppv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Per paid origin: sessions, sessions touching the gate or confirmation, sessions confirmed."""
    per = ppv.groupBy("sk", "origin").agg(
        F.bool_or(F.col("path").isin(cfg.gate, cfg.confirmation)).alias("reached"),
        F.bool_or(F.col("path") == cfg.confirmation).alias("submitted"),
    )
    return per.groupBy("origin").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("reached").alias("reached"),
        F.count_if("submitted").alias("submitted"),
    )


def mark_confirmation(ppv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Paid pageviews flagged with ``submitted`` (the session reached the confirmation) and
    ``keep`` (the view lies strictly before the session's first confirmation and is not one).

    The first confirmation time comes from a per-session aggregate joined back on the session
    key; a skewed session is split across tasks by the adaptive skew-join handling.
    """
    conf_ts = ppv.groupBy("sk").agg(
        F.min(F.when(F.col("path") == cfg.confirmation, F.col("event_ts"))).alias("_t")
    )
    keep = (F.col("_t").isNull() | (F.col("event_ts") < F.col("_t"))) & (
        F.col("path") != cfg.confirmation
    )
    return (
        ppv.join(conf_ts, "sk")
        .withColumn("submitted", F.col("_t").isNotNull())
        .withColumn("keep", keep)
        .drop("_t")
    )


def cut_at_confirmation(marked: DataFrame, cfg: JourneyConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Split marked paid pageviews at each session's first confirmation.

    Returns ``(kept, state)``: ``kept`` holds the views to keep; ``state`` has one row per
    session with ``submitted``, ``kept_n`` (views kept) and ``kept_gate`` (a kept gate view).
    """
    state = marked.groupBy("sk", "origin").agg(
        F.bool_or("submitted").alias("submitted"),
        F.count_if("keep").alias("kept_n"),
        F.bool_or(F.col("keep") & (F.col("path") == cfg.gate)).alias("kept_gate"),
    )
    return marked.where("keep").drop("keep"), state


def paid_funnel(
    marked: DataFrame, form_only: bool = False, cfg: JourneyConfig = DEFAULT
) -> DataFrame:
    """Step funnel over paid sessions, cut at the confirmation page.

    A session is ``booked`` when it reached the confirmation. Sessions seen only on the
    confirmation page give no rows. With ``form_only`` the funnel, its top pages included, is
    recomputed over sessions whose kept pages include the gate or that submitted. ``marked``
    comes from :func:`mark_confirmation`.
    """
    kept, state = cut_at_confirmation(marked, cfg)
    if form_only:
        chosen = state.where((F.col("kept_n") > 0) & (F.col("kept_gate") | F.col("submitted")))
        kept = kept.join(chosen.select("sk"), "sk", "left_semi")
    collapsed = collapse_repeats(with_splits(kept, cfg), "sk", SESSION_ORDER, "path")
    top = top_paths(collapsed, "path", cfg.funnel_top)
    named = mark_top(collapsed, "path", top)
    named = named.withColumn("node", site_node(F.col("path"), F.col("is_top"), cfg))
    steps = neighbours(named, "sk", SESSION_ORDER, nxt=["node"]).withColumn(
        "end_dst", F.when(F.col("submitted"), F.lit("booked")).otherwise(F.lit("exit"))
    )
    return funnel_rows(steps, None, cfg.max_step)


def form_reach(marked: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Reachers (kept gate view or submitted), form touched, confirmation-only, submitted."""
    _kept, state = cut_at_confirmation(marked, cfg)
    reacher = F.col("kept_gate") | F.col("submitted")
    return state.agg(
        F.count_if(reacher).alias("reachers"),
        F.count_if(reacher & (F.col("kept_n") > 0)).alias("form_touched"),
        F.count_if(F.col("submitted") & (F.col("kept_n") == 0)).alias("confirmation_only"),
        F.count_if("submitted").alias("submitted"),
    )


def lead_campaigns(leads: DataFrame, events: DataFrame, sessions: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """The campaign of the paid session that each routed lead was last seen in, with its ``booked``.

    ``sessions``: ``sk``, ``campaign``. Leads are placed among the site events of their visitor's paid
    sessions, and take the campaign of the latest event up to the submission. Others have no row.
    """
    leads = leads.where(F.col("user_pseudo_id").isNotNull())
    seen = (
        site_events(events, cfg, distinct=False).select("user_pseudo_id", "sk", "event_ts", "event_id")
        .join(leads, "user_pseudo_id", "left_semi").join(sessions, "sk")
    )
    timeline = seen.select(
        "user_pseudo_id", F.col("event_ts").alias("t"), F.lit(0).alias("kind"), F.col("event_id").alias("id"),
        "campaign", F.lit(None).cast("boolean").alias("booked"),
    ).unionByName(leads.select(
        "user_pseudo_id", F.col("submitted_at").alias("t"), F.lit(1).alias("kind"), F.col("lead_id").alias("id"),
        F.lit(None).cast("string").alias("campaign"), F.coalesce("booked", F.lit(False)).alias("booked"),
    ))
    # Leads come after the events of their time.
    event = F.when(F.col("kind") == 0, F.col("id"))
    split = assign_splits(timeline, "user_pseudo_id", "t", cfg.rows_per_split, event)
    placed = running(split, "user_pseudo_id", ["t", "kind", "id"], lasts={"latest": F.col("campaign")})
    return placed.where("kind = 1 and latest is not null").select(F.col("latest").alias("campaign"), "booked")


def ads_full_funnel(
    clicks: DataFrame, sessions: DataFrame, marked: DataFrame, leads: DataFrame, cfg: JourneyConfig = DEFAULT
) -> DataFrame:
    """Per campaign: spend, clicks, paid sessions, sessions at the form, routed leads and bookings.

    ``clicks``: ``campaign``, ``spend``, ``clicks``; ``sessions``: ``sk``, ``campaign``; ``marked``: paid
    pageviews; ``leads`` as from :func:`lead_campaigns`.
    """
    formed = marked.where(F.col("path").isin(cfg.gate, cfg.confirmation)).select("sk").distinct()
    parts = [
        clicks,
        sessions.groupBy("campaign").agg(F.count("*").alias("sessions")),
        sessions.join(formed, "sk", "left_semi").groupBy("campaign").agg(F.count("*").alias("form")),
        leads.groupBy("campaign").agg(F.count("*").alias("routed"), F.count_if("booked").alias("booked")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = ("spend", "clicks", "sessions", "form", "routed", "booked")
    return rows.groupBy("campaign").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]
    ).withColumn("cost_per_booking", F.try_divide("spend", "booked").cast("double"))
