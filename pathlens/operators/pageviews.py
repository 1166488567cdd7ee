"""Site events and pageviews: the shared inputs of the site and paid funnels and the site graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.channels import event_channel
from pathlens.functions.paths import canonical_path, content_group, group_label, section
from pathlens.operators.sequence import assign_splits, neighbours

SESSION_ORDER = ("event_ts", "event_id")


def session_key(visitor: Column | str, session: Column | str) -> Column:
    """``visitor|session``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    v = F.col(visitor) if isinstance(visitor, str) else visitor
    s = F.col(session) if isinstance(session, str) else session
    return F.concat(v, F.lit("|"), s.cast("string"))


def site_events(events: DataFrame, cfg: JourneyConfig = DEFAULT, distinct: bool = True) -> DataFrame:
    """Events of any name on the site host with a visitor and a session.

    The host and NOT NULL filters reach the Parquet scan as pushed filters. Re-delivered copies
    share every value, so dropping repeated event ids keeps exactly one of them (the partial
    aggregation collapses copies before the shuffle). Callers whose aggregates ignore repeats
    (min, max, or, first touch) pass ``distinct=False`` and skip that shuffle.
    """
    site = events.where(
        (F.col("device_web_hostname") == cfg.site_host)
        & F.col("user_pseudo_id").isNotNull()
        & F.col("ga_session_id").isNotNull()
    )
    if distinct:
        # Copies of one event are equal in every column: a hash-based distinct keeps one.
        site = site.distinct()
    return site.withColumn("sk", session_key("user_pseudo_id", "ga_session_id"))


def site_views(events: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """All site pageviews, one row per event, with their canonical path (NULL when there is none).

    ``page_view`` events on the site host with a visitor and a session; the path loses one leading
    locale segment and one trailing slash.
    """
    return (
        events.where(
            (F.col("event_name") == "page_view")
            & (F.col("device_web_hostname") == cfg.site_host)
            & F.col("user_pseudo_id").isNotNull()
            & F.col("ga_session_id").isNotNull()
        )
        .select(
            "event_id", "user_pseudo_id", "ga_session_id", "event_ts", "event_date",
            canonical_path("page_path", cfg).alias("path"),
        )
        # Copies of one event are equal in every column, so a hash-based distinct over the
        # projected columns keeps exactly one of them.
        .distinct()
        .select(
            "event_id", session_key("user_pseudo_id", "ga_session_id").alias("sk"),
            "user_pseudo_id", "ga_session_id", "event_ts", "event_date", "path",
        )
    )


def journey_views(views: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """The pageviews that count as steps of a journey.

    ``/careers`` and ``/about-us`` exactly are dropped (their time joins the page before).
    """
    return views.where(F.col("path").isNotNull() & ~F.col("path").isin(*cfg.dropped_pages))


def site_pageviews(events: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Canonical site pageviews with a path, one row per event, without dropped pages."""
    return journey_views(site_views(events.where(F.col("page_path").isNotNull()), cfg), cfg)


def first_touch() -> Column:
    """Channel fields of a session's earliest event, as an aggregate.

    ``min_by`` is a partial aggregate, so even a session with a third of all rows is reduced on the map
    side before its one row is shuffled. Re-delivered copies cannot change the earliest event.
    """
    return F.min_by(F.struct("gclid", "param_source", "traffic_source_source"), F.struct("event_ts", "event_id"))


def session_channels(events: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """First-touch channel of every site session, from its earliest site event of any name."""
    return (
        site_events(events, cfg, distinct=False).groupBy("sk")
        .agg(first_touch().alias("f"))
        .select(
            "sk",
            event_channel("f.gclid", "f.param_source", "f.traffic_source_source").alias("origin"),
        )
    )


def site_meta(views: DataFrame) -> DataFrame:
    """Date range, sessions, pageviews and visitors of site pageviews (any path, before drops)."""
    per_session = views.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_date").alias("lo"), F.max("event_date").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    # Counts of counts: no row is repeated for a distinct count.
    per_visitor = per_session.groupBy("user_pseudo_id").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("sessions")
    )
    return per_visitor.agg(
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("pageviews"), F.count(F.lit(1)).alias("visitors"),
    )


def with_splits(pv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Pageviews with the ``_split`` column that lets hot sessions spread over tasks.

    Written pageview tables already carry it; it is computed only when missing.
    """
    if "_split" in pv.columns:
        return pv
    return assign_splits(pv, "sk", "event_ts", cfg.rows_per_split, F.col("event_id"))


def site_dwell(pv: DataFrame, cfg: JourneyConfig = DEFAULT, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Seconds on each pageview: whole-second epoch of the next pageview minus this one's.

    Clamped to ``[0, dwell_cap]``; the last pageview of a session gets 0. The columns in ``keep``
    stay.
    """
    seq = neighbours(with_splits(pv, cfg), "sk", SESSION_ORDER, nxt=["event_ts"])
    gap = F.unix_timestamp("next_event_ts") - F.unix_timestamp("event_ts")
    dwell = F.least(F.greatest(F.coalesce(gap, F.lit(0)), F.lit(0)), F.lit(cfg.dwell_cap))
    return seq.select("event_id", "sk", *keep, dwell.cast("long").alias("dwell"))


def session_paths(pv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Every session's time-ordered page list, repeats kept, with its first and last time.

    The list is the result, so each session ends as one row. Ordinary sessions are gathered
    and sorted by one aggregation; a hot session is gathered and sorted per time range in
    parallel, and its ranges are then only concatenated in order.
    """
    pv = with_splits(pv, cfg)
    item = F.struct("event_ts", "event_id", "path")

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "sk", "visitor",
            F.transform("_seq", lambda x: x["path"]).alias("pages"),
            F.size("_seq").cast("long").alias("pageviews"),
            "first_ts", "last_ts",
        )

    ordinary = pv.where(F.col("_split").isNull()).groupBy("sk").agg(
        F.first("user_pseudo_id").alias("visitor"),
        F.array_sort(F.collect_list(item)).alias("_seq"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    ranges = pv.where(F.col("_split").isNotNull()).groupBy("sk", "_split").agg(
        F.first("user_pseudo_id").alias("visitor"),
        F.array_sort(F.collect_list(item)).alias("_part"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    hot = ranges.groupBy("sk").agg(
        F.first("visitor").alias("visitor"),
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("_split", "_part"))), lambda x: x["_part"])
        ).alias("_seq"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return finish(ordinary).unionByName(finish(hot))


def page_labels(pv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Content group, group label and tail section of every distinct canonical path."""
    grp = content_group("path", cfg)
    return (
        pv.groupBy("path")
        .agg(F.count(F.lit(1)).alias("pageviews"))
        .select(
            "path",
            grp.alias("content_group"),
            group_label(grp).alias("group_label"),
            section("path").alias("section"),
            "pageviews",
        )
    )


def collapse_repeats(pv_split: DataFrame, key: str, order, page: str) -> DataFrame:
    """Drop a row whose ``page`` equals the previous remaining row's in its key's order.

    Comparing each row with the previous raw row is the same thing: a run of equal pages keeps
    its first row.
    """
    seq = neighbours(pv_split, key, order, prev=[page])
    prev = F.col(f"prev_{page}")
    return seq.where(prev.isNull() | (F.col(page) != prev)).drop(f"prev_{page}", "pos", "total")
