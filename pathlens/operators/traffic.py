"""Traffic, data-capture and freshness reports over the raw event table and the other sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.text import monday, non_empty, parse_utc, utc_date, utc_week
from pathlens.operators.crm import weekly_rate
from pathlens.operators.pageviews import session_key, site_dwell
from pathlens.sources.store import checkpointed


def _host() -> Column:
    return F.coalesce(F.col("device_web_hostname"), F.lit("(none)")).alias("host")


def _session_pair() -> Column:
    """(visitor, session) as one value, NULL unless both parts are present."""
    return F.when(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull(),
        F.struct("user_pseudo_id", "ga_session_id"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id: re-delivered copies share every value, so a hash-based distinct
    over the (projected) columns keeps exactly one of them."""
    return events.distinct()


def traffic_totals(events: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """Visitors, sessions, pageviews, pageview share and weekly sessions per host.

    Distinct counts are counts of groups: events are reduced to pageviews and sessions, these to
    sessions, these to visitors. No step repeats a row for each count, and all but the first work on
    far fewer rows. Copies of an event fall together in the first.
    """
    ev = events
    if first_date is not None:
        ev = ev.where(F.col("event_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        ev = ev.where(F.col("event_date") <= F.lit(last_date).cast("date"))
    dates = [F.min("lo").alias("lo"), F.max("hi").alias("hi")]
    # Events that are no pageviews share one row in each session.
    view = F.when(F.col("event_name") == "page_view", F.col("event_id")).alias("view")
    views = ev.groupBy(_host(), "user_pseudo_id", "ga_session_id", view).agg(
        F.min("event_date").alias("lo"), F.max("event_date").alias("hi")
    )
    sessions = views.groupBy("host", "user_pseudo_id", "ga_session_id").agg(F.count("view").alias("views"), *dates)
    known = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    visitors = sessions.groupBy("host", "user_pseudo_id").agg(
        F.sum("views").alias("views"), F.count_if(known).alias("sessions"), *dates
    )
    per = visitors.groupBy("host").agg(
        F.count("user_pseudo_id").alias("visitors"), F.sum("sessions").alias("sessions"),
        F.sum("views").alias("pageviews"), F.min("lo").alias("_lo"), F.max("hi").alias("_hi"),
    )
    # One row per host: a window over all of them is small and bounded by the number of hosts.
    hosts = Window.partitionBy()
    lo = F.lit(first_date).cast("date") if first_date is not None else F.min("_lo").over(hosts)
    hi = F.lit(last_date).cast("date") if last_date is not None else F.max("_hi").over(hosts)
    days = F.datediff(hi, lo) + 1
    return per.select(
        "host", "visitors", "sessions", "pageviews",
        F.try_divide(F.col("pageviews"), F.sum("pageviews").over(hosts)).cast("double").alias("pageview_share"),
        weekly_rate(F.col("sessions"), days).alias("weekly_sessions"),
    )


def capture_rates(events: DataFrame, period: str = "day") -> DataFrame:
    """Per period and host: events and the shares carrying session, visitor, UTM and campaign ids."""
    if period not in ("day", "week"):
        raise ValueError("period must be 'day' or 'week'")
    ev = distinct_events(events.select(
        "event_id", "event_date", "device_web_hostname", "ga_session_id", "user_pseudo_id",
        "param_source", "param_medium", "param_campaign", "gad_campaign_id",
    ))
    start = F.col("event_date") if period == "day" else monday("event_date")
    utm = (
        non_empty("param_source").isNotNull()
        | non_empty("param_medium").isNotNull()
        | non_empty("param_campaign").isNotNull()
    )
    n = F.count(F.lit(1))
    return ev.groupBy(start.alias("period_start"), _host()).agg(
        n.alias("events"),
        (F.count_if(F.col("ga_session_id").isNotNull()) / n).cast("double").alias("session_id_rate"),
        (F.count_if(F.col("user_pseudo_id").isNotNull()) / n).cast("double").alias("visitor_id_rate"),
        (F.count_if(utm) / n).cast("double").alias("utm_rate"),
        (F.count_if(non_empty("gad_campaign_id").isNotNull()) / n).cast("double").alias("campaign_id_rate"),
    )


def site_visitors_approx(events: DataFrame, cfg: JourneyConfig = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Per day on the site host: approximate visitors and sessions (HyperLogLog++), exact pageviews.

    The sketches merge map-side, so the cost does not grow with the number of distinct visitors
    per day. Pageviews are counted by themselves: in one aggregation with the sketches, every event id
    would have sketches of its own until the ids are counted.
    """
    ev = events.where(F.col("device_web_hostname") == cfg.site_host)
    sketched = ev.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("visitors"),
        F.approx_count_distinct(_session_pair(), rsd).alias("sessions"),
    )
    views = ev.where(F.col("event_name") == "page_view").select("event_date", "event_id").distinct()
    counted = views.groupBy("event_date").agg(F.count("event_id").alias("pageviews"))
    # Two rows a day at most.
    return sketched.unionByName(counted, allowMissingColumns=True).groupBy("event_date").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("visitors", "sessions", "pageviews")]
    )


# Time column of every source and whether it is text to be read as UTC.
SOURCE_TIMES = (
    ("web_events", "event_ts", False),
    ("campaign_stats", "date", False),
    ("journey_pages", "ts_utc", True),
    ("visitor_exports", "last_seen", True),
    ("routed_leads", "submitted_at", False),
    ("meetings", "scheduled_for", False),
    ("deals", "created_at", False),
    ("account_visits", "ts", False),
    ("signups", "created_at", False),
    ("charges", "ts", False),
)


def source_span(name: str, df: DataFrame, col: str, text: bool) -> DataFrame:
    """Rows and the UTC first and last date of one source's time column."""
    c = F.col(col)
    if text:
        d = utc_date(parse_utc(c))
    elif dict(df.dtypes)[col] == "date":
        d = c
    else:
        d = utc_date(c)
    return df.agg(
        F.lit(name).alias("source"), F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
    )


def source_freshness(spans: DataFrame, as_of, row_cap: int, capped=("visitor_exports",)) -> DataFrame:
    """Lag of every source behind ``as_of`` and whether a capped export hit its row limit."""
    return spans.select(
        "source", "rows", "first_date", "last_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).cast("int").alias("lag_days"),
        (F.col("source").isin(*capped) & (F.col("rows") >= row_cap)).alias("at_cap"),
    )


def usage_cohorts(events: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Visitors of the product app by the week they first came, followed week by week.

    ``active`` visitors viewed a page in the week, ``unbroken`` ones in every week so far.
    """
    views = (
        events.where(
            (F.col("event_name") == "page_view") & (F.col("device_web_hostname") == cfg.app_host)
            & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
        )
        .select(
            "event_id", "event_ts", "user_pseudo_id", session_key("user_pseudo_id", "ga_session_id").alias("sk"),
        )
        .distinct()
    )
    timed = site_dwell(views, cfg, keep=("user_pseudo_id", "event_ts"))
    weekly = timed.groupBy(F.col("user_pseudo_id").alias("visitor"), utc_week("event_ts").alias("week")).agg(
        F.sum("dwell").alias("dwell")
    )
    # A visitor has one row per week here.
    own = Window.partitionBy("visitor").orderBy("week")
    weekly = weekly.withColumns({"cohort": F.first("week").over(own), "nth": F.row_number().over(own)})
    number = F.floor(F.datediff("week", "cohort") / 7).cast("int")
    per = checkpointed(weekly.groupBy("cohort", "week").agg(
        F.count("*").alias("active"), F.count_if(F.col("nth") == number + 1).alias("unbroken"),
        F.sum("dwell").alias("dwell"),
    ))
    sizes = per.where("week = cohort").select("cohort", F.col("active").alias("visitors"))
    last = per.select(F.max("week")).scalar()
    weeks = sizes.select(
        "cohort", "visitors", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    active, unbroken, dwell = (F.coalesce(c, F.lit(0)) for c in ("active", "unbroken", "dwell"))
    return weeks.join(per, ["cohort", "week"], "left").select(
        "cohort", "week", number.alias("week_no"), "visitors", active.alias("active"), unbroken.alias("unbroken"),
        (active / F.col("visitors")).alias("retention"), (dwell / 60).alias("minutes"),
    )


def _month(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month").alias("month")


def monthly_index(pageviews: DataFrame, signups: DataFrame, leads: DataFrame) -> DataFrame:
    """Site visitors, product signups and bookings per UTC month, and the latter two per 1,000 visitors.

    The sources share no key, so this is an index and not a funnel. A count is NULL in months that its
    source does not cover, and 0 in covered months without any.
    """
    booked = F.coalesce(F.col("booked"), F.lit(False))
    counts = {
        "visitors": pageviews.select(_month("event_ts"), "user_pseudo_id").distinct().groupBy("month").agg(F.count("*").alias("n")),
        "signups": signups.groupBy(_month("created_at")).agg(F.count("*").alias("n")),
        "bookings": leads.groupBy(_month("submitted_at")).agg(F.count_if(booked).alias("n")),
    }
    rows = [df.select(F.lit(name).alias("what"), "month", "n") for name, df in counts.items()]
    # A few rows per source and month.
    found = checkpointed(rows[0].unionByName(rows[1]).unionByName(rows[2]).where("month is not null"))
    months = found.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where("lo is not null").select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    spans = found.groupBy("what").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    covered = spans.select("what", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = covered.join(found, ["what", "month"], "left").groupBy("month").agg(
        *[F.max(F.when(F.col("what") == c, F.coalesce("n", F.lit(0)))).alias(c) for c in counts]
    )
    per = [F.try_divide(F.col(c) * 1000, F.col("visitors")).cast("double").alias(f"{c}_per_1000") for c in ("signups", "bookings")]
    return months.join(filled, "month", "left").select("month", *counts, *per)


def recent_capture(events: DataFrame, last_date, cfg: JourneyConfig = DEFAULT, days: int = 7) -> DataFrame:
    """Shares of the site pageviews of the last ``days`` UTC dates that carry session, visitor and UTM tags."""
    date = utc_date("event_ts")
    views = events.where(
        (F.col("event_name") == "page_view") & (F.col("device_web_hostname") == cfg.site_host)
        & date.between(F.date_sub(F.lit(last_date), days - 1), F.lit(last_date))
    ).select(
        "event_id", F.col("ga_session_id").isNotNull().alias("session"), F.col("user_pseudo_id").isNotNull().alias("visitor"),
        F.coalesce(*[non_empty(f"param_{c}") for c in ("source", "medium", "campaign")]).isNotNull().alias("utm"),
    )
    n = F.count(F.lit(1))
    return distinct_events(views).agg(*[
        F.try_divide(F.count_if(c), n).cast("double").alias(name)
        for c, name in (("session", "session_id_rate"), ("visitor", "visitor_id_rate"), ("utm", "utm_rate"))
    ])


def source_health(freshness: DataFrame, capture: DataFrame, runs: DataFrame, amber_days: int = 1, red_days: int = 7) -> DataFrame:
    """Freshness, tracking capture, last build and a traffic light for every source.

    ``freshness``: rows of :func:`source_freshness`; ``capture``: one row of rates, those of ``web_events``;
    ``runs``: ``source``, ``last_run``.
    """
    rates = capture.select(F.lit("web_events").alias("source"), "*")
    late = F.col("lag_days")
    status = (
        F.when(late.isNull() | (late > red_days), "red")
        .when((late > amber_days) | F.col("at_cap"), "amber").otherwise("green")
    )
    return freshness.join(rates, "source", "left").join(runs, "source", "left").select(
        "source", "rows", "last_date", "lag_days", "at_cap", "session_id_rate", "visitor_id_rate", "utm_rate",
        "last_run", status.alias("status"),
    )
