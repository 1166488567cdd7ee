"""Lead, account, traffic and weekly report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.channels import observed_channel
from pathlens.functions.text import utc_date, utc_week, monday
from pathlens.operators import accounts as acc
from pathlens.operators import attribution
from pathlens.operators import crm
from pathlens.operators import traffic as tr
from pathlens.operators.pageviews import SESSION_ORDER
from pathlens.plans.site import load_site, published_path
from pathlens.sources.published import read_published
from pathlens.sources.store import checkpointed
from pathlens.sources.tables import read_table

#: The tables that each published payload is made from.
PAYLOAD_SOURCES = {
    "site": ("web_events",),
    "paid": ("web_events", "campaign_history", "campaign_stats"),
    "paid_form": ("web_events", "campaign_history", "campaign_stats"),
    "lead": ("leads", "journey_pages"),
    "export": ("visitor_exports",),
    "icp": ("routed_leads", "web_events"),
}


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def classify_icp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ideal-customer-profile flag and its basis for every routed lead."""
    return crm.classify_icp(_t(spark, source_dir, "routed_leads"))


def lead_totals(spark: SparkSession, source_dir: str, first=None, last=None) -> DataFrame:
    """Routed, booked and canceled leads with booking rates, for all and for ICP leads."""
    return crm.lead_totals(_t(spark, source_dir, "routed_leads"), first, last)


def weekly_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly routed, booked and ICP leads keyed by Monday."""
    return crm.weekly_leads(_t(spark, source_dir, "routed_leads"))


def lead_breakdown(
    spark: SparkSession, source_dir: str, dim: str = "team", population: str | None = None,
    n: int = 10, cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Lead counts, bookings and shares by one descriptive dimension, top values only."""
    return crm.lead_breakdown(_t(spark, source_dir, "routed_leads"), dim, population, n, cfg)


def size_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """ICP leads by company-size band, in fixed band order."""
    return crm.size_bands(_t(spark, source_dir, "routed_leads"))


def meeting_chain(spark: SparkSession, source_dir: str, population: str = "all") -> DataFrame:
    """Submission to booked to kept meetings, as shares of submissions."""
    return crm.meeting_chain(_t(spark, source_dir, "routed_leads"), _t(spark, source_dir, "meetings"), population)


def deal_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals of leads with a kept meeting, by segment."""
    return crm.deal_segments(
        _t(spark, source_dir, "routed_leads"), _t(spark, source_dir, "meetings"), _t(spark, source_dir, "deals")
    )


def attribution_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracked against self-reported channel shares of routed leads."""
    return crm.attribution_gap(_t(spark, source_dir, "routed_leads"))


def signup_split(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Weekly product signups split into business and free-mail addresses."""
    return crm.signup_split(_t(spark, source_dir, "signups"), cfg)


def new_paying_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly new paying accounts and successful charge volume."""
    return crm.new_paying_accounts(_t(spark, source_dir, "charges"))


def account_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identified company visits narrowed to engaged, enterprise-sized, distinct companies."""
    return acc.account_funnel(_t(spark, source_dir, "account_visits"))


def content_share(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Share of identified-company pageviews by content group."""
    return acc.content_share(_t(spark, source_dir, "account_visits"), cfg)


def unconverted_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engaged enterprise companies that ever submitted a lead against those that never did."""
    return acc.unconverted_accounts(_t(spark, source_dir, "account_visits"), _t(spark, source_dir, "routed_leads"))


def _journeys(spark: SparkSession, source_dir: str, cfg: JourneyConfig) -> DataFrame:
    site = load_site(spark, source_dir, cfg)
    return acc.journey_before_submission(_t(spark, source_dir, "routed_leads"), site.pageviews, cfg)


def journey_before_submission(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Each routed lead's site pageviews up to its submission, and its submitting session."""
    return _journeys(spark, source_dir, cfg)


def journey_coverage(
    spark: SparkSession, source_dir: str, since=None, population: str = "icp",
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Share of eligible leads whose pre-submission journey was captured."""
    leads = crm.population(_t(spark, source_dir, "routed_leads"), population)
    if since is None:
        # Midnight UTC of the first site day, whatever the session time zone.
        since = load_site(spark, source_dir, cfg).meta().select(
            F.timestamp_seconds(F.unix_date("first_date").cast("long") * 86400)
        ).scalar()
    return acc.journey_coverage(leads, _journeys(spark, source_dir, cfg), since, population)


def landing_pages(spark: SparkSession, source_dir: str, n: int = 10, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Landing page of the submitting session: ICP leads and bookings per page."""
    icp = crm.population(_t(spark, source_dir, "routed_leads"), "icp")
    return acc.landing_pages(icp, _journeys(spark, source_dir, cfg), n)


def journey_shape(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Shape of ICP pre-submission journeys."""
    icp = crm.population(_t(spark, source_dir, "routed_leads"), "icp")
    return acc.journey_shape(icp, _journeys(spark, source_dir, cfg))


def account_landing(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Landing-page mix of engaged company visits beside that of lead submissions."""
    return acc.account_landing(_t(spark, source_dir, "account_visits"), _journeys(spark, source_dir, cfg), cfg)


def traffic_totals(spark: SparkSession, source_dir: str, first_date=None, last_date=None) -> DataFrame:
    """Visitors, sessions and pageviews per host, with each host's pageview share."""
    return tr.traffic_totals(_t(spark, source_dir, "web_events"), first_date, last_date)


def capture_rates(spark: SparkSession, source_dir: str, period: str = "day") -> DataFrame:
    """Share of events carrying session, visitor, UTM and campaign ids, per period and host."""
    return tr.capture_rates(_t(spark, source_dir, "web_events"), period)


def site_visitors_approx(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Approximate distinct site visitors and sessions per day, exact pageviews."""
    return tr.site_visitors_approx(_t(spark, source_dir, "web_events"), cfg)


def source_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = [
        tr.source_span(name, _t(spark, source_dir, name), col, text)
        for name, col, text in tr.SOURCE_TIMES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_freshness(
    spark: SparkSession, source_dir: str, as_of=None, row_cap: int = 10_000
) -> DataFrame:
    """Real date span, rows and lag of every source; flags exports at the row cap.

    Without ``as_of`` the lag is measured against the freshest source's last date.
    """
    spans = source_spans(spark, source_dir)
    if as_of is None:
        as_of = spans.select(F.max("last_date")).scalar()
    return tr.source_freshness(spans, as_of, row_cap)


def stage_rates(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Each funnel stage as a weekly rate over its own observation window."""
    site = load_site(spark, source_dir, cfg)
    meta = site.meta()
    confirmations = site.pageviews.where(F.col("path") == cfg.confirmation).select(
        F.countDistinct("sk").alias("n")
    )
    site_rows = crm.stage_row("site sessions", meta.select(F.col("sessions").alias("n"), "first_date", "last_date"))
    conf_rows = crm.stage_row(
        "confirmations",
        meta.select(F.lit(confirmations.scalar()).alias("n"), "first_date", "last_date"),
    )
    rest = crm.crm_stages(
        _t(spark, source_dir, "routed_leads"), _t(spark, source_dir, "meetings"), _t(spark, source_dir, "deals")
    )
    return site_rows.unionByName(conf_rows).unionByName(rest)


def week_over_week_by_channel(
    spark: SparkSession, source_dir: str, as_of=None, cfg: JourneyConfig = DEFAULT
) -> DataFrame:
    """The headline weekly metrics split by channel, ChatGPT being one of the channels."""
    return week_over_week(spark, source_dir, as_of, "channel", cfg).where(F.col("metric") != "chatgpt_sessions")


def week_over_week(
    spark: SparkSession, source_dir: str, as_of=None, by: str | None = None,
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Headline weekly metrics for the last complete Monday-to-Sunday week against the week before.

    Without ``as_of`` the report is as of the day after the last event. With ``by="channel"``
    every metric is also split by ``channel``: site-session metrics by the session's first-touch
    channel, lead metrics by the tracked UTM channel, and signups and accounts, which carry no
    channel, under ``(all)``. Every channel is followed from the metric's first week on.
    """
    if by not in (None, "channel"):
        raise ValueError("by must be None or 'channel'")
    site = load_site(spark, source_dir, cfg)
    leads = crm.with_icp(_t(spark, source_dir, "routed_leads"))
    if as_of is None:
        as_of = site.events.select(F.date_add(F.max(utc_date("event_ts")), 1)).scalar()
    last_week = monday(F.date_sub(F.lit(as_of).cast("date"), 7))

    firsts = site.pageviews.groupBy("sk").agg(
        F.min_by(F.struct("event_ts", "path"), F.struct(*SESSION_ORDER)).alias("f"),
        F.max_by("path", F.struct(*SESSION_ORDER)).alias("last_path"),
    )
    sess = firsts.join(site.channels, "sk", "left").select(
        utc_week("f.event_ts").alias("week"),
        (F.col("last_path") == cfg.gate).alias("reach"),
        (F.col("origin") == "chatgpt").alias("chatgpt"),
        F.col("origin").alias("channel"),
    )
    lead_rows = leads.select(
        "*", utc_week("submitted_at").alias("week"),
        # Untracked leads go by the name that untracked sessions have.
        F.replace(observed_channel("utm_source"), F.lit("untagged / direct"), F.lit("direct / untagged")).alias("channel"),
    )
    visits = _t(spark, source_dir, "account_visits")
    ent = visits.where(
        (F.col("seconds") >= acc.ENGAGED_SECONDS) & (F.size("paths") >= acc.ENGAGED_PAGES)
        & (F.col("employees") >= acc.ENTERPRISE_EMPLOYEES)
    )
    booked = F.coalesce(F.col("booked"), F.lit(False))
    everything = F.lit("(all)")

    def fact(df, metric):
        return df.select(F.lit(metric).alias("metric"), "week", "channel")

    facts = [
        fact(sess, "sessions"),
        fact(sess.where("reach"), "form_reach"),
        fact(sess.where("chatgpt"), "chatgpt_sessions"),
        fact(lead_rows, "leads"),
        fact(lead_rows.where("icp"), "icp_leads"),
        fact(lead_rows.where(F.col("icp") & booked), "icp_bookings"),
        _t(spark, source_dir, "signups").select(
            F.lit("signups").alias("metric"), utc_week("created_at").alias("week"), everything.alias("channel")
        ),
    ]
    counts = facts[0]
    for f in facts[1:]:
        counts = counts.unionByName(f)
    keys = ["metric", "channel"] if by else ["metric"]
    per = counts.groupBy(*keys, "week").agg(F.count(F.lit(1)).alias("value"))
    accounts = ent.groupBy(
        F.lit("icp_accounts").alias("metric"), *([everything.alias("channel")] if by else []),
        utc_week("ts").alias("week"),
    ).agg(F.count_distinct("company_id").alias("value"))
    per = per.unionByName(accounts)
    listed = per.where(F.col("week") <= last_week)
    spans = listed.select(*keys).distinct().join(
        listed.groupBy("metric").agg(F.min("week").alias("_lo")), "metric"
    ).withColumn("_hi", last_week)
    spine = spans.where(F.col("_lo") <= F.col("_hi")).select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    # One series per metric (and channel): its weeks are few, so the window is small.
    w = Window.partitionBy(*keys).orderBy("week")
    filled = spine.join(per, [*keys, "week"], "left").select(
        *keys, "week", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )
    prev = F.lag("value").over(w)
    return filled.select(
        *keys, "week", "value", prev.alias("prev"),
        (F.col("value") - prev).alias("change"),
        F.when(prev != 0, (F.col("value") - prev) / prev).cast("double").alias("pct_change"),
        (F.col("week") == last_week).alias("is_last"),
    )


def organic_icp_demand(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Organic search entry pages by the ideal-customer leads they first brought in."""
    site = load_site(spark, source_dir, cfg)
    icp = crm.population(_t(spark, source_dir, "routed_leads"), "icp")
    return acc.organic_icp_demand(icp, site.pageviews, site.channels)


def meeting_deal_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly movement from kept meetings to deals."""
    return crm.meeting_deal_movement(*(_t(spark, source_dir, t) for t in ("routed_leads", "meetings", "deals")))


def usage_cohorts(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Weekly cohorts of product-app visitors: who returns, who never skips a week, minutes spent."""
    return tr.usage_cohorts(_t(spark, source_dir, "web_events"), cfg)


def monthly_index(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Signups and bookings per thousand site visitors, month by month."""
    site = load_site(spark, source_dir, cfg)
    return tr.monthly_index(site.pageviews, _t(spark, source_dir, "signups"), _t(spark, source_dir, "routed_leads"))


def source_health(
    spark: SparkSession, source_dir: str, as_of=None, row_cap: int = 10_000, amber_days: int = 1, red_days: int = 7,
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Whether every data source is fresh, complete and built from: one row and one light each.

    Without ``as_of`` the lag is measured against the freshest source's last date.
    """
    spans = checkpointed(source_spans(spark, source_dir))
    last = {r["source"]: r["last_date"] for r in spans.collect()}
    if as_of is None:
        as_of = max((d for d in last.values() if d), default=None)
    capture = tr.recent_capture(_t(spark, source_dir, "web_events"), F.lit(last["web_events"]).cast("date"), cfg)
    made_from = spark.createDataFrame(
        [(f"payload/{key}", source) for key, sources in PAYLOAD_SOURCES.items() for source in sources],
        "key string, source string",
    )
    payloads = read_published(
        spark, published_path(spark, source_dir), "built_at timestamp", [f"payload/{key}" for key in PAYLOAD_SOURCES]
    )
    runs = made_from.join(payloads, "key").groupBy("source").agg(F.max("built_at").alias("last_run"))
    return tr.source_health(tr.source_freshness(spans, as_of, row_cap), capture, runs, amber_days, red_days)


def channel_attribution(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Which channels earn the bookings, by first, last and all sessions before the submission."""
    site = load_site(spark, source_dir, cfg)
    names = sorted(r["origin"] for r in site.channels.select("origin").distinct().collect())
    journeys = checkpointed(_journeys(spark, source_dir, cfg))
    leads = _t(spark, source_dir, "routed_leads")
    return attribution.channel_attribution(leads, journeys, site.pageviews, site.channels, names, cfg)
