"""Identified companies and pre-submission journeys of routed leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.paths import canonical_path, content_group
from pathlens.functions.text import utc_date, utc_instant
from pathlens.operators.pageviews import SESSION_ORDER, with_splits
from pathlens.operators.sequence import (
    exact_percentile, neighbours, numbered, running, split_points, with_splits_at,
)
from pathlens.sources.store import checkpointed

ENGAGED_SECONDS = 60
ENGAGED_PAGES = 3
ENTERPRISE_EMPLOYEES = 251


def _engaged(visits: DataFrame) -> DataFrame:
    return visits.where(
        (F.col("seconds") >= ENGAGED_SECONDS) & (F.size("paths") >= ENGAGED_PAGES)
    )


def _enterprise(visits: DataFrame) -> DataFrame:
    return _engaged(visits).where(F.col("employees") >= ENTERPRISE_EMPLOYEES)


def account_funnel(visits: DataFrame) -> DataFrame:
    """Visits → engaged (≥ 60 s and ≥ 3 pages) → enterprise-sized (≥ 251) → distinct companies."""
    pages = F.size("paths")
    engaged = (F.col("seconds") >= ENGAGED_SECONDS) & (pages >= ENGAGED_PAGES)
    enterprise = engaged & F.coalesce(F.col("employees") >= ENTERPRISE_EMPLOYEES, F.lit(False))
    return visits.agg(
        F.count(F.lit(1)).alias("rows"),
        F.median("seconds").cast("double").alias("median_seconds"),
        F.median(pages).cast("double").alias("median_pages"),
        F.count_if(engaged).alias("engaged"),
        F.count_if(enterprise).alias("enterprise"),
        F.count_distinct(F.when(enterprise, F.col("company_id"))).alias("companies"),
    )


def content_share(visits: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Share of identified-company pageviews per content group (every list element is a view)."""
    pv = visits.select(F.explode("paths").alias("p")).where(F.col("p").isNotNull())
    g = pv.select(content_group(canonical_path("p", cfg), cfg).alias("content_group"))
    counted = g.groupBy("content_group").agg(F.count(F.lit(1)).alias("pageviews"))
    total = g.select(F.count(F.lit(1))).scalar()
    return counted.withColumn("share", (F.col("pageviews") / total).cast("double"))


def unconverted_accounts(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Engaged enterprise companies that ever submitted a lead against those that never did."""
    companies = _enterprise(visits).select("company_id").distinct()
    submitted = leads.where(F.col("company_id").isNotNull()).select("company_id")
    flagged = companies.join(
        submitted.distinct().withColumn("_s", F.lit(True)), "company_id", "left"
    )
    c = flagged.agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.coalesce("_s", F.lit(False))).alias("submitted"),
    )
    return c.select(
        "companies", "submitted", (F.col("companies") - F.col("submitted")).alias("never"),
        F.try_divide(F.col("companies") - F.col("submitted"), F.col("companies")).cast("double")
        .alias("never_share"),
    )


def journey_before_submission(leads: DataFrame, pv: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Each routed lead's site pageviews up to its submission, and the session it came from.

    Every value is an as-of lookup on the visitor's timeline, so leads are interleaved with the
    visitor's pageviews (a pageview at the submission time comes first) and running values are
    read at each lead: pageviews so far, sessions begun so far, the first touch, the session of
    the latest pageview and that session's first page. This is linear in the rows, whatever the
    number of leads per visitor, and a visitor with a huge history is split into time ranges.
    """
    visitors = leads.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id").distinct()
    pv = pv.join(visitors, "user_pseudo_id", "left_semi")
    sessions = neighbours(with_splits(pv, cfg), "sk", SESSION_ORDER, edges=["path"])
    views = sessions.select(
        F.col("user_pseudo_id").alias("visitor"), F.col("event_ts").alias("t"), F.lit(0).alias("kind"),
        F.col("event_id").alias("id"), "sk", F.col("first_path").alias("session_landing"),
        (F.col("pos") == 1).alias("starts"), F.lit(None).cast("long").alias("lead_id"),
        F.lit(None).cast("timestamp").alias("submitted_at"),
    )
    submits = leads.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("visitor"), F.col("submitted_at").alias("t"), F.lit(1).alias("kind"),
        F.col("lead_id").alias("id"), F.lit(None).cast("string").alias("sk"),
        F.lit(None).cast("string").alias("session_landing"), F.lit(False).alias("starts"),
        "lead_id", "submitted_at",
    )
    # Submissions come after the pageviews of their time. The bare rows tell where to cut, without their sessions.
    view = F.when(F.col("kind") == 0, F.col("id"))
    bare = pv.select(
        F.col("user_pseudo_id").alias("visitor"), F.col("event_ts").alias("t"), F.lit(0).alias("kind"),
        F.col("event_id").alias("id"),
    ).unionByName(submits.select("visitor", "t", "kind", "id"))
    points = split_points(bare, "visitor", "t", cfg.rows_per_split, view)
    timeline = with_splits_at(views.unionByName(submits), points, "visitor", "t", view)
    is_view = F.col("kind") == 0
    r = running(
        timeline, "visitor", ["t", "kind", "id"],
        sums={
            "pageviews": F.when(is_view, F.lit(1)).otherwise(F.lit(0)),
            "sessions": F.when(F.col("starts"), F.lit(1)).otherwise(F.lit(0)),
        },
        mins={"first_touch": F.when(is_view, F.col("t"))},
        lasts={"submit_sk": F.when(is_view, F.col("sk")), "landing": F.when(is_view, F.col("session_landing"))},
    )
    out = r.where((F.col("kind") == 1) & (F.col("pageviews") > 0))
    secs = F.unix_micros("submitted_at") - F.unix_micros("first_touch")
    return out.select(
        "lead_id", F.col("pageviews").cast("long"), F.col("sessions").cast("long"), "first_touch",
        "submit_sk", "landing",
        (utc_date("first_touch") == utc_date("submitted_at")).alias("same_day"),
        (secs / F.lit(86_400_000_000.0)).alias("days"),
    )


def journey_coverage(leads: DataFrame, journeys: DataFrame, since, pop: str) -> DataFrame:
    """Eligible leads (submitted at or after ``since``), those with a journey, and the share."""
    eligible = leads.where(F.col("submitted_at") >= utc_instant(since))
    flagged = eligible.select("lead_id").join(
        journeys.select("lead_id", F.lit(True).alias("_j")), "lead_id", "left"
    )
    c = flagged.agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if(F.coalesce("_j", F.lit(False))).alias("journeys")
    )
    return c.select(
        F.lit(pop).alias("population"), "eligible", "journeys",
        (F.col("journeys") / F.greatest(F.col("eligible"), F.lit(1))).cast("double").alias("coverage"),
    )


def landing_pages(icp_leads: DataFrame, journeys: DataFrame, n: int = 10) -> DataFrame:
    """Landing page of the submitting session: ICP leads and bookings, top ``n`` pages."""
    j = icp_leads.select("lead_id", "booked").join(journeys.select("lead_id", "landing"), "lead_id")
    counted = j.groupBy("landing").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.coalesce("booked", F.lit(False))).alias("booked")
    )
    top = counted.orderBy(F.desc("leads"), F.asc("landing")).limit(n)
    # At most n rows after the limit: numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("leads"), F.asc("landing")))
    return top.select("landing", "leads", "booked", rank.cast("int").alias("rank"))


def journey_shape(icp_leads: DataFrame, journeys: DataFrame) -> DataFrame:
    """n, median and p75 pages, median sessions, multi-session and same-day shares, median days.

    Numbers of pages and sessions take few values, so their percentiles are read off the counts of each;
    days differ for every lead and are ranked across tasks.
    """
    j = checkpointed(journeys.join(icp_leads.select("lead_id"), "lead_id", "left_semi").select(
        "pageviews", "sessions", "same_day", "days"
    ))
    n = F.count(F.lit(1))
    return j.agg(
        n.alias("n"),
        F.percentile("pageviews", 0.5).cast("double").alias("median_pages"),
        F.percentile("pageviews", 0.75).cast("double").alias("p75_pages"),
        F.percentile("sessions", 0.5).cast("double").alias("median_sessions"),
        F.try_divide(F.count_if(F.col("sessions") > 1), n).cast("double").alias("multi_session_share"),
        F.try_divide(F.count_if("same_day"), n).cast("double").alias("same_day_share"),
        F.lit(exact_percentile(j, "days", 0.5)).cast("double").alias("median_days"),
    )


def account_landing(visits: DataFrame, journeys: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Landing-page mix of engaged company visits beside that of lead submissions."""
    engaged = _engaged(visits).select(
        F.lit("engaged").alias("cohort"), canonical_path(F.get("paths", 0), cfg).alias("landing")
    )
    subs = journeys.select(F.lit("submitters").alias("cohort"), "landing")
    both = engaged.unionByName(subs)
    counted = both.groupBy("cohort", "landing").agg(F.count(F.lit(1)).alias("n"))
    totals = both.groupBy("cohort").agg(F.count(F.lit(1)).alias("_all"))
    return counted.join(totals, "cohort").select(
        "cohort", "landing", "n", (F.col("n") / F.col("_all")).cast("double").alias("share")
    )


def organic_icp_demand(icp_leads: DataFrame, pv: DataFrame, channels: DataFrame) -> DataFrame:
    """Entry pages of organic search sessions, ranked by the ideal-customer leads they brought in.

    A lead is credited to the entry page of its visitor's first organic session, when that began by
    the time of the submission. Pages without leads are listed too.
    """
    order = F.struct(*SESSION_ORDER)
    entries = (
        pv.groupBy("sk", "user_pseudo_id")
        .agg(F.min(order).alias("began"), F.min_by("path", order).alias("page"))
        .join(channels.where(F.col("origin") == "google organic"), "sk", "left_semi")
    )
    visitors = entries.groupBy("user_pseudo_id").agg(
        F.min("began.event_ts").alias("since"), F.min_by("page", "began").alias("page")
    )
    credited = icp_leads.join(visitors, "user_pseudo_id").where(F.col("since") <= F.col("submitted_at"))
    no = F.lit(0)
    pages = entries.select("page", F.lit(1).alias("s"), no.alias("l"), no.alias("b")).unionByName(
        credited.select("page", no.alias("s"), F.lit(1).alias("l"), F.coalesce("booked", F.lit(False)).cast("int").alias("b"))
    ).groupBy("page").agg(
        F.sum("s").alias("sessions"), F.sum("l").alias("icp_leads"), F.sum("b").alias("icp_booked")
    ).withColumn("leads_per_1000", F.col("icp_leads") * 1000 / F.col("sessions"))
    return numbered(pages, [F.desc("icp_leads"), F.asc("page")], "rank")
