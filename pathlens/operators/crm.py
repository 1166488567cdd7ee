"""Routed-lead, meeting, deal and product-account reports.

Every report is an aggregation over the CRM tables; the weekly ones build their week spine with
``sequence`` over the data's own first and last week, so empty weeks appear with zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.channels import observed_channel, reported_origin
from pathlens.functions.text import first_digits, strip_ws, utc_date, utc_instant, utc_week

# Company-size bands in display order: (label, lowest size, highest size or None).
SIZE_BANDS = (("1-9", 1, 9), ("10-49", 10, 49), ("50-99", 50, 99), ("100-499", 100, 499), ("500+", 500, None))
BREAKDOWN_DIMS = ("team", "heard_about", "utm_source", "industry", "submit_locale")


def _icp() -> tuple[Column, Column]:
    """Whether a routed lead is ideal-customer-profile, and whether the routing rule tells.

    The routing rule is observable when the team is set and not ``unknown``; the lead is ICP
    exactly when the team is ``enterprise``. Otherwise a company match or an ``enterprise`` tier
    makes it ICP.
    """
    team = F.lower(strip_ws("team"))
    observable = F.coalesce((team != "") & (team != "unknown"), F.lit(False))
    crm = F.coalesce(F.col("company_match"), F.lit(False)) | F.coalesce(
        F.lower(strip_ws("tier")) == "enterprise", F.lit(False)
    )
    return F.when(observable, team == "enterprise").otherwise(crm), observable


def classify_icp(leads: DataFrame) -> DataFrame:
    """Mark each routed lead as ideal-customer-profile, by routing rule or else by CRM signals."""
    icp, by_rule = _icp()
    return leads.select("lead_id", icp.alias("icp"), F.when(by_rule, "rule").otherwise("crm").alias("basis"))


def with_icp(leads: DataFrame) -> DataFrame:
    """Routed leads with their ``icp`` flag."""
    return leads.withColumn("icp", _icp()[0])


def population(leads: DataFrame, name: str) -> DataFrame:
    if name == "all":
        return leads
    if name == "icp":
        return with_icp(leads).where("icp")
    raise ValueError("population must be 'all' or 'icp'")


def lead_totals(leads: DataFrame, first=None, last=None) -> DataFrame:
    """Routed, booked and canceled leads and booking rate, for all leads and for ICP leads."""
    if first is not None:
        leads = leads.where(F.col("submitted_at") >= utc_instant(first))
    if last is not None:
        leads = leads.where(F.col("submitted_at") <= utc_instant(last))
    flagged = with_icp(leads)
    booked = F.coalesce(F.col("booked"), F.lit(False))
    canceled = F.coalesce(F.col("canceled"), F.lit(False))
    pops = F.explode(
        F.when(F.col("icp"), F.array(F.lit("all"), F.lit("icp"))).otherwise(F.array(F.lit("all")))
    )
    counted = (
        flagged.select(pops.alias("population"), booked.alias("b"), canceled.alias("c"))
        .groupBy("population")
        .agg(F.count(F.lit(1)).alias("routed"), F.count_if("b").alias("booked"), F.count_if("c").alias("canceled"))
    )
    spine = leads.sparkSession.createDataFrame([("all",), ("icp",)], "population string")
    out = spine.join(counted, "population", "left").select(
        "population",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("routed", "booked", "canceled")],
    )
    return out.withColumn(
        "booking_rate", F.try_divide(F.col("booked"), F.col("routed")).cast("double")
    )


def week_spine(weeks: DataFrame, col: str = "week") -> DataFrame:
    """Every Monday from the first to the last week in ``weeks`` (one row per week)."""
    bounds = weeks.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias(col)
    ).where(F.col(col).isNotNull())


def weekly_leads(leads: DataFrame) -> DataFrame:
    """Per Monday week: routed, booked, ICP, ICP booked, not booked and the ICP booking rate."""
    f = with_icp(leads).select(
        utc_week("submitted_at").alias("week"),
        F.coalesce("booked", F.lit(False)).alias("b"),
        F.coalesce("icp", F.lit(False)).alias("i"),
    )
    per = f.groupBy("week").agg(
        F.count(F.lit(1)).alias("routed"),
        F.count_if("b").alias("booked"),
        F.count_if("i").alias("icp"),
        F.count_if(F.col("i") & F.col("b")).alias("icp_booked"),
    )
    out = week_spine(f).join(per, "week", "left").select(
        "week", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("routed", "booked", "icp", "icp_booked")]
    )
    return out.withColumn("not_booked", F.col("routed") - F.col("booked")).withColumn(
        "icp_rate", F.try_divide(F.col("icp_booked"), F.col("icp")).cast("double")
    ).select("week", "routed", "booked", "icp", "icp_booked", "not_booked", "icp_rate")


def breakdown_value(dim: str, cfg: JourneyConfig = DEFAULT) -> Column:
    """The breakdown value of a lead for ``dim``; NULL or empty is ``(none)``."""
    if dim == "submit_locale":
        seg = F.regexp_extract(F.col("submit_path"), r"^/([^/]*)", 1)
        return (
            F.when(F.col("submit_path").isNull(), F.lit("(none)"))
            .when(seg.isin(*cfg.locales), seg)
            .otherwise(F.lit("en"))
        )
    if dim not in BREAKDOWN_DIMS:
        raise ValueError(f"dim must be one of {BREAKDOWN_DIMS}")
    v = strip_ws(dim)
    return F.when(F.coalesce(v, F.lit("")) == "", F.lit("(none)")).otherwise(v)


def lead_breakdown(
    leads: DataFrame, dim: str, pop: str | None = None, n: int = 10, cfg: JourneyConfig = DEFAULT
) -> DataFrame:
    """Leads, bookings, share and rank per value of one dimension, top ``n`` values only."""
    pop = pop or ("all" if dim == "team" else "icp")
    rows = population(leads, pop).select(
        breakdown_value(dim, cfg).alias("value"), F.coalesce("booked", F.lit(False)).alias("b")
    )
    counted = rows.groupBy("value").agg(F.count(F.lit(1)).alias("leads"), F.count_if("b").alias("booked"))
    top = counted.orderBy(F.desc("leads"), F.asc("value")).limit(n)
    total = rows.select(F.count(F.lit(1))).scalar()
    # At most n rows after the limit: numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("leads"), F.asc("value")))
    return top.select(
        F.lit(dim).alias("dim"), "value", "leads", "booked",
        (F.col("leads") / total).cast("double").alias("share"), rank.cast("int").alias("rank"),
    )


def size_bands(leads: DataFrame) -> DataFrame:
    """ICP leads per company-size band from the first number in the free-text size."""
    size = first_digits("size_text")
    band = None
    for label, lo, hi in SIZE_BANDS:
        cond = size >= lo if hi is None else size.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counted = (
        population(leads, "icp").select(band.alias("band")).where(F.col("band").isNotNull())
        .groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    )
    spark = leads.sparkSession
    bands = spark.createDataFrame(
        [(i + 1, label) for i, (label, _lo, _hi) in enumerate(SIZE_BANDS)], "ord int, band string"
    )
    return bands.join(counted, "band", "left").select(
        "ord", "band", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _meeting_flags(meetings: DataFrame) -> DataFrame:
    att = F.coalesce(strip_ws("attendance") != "", F.lit(False))
    return meetings.groupBy("lead_id").agg(
        F.bool_or(F.coalesce("kept", F.lit(False))).alias("kept"),
        F.bool_or(att).alias("logged"),
    )


def meeting_chain(leads: DataFrame, meetings: DataFrame, pop: str = "all") -> DataFrame:
    """Submitted, booked, kept and attendance-logged leads, as shares of submissions."""
    rows = population(leads, pop).select("lead_id", "booked").join(
        _meeting_flags(meetings), "lead_id", "left"
    )
    c = rows.agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.coalesce("booked", F.lit(False))).alias("booked"),
        F.count_if(F.coalesce("kept", F.lit(False))).alias("kept"),
        F.count_if(F.coalesce("logged", F.lit(False))).alias("attendance_logged"),
        F.count_if(F.col("kept").isNotNull()).alias("_with_meeting"),
    )
    return c.select(
        F.lit(pop).alias("population"), "submitted", "booked", "kept", "attendance_logged",
        F.try_divide(F.col("booked"), F.col("submitted")).cast("double").alias("booked_share"),
        F.try_divide(F.col("kept"), F.col("submitted")).cast("double").alias("kept_share"),
        F.try_divide(F.col("attendance_logged"), F.col("_with_meeting")).cast("double")
        .alias("attendance_share"),
    )


def deal_segments(leads: DataFrame, meetings: DataFrame, deals: DataFrame) -> DataFrame:
    """Deals of leads with a kept meeting, by segment, with contacts, shares and amount coverage."""
    kept = meetings.where(F.col("kept")).select("lead_id")
    cohort = leads.select("lead_id").join(kept, "lead_id", "left_semi")
    d = deals.join(cohort, "lead_id", "left_semi")
    seg = strip_ws("segment")
    d = d.select(
        F.when(F.coalesce(seg, F.lit("")) == "", F.lit("(no segment)")).otherwise(seg).alias("segment"),
        "lead_id", "amount",
    )
    total = d.select(F.count(F.lit(1))).scalar()
    return d.groupBy("segment").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_distinct("lead_id").alias("contacts"),
        F.count_if(F.col("amount").isNotNull()).alias("with_amount"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("amount"),
    ).select(
        "segment", "deals", "contacts", (F.col("deals") / total).cast("double").alias("share"),
        "with_amount", "amount",
    )


def attribution_gap(leads: DataFrame) -> DataFrame:
    """Per channel: tracked share of leads against self-reported share, gap and booking rate."""
    rows = leads.select(
        observed_channel("utm_source").alias("obs"),
        reported_origin("heard_about").alias("rep"),
        F.coalesce("booked", F.lit(False)).alias("b"),
    )
    total = rows.select(F.count(F.lit(1))).scalar()
    obs = rows.groupBy(F.col("obs").alias("channel")).agg(
        F.count(F.lit(1)).alias("_o"), F.count_if("b").alias("_ob")
    )
    rep = rows.groupBy(F.col("rep").alias("channel")).agg(F.count(F.lit(1)).alias("_r"))
    j = obs.join(rep, "channel", "full")
    o = F.coalesce("_o", F.lit(0)) / total
    r = F.coalesce("_r", F.lit(0)) / total
    return j.select(
        "channel",
        o.cast("double").alias("observed_share"),
        r.cast("double").alias("reported_share"),
        (r - o).cast("double").alias("gap"),
        F.try_divide(F.col("_ob"), F.col("_o")).cast("double").alias("booking_rate"),
    )


def signup_split(signups: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Weekly product signups: business addresses, free-mail addresses and unknown."""
    email = F.lower(strip_ws("email"))
    domain = F.substring_index(email, "@", -1)
    kind = (
        F.when(email.isNull() | ~email.contains("@") | (domain == ""), F.lit("unknown"))
        .when(domain.isin(*cfg.free_domains), F.lit("free"))
        .otherwise(F.lit("business"))
    )
    f = signups.select(utc_week("created_at").alias("week"), kind.alias("kind"))
    per = f.groupBy("week").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("business", "free", "unknown")],
        F.count(F.lit(1)).alias("total"),
    )
    return week_spine(f).join(per, "week", "left").select(
        "week", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("business", "free", "unknown", "total")]
    )


def new_paying_accounts(charges: DataFrame) -> DataFrame:
    """Weekly new paying accounts (first successful positive charge), volume and paying accounts."""
    # Copies of one charge are equal in every column: a hash-based distinct keeps one.
    c = charges.distinct().withColumn("week", utc_week("ts"))
    paying = (F.col("status") == "succeeded") & (F.col("amount_cents") > 0)
    first = c.where(paying).groupBy("account_id").agg(F.min("ts").alias("_first"))
    new = first.groupBy(utc_week("_first").alias("week")).agg(F.count(F.lit(1)).alias("new_accounts"))
    per = c.groupBy("week").agg(
        F.sum(F.when(F.col("status") == "succeeded", F.col("amount_cents")).otherwise(0)).alias("volume_cents"),
        F.count_distinct(F.when(paying, F.col("account_id"))).alias("paying_accounts"),
    )
    return (
        week_spine(c).join(per, "week", "left").join(new, "week", "left")
        .select(
            "week",
            *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("new_accounts", "volume_cents", "paying_accounts")],
        )
    )


def days_between(first: Column, last: Column) -> Column:
    return (F.datediff(last, first) + 1).cast("int")


def weekly_rate(n: Column, days: Column) -> Column:
    """``n * 7 / days`` rounded half up to a whole number."""
    return F.round(n.cast("decimal(38,0)") * 7 / days.cast("decimal(38,0)"), 0).cast("long")


def stage_row(name: str, counted: DataFrame) -> DataFrame:
    """A stage row from a one-row frame with ``n``, ``first_date`` and ``last_date``."""
    d = days_between(F.col("first_date"), F.col("last_date"))
    return counted.select(
        F.lit(name).alias("stage"), F.col("n").cast("long").alias("n"), "first_date", "last_date",
        d.alias("days"), weekly_rate(F.col("n"), d).alias("weekly"),
    )


def crm_stages(leads: DataFrame, meetings: DataFrame, deals: DataFrame) -> DataFrame:
    """Stage rows for routed leads, booked meetings, kept meetings and deals."""
    lw = leads.agg(
        F.count(F.lit(1)).alias("n"), F.min(utc_date("submitted_at")).alias("first_date"),
        F.max(utc_date("submitted_at")).alias("last_date"),
        F.count_if(F.coalesce("booked", F.lit(False))).alias("booked"),
    )
    mk = meetings.agg(
        F.count_if(F.coalesce("kept", F.lit(False))).alias("n"),
        F.min(utc_date("scheduled_for")).alias("first_date"),
        F.max(utc_date("scheduled_for")).alias("last_date"),
    )
    dl = deals.agg(
        F.count(F.lit(1)).alias("n"), F.min(utc_date("created_at")).alias("first_date"),
        F.max(utc_date("created_at")).alias("last_date"),
    )
    return (
        stage_row("leads routed", lw)
        .unionByName(stage_row("meetings booked", lw.select(F.col("booked").alias("n"), "first_date", "last_date")))
        .unionByName(stage_row("meetings kept", mk))
        .unionByName(stage_row("deals", dl))
    )


def meeting_deal_movement(leads: DataFrame, meetings: DataFrame, deals: DataFrame) -> DataFrame:
    """Per week of their first kept meeting: leads, those with a later deal, and those that won one."""
    met = (
        meetings.where("kept").groupBy("lead_id").agg(F.min("scheduled_for").alias("met"))
        .join(leads, "lead_id", "left_semi")
    )
    later = deals.join(met, "lead_id").where(F.col("created_at") >= F.col("met")).groupBy("lead_id").agg(
        F.bool_or(F.coalesce(F.col("stage") == "closed_won", F.lit(False))).alias("won")
    )
    rows = met.join(later, "lead_id", "left").select(utc_week("met").alias("week"), "won")
    per = rows.groupBy("week").agg(
        F.count("*").alias("leads"), F.count("won").alias("with_deal"), F.count_if("won").alias("won")
    )
    return week_spine(rows).join(per, "week", "left").select(
        "week", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("leads", "with_deal", "won")],
        F.try_divide("with_deal", "leads").cast("double").alias("deal_share"),
    )
