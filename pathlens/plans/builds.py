"""End-to-end dataset builds: compute every aggregate of a dataset, check it, publish one payload.

A payload is published under its dataset key, with the time it was built, together with the funnels it
was made from. Only the keys of the build change, all at once and last, after every check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.text import utc_date
from pathlens.operators import accounts as acc
from pathlens.operators import crm
from pathlens.operators import exports as ex
from pathlens.operators import leads as ld
from pathlens.operators import paid as pd
from pathlens.operators import site as so
from pathlens.operators.payload import (
    document, funnel_json_rows, identifier_scan as scan_for_identifiers, latest_payloads, list_part,
)
from pathlens.plans import export as export_plan
from pathlens.plans.lead import load_leads
from pathlens.plans.paid import load_paid
from pathlens.plans.site import load_site, published_path, site_funnel_rows, stage_funnel
from pathlens.sources import published
from pathlens.sources.store import checkpointed
from pathlens.sources.tables import read_table

PAYLOAD_SCHEMA = "built_at timestamp, payload string"


def _one_row(df: DataFrame) -> dict:
    """The values of a one-row aggregate as literal columns (one small job, one row)."""
    row = df.first()
    return {
        f.name: F.lit(None if row is None else row[f.name]).cast(f.dataType) for f in df.schema.fields
    }


def _ends(funnel: DataFrame) -> dict:
    """Sessions that end in a funnel, and those that end booked."""
    end = F.when(F.col("kind") == "end", F.col("n"))
    booked = F.when(F.col("dst") == "booked", end)
    return _one_row(funnel.agg(
        F.coalesce(F.sum(end), F.lit(0)).cast("long").alias("included"),
        F.coalesce(F.sum(booked), F.lit(0)).cast("long").alias("successes"),
    ))


def _funnel_part(funnel: DataFrame) -> DataFrame:
    return list_part("funnel", funnel_json_rows(funnel), ["kind", "c", "src", "dst"])


def _publish(
    spark: SparkSession, source_dir: str, payloads: dict[str, tuple[DataFrame, dict]],
    funnels: dict[str, published.Staged] | None = None,
) -> DataFrame:
    """Publish payloads, each with its counts, and the funnels they were made from, all at once.

    Every payload is written, and so checked for identifiers, before readers see any of it.
    """
    path = published_path(spark, source_dir)
    staged = {
        key: published.stage(payload.select(F.current_timestamp().alias("built_at"), "payload"), path)
        for key, (payload, _) in payloads.items()
    }
    published.publish(
        spark, path,
        {f"payload/{k}": s for k, s in staged.items()} | {f"funnel/{k}": s for k, s in (funnels or {}).items()},
    )
    rows = [
        staged[key].rows.select(F.lit(key).alias("key"), "built_at", *[v.alias(k) for k, v in counts.items()], "payload")
        for key, (_, counts) in payloads.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def site_build(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Daily site dataset: meta, funnel and graph from one scan of the events, one payload."""
    site = load_site(spark, source_dir, cfg)
    m = _one_row(site.meta())
    funnel = stage_funnel(spark, source_dir, site_funnel_rows(site), "site", repr(cfg))
    ends, walk = _ends(funnel.rows), site.walk
    values = {
        "meta": F.struct(
            F.lit("site").alias("source"), F.array(m["first_date"], m["last_date"]).alias("date_range"),
            m["sessions"].alias("sessions"), m["pageviews"].alias("pageviews"),
            m["visitors"].alias("visitors"), F.lit("reach").alias("graphMode"),
        ),
        **ends,
    }
    payload = document(values, [
        _funnel_part(funnel.rows),
        list_part("pages", so.graph_pages(walk), ["node"], "visits"),
        list_part("edges", so.graph_edges(walk), ["src", "dst"], "n"),
        list_part("entries", so.entry_origins(walk, site.channels), ["origin", "node", "scope"], "n"),
    ])
    counts = {"sessions": m["sessions"], "pageviews": m["pageviews"], **ends, "reached": ends["successes"]}
    return _publish(spark, source_dir, {"site": (payload, counts)}, {"site": funnel})


def paid_build(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Paid dataset: paid sessions, spend, origin outcomes and both funnels, under two keys."""
    paid = load_paid(spark, source_dir, cfg)
    m = _one_row(paid.meta())
    ppv = paid.marked
    spend = pd.campaign_spend(paid.stats, paid.latest, m["first_date"], m["last_date"])
    outcome = pd.origin_outcome(ppv, cfg)
    reach = _one_row(pd.form_reach(ppv, cfg).select(
        F.col("confirmation_only").cast("long"), F.col("form_touched").cast("long")
    ))
    total = _one_row(spend.select(F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("spend")))
    payloads, funnels = {}, {}
    for key, form_only in (("paid", False), ("paid_form", True)):
        funnel = stage_funnel(spark, source_dir, pd.paid_funnel(ppv, form_only, cfg), key, repr(cfg))
        ends = _ends(funnel.rows)
        values = {
            "meta": F.struct(
                F.lit(key).alias("source"), F.array(m["first_date"], m["last_date"]).alias("date_range"),
                m["sessions"].alias("sessions"), m["pageviews"].alias("pageviews"),
            ),
            "formOnly": F.lit(form_only), **ends, "excluded": reach["confirmation_only"],
            "formTouched": reach["form_touched"], "reachedForm": ends["successes"],
        }
        payload = document(values, [
            _funnel_part(funnel.rows), list_part("campaigns", spend, ["label"]),
            list_part("originOutcome", outcome, ["origin"]),
        ])
        counts = {
            "sessions": m["sessions"], "pageviews": m["pageviews"], **ends,
            "excluded": reach["confirmation_only"], "spend": total["spend"],
        }
        payloads[key], funnels[key] = (payload, counts), funnel
    return _publish(spark, source_dir, payloads, funnels)


def lead_datasets(
    spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT, redact: bool = False
) -> dict:
    """The lead and export aggregates that get published, by name."""
    lead = load_leads(spark, source_dir, cfg, redact=redact)
    funnel, hops = ld.lead_funnel(lead.walk, cfg)
    return {
        "lead_graph_pages": ld.graph_pages(lead.walk),
        "lead_graph_edges": ld.graph_edges(lead.walk),
        "lead_entry_origins": ld.entry_origins(lead.walk),
        "lead_funnel": funnel,
        "export_funnel": ex.export_funnel(export_plan.shared_sessions(spark, source_dir, cfg), cfg),
        "_hops": hops,
        "_lead": lead,
    }


def identifier_scan(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Values that look like e-mail addresses or raw agent ids in the datasets to be published."""
    ds = {k: v for k, v in lead_datasets(spark, source_dir, cfg).items() if not k.startswith("_")}
    return scan_for_identifiers(ds)


def lead_build(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Lead dataset: graph in both scopes, entries, inclusion and funnel, under the lead key.

    Pages are redacted (e-mail addresses and raw agent ids replaced) before aggregation, and the
    output is scanned again before publishing; any remaining hit blocks it.
    """
    ds = lead_datasets(spark, source_dir, cfg, redact=True)
    lead = ds["_lead"]
    funnel = stage_funnel(spark, source_dir, ds["lead_funnel"], "lead", repr(cfg) + "|redacted")
    m, ends = _one_row(ld.meta(lead.walk, cfg)), _ends(funnel.rows)
    hops = _one_row(ds["_hops"].select(F.col("app_hops_elided").cast("long")))["app_hops_elided"]
    edges = ds["lead_graph_edges"]
    origins = funnel.rows.where(F.col("kind") == "origin").select(F.col("src").alias("o")).unionByName(
        spark.range(1).select(F.lit(ld.APP_ORIGIN).alias("o"))
    )
    values = {
        "meta": F.struct(
            F.lit("lead").alias("source"), F.array(m["first_date"], m["last_date"]).alias("date_range"),
            m["sessions"].alias("sessions"), m["pageviews"].alias("pageviews"),
            m["visitors"].alias("visitors"), m["visitors_booked"].alias("visitors_booked"),
        ),
        # One name for each channel.
        **_one_row(origins.agg(F.array_sort(F.collect_set("o")).alias("origins"))),
        **ends, "appHopsElided": hops,
    }
    payload = document(values, [
        _funnel_part(funnel.rows),
        list_part("pages", ds["lead_graph_pages"], ["page"], "visits"),
        list_part("edges", edges.where(F.col("scope") == "all").drop("scope"), ["src", "dst"], "n"),
        list_part("edgesWww", edges.where(F.col("scope") == "www").drop("scope"), ["src", "dst"], "n"),
        list_part("entryOrigins", ds["lead_entry_origins"], ["origin", "page", "scope"], "n"),
        list_part("inclusion", ld.inclusion(lead.walk, cfg), ["reason"]),
    ])
    counts = {
        "sessions": m["sessions"], "pageviews": m["pageviews"], "visitors": m["visitors"],
        "visitors_booked": m["visitors_booked"], **ends, "app_hops_elided": hops,
    }
    return _publish(spark, source_dir, {"lead": (payload, counts)}, {"lead": funnel})


def export_build(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Export dataset: deduplicated records, paths and channels, funnel, under the export key."""
    records = ex.dedupe_exports(read_table(spark, source_dir, "visitor_exports"))
    sessions = export_plan.shared_sessions(spark, source_dir, cfg)
    funnel = stage_funnel(spark, source_dir, ex.export_funnel(sessions, cfg), "export", repr(cfg))
    k, ends = _one_row(ex.export_counts(records, sessions, cfg)), _ends(funnel.rows)
    values = {
        "meta": F.struct(F.lit("export").alias("source"), k["rows"].alias("rows"),
                         k["duplicates"].alias("duplicates")),
        **ends, "excluded": k["excluded"], "confirmed": k["confirmed"],
    }
    payload = document(values, [_funnel_part(funnel.rows)])
    counts = {
        "rows": k["rows"], "duplicates": k["duplicates"], **ends, "excluded": k["excluded"], "confirmed": k["confirmed"],
    }
    return _publish(spark, source_dir, {"export": (payload, counts)}, {"export": funnel})


def icp_build(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Dataset of the lead page: ideal-customer leads in numbers, and what they viewed before they submitted.

    Totals, weeks, breakdowns, size bands and journeys go into one payload under the key ``icp``. Only
    counts and rates are published; a value that holds an ``@`` is hidden, its counts stay.
    """
    leads = read_table(spark, source_dir, "routed_leads")
    icp = crm.population(leads, "icp")
    site = load_site(spark, source_dir, cfg)
    journeys = checkpointed(acc.journey_before_submission(leads, site.pageviews, cfg))
    dates = _one_row(leads.agg(
        F.min(utc_date("submitted_at")).alias("first_date"), F.max(utc_date("submitted_at")).alias("last_date")
    ))
    totals = checkpointed(crm.lead_totals(leads))
    counted = {r["population"]: r for r in totals.collect()}
    since = site.meta().select(
        F.timestamp_seconds(F.unix_date("first_date").cast("long") * 86400).alias("since")
    )
    coverage = checkpointed(acc.journey_coverage(icp, journeys, _one_row(since)["since"], "icp"))
    captured = coverage.first()

    def shown(column: str):
        return F.when(F.contains(F.col(column), F.lit("@")), F.lit("(redacted)")).otherwise(F.col(column)).alias(column)

    breakdowns = reduce(DataFrame.unionByName, [crm.lead_breakdown(leads, dim, cfg=cfg) for dim in crm.BREAKDOWN_DIMS])
    landing = acc.landing_pages(icp, journeys)
    payload = document({
        "meta": F.struct(F.lit("icp").alias("source"), F.array(dates["first_date"], dates["last_date"]).alias("date_range")),
    }, [
        list_part("totals", totals, ["population"]),
        list_part("weeks", crm.weekly_leads(leads), ["week"]),
        list_part("breakdowns", breakdowns.withColumn("value", shown("value")), ["dim", "rank"]),
        list_part("sizeBands", crm.size_bands(leads), ["ord"]),
        list_part("coverage", coverage, ["population"]),
        list_part("landingPages", landing.withColumn("landing", shown("landing")), ["rank"]),
        list_part("journeyShape", acc.journey_shape(icp, journeys), ["n"]),
    ])
    counts = {**dates} | {
        name: F.lit(value).cast("long") for name, value in {
            "routed": counted["all"]["routed"], "icp_routed": counted["icp"]["routed"],
            "icp_booked": counted["icp"]["booked"], "icp_canceled": counted["icp"]["canceled"],
            "eligible": captured["eligible"], "journeys": captured["journeys"],
        }.items()
    }
    return _publish(spark, source_dir, {"icp": (payload, counts)})


def latest_payload(
    spark: SparkSession, source_dir: str, snapshots: dict[str, str] | None = None, cfg: JourneyConfig = DEFAULT
) -> DataFrame:
    """Publish all datasets, then read each one as its readers do.

    ``snapshots`` holds a stored document per key for datasets whose payload cannot be used.
    """
    for build in (site_build, paid_build, lead_build, export_build):
        build(spark, source_dir, cfg)
    keys = ("site", "paid", "paid_form", "lead", "export")
    stored = published.read_published(
        spark, published_path(spark, source_dir), PAYLOAD_SCHEMA, [f"payload/{k}" for k in keys]
    )
    return latest_payloads(stored.withColumn("key", F.substring_index("key", "/", -1)), keys, snapshots)
