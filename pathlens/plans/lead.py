"""Lead-journey jobs over the ``leads`` and ``journey_pages`` tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators import leads as ops
from pathlens.operators.payload import redact_identifiers
from pathlens.plans.site import publish_funnel
from pathlens.sources.store import shared_table
from pathlens.sources.tables import read_table, table_path


@dataclass
class LeadInputs:
    leads: DataFrame
    pages: DataFrame
    walk: DataFrame
    cfg: JourneyConfig


def load_leads(
    spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT, redact: bool = False
) -> LeadInputs:
    """Clean both lead files and write the walk (every pageview with its session context) once.

    With ``redact`` every e-mail address and raw agent id left in a page is replaced before
    anything is aggregated, as published datasets must carry neither. Origins, outcomes and scopes
    stay those of the pages as read.
    """
    leads = ops.read_leads(read_table(spark, source_dir, "leads"), cfg)
    pages = ops.read_journey_pages(read_table(spark, source_dir, "journey_pages"), cfg)
    walk = shared_table(
        spark, "lead_walk", source_dir,
        [table_path(source_dir, "leads"), table_path(source_dir, "journey_pages")],
        lambda: ops.lead_walk(pages, leads, cfg), repr(cfg),
    )
    if redact:
        paths = ("page", "prev_page", "next_page", "first_page", "last_page")
        walk = walk.withColumns({c: redact_identifiers(F.col(c)) for c in paths})
    return LeadInputs(leads, pages, walk, cfg)


def read_leads(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """One clean row per lead email with booking outcome and self-reported origin."""
    return ops.read_leads(read_table(spark, source_dir, "leads"), cfg)


def read_journey_pages(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Typed lead pageviews with normalised email, masked agent ids, dwell and property."""
    return ops.read_journey_pages(read_table(spark, source_dir, "journey_pages"), cfg)


def lead_graph_pages(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Per-page statistics of the lead journey graph."""
    return ops.graph_pages(load_leads(spark, source_dir, cfg).walk)


def lead_graph_edges(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Lead journey transitions in two scopes, ending in booked or lost."""
    return ops.graph_edges(load_leads(spark, source_dir, cfg).walk)


def lead_entry_origins(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Lead sessions by origin, entry page and scope."""
    return ops.entry_origins(load_leads(spark, source_dir, cfg).walk)


def lead_inclusion(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Lead sessions included in the marketing scope and those excluded, by reason."""
    return ops.inclusion(load_leads(spark, source_dir, cfg).walk, cfg)


def lead_meta(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Date range and volume of the lead journey dataset."""
    return ops.meta(load_leads(spark, source_dir, cfg).walk, cfg)


def lead_funnel_parts(lead: LeadInputs) -> tuple[DataFrame, DataFrame]:
    return ops.lead_funnel(lead.walk, lead.cfg)


def lead_funnel(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Step funnel over known lead sessions across site, docs and app."""
    rows, _hops = lead_funnel_parts(load_leads(spark, source_dir, cfg))
    return publish_funnel(spark, source_dir, rows, "lead", repr(cfg))


def app_crossover(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """How lead sessions cross between the marketing site and the product app."""
    return ops.app_crossover(load_leads(spark, source_dir, cfg).walk, cfg)
