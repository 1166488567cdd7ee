"""Identified-visitor export jobs over the ``visitor_exports`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators import exports as ops
from pathlens.plans.site import publish_funnel
from pathlens.sources.store import shared_table
from pathlens.sources.tables import read_table, table_path


def dedupe_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct export records with the number of copies of each."""
    return ops.dedupe_exports(read_table(spark, source_dir, "visitor_exports"))


def export_sessions(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Site path sequence and UTM channel of every distinct export record."""
    return ops.export_sessions(dedupe_exports(spark, source_dir), cfg)


def shared_sessions(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Parsed export records, written once and reused while ``visitor_exports`` is unchanged."""
    return shared_table(
        spark, "export_sessions", source_dir, [table_path(source_dir, "visitor_exports")],
        lambda: export_sessions(spark, source_dir, cfg), repr(cfg),
    )


def export_funnel(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Step funnel over export records by UTM channel, cut at the confirmation page."""
    return publish_funnel(
        spark, source_dir, lambda: ops.export_funnel(shared_sessions(spark, source_dir, cfg), cfg),
        "export", repr(cfg),
    )
