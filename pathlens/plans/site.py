"""Site jobs: each reads the tables in ``source_dir`` and returns one result DataFrame.

The site's pageviews and one row per session are written once, and every later step reads these
tables, so the large event table is read twice at most and a lost executor re-reads a file rather
than recomputing the scan.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators import funnel as fn
from pathlens.operators import pageviews as pvs
from pathlens.operators import site as ops
from pathlens.operators.payload import holds_identifier
from pathlens.operators.sequence import split_points, with_splits_at
from pathlens.operators.sessions import site_sessions
from pathlens.sources import published
from pathlens.sources.store import scratch_path, shared_table, source_fingerprint
from pathlens.sources.tables import read_table, table_path


@dataclass
class SiteInputs:
    """What all site jobs share, each part written on first use and reused while ``web_events`` is unchanged."""

    spark: SparkSession
    source_dir: str
    cfg: JourneyConfig

    def table(self, name: str, build: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
        """A table made from ``web_events`` with this configuration."""
        inputs = [table_path(self.source_dir, "web_events")]
        return shared_table(self.spark, name, self.source_dir, inputs, build, repr(self.cfg), refresh)

    @cached_property
    def events(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "web_events")

    @cached_property
    def views(self) -> DataFrame:
        """All site pageviews, whatever their path."""
        return self.stored_views()

    def stored_views(self, refresh: bool = False) -> DataFrame:
        # The session key follows from two other columns, so it is not stored.
        views = self.table("site_views", lambda: pvs.site_views(self.events, self.cfg).drop("sk"), refresh)
        return views.withColumn("sk", pvs.session_key("user_pseudo_id", "ga_session_id"))

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per session: first-touch channel and paid flags."""
        return self.table("site_sessions", lambda: site_sessions(self.events, self.cfg))

    @cached_property
    def channels(self) -> DataFrame:
        return self.sessions.select("sk", "origin")

    @cached_property
    def pageviews(self) -> DataFrame:
        """Canonical pageviews with ``_split``, which spreads a hot session over tasks in every later step."""
        views, order = pvs.journey_views(self.views, self.cfg), ("sk", "event_ts")
        tie = F.col("event_id")
        points = self.table("site_splits", lambda: split_points(views, *order, self.cfg.rows_per_split, tie))
        return with_splits_at(views, points, *order, tie)

    @cached_property
    def steps(self) -> DataFrame:
        """Every pageview with its neighbours: what the next two are read from."""
        return self.table("site_steps", lambda: ops.site_steps(self.pageviews, self.cfg))

    @property
    def collapsed(self) -> DataFrame:
        """Pageviews with repeats in a session dropped."""
        return ops.collapsed_of(self.steps)

    @property
    def walk(self) -> DataFrame:
        """Every pageview with its graph node, next node, dwell and outcome."""
        return ops.walk_of(self.steps)

    def meta(self) -> DataFrame:
        return pvs.site_meta(self.views)


def load_site(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> SiteInputs:
    """The shared site tables of one source folder. Together they read ``web_events`` twice at most."""
    return SiteInputs(spark, source_dir, cfg)


FUNNEL_SCHEMA = "kind string, c int, src string, dst string, truncated boolean, n bigint"
log = logging.getLogger(__name__)


def published_path(spark: SparkSession, source_dir: str) -> str:
    """Where the datasets made from ``source_dir`` are published: funnels, payloads and reports."""
    return scratch_path(spark, "published", source_dir)


def stage_funnel(
    spark: SparkSession, source_dir: str, rows, key: str, tag: str = "", reuse: bool = False
) -> published.Staged:
    """Write funnel rows as a new version, which readers do not see yet; raise unless sessions balance.

    ``rows`` is a DataFrame or a function returning one. With ``reuse``, the published version is
    returned instead when its source tables and ``tag`` (the configuration) are unchanged.
    """
    path = published_path(spark, source_dir)
    tag = source_fingerprint(spark, list(funnel_inputs(source_dir, key)), tag + "|" + key)
    if reuse:
        current = published.versions(spark, path).get(f"funnel/{key}")
        if current and current["tag"] == tag:
            stored = spark.read.schema(FUNNEL_SCHEMA).parquet(current["folder"])
            return published.Staged(current["folder"], stored, tag)
    staged = published.stage(rows() if callable(rows) else rows, path, tag)
    fn.check_conservation(staged.rows, key)
    return staged


def publish_funnel(
    spark: SparkSession, source_dir: str, rows, key: str, tag: str = "", reuse: bool = False
) -> DataFrame:
    """Funnel rows, published under their dataset key unless a node holds an identifier.

    The result reads its own version, so it does not change with later runs.
    """
    staged = stage_funnel(spark, source_dir, rows, key, tag, reuse)
    if staged.rows.where(holds_identifier("src") | holds_identifier("dst")).isEmpty():
        published.publish(spark, published_path(spark, source_dir), {f"funnel/{key}": staged})
    else:
        log.warning("funnel %s holds identifiers and was not published", key)
    return staged.rows


def funnel_inputs(source_dir: str, key: str) -> tuple[str, ...]:
    """The source tables each funnel is computed from."""
    names = {
        "site": ("web_events",),
        "paid": ("web_events", "campaign_history"),
        "paid_form": ("web_events", "campaign_history"),
        "lead": ("leads", "journey_pages"),
        "export": ("visitor_exports",),
    }[key]
    return tuple(table_path(source_dir, n) for n in names)


def site_pageviews(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Canonical site pageviews, written (replacing any earlier copy) for the later jobs."""
    site = load_site(spark, source_dir, cfg)
    return pvs.journey_views(site.stored_views(refresh=True), cfg).select(
        "event_id", "sk", "user_pseudo_id", "ga_session_id", "event_ts", "event_date", "path"
    )


def session_channels(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """First-touch channel of every site session."""
    return pvs.session_channels(read_table(spark, source_dir, "web_events"), cfg)


def page_labels(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Content group, group label and tail section of every canonical site path."""
    return pvs.page_labels(load_site(spark, source_dir, cfg).pageviews, cfg)


def site_dwell(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Seconds spent on each site pageview."""
    return pvs.site_dwell(load_site(spark, source_dir, cfg).pageviews, cfg)


def session_paths(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Time-ordered page list of every site session."""
    return pvs.session_paths(load_site(spark, source_dir, cfg).pageviews, cfg)


def site_meta(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Date range and volume of the site dataset."""
    return load_site(spark, source_dir, cfg).meta()


def site_top_pages(
    spark: SparkSession, source_dir: str, n: int = 12, basis: str = "collapsed",
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Most viewed canonical site pages, with the homepage and gate always listed."""
    site = load_site(spark, source_dir, cfg)
    rows = site.collapsed if basis == "collapsed" else site.pageviews
    return ops.site_top_pages(rows, n, "raw", cfg)


def site_funnel_rows(site: SiteInputs) -> DataFrame:
    return ops.funnel_from_collapsed(site.collapsed, site.channels, site.cfg)


def site_funnel(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Step funnel over all site sessions, written under key ``site`` after a balance check."""
    site = load_site(spark, source_dir, cfg)
    return publish_funnel(spark, source_dir, lambda: site_funnel_rows(site), "site", repr(cfg))


def site_graph_pages(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Per-node traffic of the site transition graph."""
    return ops.graph_pages(load_site(spark, source_dir, cfg).walk)


def site_graph_edges(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Weighted transitions of the site graph with start and booked or lost ends."""
    return ops.graph_edges(load_site(spark, source_dir, cfg).walk)


def site_entry_origins(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Site sessions by first-touch origin and entry node."""
    site = load_site(spark, source_dir, cfg)
    return ops.entry_origins(site.walk, site.channels)


def depth_survival(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """How many site sessions reach each funnel depth."""
    return ops.depth_survival(load_site(spark, source_dir, cfg).collapsed, cfg)


def funnel_leaks(
    spark: SparkSession, source_dir: str, first_date=None, last_date=None, origins=(),
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Exits and exit rate per step and node for a date window and audience of site sessions."""
    site = load_site(spark, source_dir, cfg)
    return ops.funnel_leaks(site.pageviews, site.channels, first_date, last_date, origins, cfg)


def conversion_by_population(
    spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT
) -> DataFrame:
    """Site funnel success rate per first-touch origin, and its ratio to all site traffic."""
    site = load_site(spark, source_dir, cfg)
    ends = site.pageviews.groupBy("sk").agg(
        F.max_by("path", F.struct(*pvs.SESSION_ORDER)).alias("last_path")
    )
    per_origin = ends.join(site.channels, "sk").groupBy(F.col("origin").alias("population")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("last_path") == cfg.gate).alias("successes")
    )
    # The total is a sum of the few rows per origin, so sessions are joined and counted once.
    overall = per_origin.agg(
        F.lit("(all)").alias("population"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sessions", "successes")],
    )
    rate = F.try_divide(F.col("successes"), F.col("sessions")).cast("double")
    both = per_origin.unionByName(overall).withColumn("rate", rate)
    base = F.max(F.when(F.col("population") == "(all)", F.col("rate"))).over(Window.partitionBy())
    return both.withColumn("base", base).select(
        "population", "sessions", "successes", "rate",
        F.when(F.col("base") != 0, F.col("rate") / F.col("base")).alias("ratio"),
    )
