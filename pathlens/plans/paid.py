"""Paid-campaign jobs over ``web_events``, ``campaign_history`` and ``campaign_stats``.

The paid-session table is written once and reused by the later paid jobs while its inputs are
unchanged, instead of re-running the session aggregation over all events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators import paid as ops
from pathlens.plans.site import SiteInputs, load_site, publish_funnel, published_path
from pathlens.sources import published
from pathlens.sources.store import shared_table
from pathlens.sources.tables import read_table, table_path


@dataclass
class PaidInputs:
    site: SiteInputs
    latest: DataFrame
    stats: DataFrame
    sessions: DataFrame
    _marked: DataFrame | None = None

    @property
    def pageviews(self) -> DataFrame:
        """Site pageviews of paid sessions, with their origin."""
        return ops.paid_pageviews(self.site.pageviews, self.sessions)

    @property
    def marked(self) -> DataFrame:
        """Paid pageviews flagged at the first confirmation, written once and reused."""
        if self._marked is None:
            s = self.site
            self._marked = shared_table(
                s.spark, "paid_marked", s.source_dir,
                [table_path(s.source_dir, "web_events"), table_path(s.source_dir, "campaign_history")],
                lambda: ops.mark_confirmation(self.pageviews, s.cfg), repr(s.cfg),
            )
        return self._marked

    def meta(self) -> DataFrame:
        return ops.paid_meta(self.site.views, self.sessions)

    def date_range(self):
        m = self.meta()
        return m.select("first_date").scalar(), m.select("last_date").scalar()


def load_paid(
    spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT, refresh: bool = False
) -> PaidInputs:
    """The site pageviews and the paid-session table, each written once and reused while fresh."""
    site = load_site(spark, source_dir, cfg)
    latest = ops.campaign_latest(read_table(spark, source_dir, "campaign_history"), cfg)
    sessions = shared_table(
        spark, "paid_sessions", source_dir,
        [table_path(source_dir, "web_events"), table_path(source_dir, "campaign_history")],
        lambda: ops.label_sessions(site.sessions, latest, cfg), repr(cfg), refresh,
    )
    stats = read_table(spark, source_dir, "campaign_stats")
    return PaidInputs(site, latest, stats, sessions)


def campaign_latest(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Newest name and cleaned label of every ad campaign."""
    return ops.campaign_latest(read_table(spark, source_dir, "campaign_history"), cfg)


def paid_sessions(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Paid site sessions with their campaign origin, written (replacing any earlier copy) for
    reuse by the later paid jobs."""
    return load_paid(spark, source_dir, cfg, refresh=True).sessions


def paid_meta(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Date range and volume of the paid dataset."""
    return load_paid(spark, source_dir, cfg).meta()


def campaign_spend(
    spark: SparkSession, source_dir: str, first_date=None, last_date=None,
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Spend and clicks per cleaned campaign label; the date range defaults to the paid data's."""
    paid = load_paid(spark, source_dir, cfg)
    if first_date is None or last_date is None:
        lo, hi = paid.date_range()
        first_date = lo if first_date is None else first_date
        last_date = hi if last_date is None else last_date
    return ops.campaign_spend(paid.stats, paid.latest, first_date, last_date)


def click_reconciliation(
    spark: SparkSession, source_dir: str, first_date=None, last_date=None,
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Ad-reported clicks against observed paid sessions per campaign label."""
    paid = load_paid(spark, source_dir, cfg)
    if first_date is None or last_date is None:
        lo, hi = paid.date_range()
        first_date = lo if first_date is None else first_date
        last_date = hi if last_date is None else last_date
    return ops.click_reconciliation(paid.stats, paid.latest, paid.sessions, first_date, last_date)


def paid_origin_outcome(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Per paid origin: sessions, sessions that reached the form, sessions that submitted it."""
    return ops.origin_outcome(load_paid(spark, source_dir, cfg).marked, cfg)


def paid_form_reach(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Paid sessions that touched or submitted the form, and confirmation-only sessions."""
    return ops.form_reach(load_paid(spark, source_dir, cfg).marked, cfg)


def paid_funnel(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Step funnel over paid sessions by campaign origin, cut at the confirmation page."""
    paid = load_paid(spark, source_dir, cfg)
    return publish_funnel(
        spark, source_dir, lambda: ops.paid_funnel(paid.marked, False, cfg), "paid",
        repr(cfg),
    )


def paid_form_funnel(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """The paid funnel recomputed over sessions that reached the sales form."""
    paid = load_paid(spark, source_dir, cfg)
    return publish_funnel(
        spark, source_dir, lambda: ops.paid_funnel(paid.marked, True, cfg), "paid_form",
        repr(cfg),
    )


def ads_full_funnel(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """From ad spend to bookings per campaign, written under its own key among the report tables."""
    paid = load_paid(spark, source_dir, cfg)
    clicks = ops.clicks_by_label(paid.stats, paid.latest, *paid.date_range()).select(
        F.col("label").alias("campaign"), "spend", "clicks"
    )
    sessions = paid.sessions.select("sk", F.coalesce("label", "origin").alias("campaign"))
    leads = ops.lead_campaigns(read_table(spark, source_dir, "routed_leads"), paid.site.events, sessions, cfg)
    path = published_path(spark, source_dir)
    staged = published.stage(ops.ads_full_funnel(clicks, sessions, paid.marked, leads, cfg), path)
    published.publish(spark, path, {"report/ads_full_funnel": staged})
    return staged.rows
