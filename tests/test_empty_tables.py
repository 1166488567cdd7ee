"""Jobs over tables with no rows return empty (or zero) results instead of failing."""

from __future__ import annotations

import tempfile

from pathlens.plans import builds, export, funnels, paid, reports, site
from pathlens.sources.schemas import TABLES
from pathlens.streaming import traffic


def test_jobs_on_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert site.site_funnel(spark, folder).count() == 0
    assert paid.paid_funnel(spark, folder).count() == 0
    assert export.export_funnel(spark, folder).count() == 0
    assert funnels.funnel_summary(spark, folder).count() == 5
    assert traffic.daily_traffic_stream(spark, folder).count() == 0
    assert builds.site_build(spark, folder).count() == 1
    for report in (
        paid.ads_full_funnel, reports.organic_icp_demand, reports.meeting_deal_movement, reports.usage_cohorts,
        reports.week_over_week_by_channel,
    ):
        assert report(spark, folder).count() == 0
