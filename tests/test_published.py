"""Published datasets: whole versions, several at once, and nothing that holds an identifier."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pathlens.plans import builds, export, funnels, lead, site
from pathlens.sources import published
from pathlens.sources.schemas import TABLES
from pathlens.sources.store import file_system
from pathlens.sources.tables import read_table

KIND = "x int"


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], KIND)


def current(spark, path, *keys):
    return sorted((r["key"], r["x"]) for r in published.read_published(spark, path, KIND, keys).collect())


def test_keys_change_together_and_results_stay(spark):
    path = folder()
    first = {k: published.stage(numbers(spark, 1, 2), path) for k in "ab"}
    assert current(spark, path, "a", "b") == []
    published.publish(spark, path, first)
    result = published.read_published(spark, path, KIND, ["a"])
    published.publish(spark, path, {"a": published.stage(numbers(spark, 3), path)})
    assert current(spark, path, "a", "b", "never") == [("a", 3), ("b", 1), ("b", 2)]
    assert result.count() == 2 and first["a"].rows.count() == 2
    published.publish(spark, path, {"a": published.stage(numbers(spark), path)})
    assert current(spark, path, "a", "b") == [("b", 1), ("b", 2)]


def test_a_switch_that_was_not_finished_does_not_count(spark):
    path = folder()
    published.publish(spark, path, {"a": published.stage(numbers(spark, 1), path)})
    fs, file = file_system(spark, f"{path}/switches/{2:012d}")
    fs.create(file, False).close()
    assert current(spark, path, "a") == [("a", 1)]
    published.publish(spark, path, {"b": published.stage(numbers(spark, 2), path)})
    assert current(spark, path, "a", "b") == [("a", 1), ("b", 2)]


def test_unused_versions_are_listed_but_kept(spark):
    path = folder()
    versions = [published.stage(numbers(spark, k), path) for k in range(3)]
    for v in versions:
        published.publish(spark, path, {"a": v})
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1)
    assert published.unused_versions(spark, path, later) == sorted(v.folder for v in versions[:2])
    assert published.unused_versions(spark, path, later - dt.timedelta(hours=2)) == []
    assert [v.rows.count() for v in versions] == [1, 1, 1]


def test_reports_stay_readable_after_later_jobs(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    steps = funnels.success_by_step(spark, source)
    before = sorted(steps.collect())
    build = builds.export_build(spark, source)
    for job in (site.site_funnel, export.export_funnel, lead.lead_funnel, builds.export_build, funnels.funnel_summary):
        job(spark, source)
    assert sorted(steps.collect()) == before and build.count() == 1


@pytest.fixture(scope="module")
def planted(spark, data_root):
    """The smallest tables with an e-mail address, made up for the test, where each dataset can show it."""
    source, out = os.path.join(data_root, "sf0.001"), folder()
    address = "/ask/jo.doe@mail.example"
    events = read_table(spark, source, "web_events")
    pages = events.where("device_web_hostname like 'www%' and page_path not in ('/', '/enterprise-plan')")
    page = pages.groupBy("page_path").count().orderBy(F.desc("count")).first()["page_path"]
    changed = {
        "web_events": {"page_path": F.when(F.col("page_path") == page, F.lit(address)).otherwise(F.col("page_path"))},
        "visitor_exports": {"pages_viewed": F.lit(f"https://www.example.com{address}")},
        "journey_pages": {"page": F.lit(address)},
        "routed_leads": {"heard_about": F.lit("jo.doe@mail.example")},
    }
    for name in TABLES:
        read_table(spark, source, name).withColumns(changed.get(name, {})).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("build", [builds.site_build, builds.paid_build, builds.export_build])
def test_nothing_with_an_identifier_is_published(spark, planted, build):
    with pytest.raises(ValueError, match="publishing blocked"):
        build(spark, planted)
    assert published.versions(spark, site.published_path(spark, planted)) == {}


def test_funnel_jobs_return_but_do_not_publish_identifiers(spark, planted):
    assert export.export_funnel(spark, planted).where("src like '%@%' or dst like '%@%'").count() > 0
    assert "funnel/export" not in published.versions(spark, site.published_path(spark, planted))


def test_identifiers_are_hidden_where_counts_are_published(spark, planted):
    for build in (builds.lead_build, builds.icp_build):
        payload = build(spark, planted).first()["payload"]
        assert "@" not in payload and ("(redacted)" in payload or ":email" in payload)


def test_an_emptied_funnel_leaves_no_rows(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = site.site_funnel(spark, source)
    path = site.published_path(spark, source)
    site.publish_funnel(spark, source, rows.where("false"), "site")
    assert published.read_published(spark, path, site.FUNNEL_SCHEMA, ["funnel/site"]).count() == 0
    assert rows.count() > 0
