"""Jobs give the same answers when sessions are split into time ranges (the hot-session path)."""

from __future__ import annotations

import dataclasses

from pathlens.config import DEFAULT
from pathlens.plans import lead, paid, reports, site
from tests.compare import diff, rows_of_spark


def test_split_sessions_give_the_same_results(spark, sf001):
    tiny = dataclasses.replace(DEFAULT, rows_per_split=4)
    pairs = [
        (site.site_funnel, {}),
        (site.site_graph_edges, {}),
        (site.site_dwell, {}),
        (site.session_paths, {}),
        (paid.paid_funnel, {}),
        (lead.lead_funnel, {}),
        (reports.journey_before_submission, {}),
    ]
    for fn, kw in pairs:
        normal = rows_of_spark(fn(spark, sf001, cfg=DEFAULT, **kw))
        split = rows_of_spark(fn(spark, sf001, cfg=tiny, **kw))
        assert diff(split, normal) is None, fn.__name__
    pv = site.load_site(spark, sf001, tiny).pageviews
    assert pv.where("_split IS NOT NULL").count() > 1000
