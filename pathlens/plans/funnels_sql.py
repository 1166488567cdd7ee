"""Reference SQL (DuckDB dialect) for the jobs over all five funnels, used by the tests.

Each funnel's own reference query is nested as a subquery and the five are stacked.
"""

from pathlens.plans.export_sql import EXPORT_FUNNEL_SQL, SESSIONS_CTE
from pathlens.plans.lead_sql import LEAD_FUNNEL_SQL, WALK_CTE
from pathlens.plans.paid_sql import PAID_FORM_FUNNEL_SQL, PAID_FORM_REACH_SQL, PAID_FUNNEL_SQL
from pathlens.plans.site_sql import SITE_FUNNEL_SQL

ALL_FUNNEL_ROWS = (
    "SELECT 'site' AS funnel, * FROM (" + SITE_FUNNEL_SQL + ") "
    "UNION ALL SELECT 'paid', * FROM (" + PAID_FUNNEL_SQL + ") "
    "UNION ALL SELECT 'paid_form', * FROM (" + PAID_FORM_FUNNEL_SQL + ") "
    "UNION ALL SELECT 'lead', * FROM (" + LEAD_FUNNEL_SQL + ") "
    "UNION ALL SELECT 'export', * FROM (" + EXPORT_FUNNEL_SQL + ")"
)

FUNNEL_BALANCE_SQL = """
WITH f AS (""" + ALL_FUNNEL_ROWS + """),
i AS (SELECT funnel, c + 1 AS c, dst AS node, sum(n) AS inflow FROM f WHERE kind IN ('origin', 'flow') GROUP BY ALL),
o AS (SELECT funnel, c, src AS node, sum(n) AS outflow FROM f WHERE kind IN ('flow', 'end') AND c >= 1 GROUP BY ALL)
SELECT coalesce(i.funnel, o.funnel) AS funnel, CAST(coalesce(i.c, o.c) AS INTEGER) AS c,
  coalesce(i.node, o.node) AS node, CAST(coalesce(inflow, 0) AS BIGINT) AS inflow,
  CAST(coalesce(outflow, 0) AS BIGINT) AS outflow, coalesce(inflow, 0) = coalesce(outflow, 0) AS balanced
FROM i FULL JOIN o ON i.funnel = o.funnel AND i.c = o.c AND i.node = o.node"""

SUCCESS_BY_STEP_SQL = """
WITH f AS (""" + ALL_FUNNEL_ROWS + """),
b AS (SELECT funnel, c, sum(n) AS booked FROM f WHERE kind = 'end' AND dst = 'booked' GROUP BY ALL)
SELECT funnel, CAST(c AS INTEGER) AS c, CAST(booked AS BIGINT) AS booked,
  booked / sum(booked) OVER (PARTITION BY funnel) AS share
FROM b"""

_LEAD_EXTRAS = "WITH " + WALK_CTE + """,
inc AS (SELECT * FROM w WHERE (prev_page IS NULL OR page <> prev_page) AND in_www),
seq AS (
  SELECT *, lead(page) OVER (PARTITION BY email, session ORDER BY ts NULLS FIRST, line_no) AS nxt,
    row_number() OVER (PARTITION BY email, session ORDER BY ts NULLS FIRST, line_no) AS cpos
  FROM inc
)
SELECT (SELECT count(*) FROM w WHERE pos = 1 AND NOT in_www) AS excluded,
  count(*) FILTER (WHERE starts_with(page, 'dashboard.') AND nxt IS NOT NULL
                   AND NOT starts_with(nxt, 'dashboard.'))
  - count(*) FILTER (WHERE cpos = 1 AND starts_with(page, 'dashboard.')) AS hops
FROM seq"""

_EXPORT_EXTRAS = "WITH " + SESSIONS_CTE + """
SELECT count(*) FILTER (WHERE excluded) AS excluded,
  count(*) FILTER (WHERE NOT excluded AND list_contains(paths, '/thank-you-demo-call')) AS confirmed
FROM sess"""

FUNNEL_SUMMARY_SQL = """
WITH f AS (""" + ALL_FUNNEL_ROWS + """),
s AS (
  SELECT funnel, CAST(sum(n) FILTER (WHERE kind = 'end') AS BIGINT) AS included,
    CAST(coalesce(sum(n) FILTER (WHERE kind = 'end' AND dst = 'booked'), 0) AS BIGINT) AS successes,
    CAST(count(DISTINCT src) FILTER (WHERE kind = 'origin') AS BIGINT) AS origins
  FROM f GROUP BY funnel
),
pr AS (""" + PAID_FORM_REACH_SQL + """),
le AS (""" + _LEAD_EXTRAS + """),
ee AS (""" + _EXPORT_EXTRAS + """)
SELECT funnel, included, successes, CASE WHEN included > 0 THEN successes / included END AS rate, origins,
  CAST(CASE funnel WHEN 'site' THEN 0 WHEN 'paid' THEN (SELECT confirmation_only FROM pr)
    WHEN 'paid_form' THEN (SELECT confirmation_only FROM pr) WHEN 'lead' THEN (SELECT excluded FROM le)
    ELSE (SELECT excluded FROM ee) END AS BIGINT) AS excluded,
  CAST(CASE WHEN funnel = 'export' THEN (SELECT confirmed FROM ee) END AS BIGINT) AS confirmed,
  CAST(CASE WHEN funnel = 'lead' THEN (SELECT hops FROM le) END AS BIGINT) AS app_hops_elided
FROM s"""
