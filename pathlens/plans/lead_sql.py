"""Reference SQL (DuckDB dialect) for the lead-journey jobs, used by the tests."""

from pathlens.plans.site_sql import GROUP_CASE


def _strip(expr: str) -> str:
    return "regexp_replace(" + expr + r", '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')"


LEADS_CTE = """
lc AS (
  SELECT email, coalesce(""" + _strip("status") + """ IN ('Meeting Scheduled', 'Cancelled'), false)
      AS booked,
    CASE """ + _strip("heard_about") + """ WHEN 'google_search' THEN 'google'
      WHEN 'chatgpt' THEN 'chatgpt' WHEN 'recommendation' THEN 'recommendation'
      ELSE 'other / unlisted' END AS origin,
    line_no
  FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY line_no DESC) AS rn
    FROM (SELECT lower(""" + _strip("email") + """) AS email, line_no, status, heard_about FROM leads)
    WHERE email <> ''
  ) WHERE rn = 1
)"""

PAGES_CTE = """
jp AS (
  SELECT line_no, lower(""" + _strip("email") + """) AS email, session,
    TRY_CAST(ts_utc AS TIMESTAMP) AS ts,
    regexp_replace(""" + _strip("page") + r""", '^(dashboard\.example\.com/agents/)agent_[0-9a-f]+$',
      '\1:agent') AS page,
    coalesce(TRY_CAST(""" + _strip("dwell_s") + """ AS BIGINT), 0) AS dwell
  FROM journey_pages
),
jp2 AS (
  SELECT *, CASE WHEN starts_with(page, 'dashboard.') THEN 'dashboard'
    WHEN starts_with(page, 'docs.') THEN 'docs' ELSE 'www' END AS prop FROM jp
)"""

WALK_CTE = LEADS_CTE + "," + PAGES_CTE + """,
w AS (
  SELECT jp2.*,
    row_number() OVER o AS pos, count(*) OVER s AS total,
    lead(page) OVER o AS next_page, lag(page) OVER o AS prev_page,
    first_value(page) OVER f AS first_page, last_value(page) OVER f AS last_page,
    bool_or(prop = 'www') OVER s AS in_www,
    bool_or(NOT starts_with(page, 'dashboard.')) OVER s AS any_other,
    coalesce(lc.booked, false) AS booked,
    CASE WHEN starts_with(first_value(page) OVER f, 'dashboard.') THEN 'app dashboard'
      ELSE coalesce(lc.origin, 'other / unlisted') END AS origin
  FROM jp2 LEFT JOIN (SELECT email, booked, origin FROM lc) AS lc USING (email)
  WINDOW o AS (PARTITION BY email, session ORDER BY ts NULLS FIRST, line_no),
    s AS (PARTITION BY email, session),
    f AS (PARTITION BY email, session ORDER BY ts NULLS FIRST, line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)"""

READ_LEADS_SQL = "WITH " + LEADS_CTE + """
SELECT email, booked, origin, line_no FROM lc"""

READ_JOURNEY_PAGES_SQL = "WITH " + PAGES_CTE + """
SELECT line_no, email, session, ts, page, dwell, prop FROM jp2"""

LEAD_GRAPH_PAGES_SQL = "WITH " + WALK_CTE + """
SELECT page, any_value(prop) AS prop, CAST(count(*) AS BIGINT) AS visits,
  CAST(sum(dwell) AS BIGINT) AS dwell, CAST(count(DISTINCT email) AS BIGINT) AS visitors,
  CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS visits_booked,
  CAST(count(*) FILTER (WHERE NOT booked) AS BIGINT) AS visits_lost,
  CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS entries,
  CAST(count(*) FILTER (WHERE in_www) AS BIGINT) AS visits_www
FROM w GROUP BY page"""

_EDGES = """,
e AS (
  SELECT '__START__' AS src, page AS dst, in_www FROM w WHERE pos = 1
  UNION ALL SELECT page, next_page, in_www FROM w WHERE next_page IS NOT NULL
  UNION ALL SELECT page, CASE WHEN booked THEN '__BOOKED__' ELSE '__LOST__' END, in_www
  FROM w WHERE pos = total
)"""

LEAD_GRAPH_EDGES_SQL = "WITH " + WALK_CTE + _EDGES + """
SELECT 'all' AS scope, src, dst, CAST(count(*) AS BIGINT) AS n FROM e GROUP BY ALL
UNION ALL
SELECT 'www', src, dst, CAST(count(*) AS BIGINT) FROM e WHERE in_www GROUP BY ALL"""

LEAD_ENTRY_ORIGINS_SQL = "WITH " + WALK_CTE + """
SELECT origin, page, 'all' AS scope, CAST(count(*) AS BIGINT) AS n FROM w WHERE pos = 1 GROUP BY ALL
UNION ALL
SELECT origin, page, 'www', CAST(count(*) AS BIGINT) FROM w WHERE pos = 1 AND in_www GROUP BY ALL"""

_SESSIONS = """,
sess AS (
  SELECT *, CASE WHEN in_www THEN 'included' WHEN NOT any_other THEN 'pure app'
    ELSE 'docs, no site' END AS reason
  FROM w WHERE pos = 1
)"""

LEAD_INCLUSION_SQL = "WITH " + WALK_CTE + _SESSIONS + """
SELECT reason, CAST(count(*) AS BIGINT) AS n FROM sess GROUP BY reason"""

LEAD_META_SQL = "WITH " + WALK_CTE + _SESSIONS + """
SELECT (SELECT CAST(min(ts) AS DATE) FROM sess) AS first_date,
  (SELECT CAST(max(ts) AS DATE) FROM sess) AS last_date,
  (SELECT CAST(count(*) AS BIGINT) FROM sess) AS sessions,
  CAST(count(*) AS BIGINT) AS pageviews,
  CAST(count(DISTINCT email) AS BIGINT) AS visitors,
  CAST(count(DISTINCT email) FILTER (WHERE booked) AS BIGINT) AS visitors_booked
FROM w"""

LEAD_FUNNEL_SQL = "WITH " + WALK_CTE + """,
inc AS (SELECT * FROM w WHERE (prev_page IS NULL OR page <> prev_page) AND in_www),
top AS (
  SELECT page FROM w WHERE NOT starts_with(page, 'dashboard.')
  GROUP BY page ORDER BY count(*) DESC, page LIMIT 12
),
mid AS (
  SELECT *, CASE WHEN page = '/' THEN 'homepage'
    WHEN page = '/enterprise-plan' OR page IN (SELECT page FROM top) THEN page
    WHEN prop = 'docs' THEN '(other docs pages)'
    ELSE CASE """ + GROUP_CASE.format(p="page") + """
      WHEN 'blog' THEN '(blog & content)' WHEN 'landing' THEN '(landing pages)'
      WHEN 'careers' THEN '(careers)' ELSE '(other site pages)' END END AS node
  FROM inc WHERE NOT starts_with(page, 'dashboard.')
),
steps AS (
  SELECT *, row_number() OVER m AS mpos, count(*) OVER (PARTITION BY email, session) AS mtotal,
    lead(node) OVER m AS next_node,
    last_value(page) OVER (PARTITION BY email, session ORDER BY ts NULLS FIRST, line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS mid_last
  FROM mid WINDOW m AS (PARTITION BY email, session ORDER BY ts NULLS FIRST, line_no)
),
rows AS (
  SELECT 'origin' AS kind, 0 AS c, origin AS src, node AS dst, false AS truncated
  FROM steps WHERE mpos = 1
  UNION ALL SELECT 'flow', mpos, node, next_node, false FROM steps WHERE mpos < least(mtotal, 6)
  UNION ALL SELECT 'end', mpos, node,
    CASE WHEN starts_with(last_page, 'dashboard.') THEN 'app'
      WHEN booked AND mid_last = '/enterprise-plan' THEN 'booked' ELSE 'exit' END, mtotal > 6
  FROM steps WHERE mpos = least(mtotal, 6)
)
SELECT kind, CAST(c AS INTEGER) AS c, src, dst, truncated, CAST(count(*) AS BIGINT) AS n
FROM rows GROUP BY ALL"""

APP_CROSSOVER_SQL = "WITH " + WALK_CTE + """,
per AS (
  SELECT email, session,
    bool_and(starts_with(page, 'dashboard.')) AS all_app,
    bool_or(starts_with(page, 'dashboard.')) AS any_app,
    bool_or(starts_with(page, 'dashboard.') AND next_page IS NOT NULL
            AND NOT starts_with(next_page, 'dashboard.')) AS back
  FROM w GROUP BY email, session
),
k AS (
  SELECT CASE WHEN all_app THEN 'pure app' WHEN NOT any_app THEN 'never app'
    WHEN back THEN 'return to site' ELSE 'enter and stay' END AS kind FROM per
)
SELECT kind, CAST(count(*) AS BIGINT) AS sessions, count(*) / (SELECT count(*) FROM per) AS share
FROM k GROUP BY kind"""
