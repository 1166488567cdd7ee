"""Reference SQL (DuckDB dialect) for the site jobs, used by the tests as an independent check.

Each constant is a complete query over views named like the input tables (``web_events``...).
The shared common table expressions are spelled out once below and reused.
"""

# Site events of any name, one row per event id, with the session key.
SITE_EVENTS_CTE = """
ev AS (SELECT DISTINCT ON (event_id) * FROM web_events ORDER BY event_id),
site_ev AS (
  SELECT *, user_pseudo_id || '|' || CAST(ga_session_id AS VARCHAR) AS sk FROM ev
  WHERE device_web_hostname = 'www.example.com'
    AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
)"""

# Canonical pageviews: locale folded, one trailing slash removed, dropped pages removed.
SITE_PAGEVIEWS_CTE = SITE_EVENTS_CTE + """,
pv0 AS (
  SELECT event_id, sk, user_pseudo_id, ga_session_id, event_ts, event_date,
         regexp_replace(page_path, '^/(es|de|ja|it|el|nl|sv|da|ar|pt)(/|$)', '/') AS p1
  FROM site_ev WHERE event_name = 'page_view' AND page_path IS NOT NULL
),
pv1 AS (
  SELECT *, CASE WHEN p1 <> '/' AND suffix(p1, '/') THEN left(p1, length(p1) - 1) ELSE p1 END AS p2
  FROM pv0
),
pv AS (
  SELECT event_id, sk, user_pseudo_id, ga_session_id, event_ts, event_date,
         CASE WHEN p2 = '' THEN '/' ELSE p2 END AS path
  FROM pv1 WHERE (CASE WHEN p2 = '' THEN '/' ELSE p2 END) NOT IN ('/careers', '/about-us')
)"""

# First-touch channel per site session.
CHANNELS_CTE = """,
first_ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sk ORDER BY event_ts, event_id) AS rn FROM site_ev
  ) WHERE rn = 1
),
chan AS (
  SELECT sk, CASE
    WHEN gclid IS NOT NULL AND gclid <> '' THEN 'google ads'
    WHEN s IS NULL OR s IN ('(direct)', '(none)') THEN 'direct / untagged'
    WHEN contains(lower(s), 'chatgpt') THEN 'chatgpt'
    WHEN contains(lower(s), 'google') THEN 'google organic'
    WHEN contains(lower(s), 'linkedin') THEN 'linkedin'
    ELSE 'other referral' END AS origin
  FROM (SELECT *, coalesce(nullif(param_source, ''), nullif(traffic_source_source, '')) AS s
        FROM first_ev)
)"""

SECTION_CASE = """CASE
    WHEN starts_with({p}, '/blog') OR starts_with({p}, '/glossary') THEN '(other blog)'
    WHEN starts_with({p}, '/comparisons/') THEN '(other comparisons)'
    WHEN starts_with({p}, '/industry/') THEN '(other industry)'
    WHEN starts_with({p}, '/use-cases/') THEN '(other use cases)'
    WHEN starts_with({p}, '/features/') THEN '(other features)'
    WHEN starts_with({p}, '/integrations') THEN '(other integrations)'
    WHEN starts_with({p}, '/partner') OR starts_with({p}, '/app-partner') THEN '(other partners)'
    WHEN starts_with({p}, '/customers') OR starts_with({p}, '/case-study') THEN '(other customers)'
    WHEN starts_with({p}, '/solutions/') OR starts_with({p}, '/ai-') THEN '(other solutions)'
    ELSE '(other pages)' END"""

GROUP_CASE = """CASE
    WHEN {p} IN ('/', '/pricing', '/enterprise-plan', '/thank-you-demo-call') THEN 'core'
    WHEN starts_with({p}, '/blog') OR starts_with({p}, '/glossary') THEN 'blog'
    WHEN starts_with({p}, '/features') OR starts_with({p}, '/industry')
      OR starts_with({p}, '/use-cases') OR starts_with({p}, '/comparisons')
      OR starts_with({p}, '/integrations') OR starts_with({p}, '/partner')
      OR starts_with({p}, '/app-partner') OR starts_with({p}, '/case-study')
      OR starts_with({p}, '/solutions') OR starts_with({p}, '/ai-') THEN 'landing'
    WHEN starts_with({p}, '/careers') THEN 'careers'
    ELSE 'other' END"""

SITE_PAGEVIEWS_SQL = "WITH " + SITE_PAGEVIEWS_CTE + """
SELECT event_id, sk, user_pseudo_id, ga_session_id, event_ts, event_date, path FROM pv"""

SESSION_CHANNELS_SQL = "WITH " + SITE_EVENTS_CTE + CHANNELS_CTE + """
SELECT sk, origin FROM chan"""

SITE_META_SQL = "WITH " + SITE_EVENTS_CTE + """
SELECT min(event_date) AS first_date, max(event_date) AS last_date,
       CAST(count(DISTINCT sk) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS pageviews,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors
FROM site_ev WHERE event_name = 'page_view'"""

PAGE_LABELS_SQL = "WITH " + SITE_PAGEVIEWS_CTE + """
SELECT path, """ + GROUP_CASE.format(p="path") + """ AS content_group,
  CASE """ + GROUP_CASE.format(p="path") + """
    WHEN 'blog' THEN '(blog & content)' WHEN 'landing' THEN '(landing pages)'
    WHEN 'careers' THEN '(careers)' ELSE '(other site pages)' END AS group_label,
  """ + SECTION_CASE.format(p="path") + """ AS section,
  CAST(count(*) AS BIGINT) AS pageviews
FROM pv GROUP BY path"""

SITE_DWELL_SQL = "WITH " + SITE_PAGEVIEWS_CTE + """
SELECT event_id, sk, path, CAST(least(greatest(coalesce(
    epoch(date_trunc('second', lead(event_ts) OVER w)) - epoch(date_trunc('second', event_ts)), 0), 0), 1800)
  AS BIGINT) AS dwell
FROM pv WINDOW w AS (PARTITION BY sk ORDER BY event_ts, event_id)"""

SESSION_PATHS_SQL = "WITH " + SITE_PAGEVIEWS_CTE + """
SELECT sk, any_value(user_pseudo_id) AS visitor,
       list(path ORDER BY event_ts, event_id) AS pages, CAST(count(*) AS BIGINT) AS pageviews,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM pv GROUP BY sk"""

# Collapsed steps of every session, with the top-12 nodes and the session's last page.
SITE_STEPS_CTE = SITE_PAGEVIEWS_CTE + CHANNELS_CTE + """,
lagged AS (SELECT *, lag(path) OVER (PARTITION BY sk ORDER BY event_ts, event_id) AS prev FROM pv),
col AS (SELECT * FROM lagged WHERE prev IS NULL OR prev <> path),
top AS (SELECT path FROM col GROUP BY path ORDER BY count(*) DESC, path LIMIT 12),
steps AS (
  SELECT sk, path, event_date,
    row_number() OVER w AS pos,
    count(*) OVER (PARTITION BY sk) AS total,
    last_value(path) OVER (PARTITION BY sk ORDER BY event_ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_path,
    first_value(event_date) OVER (PARTITION BY sk ORDER BY event_ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_date,
    CASE WHEN path = '/' THEN 'homepage'
         WHEN path = '/enterprise-plan' OR path IN (SELECT path FROM top) THEN path
         ELSE """ + SECTION_CASE.format(p="path") + """ END AS node
  FROM col WINDOW w AS (PARTITION BY sk ORDER BY event_ts, event_id)
),
steps2 AS (SELECT *, lead(node) OVER (PARTITION BY sk ORDER BY pos) AS next_node FROM steps)"""

SITE_FUNNEL_SQL = "WITH " + SITE_STEPS_CTE + """,
rows AS (
  SELECT 'origin' AS kind, 0 AS c, chan.origin AS src, s.node AS dst, false AS truncated
  FROM steps2 s JOIN chan USING (sk) WHERE pos = 1
  UNION ALL
  SELECT 'flow', pos, node, next_node, false FROM steps2 WHERE pos < least(total, 6)
  UNION ALL
  SELECT 'end', pos, node,
         CASE WHEN last_path = '/enterprise-plan' THEN 'booked' ELSE 'exit' END, total > 6
  FROM steps2 WHERE pos = least(total, 6)
)
SELECT kind, CAST(c AS INTEGER) AS c, src, dst, truncated, CAST(count(*) AS BIGINT) AS n
FROM rows GROUP BY ALL"""

DEPTH_SURVIVAL_SQL = "WITH " + SITE_STEPS_CTE + """,
tot AS (SELECT sk, max(total) AS total FROM steps GROUP BY sk),
d AS (SELECT CAST(range AS INTEGER) AS depth FROM range(1, 7))
SELECT depth,
  CAST(count(*) FILTER (WHERE total >= depth) AS BIGINT) AS reaching,
  count(*) FILTER (WHERE total >= depth) / count(*) AS share,
  CAST(count(*) FILTER (WHERE (depth < 6 AND total = depth) OR (depth = 6 AND total >= 6)) AS BIGINT)
    AS ending
FROM d, tot GROUP BY depth"""

FUNNEL_LEAKS_SQL = "WITH " + SITE_STEPS_CTE + """
SELECT CAST(pos AS INTEGER) AS c, node, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE pos = least(total, 6) AND last_path <> '/enterprise-plan') AS BIGINT)
    AS exits,
  count(*) FILTER (WHERE pos = least(total, 6) AND last_path <> '/enterprise-plan') / count(*)
    AS exit_rate
FROM steps WHERE pos <= 6 GROUP BY ALL"""

CONVERSION_BY_POPULATION_SQL = "WITH " + SITE_STEPS_CTE + """,
sess AS (SELECT sk, any_value(last_path) = '/enterprise-plan' AS ok FROM steps GROUP BY sk),
j AS (SELECT origin AS population, ok FROM sess JOIN chan USING (sk)),
g AS (
  SELECT population, count(*) AS sessions, count(*) FILTER (WHERE ok) AS successes FROM j GROUP BY 1
  UNION ALL
  SELECT '(all)', count(*), count(*) FILTER (WHERE ok) FROM j
),
base AS (SELECT successes / sessions AS b FROM g WHERE population = '(all)')
SELECT population, CAST(sessions AS BIGINT) AS sessions, CAST(successes AS BIGINT) AS successes,
  successes / sessions AS rate,
  CASE WHEN (SELECT b FROM base) <> 0 THEN (successes / sessions) / (SELECT b FROM base) END AS ratio
FROM g"""

# The site graph: top 60 by raw pageviews, everything else one tail node.
SITE_WALK_CTE = SITE_PAGEVIEWS_CTE + CHANNELS_CTE + """,
gtop AS (SELECT path FROM pv GROUP BY path ORDER BY count(*) DESC, path LIMIT 60),
walk AS (
  SELECT *,
    lead(node) OVER w AS next_node,
    row_number() OVER w AS pos,
    count(*) OVER (PARTITION BY sk) AS total,
    last_value(path) OVER (PARTITION BY sk ORDER BY event_ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) = '/enterprise-plan' AS booked,
    CAST(least(greatest(coalesce(epoch(date_trunc('second', lead(event_ts) OVER w))
      - epoch(date_trunc('second', event_ts)), 0), 0), 1800) AS BIGINT) AS dwell
  FROM (
    SELECT *, CASE WHEN path = '/' THEN 'homepage'
      WHEN path = '/enterprise-plan' OR path IN (SELECT path FROM gtop) THEN path
      ELSE '(other site pages)' END AS node FROM pv
  ) WINDOW w AS (PARTITION BY sk ORDER BY event_ts, event_id)
)"""

SITE_GRAPH_PAGES_SQL = "WITH " + SITE_WALK_CTE + """
SELECT node, 'www' AS prop, CAST(count(*) AS BIGINT) AS visits, CAST(sum(dwell) AS BIGINT) AS dwell,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
  CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS entries,
  CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS visits_booked,
  CAST(count(*) FILTER (WHERE NOT booked) AS BIGINT) AS visits_lost
FROM walk GROUP BY node"""

SITE_GRAPH_EDGES_SQL = "WITH " + SITE_WALK_CTE + """,
e AS (
  SELECT '__START__' AS src, node AS dst FROM walk WHERE pos = 1
  UNION ALL SELECT node, next_node FROM walk WHERE next_node IS NOT NULL
  UNION ALL SELECT node, CASE WHEN booked THEN '__BOOKED__' ELSE '__LOST__' END
  FROM walk WHERE pos = total
)
SELECT src, dst, CAST(count(*) AS BIGINT) AS n FROM e GROUP BY ALL"""

SITE_ENTRY_ORIGINS_SQL = "WITH " + SITE_WALK_CTE + """,
c AS (SELECT origin, node, CAST(count(*) AS BIGINT) AS n FROM walk JOIN chan USING (sk)
      WHERE pos = 1 GROUP BY ALL)
SELECT origin, node, 'www' AS scope, n FROM c UNION ALL SELECT origin, node, 'all', n FROM c"""

SITE_TOP_PAGES_SQL = "WITH " + SITE_STEPS_CTE + """,
counts AS (SELECT path, count(*) AS views FROM col GROUP BY path),
ranked AS (SELECT path, views, row_number() OVER (ORDER BY views DESC, path) AS rank FROM counts),
listed AS (
  SELECT path, CAST(views AS BIGINT) AS views, CAST(rank AS INTEGER) AS rank FROM ranked
  WHERE rank <= 12 OR path IN ('/', '/enterprise-plan')
)
SELECT * FROM listed"""

# Exact daily distinct counts, the reference for the approximate visitor and session counts.
SITE_VISITORS_EXACT_SQL = """
WITH ev AS (SELECT * FROM web_events WHERE device_web_hostname = 'www.example.com')
SELECT event_date, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
    THEN user_pseudo_id || '|' || CAST(ga_session_id AS VARCHAR) END) AS BIGINT) AS sessions,
  CAST(count(DISTINCT event_id) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS pageviews
FROM ev GROUP BY event_date"""
