"""Reference SQL (DuckDB dialect) for the export jobs, used by the tests."""

from pathlens.plans.site_sql import GROUP_CASE

_WS = r"'^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$'"

DEDUPE_EXPORTS_SQL = """
SELECT visit_ref, company_name, country, first_seen, last_seen, page_count, pages_viewed,
       utm_params, CAST(count(*) AS BIGINT) AS copies
FROM visitor_exports GROUP BY ALL"""

SESSIONS_CTE = """
rec AS (SELECT DISTINCT * FROM visitor_exports),
pieces AS (
  SELECT rec.visit_ref, rec.pages_viewed, rec.utm_params, rec.company_name, rec.country,
    rec.first_seen, rec.last_seen, rec.page_count, u.i, u.piece
  FROM rec, LATERAL (
    SELECT generate_subscripts(string_split(coalesce(rec.pages_viewed, ''), ','), 1) AS i,
           unnest(string_split(coalesce(rec.pages_viewed, ''), ',')) AS piece
  ) u
),
parsed AS (
  SELECT *, regexp_extract(p0, '^[^/]*//([^/?;#]*)([^?;#]*)', 1) AS auth,
    regexp_extract(p0, '^[^/]*//([^/?;#]*)([^?;#]*)', 2) AS rawpath
  FROM (SELECT *, regexp_replace(piece, """ + _WS + """, '', 'g') AS p0 FROM pieces)
  WHERE p0 <> ''
),
kept AS (
  SELECT *, CASE WHEN length(p1) > 1 AND suffix(p1, '/') THEN left(p1, length(p1) - 1) ELSE p1 END AS path
  FROM (SELECT *, CASE WHEN rawpath = '' THEN '/' ELSE rawpath END AS p1 FROM parsed
        WHERE auth = 'www.example.com')
),
dedup AS (
  SELECT *, lag(path) OVER (PARTITION BY visit_ref, pages_viewed, utm_params, company_name, country,
      first_seen, last_seen, page_count ORDER BY i) AS prev
  FROM kept
),
lists AS (
  SELECT visit_ref, pages_viewed, utm_params, company_name, country, first_seen, last_seen,
    page_count, list(path ORDER BY i) AS paths
  FROM dedup WHERE prev IS NULL OR prev <> path
  GROUP BY visit_ref, pages_viewed, utm_params, company_name, country, first_seen, last_seen, page_count
),
sess AS (
  SELECT r.visit_ref, r.pages_viewed, r.utm_params, coalesce(l.paths, []) AS paths,
    CASE WHEN coalesce(u, '') = '' THEN 'untagged / direct' ELSE
      CASE
        WHEN v = 'adwords' THEN 'google ads'
        WHEN starts_with(v, 'google') THEN 'google organic'
        WHEN contains(v, 'chatgpt') THEN 'chatgpt'
        WHEN contains(v, 'linkedin') THEN 'linkedin'
        WHEN v IN ('brevo', 'sendinblue') THEN 'email'
        ELSE 'other tagged' END END AS origin,
    len(coalesce(l.paths, [])) = 0 AS excluded
  FROM (
    SELECT *, CASE WHEN contains(u, 'utm_source=') THEN lower(regexp_extract(u, 'utm_source=([^,&]*)', 1))
      ELSE '' END AS v
    FROM (SELECT *, regexp_replace(regexp_replace(utm_params, """ + _WS + """, '', 'g'), '^\\?+', '') AS u
          FROM rec)
  ) r
  LEFT JOIN lists l ON l.visit_ref IS NOT DISTINCT FROM r.visit_ref
    AND l.pages_viewed IS NOT DISTINCT FROM r.pages_viewed
    AND l.utm_params IS NOT DISTINCT FROM r.utm_params
    AND l.company_name IS NOT DISTINCT FROM r.company_name
    AND l.country IS NOT DISTINCT FROM r.country
    AND l.first_seen IS NOT DISTINCT FROM r.first_seen
    AND l.last_seen IS NOT DISTINCT FROM r.last_seen
    AND l.page_count IS NOT DISTINCT FROM r.page_count
)"""

EXPORT_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT visit_ref, pages_viewed, utm_params, paths, origin, excluded FROM sess"""

EXPORT_FUNNEL_SQL = "WITH " + SESSIONS_CTE + """,
inc AS (SELECT * FROM sess WHERE NOT excluded),
top AS (
  SELECT p FROM (SELECT unnest(paths) AS p FROM inc) GROUP BY p ORDER BY count(*) DESC, p LIMIT 12
),
cut AS (
  SELECT origin, i, CASE WHEN i > 1 THEN paths[1:i - 1] ELSE paths END AS cp, coalesce(i, 0) > 1 AS confirmed
  FROM (SELECT *, list_position(paths, '/thank-you-demo-call') AS i FROM inc)
),
steps AS (
  SELECT c.origin, c.confirmed, len(c.cp) AS l, least(len(c.cp), 6) AS m, c.cp, k.k,
    c.cp[k.k] AS p, c.cp[k.k + 1] AS pn
  FROM cut c, LATERAL (SELECT unnest(range(1, least(len(c.cp), 6) + 1)) AS k) k
  WHERE coalesce(c.i, 0) <> 1
),
named AS (
  SELECT *,
    CASE WHEN p = '/' THEN 'homepage'
      WHEN (p IN (SELECT p FROM top) OR p = '/enterprise-plan') AND p <> '/thank-you-demo-call' THEN p
      ELSE CASE """ + GROUP_CASE.format(p="p") + """
        WHEN 'blog' THEN '(blog & content)' WHEN 'landing' THEN '(landing pages)'
        WHEN 'careers' THEN '(careers)' ELSE '(other site pages)' END END AS node,
    CASE WHEN pn = '/' THEN 'homepage'
      WHEN (pn IN (SELECT p FROM top) OR pn = '/enterprise-plan') AND pn <> '/thank-you-demo-call' THEN pn
      ELSE CASE """ + GROUP_CASE.format(p="pn") + """
        WHEN 'blog' THEN '(blog & content)' WHEN 'landing' THEN '(landing pages)'
        WHEN 'careers' THEN '(careers)' ELSE '(other site pages)' END END AS next_node
  FROM steps
),
rows AS (
  SELECT 'end' AS kind, 0 AS c, origin AS src, 'booked' AS dst, false AS truncated
  FROM cut WHERE i = 1
  UNION ALL SELECT 'origin', 0, origin, node, false FROM named WHERE k = 1
  UNION ALL SELECT 'flow', k, node, next_node, false FROM named WHERE k < m
  UNION ALL SELECT 'end', m, node,
    CASE WHEN confirmed OR cp[-1] = '/enterprise-plan' THEN 'booked' ELSE 'exit' END,
    l > 6 AND NOT confirmed
  FROM named WHERE k = m
)
SELECT kind, CAST(c AS INTEGER) AS c, src, dst, truncated, CAST(count(*) AS BIGINT) AS n
FROM rows GROUP BY ALL"""
