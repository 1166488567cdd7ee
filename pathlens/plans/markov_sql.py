"""Reference SQL (DuckDB dialect) for the chain tables that SQL can state, used by the tests.

The solved quantities (gravity, expected pageviews and seconds) are fixed points and are
checked against a dense solve in the tests instead.
"""

from pathlens.plans.lead_sql import WALK_CTE
from pathlens.plans.site_sql import SITE_WALK_CTE

CHAIN_EDGES_CTE = WALK_CTE + "," + SITE_WALK_CTE + """,
lw AS (
  SELECT *, 'all' AS scope FROM w UNION ALL SELECT *, 'www' FROM w WHERE in_www
),
le AS (
  SELECT scope, '__START__' AS src, page AS dst, NULL AS fate, NULL AS ev FROM lw WHERE pos = 1
  UNION ALL SELECT scope, page, next_page, NULL, NULL FROM lw WHERE next_page IS NOT NULL
  UNION ALL SELECT scope, page, NULL,
    CASE WHEN booked THEN '__BOOKED__' ELSE '__LOST__' END,
    CASE WHEN booked AND page = '/enterprise-plan' THEN '__BOOKED__'
      WHEN starts_with(page, 'dashboard.') THEN '__APP__' ELSE '__EXIT__' END
  FROM lw WHERE pos = total
),
ce AS (
  SELECT 'lead/' || scope || '/fate' AS chain_id, src, coalesce(dst, fate) AS dst FROM le
  UNION ALL SELECT 'lead/' || scope || '/event', src, coalesce(dst, ev) FROM le
  UNION ALL SELECT 'site/all/reach', '__START__', node FROM walk WHERE pos = 1
  UNION ALL SELECT 'site/all/reach', node, next_node FROM walk WHERE next_node IS NOT NULL
  UNION ALL SELECT 'site/all/reach', node, CASE WHEN booked THEN '__BOOKED__' ELSE '__LOST__' END
  FROM walk WHERE pos = total
),
edges AS (SELECT chain_id, src, dst, CAST(count(*) AS BIGINT) AS n FROM ce GROUP BY ALL)"""

CHAIN_EDGES_SQL = "WITH " + CHAIN_EDGES_CTE + " SELECT chain_id, src, dst, n FROM edges"

TRANSITION_PROBS_SQL = "WITH " + CHAIN_EDGES_CTE + """,
beta AS (
  SELECT chain_id, sum(n) FILTER (WHERE dst = '__BOOKED__') / sum(n) FILTER (WHERE src = '__START__') AS beta
  FROM edges GROUP BY chain_id
),
outn AS (
  SELECT chain_id, src, sum(n) AS n_i, coalesce(sum(n) FILTER (WHERE dst = '__BOOKED__'), 0) AS b_i
  FROM edges WHERE src <> '__START__' GROUP BY ALL
)
SELECT e.chain_id, 2.0 AS kappa, e.src, e.dst, 'page' AS kind, e.n / (o.n_i + 2.0) AS p, b.beta
FROM edges e JOIN outn o USING (chain_id, src) JOIN beta b USING (chain_id)
WHERE e.dst NOT IN ('__BOOKED__', '__LOST__', '__EXIT__', '__APP__')
UNION ALL
SELECT o.chain_id, 2.0, o.src, '__BOOKED__', 'booked', (o.b_i + 2.0 * b.beta) / (o.n_i + 2.0), b.beta
FROM outn o JOIN beta b USING (chain_id)"""

OUTCOME_TOTALS_SQL = "WITH " + CHAIN_EDGES_CTE + """
SELECT chain_id, dst AS outcome, CAST(sum(n) AS BIGINT) AS sessions,
  sum(n) / any_value(s.starts) AS share
FROM edges JOIN (SELECT chain_id, sum(n) AS starts FROM edges WHERE src = '__START__' GROUP BY 1) s
  USING (chain_id)
WHERE dst IN ('__BOOKED__', '__LOST__', '__EXIT__', '__APP__')
GROUP BY chain_id, dst"""

FOLD_MINOR_PAGES_SQL = "WITH " + CHAIN_EDGES_CTE + """,
visits AS (SELECT chain_id, src AS page, sum(n) AS v FROM edges WHERE src <> '__START__' GROUP BY ALL),
folded AS (
  SELECT chain_id, page, CASE
      WHEN chain_id LIKE 'site/%' THEN '(other site pages)'
      WHEN starts_with(page, 'dashboard.') THEN '(other app pages)'
      WHEN starts_with(page, 'docs.') THEN '(other docs pages)'
      ELSE '(other site pages)' END AS target
  FROM visits WHERE v < 8
)
SELECT e.chain_id, coalesce(fs.target, e.src) AS src, coalesce(fd.target, e.dst) AS dst,
  CAST(sum(e.n) AS BIGINT) AS n
FROM edges e
LEFT JOIN folded fs ON fs.chain_id = e.chain_id AND fs.page = e.src
LEFT JOIN folded fd ON fd.chain_id = e.chain_id AND fd.page = e.dst
GROUP BY ALL"""
