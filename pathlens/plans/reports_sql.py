"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests."""

from pathlens.plans.site_sql import (
    CHANNELS_CTE, GROUP_CASE, SESSION_CHANNELS_SQL, SITE_PAGEVIEWS_CTE, SITE_PAGEVIEWS_SQL,
)


def _strip(expr: str) -> str:
    return "regexp_replace(" + expr + r", '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')"


def _week(expr: str) -> str:
    return "CAST(date_trunc('week', CAST(" + expr + " AS DATE)) AS DATE)"


ICP_CTE = """
icp AS (
  SELECT lead_id, CASE WHEN obs THEN coalesce(tn = 'enterprise', false)
      ELSE coalesce(company_match, false) OR coalesce(lower(""" + _strip("tier") + """) = 'enterprise', false)
    END AS icp,
    CASE WHEN obs THEN 'rule' ELSE 'crm' END AS basis
  FROM (SELECT *, coalesce(tn <> '' AND tn <> 'unknown', false) AS obs
        FROM (SELECT *, lower(""" + _strip("team") + """) AS tn FROM routed_leads))
),
rl AS (SELECT r.*, i.icp FROM routed_leads r JOIN icp i USING (lead_id))"""

CLASSIFY_ICP_SQL = "WITH " + ICP_CTE + " SELECT lead_id, icp, basis FROM icp"

LEAD_TOTALS_SQL = "WITH " + ICP_CTE + """,
p AS (SELECT 'all' AS population, * FROM rl UNION ALL SELECT 'icp', * FROM rl WHERE icp)
SELECT population, CAST(count(*) AS BIGINT) AS routed,
  CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS booked,
  CAST(count(*) FILTER (WHERE canceled) AS BIGINT) AS canceled,
  count(*) FILTER (WHERE booked) / count(*) AS booking_rate
FROM p GROUP BY population"""

WEEKLY_LEADS_SQL = "WITH " + ICP_CTE + """,
f AS (SELECT """ + _week("submitted_at") + """ AS week, coalesce(booked, false) AS b,
        coalesce(icp, false) AS i FROM rl),
spine AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM f),
per AS (SELECT week, count(*) AS routed, count(*) FILTER (WHERE b) AS booked,
  count(*) FILTER (WHERE i) AS icp, count(*) FILTER (WHERE i AND b) AS icp_booked FROM f GROUP BY week)
SELECT s.week, CAST(coalesce(routed, 0) AS BIGINT) AS routed, CAST(coalesce(booked, 0) AS BIGINT) AS booked,
  CAST(coalesce(icp, 0) AS BIGINT) AS icp, CAST(coalesce(icp_booked, 0) AS BIGINT) AS icp_booked,
  CAST(coalesce(routed, 0) - coalesce(booked, 0) AS BIGINT) AS not_booked,
  CASE WHEN coalesce(icp, 0) > 0 THEN icp_booked / icp END AS icp_rate
FROM spine s LEFT JOIN per USING (week)"""

LEAD_BREAKDOWN_SQL = """
WITH v AS (
  SELECT CASE WHEN coalesce(""" + _strip("team") + """, '') = '' THEN '(none)' ELSE """ + _strip("team") + """ END
    AS value, coalesce(booked, false) AS b FROM routed_leads
),
c AS (SELECT value, count(*) AS leads, count(*) FILTER (WHERE b) AS booked FROM v GROUP BY value)
SELECT 'team' AS dim, value, CAST(leads AS BIGINT) AS leads, CAST(booked AS BIGINT) AS booked,
  leads / (SELECT count(*) FROM v) AS share,
  CAST(row_number() OVER (ORDER BY leads DESC, value) AS INTEGER) AS rank
FROM c ORDER BY leads DESC, value LIMIT 10"""

SIZE_BANDS_SQL = "WITH " + ICP_CTE + """,
s AS (SELECT TRY_CAST(nullif(regexp_extract(size_text, '([0-9]+)', 1), '') AS HUGEINT) AS size FROM rl WHERE icp),
b AS (SELECT CASE WHEN size BETWEEN 1 AND 9 THEN '1-9' WHEN size BETWEEN 10 AND 49 THEN '10-49'
  WHEN size BETWEEN 50 AND 99 THEN '50-99' WHEN size BETWEEN 100 AND 499 THEN '100-499'
  WHEN size >= 500 THEN '500+' END AS band FROM s),
bands AS (SELECT * FROM (VALUES (1, '1-9'), (2, '10-49'), (3, '50-99'), (4, '100-499'), (5, '500+')) t(ord, band))
SELECT CAST(ord AS INTEGER) AS ord, band, CAST((SELECT count(*) FROM b WHERE b.band = bands.band) AS BIGINT) AS n
FROM bands"""

_MEETING_FLAGS = """
mf AS (
  SELECT lead_id, bool_or(coalesce(kept, false)) AS kept,
    bool_or(coalesce(""" + _strip("attendance") + """ <> '', false)) AS logged
  FROM meetings GROUP BY lead_id
)"""

MEETING_CHAIN_SQL = "WITH " + _MEETING_FLAGS + """,
r AS (SELECT l.lead_id, l.booked, mf.kept, mf.logged FROM routed_leads l LEFT JOIN mf USING (lead_id))
SELECT 'all' AS population, CAST(count(*) AS BIGINT) AS submitted,
  CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS booked,
  CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE logged) AS BIGINT) AS attendance_logged,
  count(*) FILTER (WHERE booked) / count(*) AS booked_share,
  count(*) FILTER (WHERE kept) / count(*) AS kept_share,
  CASE WHEN count(kept) > 0 THEN count(*) FILTER (WHERE logged) / count(kept) END AS attendance_share
FROM r"""

DEAL_SEGMENTS_SQL = """
WITH cohort AS (
  SELECT lead_id FROM routed_leads WHERE lead_id IN (SELECT lead_id FROM meetings WHERE kept)
),
d AS (
  SELECT CASE WHEN coalesce(""" + _strip("segment") + """, '') = '' THEN '(no segment)'
    ELSE """ + _strip("segment") + """ END AS segment, lead_id, amount
  FROM deals WHERE lead_id IN (SELECT lead_id FROM cohort)
)
SELECT segment, CAST(count(*) AS BIGINT) AS deals, CAST(count(DISTINCT lead_id) AS BIGINT) AS contacts,
  count(*) / (SELECT count(*) FROM d) AS share, CAST(count(amount) AS BIGINT) AS with_amount,
  CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount
FROM d GROUP BY segment"""

ATTRIBUTION_GAP_SQL = """
WITH r AS (
  SELECT CASE WHEN coalesce(v, '') = '' THEN 'untagged / direct' WHEN v = 'adwords' THEN 'google ads'
      WHEN starts_with(v, 'google') THEN 'google organic' WHEN contains(v, 'chatgpt') THEN 'chatgpt'
      WHEN contains(v, 'linkedin') THEN 'linkedin' WHEN v IN ('brevo', 'sendinblue') THEN 'email'
      ELSE 'other tagged' END AS obs,
    CASE """ + _strip("heard_about") + """ WHEN 'google_search' THEN 'google' WHEN 'chatgpt' THEN 'chatgpt'
      WHEN 'recommendation' THEN 'recommendation' ELSE 'other / unlisted' END AS rep,
    coalesce(booked, false) AS b
  FROM (SELECT *, lower(""" + _strip("utm_source") + """) AS v FROM routed_leads)
),
o AS (SELECT obs AS channel, count(*) AS n, count(*) FILTER (WHERE b) AS nb FROM r GROUP BY 1),
p AS (SELECT rep AS channel, count(*) AS n FROM r GROUP BY 1),
t AS (SELECT count(*) AS total FROM r)
SELECT coalesce(o.channel, p.channel) AS channel,
  coalesce(o.n, 0) / (SELECT total FROM t) AS observed_share,
  coalesce(p.n, 0) / (SELECT total FROM t) AS reported_share,
  coalesce(p.n, 0) / (SELECT total FROM t) - coalesce(o.n, 0) / (SELECT total FROM t) AS gap,
  CASE WHEN coalesce(o.n, 0) > 0 THEN o.nb / o.n END AS booking_rate
FROM o FULL JOIN p ON o.channel = p.channel"""

SIGNUP_SPLIT_SQL = """
WITH f AS (
  SELECT """ + _week("created_at") + """ AS week,
    CASE WHEN e IS NULL OR NOT contains(e, '@') OR split_part(e, '@', -1) = '' THEN 'unknown'
      WHEN split_part(e, '@', -1) IN ('mailbox.example', 'freemail.example', 'inbox.example', 'postbox.example')
      THEN 'free' ELSE 'business' END AS kind
  FROM (SELECT *, lower(""" + _strip("email") + """) AS e FROM signups)
),
spine AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM f)
SELECT s.week,
  CAST(count(kind) FILTER (WHERE kind = 'business') AS BIGINT) AS business,
  CAST(count(kind) FILTER (WHERE kind = 'free') AS BIGINT) AS free,
  CAST(count(kind) FILTER (WHERE kind = 'unknown') AS BIGINT) AS unknown,
  CAST(count(kind) AS BIGINT) AS total
FROM spine s LEFT JOIN f USING (week) GROUP BY s.week"""

NEW_PAYING_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT ON (charge_id) *, """ + _week("ts") + """ AS week FROM charges ORDER BY charge_id),
first AS (SELECT account_id, """ + _week("min(ts)") + """ AS week FROM c
          WHERE status = 'succeeded' AND amount_cents > 0 GROUP BY account_id),
spine AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM c),
per AS (SELECT week, sum(amount_cents) FILTER (WHERE status = 'succeeded') AS volume,
  count(DISTINCT account_id) FILTER (WHERE status = 'succeeded' AND amount_cents > 0) AS paying
  FROM c GROUP BY week),
new AS (SELECT week, count(*) AS n FROM first GROUP BY week)
SELECT s.week, CAST(coalesce(new.n, 0) AS BIGINT) AS new_accounts,
  CAST(coalesce(per.volume, 0) AS BIGINT) AS volume_cents, CAST(coalesce(per.paying, 0) AS BIGINT) AS paying_accounts
FROM spine s LEFT JOIN per USING (week) LEFT JOIN new USING (week)"""

ACCOUNT_FUNNEL_SQL = """
WITH v AS (SELECT *, len(paths) AS pages, seconds >= 60 AND len(paths) >= 3 AS engaged FROM account_visits)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(median(seconds) AS DOUBLE) AS median_seconds,
  CAST(median(pages) AS DOUBLE) AS median_pages,
  CAST(count(*) FILTER (WHERE engaged) AS BIGINT) AS engaged,
  CAST(count(*) FILTER (WHERE engaged AND employees >= 251) AS BIGINT) AS enterprise,
  CAST(count(DISTINCT company_id) FILTER (WHERE engaged AND employees >= 251) AS BIGINT) AS companies
FROM v"""


def _canon(expr: str) -> str:
    p1 = "regexp_replace(" + expr + ", '^/(es|de|ja|it|el|nl|sv|da|ar|pt)(/|$)', '/')"
    p2 = "CASE WHEN " + p1 + " <> '/' AND suffix(" + p1 + ", '/') THEN left(" + p1 + ", length(" + p1 + ") - 1) ELSE " + p1 + " END"
    return "CASE WHEN (" + p2 + ") = '' THEN '/' ELSE (" + p2 + ") END"


CONTENT_SHARE_SQL = """
WITH pv AS (SELECT unnest(paths) AS p FROM account_visits),
g AS (SELECT """ + GROUP_CASE.format(p="cp") + """ AS content_group
      FROM (SELECT """ + _canon("p") + """ AS cp FROM pv WHERE p IS NOT NULL))
SELECT content_group, CAST(count(*) AS BIGINT) AS pageviews, count(*) / (SELECT count(*) FROM g) AS share
FROM g GROUP BY content_group"""

UNCONVERTED_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT company_id FROM account_visits
           WHERE seconds >= 60 AND len(paths) >= 3 AND employees >= 251),
s AS (SELECT count(*) AS companies,
        count(*) FILTER (WHERE company_id IN (SELECT company_id FROM routed_leads WHERE company_id IS NOT NULL))
          AS submitted FROM c)
SELECT CAST(companies AS BIGINT) AS companies, CAST(submitted AS BIGINT) AS submitted,
  CAST(companies - submitted AS BIGINT) AS never,
  CASE WHEN companies > 0 THEN (companies - submitted) / companies END AS never_share FROM s"""

JOURNEYS_CTE = SITE_PAGEVIEWS_CTE + "," + ICP_CTE + """,
j AS (
  SELECT l.lead_id, l.submitted_at, pv.sk, pv.event_ts, pv.event_id, pv.path
  FROM routed_leads l JOIN pv ON pv.user_pseudo_id = l.user_pseudo_id
  WHERE l.user_pseudo_id IS NOT NULL AND pv.event_ts <= l.submitted_at
),
last_sk AS (
  SELECT lead_id, sk AS submit_sk FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) AS rn FROM j
  ) WHERE rn = 1
),
land AS (
  SELECT lead_id, path AS landing FROM (
    SELECT j.*, row_number() OVER (PARTITION BY j.lead_id ORDER BY event_ts, event_id) AS rn
    FROM j JOIN last_sk ON j.lead_id = last_sk.lead_id AND j.sk = last_sk.submit_sk
  ) WHERE rn = 1
),
jbs AS (
  SELECT j.lead_id, CAST(count(*) AS BIGINT) AS pageviews, CAST(count(DISTINCT sk) AS BIGINT) AS sessions,
    min(event_ts) AS first_touch, any_value(last_sk.submit_sk) AS submit_sk, any_value(land.landing) AS landing,
    CAST(min(event_ts) AS DATE) = CAST(any_value(submitted_at) AS DATE) AS same_day,
    (epoch_us(any_value(submitted_at)) - epoch_us(min(event_ts))) / 86400000000.0 AS days
  FROM j JOIN last_sk USING (lead_id) JOIN land USING (lead_id) GROUP BY j.lead_id
)"""

JOURNEY_BEFORE_SUBMISSION_SQL = "WITH " + JOURNEYS_CTE + """
SELECT lead_id, pageviews, sessions, first_touch, submit_sk, landing, same_day, days FROM jbs"""

JOURNEY_COVERAGE_SQL = "WITH " + JOURNEYS_CTE + """,
since AS (
  SELECT CAST(min(event_date) AS TIMESTAMP) AT TIME ZONE 'UTC' AS t FROM site_ev WHERE event_name = 'page_view'
),
e AS (SELECT * FROM rl WHERE icp AND submitted_at >= (SELECT t FROM since))
SELECT 'icp' AS population, CAST(count(*) AS BIGINT) AS eligible,
  CAST(count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM jbs)) AS BIGINT) AS journeys,
  count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM jbs)) / greatest(count(*), 1) AS coverage
FROM e"""

LANDING_PAGES_SQL = "WITH " + JOURNEYS_CTE + """,
c AS (SELECT landing, count(*) AS leads, count(*) FILTER (WHERE booked) AS booked
      FROM rl JOIN jbs USING (lead_id) WHERE icp GROUP BY landing)
SELECT landing, CAST(leads AS BIGINT) AS leads, CAST(booked AS BIGINT) AS booked,
  CAST(row_number() OVER (ORDER BY leads DESC, landing) AS INTEGER) AS rank
FROM c ORDER BY leads DESC, landing LIMIT 10"""

JOURNEY_SHAPE_SQL = "WITH " + JOURNEYS_CTE + """,
x AS (SELECT jbs.* FROM jbs JOIN rl USING (lead_id) WHERE icp)
SELECT CAST(count(*) AS BIGINT) AS n, quantile_cont(pageviews, 0.5) AS median_pages,
  quantile_cont(pageviews, 0.75) AS p75_pages, quantile_cont(sessions, 0.5) AS median_sessions,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sessions > 1) / count(*) END AS multi_session_share,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE same_day) / count(*) END AS same_day_share,
  quantile_cont(days, 0.5) AS median_days
FROM x"""

ACCOUNT_LANDING_SQL = "WITH " + JOURNEYS_CTE + """,
b AS (
  SELECT 'engaged' AS cohort, """ + _canon("paths[1]") + """ AS landing
  FROM account_visits WHERE seconds >= 60 AND len(paths) >= 3
  UNION ALL SELECT 'submitters', landing FROM jbs
)
SELECT cohort, landing, CAST(count(*) AS BIGINT) AS n,
  count(*) / any_value(t.total) AS share
FROM b JOIN (SELECT cohort, count(*) AS total FROM b GROUP BY cohort) t USING (cohort)
GROUP BY cohort, landing"""

TRAFFIC_TOTALS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events ORDER BY event_id),
days AS (SELECT max(event_date) - min(event_date) + 1 AS d FROM ev),
per AS (
  SELECT coalesce(device_web_hostname, '(none)') AS host, count(DISTINCT user_pseudo_id) AS visitors,
    count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
      THEN user_pseudo_id || '|' || CAST(ga_session_id AS VARCHAR) END) AS sessions,
    count(*) FILTER (WHERE event_name = 'page_view') AS pageviews
  FROM ev GROUP BY 1
)
SELECT host, CAST(visitors AS BIGINT) AS visitors, CAST(sessions AS BIGINT) AS sessions,
  CAST(pageviews AS BIGINT) AS pageviews, pageviews / (SELECT sum(pageviews) FROM per) AS pageview_share,
  CAST(round(CAST(sessions AS DECIMAL(38, 0)) * 7 / (SELECT d FROM days), 0) AS BIGINT) AS weekly_sessions
FROM per"""

CAPTURE_RATES_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events ORDER BY event_id)
SELECT event_date AS period_start, coalesce(device_web_hostname, '(none)') AS host,
  CAST(count(*) AS BIGINT) AS events,
  count(ga_session_id) / count(*) AS session_id_rate,
  count(user_pseudo_id) / count(*) AS visitor_id_rate,
  count(*) FILTER (WHERE coalesce(param_source, '') <> '' OR coalesce(param_medium, '') <> ''
    OR coalesce(param_campaign, '') <> '') / count(*) AS utm_rate,
  count(*) FILTER (WHERE coalesce(gad_campaign_id, '') <> '') / count(*) AS campaign_id_rate
FROM ev GROUP BY ALL"""

SOURCE_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'web_events' AS source, count(*) AS rows, min(CAST(event_ts AS DATE)) AS f, max(CAST(event_ts AS DATE)) AS l FROM web_events
  UNION ALL SELECT 'campaign_stats', count(*), min(date), max(date) FROM campaign_stats
  UNION ALL SELECT 'journey_pages', count(*), min(CAST(TRY_CAST(ts_utc AS TIMESTAMP) AS DATE)),
    max(CAST(TRY_CAST(ts_utc AS TIMESTAMP) AS DATE)) FROM journey_pages
  UNION ALL SELECT 'visitor_exports', count(*), min(CAST(TRY_CAST(last_seen AS TIMESTAMP) AS DATE)),
    max(CAST(TRY_CAST(last_seen AS TIMESTAMP) AS DATE)) FROM visitor_exports
  UNION ALL SELECT 'routed_leads', count(*), min(CAST(submitted_at AS DATE)), max(CAST(submitted_at AS DATE)) FROM routed_leads
  UNION ALL SELECT 'meetings', count(*), min(CAST(scheduled_for AS DATE)), max(CAST(scheduled_for AS DATE)) FROM meetings
  UNION ALL SELECT 'deals', count(*), min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)) FROM deals
  UNION ALL SELECT 'account_visits', count(*), min(CAST(ts AS DATE)), max(CAST(ts AS DATE)) FROM account_visits
  UNION ALL SELECT 'signups', count(*), min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)) FROM signups
  UNION ALL SELECT 'charges', count(*), min(CAST(ts AS DATE)), max(CAST(ts AS DATE)) FROM charges
)
SELECT source, CAST(rows AS BIGINT) AS rows, f AS first_date, l AS last_date,
  CAST((SELECT max(l) FROM s) - l AS INTEGER) AS lag_days,
  source = 'visitor_exports' AND rows >= 10000 AS at_cap
FROM s"""

STAGE_RATES_SQL = "WITH " + SITE_PAGEVIEWS_CTE + """,
m AS (SELECT count(DISTINCT sk) AS n, min(event_date) AS f, max(event_date) AS l
      FROM site_ev WHERE event_name = 'page_view'),
st AS (
  SELECT 'site sessions' AS stage, n, f, l FROM m
  UNION ALL SELECT 'confirmations', (SELECT count(DISTINCT sk) FROM pv WHERE path = '/thank-you-demo-call'), f, l FROM m
  UNION ALL SELECT 'leads routed', count(*), min(CAST(submitted_at AS DATE)), max(CAST(submitted_at AS DATE)) FROM routed_leads
  UNION ALL SELECT 'meetings booked', count(*) FILTER (WHERE booked), min(CAST(submitted_at AS DATE)),
    max(CAST(submitted_at AS DATE)) FROM routed_leads
  UNION ALL SELECT 'meetings kept', count(*) FILTER (WHERE kept), min(CAST(scheduled_for AS DATE)),
    max(CAST(scheduled_for AS DATE)) FROM meetings
  UNION ALL SELECT 'deals', count(*), min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)) FROM deals
)
SELECT stage, CAST(n AS BIGINT) AS n, f AS first_date, l AS last_date, CAST(l - f + 1 AS INTEGER) AS days,
  CAST(round(CAST(n AS DECIMAL(38, 0)) * 7 / (l - f + 1), 0) AS BIGINT) AS weekly
FROM st"""

WEEK_OVER_WEEK_SQL = "WITH " + SITE_PAGEVIEWS_CTE + CHANNELS_CTE + "," + ICP_CTE + """,
as_of_day AS (SELECT max(CAST(event_ts AS DATE)) + 1 AS d FROM web_events),
lastw AS (SELECT CAST(date_trunc('week', (SELECT d FROM as_of_day) - 7) AS DATE) AS w),
sess AS (
  SELECT sk, """ + _week("arg_min(event_ts, (event_ts, event_id))") + """ AS week,
    arg_max(path, (event_ts, event_id)) = '/enterprise-plan' AS reach
  FROM pv GROUP BY sk
),
facts AS (
  SELECT 'sessions' AS metric, week, count(*) AS value FROM sess GROUP BY ALL
  UNION ALL SELECT 'form_reach', week, count(*) FROM sess WHERE reach GROUP BY ALL
  UNION ALL SELECT 'chatgpt_sessions', week, count(*) FROM sess JOIN chan USING (sk) WHERE origin = 'chatgpt' GROUP BY ALL
  UNION ALL SELECT 'leads', """ + _week("submitted_at") + """, count(*) FROM rl GROUP BY ALL
  UNION ALL SELECT 'icp_leads', """ + _week("submitted_at") + """, count(*) FROM rl WHERE icp GROUP BY ALL
  UNION ALL SELECT 'icp_bookings', """ + _week("submitted_at") + """, count(*) FROM rl WHERE icp AND booked GROUP BY ALL
  UNION ALL SELECT 'signups', """ + _week("created_at") + """, count(*) FROM signups GROUP BY ALL
  UNION ALL SELECT 'icp_accounts', """ + _week("ts") + """, count(DISTINCT company_id) FROM account_visits
    WHERE seconds >= 60 AND len(paths) >= 3 AND employees >= 251 GROUP BY ALL
),
spine AS (
  SELECT metric, CAST(unnest(generate_series(min(week), (SELECT w FROM lastw), INTERVAL 7 DAY)) AS DATE) AS week
  FROM facts GROUP BY metric HAVING min(week) <= (SELECT w FROM lastw)
),
filled AS (SELECT s.metric, s.week, CAST(coalesce(f.value, 0) AS BIGINT) AS value
           FROM spine s LEFT JOIN facts f USING (metric, week))
SELECT metric, week, value, lag(value) OVER w AS prev, value - lag(value) OVER w AS change,
  CASE WHEN lag(value) OVER w <> 0 THEN (value - lag(value) OVER w) / lag(value) OVER w END AS pct_change,
  week = (SELECT w FROM lastw) AS is_last
FROM filled WINDOW w AS (PARTITION BY metric ORDER BY week)"""

ORGANIC_ICP_DEMAND_SQL = """
WITH pv AS (""" + SITE_PAGEVIEWS_SQL + """), ch AS (""" + SESSION_CHANNELS_SQL + """), icp AS (""" + CLASSIFY_ICP_SQL + """),
e AS (
  SELECT sk, user_pseudo_id AS v, event_ts AS t, event_id AS id, path FROM pv
  WHERE sk IN (SELECT sk FROM ch WHERE origin = 'google organic')
  QUALIFY row_number() OVER (PARTITION BY sk ORDER BY event_ts, event_id) = 1
),
f AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY v ORDER BY t, id) = 1),
l AS (
  SELECT f.path, r.booked FROM routed_leads r JOIN f ON r.user_pseudo_id = f.v AND f.t <= r.submitted_at
  WHERE r.lead_id IN (SELECT lead_id FROM icp WHERE icp)
),
p AS (
  SELECT path AS page, count(*) AS sessions, (SELECT count(*) FROM l WHERE l.path = e.path) AS icp_leads,
    (SELECT count(*) FROM l WHERE l.path = e.path AND booked) AS icp_booked
  FROM e GROUP BY path
)
SELECT *, icp_leads * 1000 / sessions AS leads_per_1000,
  row_number() OVER (ORDER BY icp_leads DESC, page) AS rank
FROM p"""

MEETING_DEAL_MOVEMENT_SQL = """
WITH m AS (
  SELECT lead_id, min(scheduled_for) AS met FROM meetings
  WHERE kept AND lead_id IN (SELECT lead_id FROM routed_leads) GROUP BY lead_id
),
r AS (
  SELECT CAST(date_trunc('week', met) AS DATE) AS week,
    EXISTS (SELECT 1 FROM deals d WHERE d.lead_id = m.lead_id AND d.created_at >= met) AS d,
    EXISTS (SELECT 1 FROM deals d WHERE d.lead_id = m.lead_id AND d.created_at >= met AND stage = 'closed_won') AS won
  FROM m
),
s AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM r)
SELECT s.week, count(r.week) AS leads, count(*) FILTER (WHERE d) AS with_deal, count(*) FILTER (WHERE won) AS won,
  count(*) FILTER (WHERE d) / nullif(count(r.week), 0) AS deal_share
FROM s LEFT JOIN r USING (week) GROUP BY s.week"""

USAGE_COHORTS_SQL = """
WITH v AS (
  SELECT DISTINCT event_id, event_ts, user_pseudo_id AS v, ga_session_id AS s FROM web_events
  WHERE event_name = 'page_view' AND device_web_hostname = 'dashboard.example.com'
    AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
),
d AS (
  SELECT v, CAST(date_trunc('week', event_ts) AS DATE) AS week, least(greatest(coalesce(
    floor(epoch(lead(event_ts) OVER (PARTITION BY v, s ORDER BY event_ts, event_id))) - floor(epoch(event_ts)), 0), 0), 1800) AS dwell
  FROM v
),
a AS (SELECT v, week, sum(dwell) AS dwell FROM d GROUP BY ALL),
c AS (SELECT v, min(week) AS cohort FROM a GROUP BY v),
n AS (SELECT cohort, count(*) AS visitors FROM c GROUP BY cohort),
w AS (
  SELECT cohort, visitors, CAST(unnest(generate_series(cohort, (SELECT max(week) FROM a), INTERVAL 7 DAY)) AS DATE) AS week
  FROM n
),
x AS (
  SELECT cohort, a.week, a.dwell,
    (SELECT count(*) FROM a b WHERE b.v = a.v AND b.week <= a.week) = (a.week - cohort) / 7 + 1 AS unbroken
  FROM a JOIN c USING (v)
)
SELECT w.cohort, w.week, CAST((w.week - w.cohort) / 7 AS INT) AS week_no, visitors, count(x.week) AS active,
  count(*) FILTER (WHERE unbroken) AS unbroken, count(x.week) / visitors AS retention, coalesce(sum(dwell), 0) / 60 AS minutes
FROM w LEFT JOIN x ON x.cohort = w.cohort AND x.week = w.week GROUP BY w.cohort, w.week, visitors"""
