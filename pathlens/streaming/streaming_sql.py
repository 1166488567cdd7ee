"""Reference SQL (DuckDB dialect) for the streaming jobs' final results, used by the tests."""

DAILY_TRAFFIC_STREAM_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM web_events ORDER BY event_id)
SELECT event_date, coalesce(device_web_hostname, '(none)') AS host, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS pageviews,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
    THEN user_pseudo_id || '|' || CAST(ga_session_id AS VARCHAR) END) AS BIGINT) AS sessions
FROM ev GROUP BY ALL"""
