"""Declared schemas of every input table. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS, DT = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(),
    T.TimestampType(), T.DateType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


WEB_EVENTS = _schema(
    ("event_id", L), ("user_pseudo_id", S), ("ga_session_id", L), ("event_ts", TS),
    ("event_date", DT), ("event_name", S), ("device_web_hostname", S), ("page_path", S),
    ("gclid", S), ("gad_campaign_id", S), ("param_source", S), ("param_medium", S),
    ("param_campaign", S), ("traffic_source_source", S),
)
CAMPAIGN_HISTORY = _schema(("id", L), ("name", S), ("updated_at", TS))
CAMPAIGN_STATS = _schema(
    ("id", L), ("date", DT), ("network", S), ("cost_micros", L), ("clicks", L), ("impressions", L),
)
LEADS = _schema(("line_no", L), ("email", S), ("status", S), ("heard_about", S))
JOURNEY_PAGES = _schema(
    ("line_no", L), ("email", S), ("session", S), ("ts_utc", S), ("page", S), ("dwell_s", S),
)
VISITOR_EXPORTS = _schema(
    ("visit_ref", S), ("company_name", S), ("country", S), ("first_seen", S), ("last_seen", S),
    ("page_count", L), ("pages_viewed", S), ("utm_params", S),
)
ROUTED_LEADS = _schema(
    ("lead_id", L), ("user_pseudo_id", S), ("company_id", L), ("submitted_at", TS),
    ("booked", B), ("canceled", B), ("company_match", B), ("team", S), ("tier", S),
    ("heard_about", S), ("utm_source", S), ("industry", S), ("size_text", S), ("submit_path", S),
)
MEETINGS = _schema(
    ("meeting_id", L), ("lead_id", L), ("scheduled_for", TS), ("kept", B), ("attendance", S),
)
DEALS = _schema(
    ("deal_id", L), ("lead_id", L), ("segment", S), ("amount", D), ("stage", S), ("created_at", TS),
)
ACCOUNT_VISITS = _schema(
    ("visit_id", L), ("company_id", L), ("ts", TS), ("seconds", I), ("employees", I),
    ("paths", T.ArrayType(S, True)),
)
SIGNUPS = _schema(("account_id", L), ("email", S), ("created_at", TS))
CHARGES = _schema(
    ("charge_id", L), ("account_id", L), ("ts", TS), ("amount_cents", L), ("status", S),
)

TABLES: dict[str, T.StructType] = {
    "web_events": WEB_EVENTS,
    "campaign_history": CAMPAIGN_HISTORY,
    "campaign_stats": CAMPAIGN_STATS,
    "leads": LEADS,
    "journey_pages": JOURNEY_PAGES,
    "visitor_exports": VISITOR_EXPORTS,
    "routed_leads": ROUTED_LEADS,
    "meetings": MEETINGS,
    "deals": DEALS,
    "account_visits": ACCOUNT_VISITS,
    "signups": SIGNUPS,
    "charges": CHARGES,
}
