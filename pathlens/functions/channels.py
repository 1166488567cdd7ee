"""Column expressions that turn tags, UTM strings and survey answers into channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathlens.functions.text import non_empty, strip_ws

# Self-reported "how did you hear about us" answers that are kept (trimmed, case-sensitive);
# every other answer is "other / unlisted".
REPORTED_ORIGINS = {"google_search": "google", "chatgpt": "chatgpt", "recommendation": "recommendation"}
REPORTED_DEFAULT = "other / unlisted"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_channel(click_id: Column | str, source: Column | str, fallback: Column | str) -> Column:
    """First-touch channel of one analytics event.

    A non-empty ad click id is ``google ads``. Otherwise the first non-empty of the event's
    source and the visitor's fallback source decides: containing chatgpt, google or linkedin
    (lower-cased, in that order); missing or exactly ``(direct)`` / ``(none)`` is
    ``direct / untagged``; anything else is ``other referral``.
    """
    s = F.coalesce(non_empty(source), non_empty(fallback))
    low = F.lower(s)
    return (
        F.when(non_empty(click_id).isNotNull(), F.lit("google ads"))
        .when(s.isNull() | s.isin("(direct)", "(none)"), F.lit("direct / untagged"))
        .when(low.contains("chatgpt"), F.lit("chatgpt"))
        .when(low.contains("google"), F.lit("google organic"))
        .when(low.contains("linkedin"), F.lit("linkedin"))
        .otherwise(F.lit("other referral"))
    )


def source_channel(source_lower: Column) -> Column:
    """Channel of a lower-cased, non-empty UTM source value."""
    v = source_lower
    return (
        F.when(v == "adwords", F.lit("google ads"))
        .when(v.startswith("google"), F.lit("google organic"))
        .when(v.contains("chatgpt"), F.lit("chatgpt"))
        .when(v.contains("linkedin"), F.lit("linkedin"))
        .when(v.isin("brevo", "sendinblue"), F.lit("email"))
        .otherwise(F.lit("other tagged"))
    )


def utm_origin(params: Column | str) -> Column:
    """Channel of a raw UTM query string such as ``?utm_source=AdWords&utm_medium=cpc``.

    White space is trimmed and leading ``?`` dropped; an empty string is ``untagged / direct``.
    The value after the first ``utm_source=`` up to ``,`` or ``&`` is lower-cased (not URL
    decoded) and mapped by :func:`source_channel`; a string with no source is ``other tagged``.
    """
    s = F.regexp_replace(strip_ws(params), r"^\?+", "")
    has_src = s.contains("utm_source=")
    v = F.when(has_src, F.lower(F.regexp_extract(s, "utm_source=([^,&]*)", 1))).otherwise(F.lit(""))
    return F.when(F.coalesce(s, F.lit("")) == "", F.lit("untagged / direct")).otherwise(
        source_channel(v)
    )


def observed_channel(utm_source: Column | str) -> Column:
    """Channel of a captured UTM source: trimmed and lower-cased; empty is ``untagged / direct``."""
    v = F.lower(strip_ws(utm_source))
    return F.when(F.coalesce(v, F.lit("")) == "", F.lit("untagged / direct")).otherwise(
        source_channel(v)
    )


def reported_origin(heard_about: Column | str) -> Column:
    """Channel a lead reported themselves (trimmed, case-sensitive)."""
    h = strip_ws(heard_about)
    expr = None
    for k, v in REPORTED_ORIGINS.items():
        expr = F.when(h == k, F.lit(v)) if expr is None else expr.when(h == k, F.lit(v))
    return expr.otherwise(F.lit(REPORTED_DEFAULT))
