"""Web-archive revisits resolved to the response they refer to.

A crawler that gets "304 Not Modified" stores a revisit without content. Its content is that of the
latest earlier full response for the same canonical URL, provided the validators agree, and its
headers are the stored ones updated by those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may update in a stored response.
UPDATABLE = (
    "age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary",
)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of one page.

    Drops the scheme, ``www.``, a default port, the fragment, trailing slashes and ``utm_``
    parameters, lower-cases the host and sorts the parameters. NULL stays NULL.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i:https?)://", "")
    place = F.substring_index(bare, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(place, r"^[^/]*", ""), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    params = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")))
    return F.concat(host, path, F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(params, "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """``headers`` with lower-case names; of names that then collide the last one counts."""
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>")),
        empty,
        lambda m, e: F.map_concat(
            F.map_filter(m, lambda k, v: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])
        ),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the response that holds its content.

    ``captures``: ``record_id``, ``url``, ``ts``, ``kind`` ("response" or "revisit"), ``digest``
    (of the content, as far as the record names one) and ``headers`` (map). Other columns are not
    read.

    Returns one row per revisit: ``record_id``, ``url_key``, ``ts``, ``refers_to`` (record id),
    ``response_ts``, ``digest``, ``headers`` and ``status``: "resolved" when the validators agree,
    "unchecked" when the revisit names none, "changed" when they differ, "missing" without an
    earlier response. Only the first two get a digest and merged headers. Validators are, in this
    order, the digest, the ETag (weak comparison) and Last-Modified; the first one that both
    records have decides, and a revisit whose validators the response lacks is "changed". A
    response at the very time of the revisit is not earlier; of responses at one time the one
    with the largest record id counts. A revisit without URL or time is "missing".
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "ts", "kind", "digest",
        _lower_names(F.col("headers")).alias("headers"),
    ).withColumns({"at": F.unix_micros(F.col("ts").cast("timestamp")), "day": F.to_date("ts")})
    full = F.when(
        (F.col("kind") == "response") & F.col("at").isNotNull(), F.struct("record_id", "ts", "digest", "headers")
    )
    rank = F.when(full.isNotNull(), F.struct("at", "record_id"))
    rows = rows.withColumns({"full": full, "rank": rank})

    # Two steps, within the day and over the last response of each day, so that the captures of a
    # busy address are not sorted in one task.
    same_day = Window.partitionBy("url_key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days = rows.where("full is not null and url_key is not null").groupBy("url_key", "day").agg(
        F.max_by("full", "rank").alias("last_full")
    )
    revisit_days = rows.where("kind = 'revisit' and url_key is not null").select("url_key", "day").distinct()
    earlier_days = Window.partitionBy("url_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        revisit_days.join(days, ["url_key", "day"], "full")
        .withColumn("carried", F.last("last_full", ignorenulls=True).over(earlier_days))
        .select("url_key", "day", "carried")
    )
    found = (
        rows.withColumn("today", F.max_by("full", "rank").over(same_day))
        .where("kind = 'revisit'")
        .join(carried, ["url_key", "day"], "left")
        .withColumn("base", F.when(F.col("url_key").isNotNull() & F.col("at").isNotNull(), F.coalesce("today", "carried")))
    )

    def header(of: str, name: str) -> Column:
        return F.regexp_replace(F.element_at(F.col(f"{of}headers"), name), r"^W/", "")

    pairs = [
        (F.col("digest"), F.col("base.digest")),
        (header("", "etag"), header("base.", "etag")),
        (header("", "last-modified"), header("base.", "last-modified")),
    ]
    agree = F.coalesce(*[mine == theirs for mine, theirs in pairs])
    named = F.coalesce(*[mine for mine, _ in pairs]).isNotNull()
    status = (
        F.when(F.col("base").isNull(), "missing").when(~named, "unchecked")
        .when(agree, "resolved").otherwise("changed")
    )
    updates = F.map_filter("headers", lambda k, v: k.isin(*UPDATABLE))
    merged = F.map_concat(
        F.map_filter("base.headers", lambda k, v: ~F.map_contains_key(updates, k)), updates
    )
    usable = F.col("status").isin("resolved", "unchecked")
    return found.withColumn("status", status).select(
        "record_id", "url_key", "ts", F.col("base.record_id").alias("refers_to"),
        F.col("base.ts").alias("response_ts"), F.when(usable, F.col("base.digest")).alias("digest"),
        F.when(usable, merged).alias("headers"), "status",
    )


def with_content(resolved: DataFrame, responses: DataFrame, content_col: str) -> DataFrame:
    """``resolved`` with the content of the response that each usable revisit refers to.

    ``responses``: ``record_id`` (unique) and ``content_col``. Other revisits get NULL.
    """
    content = responses.select(F.col("record_id").alias("refers_to"), content_col)
    usable = F.col("status").isin("resolved", "unchecked")
    return resolved.where(usable).join(content, "refers_to", "left").unionByName(
        resolved.where(~usable), allowMissingColumns=True
    )
