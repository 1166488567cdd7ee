"""Identified-visitor exports: deduplication, per-record site paths and channels, the export funnel.

Each export record already holds its visit's pages as one comma-joined string, so the work is
per row: array functions parse, clean and cut the list, and one ``groupBy`` counts funnel rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.channels import utm_origin
from pathlens.functions.paths import content_group, group_label
from pathlens.functions.text import WS_EDGES
from pathlens.operators.funnel import count_rows

EXPORT_COLUMNS = (
    "visit_ref", "company_name", "country", "first_seen", "last_seen", "page_count",
    "pages_viewed", "utm_params",
)
# Scheme and authority up to the first '/', '?', ';' or '#'; then the path up to '?', ';' or '#'.
URL_PARTS = r"^[^/]*//([^/?;#]*)([^?;#]*)"


def dedupe_exports(exports: DataFrame) -> DataFrame:
    """One row per distinct record (equal in every column, NULLs equal) with its ``copies``.

    Copies from overlapping exports are merged by a ``groupBy`` over all columns; a record
    repeated many times is reduced by the map-side partial count before the shuffle.
    """
    return exports.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def site_paths(pages_viewed: Column, cfg: JourneyConfig = DEFAULT) -> Column:
    """Ordered site paths of a comma-joined URL list.

    Pieces are trimmed and empty ones skipped; URLs whose authority is not exactly the site host
    are dropped (another host, or a port); the path ends before ``?``, ``;`` or ``#``, is ``/``
    when empty, and loses one trailing slash. A path equal to the one kept before it is dropped.
    """
    pieces = F.filter(
        F.transform(F.split(pages_viewed, ","), lambda u: F.regexp_replace(u, WS_EDGES, "")),
        lambda u: u != "",
    )
    on_site = F.filter(pieces, lambda u: F.regexp_extract(u, URL_PARTS, 1) == cfg.site_host)

    def clean(u: Column) -> Column:
        p = F.regexp_extract(u, URL_PARTS, 2)
        p = F.when(p == "", F.lit("/")).otherwise(p)
        return F.when(
            (F.length(p) > 1) & p.endswith("/"), p.substr(F.lit(1), F.length(p) - 1)
        ).otherwise(p)

    paths = F.transform(on_site, clean)
    return F.filter(paths, lambda x, i: (i == 0) | (x != F.element_at(paths, i)))


def export_sessions(records: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Site path list, UTM channel and exclusion flag of every distinct export record."""
    return (
        records.select(
            "visit_ref", "pages_viewed", "utm_params",
            site_paths(F.coalesce(F.col("pages_viewed"), F.lit("")), cfg).alias("paths"),
            utm_origin("utm_params").alias("origin"),
        )
        .withColumn("excluded", F.size("paths") == 0)
    )


def export_funnel(sessions: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Step funnel over included export records by UTM channel, cut at the confirmation page.

    Top pages are the 12 most frequent paths over all lists (before the cut) plus the gate,
    minus the confirmation. A record that starts on the confirmation gives a single end row at
    column 0; otherwise its list is cut before the confirmation and the record counts as
    confirmed. Long records end at column 6, truncated unless confirmed.
    """
    inc = sessions.where(~F.col("excluded"))
    top = (
        inc.select(F.explode("paths").alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("path"))
        .limit(cfg.funnel_top)
    )
    # At most funnel_top values: a bounded list carried as one scalar subquery.
    top_list = top.select(F.collect_list("path")).scalar()
    m = cfg.max_step

    def node(p: Column) -> Column:
        named = (F.array_contains(F.col("_top"), p) | (p == cfg.gate)) & (p != cfg.confirmation)
        return (
            F.when(p == "/", F.lit(cfg.homepage_label))
            .when(named, p)
            .otherwise(group_label(content_group(p, cfg)))
        )

    i = F.array_position("paths", cfg.confirmation)
    s = inc.select(
        "origin", F.lit(top_list).alias("_top"),
        i.alias("_i"),
        F.when(i > 1, F.slice("paths", 1, (i - 1).cast("int"))).otherwise(F.col("paths")).alias("cut"),
    ).withColumn("_len", F.size("cut")).withColumn("_m", F.least(F.col("_len"), F.lit(m)))
    s = s.withColumn("nodes", F.transform(F.slice("cut", 1, m), node))
    confirmed = F.col("_i") > 1
    last_is_gate = F.try_element_at("cut", F.lit(-1)) == cfg.gate
    end_dst = F.when(confirmed | last_is_gate, F.lit("booked")).otherwise(F.lit("exit"))
    truncated = (F.col("_len") > m) & ~confirmed

    def row(kind, c, src, dst, trunc):
        return F.struct(
            F.lit(kind).alias("kind"), c.cast("int").alias("c"), src.alias("src"),
            dst.alias("dst"), trunc.alias("truncated"),
        )

    flows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("_m") - 1, F.lit(1))),
        lambda k: row("flow", k, F.try_element_at("nodes", k), F.try_element_at("nodes", k + 1), F.lit(False)),
    )
    flows = F.filter(flows, lambda r: r["c"] < F.col("_m"))
    normal = F.concat(
        F.array(row("origin", F.lit(0), F.col("origin"), F.try_element_at("nodes", F.lit(1)), F.lit(False))),
        flows,
        F.array(row("end", F.col("_m"), F.try_element_at("nodes", F.col("_m")), end_dst, truncated)),
    )
    at_start = F.array(row("end", F.lit(0), F.col("origin"), F.lit("booked"), F.lit(False)))
    rows = s.select(
        F.explode(F.when(F.col("_i") == 1, at_start).otherwise(normal)).alias("r")
    ).select("r.*")
    return count_rows(rows)


def export_counts(records: DataFrame, sessions: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """One row: input rows, duplicate rows, excluded records and confirmed included records."""
    dup = records.agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("duplicates"),
    )
    s = sessions.agg(
        F.count_if("excluded").alias("excluded"),
        F.count_if(~F.col("excluded") & F.array_contains("paths", cfg.confirmation)).alias("confirmed"),
    )
    return dup.select(
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "duplicates")],
        F.lit(s.select("excluded").scalar()).alias("excluded"),
        F.lit(s.select("confirmed").scalar()).alias("confirmed"),
    )
