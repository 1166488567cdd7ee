"""The step-funnel core shared by the site, paid, lead and export funnels.

A funnel is a layered graph. Column 0 holds each session's origin; columns 1..max_step hold the
(folded) page at that step; every session leaves through exactly one end row. Rows are
``(kind, c, src, dst, truncated, n)`` with kind ``origin``, ``flow`` or ``end``.

Each step row is turned into its output rows and everything is counted by one ``groupBy``, so
the whole funnel costs one aggregation with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.paths import section

def top_paths(counted: DataFrame, path: str, n: int) -> DataFrame:
    """The ``n`` values of ``path`` with most rows in ``counted``, ties by value ascending.

    ``orderBy(...).limit(n)`` plans as a take-ordered: each task keeps its own best ``n`` and
    only those reach the final merge, so the result is bounded by ``n`` rows and can be
    broadcast.
    """
    return (
        counted.groupBy(path)
        .agg(F.count(F.lit(1)).alias("views"))
        .orderBy(F.desc("views"), F.asc(path))
        .limit(n)
        .select(F.col(path).alias("_top"))
    )


def mark_top(df: DataFrame, path: str, top: DataFrame) -> DataFrame:
    """Add boolean ``is_top``: the path is one of ``top`` (a bounded, broadcast list)."""
    t = top.select(F.col("_top"), F.lit(True).alias("is_top"))
    return (
        df.join(F.broadcast(t), F.col(path) == F.col("_top"), "left")
        .withColumn("is_top", F.coalesce(F.col("is_top"), F.lit(False)))
        .drop("_top")
    )


def site_node(path: Column, is_top: Column, cfg: JourneyConfig = DEFAULT) -> Column:
    """Funnel node of a site path: homepage, the gate and top pages by name, else its section."""
    return (
        F.when(path == "/", F.lit(cfg.homepage_label))
        .when((path == cfg.gate) | is_top, path)
        .otherwise(section(path))
    )


def funnel_rows(steps: DataFrame, origins: DataFrame | None, max_step: int) -> DataFrame:
    """Count origin, flow and end rows from one row per (session, step).

    ``steps`` has ``sk``, ``pos`` (1-based), ``total``, ``node``, ``next_node``, ``end_dst``;
    ``origins`` has one ``(sk, origin)`` row per session, or is None when ``steps`` already
    carries an ``origin`` column. ``end_dst`` is the session's outcome and is read on the row at
    step ``least(total, max_step)``; ``truncated`` marks sessions longer than ``max_step``.
    Each step row emits its rows through one ``explode``, so the steps are read once.
    """
    def row(kind, c, src, dst, truncated):
        return F.struct(
            F.lit(kind).alias("kind"), c.cast("int").alias("c"), src.alias("src"),
            dst.alias("dst"), truncated.alias("truncated"),
        )

    end_pos = F.least(F.col("total"), F.lit(max_step))
    items = [
        F.when(F.col("pos") < end_pos, row("flow", F.col("pos"), F.col("node"), F.col("next_node"), F.lit(False))),
        F.when(F.col("pos") == end_pos, row("end", F.col("pos"), F.col("node"), F.col("end_dst"),
                                            F.col("total") > max_step)),
    ]
    if origins is None:
        items.append(
            F.when(F.col("pos") == 1, row("origin", F.lit(0), F.col("origin"), F.col("node"), F.lit(False)))
        )
    rows = steps.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("r")).select("r.*")
    if origins is not None:
        firsts = steps.where(F.col("pos") == 1).select("sk", "node").join(origins, "sk")
        rows = rows.unionByName(
            firsts.select(row("origin", F.lit(0), F.col("origin"), F.col("node"), F.lit(False)).alias("r"))
            .select("r.*")
        )
    return count_rows(rows)


def count_rows(rows: DataFrame) -> DataFrame:
    """``groupBy(kind, c, src, dst, truncated).count()`` with the funnel's column types."""
    return rows.groupBy("kind", "c", "src", "dst", "truncated").agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        "kind", F.col("c").cast("int").alias("c"), "src", "dst", "truncated", "n"
    )


def check_conservation(funnel: DataFrame, name: str) -> None:
    """Raise unless sessions entering the funnel equal sessions leaving it.

    Sessions in are the origin rows plus the end rows at column 0 (sessions that end before
    their first step); sessions out are all end rows. One small aggregation over the counted
    funnel rows.
    """
    row = funnel.agg(
        F.sum(F.when(F.col("kind") == "origin", F.col("n")).otherwise(0)).alias("origins"),
        F.sum(F.when((F.col("kind") == "end") & (F.col("c") == 0), F.col("n")).otherwise(0)).alias("c0"),
        F.sum(F.when(F.col("kind") == "end", F.col("n")).otherwise(0)).alias("ends"),
    ).first()
    entered = (row["origins"] or 0) + (row["c0"] or 0)
    left = row["ends"] or 0
    if entered != left:
        raise ValueError(f"funnel {name!r} does not conserve sessions: {entered} in, {left} out")


def balance(funnel: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per (c, node) for c >= 1: inflow (origin rows into c=1, flows from c-1) and outflow.

    ``by`` names extra grouping columns, such as the funnel's name when several are stacked.
    """
    by = list(by or [])
    inflow = (
        funnel.where(F.col("kind").isin("origin", "flow"))
        .select(*by, (F.col("c") + 1).cast("int").alias("c"), F.col("dst").alias("node"), "n")
        .groupBy(*by, "c", "node")
        .agg(F.sum("n").alias("inflow"))
    )
    outflow = (
        funnel.where(F.col("kind").isin("flow", "end") & (F.col("c") >= 1))
        .select(*by, "c", F.col("src").alias("node"), "n")
        .groupBy(*by, "c", "node")
        .agg(F.sum("n").alias("outflow"))
    )
    both = inflow.join(outflow, [*by, "c", "node"], "full")
    return both.select(
        *by, "c", "node",
        F.coalesce("inflow", F.lit(0)).cast("long").alias("inflow"),
        F.coalesce("outflow", F.lit(0)).cast("long").alias("outflow"),
    ).withColumn("balanced", F.col("inflow") == F.col("outflow"))
