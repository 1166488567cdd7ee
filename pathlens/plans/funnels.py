"""Jobs over all five step funnels at once: headline numbers, balance and bookings by step.

Every funnel is computed once, checked for conservation and published under its dataset key; the
reports read just the versions they were made from, so later jobs do not change them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators import exports as ex
from pathlens.operators import funnel as fn
from pathlens.operators import leads as ld
from pathlens.operators import paid as pd
from pathlens.plans import export as export_plan
from pathlens.plans.lead import load_leads
from pathlens.plans.paid import load_paid
from pathlens.plans.site import publish_funnel, site_funnel_rows
from pathlens.sources.tables import read_table


def build_funnels(
    spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """The rows of all five funnels with their ``funnel``, and one row of extras for each.

    The extras are ``funnel, excluded, confirmed, app_hops_elided``.
    """
    tag = repr(cfg)
    written = []

    def publish(key: str, rows) -> None:
        funnel = publish_funnel(spark, source_dir, rows, key, tag, reuse=True)
        written.append(funnel.withColumn("funnel", F.lit(key)))

    paid = load_paid(spark, source_dir, cfg)
    publish("site", lambda: site_funnel_rows(paid.site))
    ppv = paid.marked
    publish("paid", lambda: pd.paid_funnel(ppv, False, cfg))
    publish("paid_form", lambda: pd.paid_funnel(ppv, True, cfg))
    reach = pd.form_reach(ppv, cfg).select("confirmation_only")

    lead = load_leads(spark, source_dir, cfg)
    lead_rows, hops = ld.lead_funnel(lead.walk, cfg)
    publish("lead", lead_rows)
    lead_excluded = ld.sessions(lead.walk, cfg).where(~F.col("in_www")).select(F.count(F.lit(1)))

    records = ex.dedupe_exports(read_table(spark, source_dir, "visitor_exports"))
    sessions = export_plan.shared_sessions(spark, source_dir, cfg)
    publish("export", lambda: ex.export_funnel(sessions, cfg))
    counts = ex.export_counts(records, sessions, cfg)

    none = F.lit(None).cast("long")
    conf_only = reach.select(F.col("confirmation_only").cast("long")).scalar()
    rows = [
        ("site", F.lit(0).cast("long"), none, none),
        ("paid", conf_only, none, none),
        ("paid_form", conf_only, none, none),
        ("lead", lead_excluded.scalar().cast("long"), none,
         hops.select(F.col("app_hops_elided").cast("long")).scalar()),
        ("export", counts.select(F.col("excluded").cast("long")).scalar(),
         counts.select(F.col("confirmed").cast("long")).scalar(), none),
    ]
    frames = [
        spark.range(1).select(
            F.lit(name).alias("funnel"), exc.alias("excluded"), conf.alias("confirmed"),
            hop.alias("app_hops_elided"),
        )
        for name, exc, conf, hop in rows
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return reduce(DataFrame.unionByName, written), out


def summarize(rows: DataFrame, extras: DataFrame) -> DataFrame:
    """Per funnel: included, successes, rate, distinct origins and the funnel's own extras."""
    ends = F.col("kind") == "end"
    s = rows.groupBy("funnel").agg(
        F.sum(F.when(ends, F.col("n")).otherwise(0)).cast("long").alias("included"),
        F.sum(F.when(ends & (F.col("dst") == "booked"), F.col("n")).otherwise(0)).cast("long")
        .alias("successes"),
        F.count_distinct(F.when(F.col("kind") == "origin", F.col("src"))).alias("origins"),
    )
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("included", "successes", "origins")]
    return extras.join(s, "funnel", "left").select(
        "funnel", *counted[:2],
        F.try_divide(F.col("successes"), F.col("included")).cast("double").alias("rate"),
        counted[2], "excluded", "confirmed", "app_hops_elided",
    )


def funnel_summary(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Headline numbers of each step funnel: sessions, successes, rate, origins, exclusions."""
    return summarize(*build_funnels(spark, source_dir, cfg))


def funnel_balance(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Sessions entering and leaving every (funnel, column, node), and whether they balance."""
    rows, _ = build_funnels(spark, source_dir, cfg)
    return fn.balance(rows, ["funnel"])


def success_by_step(spark: SparkSession, source_dir: str, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """At which funnel column sessions end in a booking, per funnel, with each column's share."""
    rows, _ = build_funnels(spark, source_dir, cfg)
    booked = rows.where((F.col("kind") == "end") & (F.col("dst") == "booked"))
    per = booked.groupBy("funnel", "c").agg(F.sum("n").cast("long").alias("booked"))
    tot = booked.groupBy("funnel").agg(F.sum("n").alias("_all"))
    return per.join(tot, "funnel").select(
        "funnel", F.col("c").cast("int"), "booked", (F.col("booked") / F.col("_all")).alias("share")
    )
