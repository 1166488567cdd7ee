"""Which channels and which routes lead to bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.operators.markov import APP, BOOKED, EXIT, LOST, START
from pathlens.operators.sequence import assign_splits, running


def channel_attribution(
    leads: DataFrame, journeys: DataFrame, pageviews: DataFrame, channels: DataFrame, names: Sequence[str],
    cfg: JourneyConfig = DEFAULT,
) -> DataFrame:
    """Booked leads credited to the channels of their site sessions up to the submission.

    ``names`` lists the channels that occur. ``touched`` counts leads with a session of the channel,
    ``first_touch`` and ``last_touch`` leads whose first or submitting session it brought, and ``linear``
    deals each lead out over all its sessions. Sessions and submissions are read along the visitor's
    timeline, with a running number of sessions per channel, so no lead is paired with every session.
    """
    booked = leads.where("booked and user_pseudo_id is not null").join(journeys.select("lead_id", "submit_sk"), "lead_id")
    began = F.min(F.struct("event_ts", "event_id")).alias("began")
    sessions = (
        pageviews.join(booked, "user_pseudo_id", "left_semi").groupBy("user_pseudo_id", "sk").agg(began).join(channels, "sk")
    )
    none = F.lit(None)
    timeline = sessions.select(
        "user_pseudo_id", F.col("began.event_ts").alias("t"), F.lit(0).alias("kind"), F.col("began.event_id").alias("id"),
        F.col("origin").alias("channel"), none.cast("string").alias("submit_sk"),
    ).unionByName(booked.select(
        "user_pseudo_id", F.col("submitted_at").alias("t"), F.lit(1).alias("kind"), F.col("lead_id").alias("id"),
        none.cast("string").alias("channel"), "submit_sk",
    ))
    # Submissions come after the sessions that begin at their time.
    split = assign_splits(timeline, "user_pseudo_id", "t", cfg.rows_per_split, F.when(F.col("kind") == 0, F.col("id")))
    so_far = {f"n{k}": F.when(F.col("channel") == name, 1).otherwise(0) for k, name in enumerate(names)}
    read = running(split, "user_pseudo_id", ["t", "kind", "id"], sums=so_far).where("kind = 1")
    first = sessions.groupBy("user_pseudo_id").agg(F.min_by("origin", "began").alias("first"))
    last = channels.select(F.col("sk").alias("submit_sk"), F.col("origin").alias("last"))
    counts = F.array(*[F.struct(F.lit(name).alias("channel"), F.col(f"n{k}").alias("n")) for k, name in enumerate(names)])
    total = sum((F.col(c) for c in so_far), F.lit(0))
    touches = read.join(first, "user_pseudo_id").join(last, "submit_sk").select(
        "first", "last", total.alias("total"), F.explode(counts).alias("c")
    ).where("c.n > 0")
    channel = F.col("c.channel")
    return touches.groupBy(channel.alias("channel")).agg(
        F.count("*").alias("touched"), F.count_if(F.col("first") == channel).alias("first_touch"),
        F.count_if(F.col("last") == channel).alias("last_touch"), F.sum(F.col("c.n") / F.col("total")).alias("linear"),
    )


def _taken(walk: DataFrame, session: Sequence[str], page: str, chains: Column) -> DataFrame:
    """Every transition that leads to a page, once for each session and chain, with how the session ends.

    ``chains``: an array of structs ``chain_id``, ``outcome``.
    """
    into = walk.select(*session, chains.alias("chains"), F.explode(F.array(
        F.when(F.col("pos") == 1, F.struct(F.lit(START).alias("src"), F.col(page).alias("dst"))),
        F.when(F.col(f"next_{page}").isNotNull(), F.struct(F.col(page).alias("src"), F.col(f"next_{page}").alias("dst"))),
    )).alias("step")).where("step is not null")
    return into.distinct().select("step.src", "step.dst", F.explode("chains").alias("chain")).select("chain.*", "src", "dst")


def lead_ends(cfg: JourneyConfig = DEFAULT) -> Column:
    """How a lead session ends in each of its chains: scopes all and www, by the visitor's fate and by event."""
    outcomes = {
        "fate": F.when(F.col("booked"), BOOKED).otherwise(LOST),
        "event": F.when(F.col("booked") & (F.col("last_page") == cfg.gate), BOOKED)
        .when(F.col("last_page").startswith(cfg.app_host.split(".")[0] + "."), APP).otherwise(EXIT),
    }
    scopes = {"all": F.lit(True), "www": F.col("in_www")}
    return F.filter(F.array(*[
        F.when(there, F.struct(F.lit(f"lead/{scope}/{mode}").alias("chain_id"), outcome.alias("outcome")))
        for scope, there in scopes.items() for mode, outcome in outcomes.items()
    ]), lambda chain: chain.isNotNull())


def site_ends() -> Column:
    """How a site session ends in the site chain."""
    outcome = F.when(F.col("booked"), BOOKED).otherwise(LOST).alias("outcome")
    return F.array(F.struct(F.lit("site/all/reach").alias("chain_id"), outcome))


def lead_routes(walk: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """Transitions of the four lead chains."""
    return _taken(walk, ["email", "session"], "page", lead_ends(cfg))


def site_routes(walk: DataFrame) -> DataFrame:
    """Transitions of the site chain over its folded nodes."""
    return _taken(walk, ["sk"], "node", site_ends())


def route_fates(routes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How the sessions that take each transition end, beside how all sessions of the chain do.

    ``outcomes``: ``chain_id``, ``outcome``, ``share`` of all sessions.
    """
    per = routes.groupBy("chain_id", "src", "dst", "outcome").agg(F.count("*").alias("walks"))
    # A transition has a row for each outcome.
    taken = F.sum("walks").over(Window.partitionBy("chain_id", "src", "dst"))
    return per.withColumn("share", F.col("walks") / taken).join(
        outcomes.select("chain_id", "outcome", F.col("share").alias("base")), ["chain_id", "outcome"]
    ).select("chain_id", "src", "dst", "outcome", "walks", "share", "base")
