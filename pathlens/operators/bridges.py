"""Bridges: pages that booked journeys pass through on their shortest ways from page to page."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.operators.markov import BOOKED, START
from pathlens.sources.store import checkpointed

#: Pages from which one task follows the links of a chain.
STARTS = 256


def passing(links: list[np.ndarray], starts: Sequence[int]) -> np.ndarray:
    """For every page, the shares of shortest paths from ``starts`` that pass through it, summed over all ends.

    ``links[v]`` holds the pages that v links to. Paths are counted outwards from each start, level by level,
    and their shares are then added up on the way back.
    """
    total = np.zeros(len(links))
    for s in starts:
        far, paths = np.full(len(links), -1), np.zeros(len(links))
        far[s], paths[s] = 0, 1
        levels, now = [], np.array([s])
        while len(now):
            src = np.repeat(now, [len(links[v]) for v in now])
            dst = np.concatenate([links[v] for v in now])
            far[dst[far[dst] < 0]] = len(levels) + 1
            ahead = far[dst] == len(levels) + 1
            src, dst = src[ahead], dst[ahead]
            np.add.at(paths, dst, paths[src])
            levels.append((src, dst))
            now = np.unique(dst)
        share = np.zeros(len(links))
        for src, dst in reversed(levels):
            np.add.at(share, src, paths[src] / paths[dst] * (1 + share[dst]))
        share[s] = 0
        total += share
    return total


def _passing(starts: pa.Table, links: pa.Table) -> pa.Table:
    """Sums of one group of starting pages over the links of their chain."""
    pages, at = np.unique(np.array(links.column("src").to_pylist() + links.column("dst").to_pylist()), return_inverse=True)
    src, dst = at[: links.num_rows], at[links.num_rows :]
    order = np.argsort(src, kind="stable")
    follow = np.split(dst[order], np.searchsorted(src[order], np.arange(1, len(pages))))
    # A page without links lies on no path.
    own = np.intersect1d(pages, np.array(starts.column("page").to_pylist()), return_indices=True)[1]
    total = passing(follow, own)
    chain = starts.column("chain_id")[0].as_py()
    return pa.table({"chain_id": [chain] * len(pages), "page": pages.tolist(), "passing": total})


def booked_pages(walk: DataFrame, session: Sequence[str], page: str, ends: Column) -> DataFrame:
    """Per chain and page: booked sessions that hold the page, and those that end on it.

    ``ends``: an array of structs ``chain_id``, ``outcome`` that tells how a session ends in its chains.
    """
    held = walk.groupBy(*session, F.col(page).alias("page"), ends.alias("ends")).agg(
        F.bool_or(F.col("pos") == F.col("total")).alias("last")
    )
    return held.select("page", "last", F.explode("ends").alias("end")).where(F.col("end.outcome") == BOOKED).groupBy(
        F.col("end.chain_id").alias("chain_id"), "page"
    ).agg(F.count("*").alias("sessions"), F.count_if("last").alias("ends"))


def bridge_pages(pages: DataFrame, routes: DataFrame) -> DataFrame:
    """Betweenness of every page of the booked sessions of each chain.

    ``pages`` as from :func:`booked_pages`; ``routes``: ``chain_id``, ``outcome``, ``src``, ``dst``. Starting
    pages are dealt out over tasks; each holds the links of one chain, of which there are as many as the site
    has links between pages, however many sessions take them.
    """
    pages = checkpointed(pages)
    links = checkpointed(
        routes.where((F.col("outcome") == BOOKED) & (F.col("src") != START) & (F.col("src") != F.col("dst")))
        .select("chain_id", "src", "dst").distinct()
    )
    size = pages.groupBy("chain_id").agg(F.count("*").alias("size"))
    dealt = pages.join(size, "chain_id").select(
        "chain_id", "page", F.pmod(F.xxhash64("page"), F.ceil(F.col("size") / STARTS)).alias("part")
    )
    groups = size.select("chain_id", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / STARTS) - 1)).alias("of"))
    sent = links.join(groups, "chain_id").withColumnRenamed("chain_id", "in_chain")

    def sums(starts: pa.Table, held: pa.Table) -> pa.Table:
        none = {"chain_id": pa.array([], pa.string()), "page": pa.array([], pa.string()), "passing": pa.array([], pa.float64())}
        return _passing(starts, held) if starts.num_rows and held.num_rows else pa.table(none)

    found = dealt.groupBy("chain_id", "part").cogroup(sent.groupBy("in_chain", "of")).applyInArrow(
        sums, "chain_id string, page string, passing double"
    ).groupBy("chain_id", "page").agg(F.sum("passing").alias("passing"))
    pairs = (F.col("size") - 1) * (F.col("size") - 2)
    return pages.join(size, "chain_id").join(found, ["chain_id", "page"], "left").select(
        "chain_id", "page", "sessions", "ends",
        F.coalesce(F.try_divide(F.col("passing"), pairs), F.lit(0.0)).cast("double").alias("betweenness"),
    )
