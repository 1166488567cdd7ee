"""Sparse linear systems ``x = r + Q x`` of absorbing chains, solved block by block.

The pages of a chain are dealt into blocks of bounded size. In each round every block is solved by itself,
with the values of other blocks' pages as they were after the round before. Links stay where they are: only
values that another block asks for are shuffled. A chain that fits in one block is solved in one round.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed

KEY = ("chain_id", "kappa")
log = logging.getLogger(__name__)


def settle(src: np.ndarray, dst: np.ndarray, p: np.ndarray, right: np.ndarray, tol: float) -> np.ndarray:
    """Solve ``x = right + Q x`` for every column of ``right``, with ``Q`` given by its entries.

    Terms of the series ``Q^k right`` are summed until what is left of it is below ``tol`` of every value.
    """
    x, term, last = right.copy(), right, 0.0
    for _ in range(200_000):
        weighted = p[:, None] * term[dst]
        term = np.column_stack([np.bincount(src, weighted[:, k], len(right)) for k in range(right.shape[1])])
        x += term
        share = np.divide(np.abs(term), np.abs(x), out=np.zeros_like(x), where=x != 0).max(initial=0.0)
        if share == 0 or (share < last and share * share / (last - share) <= tol):
            return x
        last = share
    raise ArithmeticError("a walk within the chain does not end")


def _solve_block(cols: Sequence[str], tol: float, links: pa.Table, outside: pa.Table) -> pa.Table:
    """Values of one block's pages: ``links`` holds its edges and, where ``dst`` is NULL, its right-hand sides."""
    own = links.filter(pc.is_null(links.column("dst")))
    edges = links.filter(pc.is_valid(links.column("dst")))
    pages = own.column("src").combine_chunks()
    right = np.column_stack([own.column(c).to_numpy() for c in cols]).astype(float)
    src, dst, p = (edges.column(c) for c in ("src", "dst", "p"))
    src, p = pc.index_in(src, pages).to_numpy(), p.to_numpy()
    # Pages of other blocks have the values of the last round; before the first they count as zero.
    other = pc.index_in(dst, outside.column("page").combine_chunks())
    known = pc.is_valid(other).to_numpy()
    if known.any():
        values = np.column_stack([outside.column(c).to_numpy() for c in cols])
        add = p[known, None] * values[other.filter(pc.is_valid(other)).to_numpy()]
        np.add.at(right, src[known], add)
    inner = pc.index_in(dst, pages)
    here = pc.is_valid(inner).to_numpy()
    x = settle(src[here], inner.filter(pc.is_valid(inner)).to_numpy(), p[here], right, tol)
    out = own.select([*KEY, "block", "src"]).rename_columns([*KEY, "block", "page"])
    for k, c in enumerate(cols):
        out = out.append_column(c, pa.array(x[:, k]))
    return out


def solve(
    probs: DataFrame, rhs: DataFrame, cols: Sequence[str], *,
    tol: float = 1e-12, max_rounds: int = 500, block_pages: int = 50_000,
) -> DataFrame:
    """Solve ``x = r + Q x`` for every column of ``rhs`` and every ``(chain_id, kappa)`` at once.

    ``probs`` holds the page-to-page rows ``(chain_id, kappa, src, dst, p)``; ``rhs`` one row per page
    ``(chain_id, kappa, page, *cols)``. Blocks hold about ``block_pages`` pages. Rounds end when the error
    still left, estimated from the last two changes, is at most ``tol`` of every value; an
    ``ArithmeticError`` is raised when it is not after ``max_rounds``.
    """
    cols = list(cols)
    right = checkpointed(rhs.select(*KEY, "page", *cols))
    # One row per chain.
    blocks = right.groupBy(*KEY).agg(F.ceil(F.count(F.lit(1)) / block_pages).alias("blocks"))

    def block(page: str):
        return F.pmod(F.xxhash64(page), F.col("blocks")).alias("block")

    edges = probs.join(blocks, [*KEY]).select(
        *KEY, block("src"), "src", "dst", "p", block("dst").alias("dst_block"), *[F.lit(None).cast("double").alias(c) for c in cols]
    )
    own = right.join(blocks, [*KEY]).select(
        *KEY, block("page"), F.col("page").alias("src"), F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("double").alias("p"), F.lit(None).cast("long").alias("dst_block"), *cols,
    )
    links = edges.unionByName(own).repartition(*KEY, "block").persist()
    try:
        asked = checkpointed(
            links.where("dst_block <> block").select(*KEY, F.col("block").alias("for_block"), F.col("dst").alias("page")).distinct()
        )
        kind = "chain_id string, kappa double, block long, page string, " + ", ".join(f"{c} double" for c in cols)

        def solved(left: pa.Table, outside: pa.Table) -> pa.Table:
            return _solve_block(cols, tol / 10, left, outside)

        def a_round(x: DataFrame) -> DataFrame:
            outside = asked.join(x.select(*KEY, "page", *cols), [*KEY, "page"])
            grouped = outside.groupBy(*KEY, "for_block")
            return checkpointed(links.groupBy(*KEY, "block").cogroup(grouped).applyInArrow(solved, kind))

        return _rounds(a_round, right.where("false"), asked.isEmpty(), cols, tol, max_rounds)
    finally:
        links.unpersist()


def _rounds(a_round, x: DataFrame, alone: bool, cols: Sequence[str], tol: float, max_rounds: int) -> DataFrame:
    """Repeat rounds until the values settle; blocks that ask for nothing are done after one (``alone``)."""
    last = None
    for number in range(1, max_rounds + 1):
        old, x = x, a_round(x)
        if alone:
            return x.drop("block")
        before = old.select(*KEY, "page", *[F.col(c).alias(f"_{c}") for c in cols])
        moved = [F.abs(F.col(c) - F.coalesce(f"_{c}", F.lit(0.0))) / F.greatest(F.abs(c), F.lit(1e-300)) for c in cols]
        change = x.join(before, [*KEY, "page"], "left").select(F.max(F.greatest(*moved, F.lit(0.0)))).first()[0] or 0.0
        log.info("round %d changed values by up to %.3e", number, change)
        if change == 0 or (last and change < last and change * change / (last - change) <= tol):
            return x.drop("block")
        last = change
    raise ArithmeticError(f"chains did not settle within {max_rounds} rounds: last change {change:.3e}")
