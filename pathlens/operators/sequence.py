"""Ordered sequences per key (a session, a visitor) without holding a whole key in one task.

Most journey questions need a row's neighbours in its session: the previous page (to drop
repeats), the next pageview's time (dwell), the position (funnel step) and the session's last
page (its outcome). A plain ``Window.partitionBy(session)`` puts every row of a session in one
task; a monitoring robot with a third of all rows in one session would then stall one task.

:func:`assign_splits` cuts each hot key (more than ``rows_per_split`` rows) into ranges of about
as many rows, at quantiles of the rows' order. :func:`neighbours` then works in two levels: windows
over ``(key, split)`` give local positions and neighbours, a small per-split summary (one row per
key and split) gives each split's offset and the rows at its edges, and one join on
``(key, split)`` stitches them. Keys that are not hot have no split and take the ordinary window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed

SPLIT = "_split"
#: Rows sampled for each range of a hot key: enough to keep ranges within some 5% of each other.
SAMPLED = 400


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _place(ts: str, tie: Column | None) -> Column:
    """A row's place in its key's order: its time, then ``tie`` (NULL last)."""
    last = F.lit((1 << 63) - 1)
    return F.struct(F.col(ts).alias("t"), (last if tie is None else F.coalesce(tie.cast("long"), last)).alias("tie"))


def split_points(
    rows: DataFrame, key: str | Sequence[str], ts: str, rows_per_split: int, tie: Column | None = None
) -> DataFrame:
    """Where to cut each hot key of ``rows``: the key and its ``_cuts``, the first place of every range but one.

    A key is hot when it has more than ``rows_per_split`` rows. The cuts are quantiles of a sample of its
    rows, about ``SAMPLED`` for each range, so ranges have about equal numbers of rows however these are
    spread over time. ``tie`` is a number that orders rows of one time, so that a burst can be cut too.
    """
    key = _keys(key)
    hot = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_split)
    place = _place(ts, tie)
    # The choice depends on the row alone, so a task that runs again chooses the same rows.
    chosen = F.pmod(F.xxhash64(place), F.lit(max(1, rows_per_split // SAMPLED))) == 0
    # At most rows / rows_per_split keys.
    sample = rows.where(chosen).join(F.broadcast(hot), key).select(*key, "_n", place.alias("_place"))
    own = Window.partitionBy(*key)
    in_order = own.orderBy("_place")
    pieces = F.ceil(F.col("_n") / rows_per_split)
    number = F.floor((F.row_number().over(in_order) - 1) * pieces / F.count(F.lit(1)).over(own))
    numbered_ = sample.withColumn("_number", number)
    firsts = numbered_.withColumn("_before", F.lag("_number").over(in_order)).where("_number <> _before")
    return firsts.groupBy(*key).agg(F.array_sort(F.collect_list("_place")).alias("_cuts"))


def with_splits_at(
    df: DataFrame, points: DataFrame, key: str | Sequence[str], ts: str, tie: Column | None = None
) -> DataFrame:
    """Add column ``_split``: NULL for ordinary keys, the number of a row's range for those in ``points``.

    ``points`` is broadcast; it holds at most ``rows / rows_per_split`` cuts.
    """
    cuts, place = F.col("_cuts"), _place(ts, tie)
    # Binary search for the number of cuts up to the row's place.
    steps = F.array(*[F.lit(1 << k) for k in range(24, -1, -1)])
    found = F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.try_element_at(cuts, n + step) <= place, n + step).otherwise(n)
    )
    return df.join(F.broadcast(points), on=_keys(key), how="left").select(
        *df.columns, F.when(cuts.isNotNull(), found).alias(SPLIT)
    )


def assign_splits(
    df: DataFrame, key: str | Sequence[str], ts: str, rows_per_split: int, tie: Column | None = None
) -> DataFrame:
    """Rows of ``df`` with the ``_split`` that keeps a hot key from filling one task."""
    return with_splits_at(df, split_points(df, key, ts, rows_per_split, tie), key, ts, tie)


def neighbours(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    *,
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    edges: Sequence[str] = (),
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key sequence columns to ``df`` (which must hold ``_split``).

    Added: ``pos`` (1-based position in ``order``), ``total`` (rows of the key), ``prev_c`` for
    each ``c`` in ``prev`` and ``next_c`` for each in ``nxt`` (NULL at the key's ends),
    ``first_c`` / ``last_c`` (the key's first and last row) for each in ``edges``, and for each
    ``name: condition`` in ``flags`` a boolean ``name`` that is true when the condition holds
    on any row of the key. ``order`` must be a total order within a key (add a tiebreak).

    Ordinary keys (``_split`` NULL) take one window over the key; hot keys take the two-level
    path. The hot branch reads only the rows of hot keys, usually none.
    """
    key = _keys(key)
    spec = dict(prev=list(prev), nxt=list(nxt), edges=list(edges), flags=dict(flags or {}))
    ordinary = _plain(df.where(F.col(SPLIT).isNull()), key, order, **spec)
    hot = _two_level(df.where(F.col(SPLIT).isNotNull()), key, order, **spec)
    return ordinary.unionByName(hot)


def _plain(df, key, order, prev, nxt, edges, flags) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [
        F.row_number().over(w).cast("long").alias("pos"),
        F.count(F.lit(1)).over(whole).alias("total"),
    ]
    cols += [F.lag(c).over(w).alias(f"prev_{c}") for c in prev]
    cols += [F.lead(c).over(w).alias(f"next_{c}") for c in nxt]
    cols += [F.first(c).over(whole).alias(f"first_{c}") for c in edges]
    cols += [F.last(c).over(whole).alias(f"last_{c}") for c in edges]
    cols += [F.bool_or(F.coalesce(cond, F.lit(False))).over(whole).alias(n) for n, cond in flags.items()]
    return df.select("*", *cols)


def _two_level(df, key, order, prev, nxt, edges, flags) -> DataFrame:
    wl = Window.partitionBy(*key, SPLIT).orderBy(*order)
    local = df.withColumn("_rn", F.row_number().over(wl))
    for c in prev:
        local = local.withColumn(f"_lp_{c}", F.lag(c).over(wl))
    for c in nxt:
        local = local.withColumn(f"_ln_{c}", F.lead(c).over(wl))

    # The summary reads the windowed rows, which are already partitioned by (key, split), so
    # it adds no shuffle of its own.
    aggs: list[Column] = [F.count(F.lit(1)).alias("_cnt")]
    for c in sorted(set(nxt) | set(edges)):
        aggs.append(F.min_by(F.col(c), F.col("_rn")).alias(f"_sf_{c}"))
    for c in sorted(set(prev) | set(edges)):
        aggs.append(F.max_by(F.col(c), F.col("_rn")).alias(f"_sl_{c}"))
    for name, cond in flags.items():
        aggs.append(F.bool_or(F.coalesce(cond, F.lit(False))).alias(f"_fl_{name}"))
    summary = local.groupBy(*key, SPLIT).agg(*aggs)

    wk = Window.partitionBy(*key).orderBy(SPLIT)
    whole = wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(k) for k in key] + [
        F.col(SPLIT), F.col("_cnt"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias("total"),
    ]
    cols += [F.lag(f"_sl_{c}").over(wk).alias(f"_bp_{c}") for c in prev]
    cols += [F.lead(f"_sf_{c}").over(wk).alias(f"_bn_{c}") for c in nxt]
    cols += [F.first(f"_sf_{c}").over(whole).alias(f"first_{c}") for c in edges]
    cols += [F.last(f"_sl_{c}").over(whole).alias(f"last_{c}") for c in edges]
    cols += [F.bool_or(f"_fl_{n}").over(whole).alias(n) for n in flags]
    summary = summary.select(*cols)

    out = local.join(summary, on=[*key, SPLIT], how="inner")
    out = out.withColumn("pos", (F.col("_off") + F.col("_rn")).cast("long"))
    for c in prev:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_bp_{c}")).otherwise(F.col(f"_lp_{c}"))
        )
    for c in nxt:
        out = out.withColumn(
            f"next_{c}",
            F.when(F.col("_rn") == F.col("_cnt"), F.col(f"_bn_{c}")).otherwise(F.col(f"_ln_{c}")),
        )
    drop = ["_rn", "_cnt", "_off"]
    drop += [f"_{p}_{c}" for c in prev for p in ("lp", "bp")]
    drop += [f"_{p}_{c}" for c in nxt for p in ("ln", "bn")]
    out = out.drop(*drop)
    return out.select(*_plain_columns(df, prev, nxt, edges, flags))


def _plain_columns(df, prev, nxt, edges, flags) -> list[str]:
    return (
        list(df.columns) + ["pos", "total"] + [f"prev_{c}" for c in prev] + [f"next_{c}" for c in nxt]
        + [f"first_{c}" for c in edges] + [f"last_{c}" for c in edges] + list(flags)
    )


def running(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    mins: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values over each row's key, up to and including the row, in ``order``.

    For each ``name: expr`` in ``sums`` the running sum, in ``mins`` the running minimum, and in
    ``lasts`` the most recent non-NULL value. ``df`` must hold ``_split``: ordinary keys take one
    window; hot keys are summed per time range and the ranges are chained by a small per-range
    summary, so no task holds a whole hot key.
    """
    key = _keys(key)
    sums, mins, lasts = dict(sums or {}), dict(mins or {}), dict(lasts or {})

    def local(frame: DataFrame, part: list[str]) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cols = [F.sum(e).over(w).alias(n) for n, e in sums.items()]
        cols += [F.min(e).over(w).alias(n) for n, e in mins.items()]
        cols += [F.last(e, ignorenulls=True).over(w).alias(n) for n, e in lasts.items()]
        return frame.select("*", *cols)

    ordinary = local(df.where(F.col(SPLIT).isNull()), key)
    hot = local(df.where(F.col(SPLIT).isNotNull()), [*key, SPLIT])
    # Per range: the running values at its last row (totals, minimum, last non-NULL value),
    # then chained over the earlier ranges of the key.
    summary = hot.groupBy(*key, SPLIT).agg(
        *[F.max_by(n, F.struct(*order)).alias(f"_t_{n}") for n in sums],
        *[F.min(n).alias(f"_t_{n}") for n in mins],
        *[F.max_by(n, F.struct(*order)).alias(f"_t_{n}") for n in lasts],
    )
    wk = Window.partitionBy(*key).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    chained = summary.select(
        *key, SPLIT,
        *[F.coalesce(F.sum(f"_t_{n}").over(wk), F.lit(0)).alias(f"_b_{n}") for n in sums],
        *[F.min(f"_t_{n}").over(wk).alias(f"_b_{n}") for n in mins],
        *[F.last(f"_t_{n}", ignorenulls=True).over(wk).alias(f"_b_{n}") for n in lasts],
    )
    joined = hot.join(chained, [*key, SPLIT])
    fixed = joined.select(
        *df.columns,
        *[(F.coalesce(F.col(n), F.lit(0)) + F.col(f"_b_{n}")).alias(n) for n in sums],
        *[F.least(F.col(n), F.col(f"_b_{n}")).alias(n) for n in mins],
        *[F.coalesce(F.col(n), F.col(f"_b_{n}")).alias(n) for n in lasts],
    )
    return ordinary.unionByName(fixed)


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 1 in ``order``, a total order, as the integer column ``name``.

    Rows are dealt out in ranges and numbered within each, so no task sorts the whole table.
    """
    ranges = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, of which there are at most as many as shuffle partitions.
    offsets = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + within).cast("int")
    ).drop("_range", "_offset")


def exact_percentile(df: DataFrame, value: str, share: float) -> float | None:
    """The exact percentile of a column, interpolated between neighbours in order; NULLs do not count.

    Values are ranked across tasks (:func:`numbered`), so no task holds them all.
    """
    ranked = numbered(df.where(F.col(value).isNotNull()).select(value), [F.col(value)], "_rank")
    last = ranked.select(F.max("_rank")).first()[0]
    if last is None:
        return None
    at = (last - 1) * share
    low = int(at)
    near = sorted(r[0] for r in ranked.where(F.col("_rank").isin(low + 1, low + 2)).select(value).collect())
    return near[0] + (near[-1] - near[0]) * (at - low)
