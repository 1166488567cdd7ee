"""A training mix whose sources follow weights that change over the run.

Each source's weight is a function of training time. Its integral is the source's cumulative demand
in words; inverting it tells when the run has used up everything before a document, which is the
document's position. Sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
#: Weight of each source in turn, and how it moves over the run: at ramp r it starts at (1 - r)
#: times its mean and ends at (1 + r) times.
WEIGHTS = ((3.0, 0.5), (1.0, -0.5), (2.0, 0.0))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, share: float, max_repeats: float, weights: tuple = WEIGHTS
) -> DataFrame:
    """Words to take from each source: ``share`` of all words, dealt out by weight.

    ``sizes``: one row per source with ``source`` and ``source_size``. The sources take the
    ``weights`` in turn, in code-point order with NULL last. No target exceeds ``max_repeats``
    times the source's size; the excess goes to the others by weight. All targets are then
    min(cap, level * weight) for one level, found on the sources sorted by the level at which
    each of them reaches its cap.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w, _ in weights]), turn),
        "ramp": F.element_at(F.array(*[F.lit(float(r)) for _, r in weights]), turn),
        "cap": F.col("source_size") * F.lit(float(max_repeats)),
    }).withColumn("full_at", F.col("cap") / F.col("weight"))
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (
        F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere))
        .withColumn(
            "target",
            F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")),
        )
        .select("source", "source_size", "ramp", "target")
    )


def plan_mix(
    docs: DataFrame, share: float = 1.5, max_repeats: int = 2, weights: tuple = WEIGHTS,
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """When, and how often, a training run takes each document.

    One row per row of ``docs``: ``id_col``, ``source_col``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words taken, repeats counted) and ``positions``, the
    times in [0, 1) at which the run takes it, none for a document that is left out.

    A source is read in a fixed pseudo-random order, again and again up to ``max_repeats`` times,
    and stops at the whole document nearest to its target, so it misses that by half a document at
    most. Documents without words take no share of the mix and are placed with their neighbours.
    Other columns are not read; an empty table gives an empty result. Reruns give the same plan.
    """
    rows = checkpointed(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ).withColumn("order", F.xxhash64("id", F.lit(seed)))
    ).withColumn("slice", F.shiftright("order", 52))
    sliced = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = source_targets(
        sliced.groupBy("source").agg(F.sum("slice_size").alias("source_size")), share, max_repeats, weights
    )
    # Running sums in two steps, within and across 4096 slices of each source, so that no task
    # sorts a whole source.
    earlier = (
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced.select(
        "source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset")
    )
    starts = offsets.join(
        sources, offsets["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])
    within = (
        Window.partitionBy("source", "slice").orderBy("order", "id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = rows.withColumn("through", F.sum("size").over(within)).alias("r").join(
        starts.alias("s"),
        F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.slice") == F.col("s.slice")),
    )
    middle = F.col("offset") + F.col("through") - F.col("size") / 2
    demands = F.array(*[middle + F.col("source_size") * k for k in range(max_repeats)])

    def when(demand: Column) -> Column:
        """The time t at which target * ((1 - r) t + r t^2) reaches ``demand``."""
        part, start = demand / F.col("target"), 1 - F.col("ramp")
        return 2 * part / (start + F.sqrt(start * start + 4 * F.col("ramp") * part))

    positions = F.transform(F.filter(demands, lambda x: x < F.col("target")), when)
    return placed.withColumn("positions", positions).select(
        F.col("id").alias(id_col), F.col("r.source").alias(source_col), "size", "source_size",
        "target", (F.size("positions") * F.col("size")).cast("long").alias("taken"), "positions",
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the plan takes it.

    Takes the options of ``plan_mix``. Rows that share an id count as one document for the order:
    all of them take the latest of their positions. Columns of any name are kept. The result is range-partitioned by position, so
    the files written from it follow each other in training order.
    """
    plan = plan_mix(docs, id_col=id_col, **options)
    placed = plan.groupBy(F.col(id_col).alias("of")).agg(F.max("positions").alias("times"))
    # The row travels as one value, so its columns may have any names. The times stay an array until after
    # the join, so a text is shuffled once for all its repeats.
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (
        rows.join(placed, F.col("id").eqNullSafe(F.col("of")))
        .select("id", "row", F.explode("times").alias("position"))
        .repartitionByRange("position", F.xxhash64("id"))
        .sortWithinPartitions("position", F.xxhash64("id"))
        .select("row.*")
    )


def training_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plan of every document in a mix of 150% of the corpus, in training order."""
    plan = plan_mix(spark.read.parquet(table_path(source_dir, "documents")))
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
