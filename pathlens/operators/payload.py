"""Compact JSON payloads of aggregate datasets, and the scan for identifiers before publishing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.sources.store import checkpointed

# What counts as an identifier in published output: an e-mail address (a run of characters
# that are neither white space nor '@', an '@', then such a run containing a '.') and a raw
# product agent id ('agent_' and at least six lower-case hex digits).
IDENTIFIER_PATTERNS = {
    "email": r"[^\s@]+@[^\s@]*\.[^\s@]*",
    "agent": r"agent_[0-9a-f]{6,}",
}


def redact_identifiers(c: Column) -> Column:
    """Replace whatever holds an ``@`` by ``:email`` and every raw agent id by ``:agent``.

    Both end at the separators of a URL, so the rest of a path stays.
    """
    return F.regexp_replace(
        F.regexp_replace(c, r"[^\s/?&=]*@[^\s/?&=]*", ":email"), r"agent_[0-9a-fA-F]{6,}", ":agent"
    )


def holds_identifier(c: Column | str) -> Column:
    """Whether a text holds anything that looks like an identifier; false for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike("|".join(IDENTIFIER_PATTERNS.values())), F.lit(False))


def list_part(name: str, rows: DataFrame, order: Sequence[str], falling: str | None = None) -> DataFrame:
    """All rows of an aggregate table as the list ``name`` of a document: ``part, name, blocked``.

    The list is sorted by falling values of the count ``falling``, if given, and then by the fields in
    ``order``. ``blocked`` tells whether any text in it looks like an identifier. Only for aggregate
    tables, as a document is one value.
    """
    row = F.struct(*order, *[c for c in rows.columns if c not in order])
    first = -F.col(falling) if falling else F.lit(0)
    ranked = F.array_sort(F.collect_list(F.struct(first.alias("less"), row.alias("row"))))
    found = F.lit(False)
    for field in rows.schema.fields:
        if isinstance(field.dataType, T.StringType):
            found = found | holds_identifier(field.name)
    return rows.agg(
        F.concat(F.lit(f'"{name}":'), F.to_json(F.transform(ranked, lambda x: x["row"]))).alias("part"),
        F.lit(name).alias("name"), F.coalesce(F.bool_or(found), F.lit(False)).alias("blocked"),
    )


def document(values: Mapping[str, Column], lists: Sequence[DataFrame]) -> DataFrame:
    """One compact JSON object of single values and of lists (:func:`list_part`), as ``payload``.

    NULL values are left out. The lists are computed once and joined on the executors. Raises when one
    holds an identifier, so that nothing of it is published.
    """
    parts = checkpointed(reduce(DataFrame.unionByName, lists))
    found = [r["name"] for r in parts.where("blocked").select("name").collect()]
    if found:
        raise ValueError(f"identifiers found in output, publishing blocked: {', '.join(sorted(found))}")
    own = F.to_json(F.struct(*[v.alias(k) for k, v in values.items()]))
    inner = F.array_join(F.array_sort(F.collect_list("part")), ",")
    # The object of single values is left open for the lists.
    opened = F.substring(own, F.lit(1), F.length(own) - 1)
    return parts.agg(F.concat(opened, F.lit(","), inner, F.lit("}")).alias("payload"))


def latest_payloads(
    published: DataFrame, keys: Sequence[str], snapshots: Mapping[str, str] | None = None
) -> DataFrame:
    """What readers of each dataset get: its newest published payload, else a stored snapshot.

    ``published``: ``key``, ``built_at``, ``payload``. One row per key of ``keys``: ``key``,
    ``live``, ``built_at``, ``included``, ``successes`` (sessions that end in the payload's funnel,
    and those that end booked) and ``payload``. A payload that is missing, not valid JSON or
    without a list of funnel rows gives way to the key's snapshot, with ``live`` false and no
    ``built_at``; without a snapshot the payload and its counts are NULL.
    """
    snapshots = snapshots or {}
    wanted = published.sparkSession.createDataFrame(
        [(k, snapshots.get(k)) for k in keys], "key string, snapshot string"
    )
    newest = published.groupBy("key").agg(
        F.max_by("payload", "built_at").alias("payload"), F.max("built_at").alias("built_at")
    )

    def funnel(document: str) -> Column:
        rows = F.from_json(document, "funnel array<struct<kind:string,dst:string,n:bigint>>")["funnel"]
        return F.when(F.try_parse_json(F.col(document)).isNotNull(), rows)

    def total(of: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("rows", of), F.lit(0).cast("long"), lambda n, r: n + F.coalesce(r["n"], F.lit(0)))

    live = F.col("published").isNotNull()
    return (
        wanted.join(newest, "key", "left")
        .withColumns({"published": funnel("payload"), "stored": funnel("snapshot")})
        .withColumn("rows", F.coalesce("published", "stored"))
        .select(
            "key", live.alias("live"), F.when(live, F.col("built_at")).alias("built_at"),
            total(lambda r: r["kind"] == "end").alias("included"),
            total(lambda r: (r["kind"] == "end") & (r["dst"] == "booked")).alias("successes"),
            F.when(live, F.col("payload")).otherwise(F.col("snapshot")).alias("payload"),
        )
    )


def funnel_json_rows(funnel: DataFrame) -> DataFrame:
    """Funnel rows as payload items: ``t: 1`` appears only on truncated ends."""
    return funnel.select(
        "kind", "c", "src", "dst", "n",
        F.when(F.col("truncated"), F.lit(1)).alias("t"),
    )


def identifier_scan(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Per (dataset, column, pattern): string values searched and values containing a match.

    String columns are searched as they are, array elements and map keys one by one. One
    aggregation per dataset, unpivoted with ``stack``.
    """
    frames = []
    for name, df in datasets.items():
        aggs, labels = [], []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            dt = field.dataType
            for pname, rx in IDENTIFIER_PATTERNS.items():
                if isinstance(dt, T.StringType):
                    values = F.count(c)
                    hits = F.count_if(c.rlike(rx))
                elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType):
                    values = F.sum(F.size(F.filter(c, lambda x: x.isNotNull())))
                    hits = F.sum(F.size(F.filter(c, lambda x: x.rlike(rx))))
                elif isinstance(dt, T.MapType) and isinstance(dt.keyType, T.StringType):
                    values = F.sum(F.size(F.map_keys(c)))
                    hits = F.sum(F.size(F.filter(F.map_keys(c), lambda x: x.rlike(rx))))
                else:
                    continue
                i = len(labels)
                aggs += [values.cast("long").alias(f"v{i}"), hits.cast("long").alias(f"h{i}")]
                labels.append((field.name, pname))
        if not labels:
            continue
        items = ", ".join(
            f"'{col}', '{p}', coalesce(v{i}, 0L), coalesce(h{i}, 0L)" for i, (col, p) in enumerate(labels)
        )
        frames.append(
            df.agg(*aggs).selectExpr(
                f"'{name}' AS dataset", f"stack({len(labels)}, {items}) AS (column, pattern, values, hits)"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
