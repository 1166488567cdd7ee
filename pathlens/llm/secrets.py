"""Secret scanning with an incremental ledger of file contents.

Every version of every file is addressed by the digest of its content. The ledger holds, for each
content and each version of a rule, the spans that the rule found. A run scans only contents and
rules that the ledger does not hold yet, and joins the findings back to all files that have, or
ever had, the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.sources.store import file_system, scratch_path
from pathlens.sources.tables import table_path

LEDGER = "blob string, rule string, spans array<struct<start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts when its capture group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Matches are leftmost and do not overlap within a rule. The lengths of the runs of ``access`` and
#: ``hex`` are part of the pattern, which finds the same runs as a later test of their length.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),)


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in code points, of every match of ``rule`` that counts.

    The pieces between the matches and the matches themselves add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    value = (
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
        if rule.group else found
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:int>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + x["found"]
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    steps = F.arrays_zip(
        F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("found"), value.alias("value")
    )
    spans = F.aggregate(steps, start, add, lambda s: s["spans"])
    counted = F.transform(
        F.filter(spans, lambda s: s["value"] >= rule.least), lambda s: F.struct(s["start"], s["end"])
    )
    return F.when(F.regexp_like(text, pattern), counted).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint>>")
    )


def blob_id(text: Column) -> Column:
    return F.sha2(text, 256)


def scan(files: DataFrame, ledger: DataFrame | None, rules: tuple = RULES, text_col: str = "text") -> DataFrame:
    """New ledger rows: the findings of every content and rule version that ``ledger`` lacks.

    A NULL text is an empty one. Each content is scanned once, however many files share it.
    Append the result to the ledger. Contents without findings get rows too, so they are not
    scanned again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = files.select(blob_id(text).alias("blob"), text.alias("text"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        todo = blobs.groupBy("blob").agg(F.first("text").alias("text")).withColumn("todo", keys)
    else:
        seen = ledger.where(F.col("rule").isin(*[r.key for r in rules])).groupBy("blob").agg(
            F.collect_set("rule").alias("seen")
        )
        todo = (
            blobs.join(seen, "blob", "left")
            .withColumn("todo", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("todo") > 0)
            .groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
        )
    found = F.array(*[
        F.when(
            F.array_contains("todo", r.key),
            F.struct(F.lit(r.key).alias("rule"), _spans(F.col("text"), r).alias("spans")),
        )
        for r in rules
    ])
    return (
        todo.select("blob", F.explode(found).alias("f")).where("f is not null")
        .select("blob", "f.rule", "f.spans")
    )


def kept_ledger(files: DataFrame, path: str, rules: tuple = RULES, text_col: str = "text") -> DataFrame:
    """The ledger stored at ``path``, after what it lacked for ``files`` was scanned and appended.

    A first run starts the ledger. Should a run be repeated, or two meet, the same findings may stand in it
    twice, which changes no result.
    """
    spark = files.sparkSession
    fs, folder = file_system(spark, path)
    known = spark.read.schema(LEDGER).parquet(path) if fs.exists(folder) else None
    scan(files, known, rules, text_col).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(files: DataFrame, ledger: DataFrame, rules: tuple = RULES, text_col: str = "text") -> DataFrame:
    """``files`` without its text, with ``blob`` and ``spans``: what ``rules`` found in each file.

    ``spans`` is an array of (start, order, end, kind), by start and then in the order of the
    rules; it is empty for a clean file. Other columns are kept, but for any named ``blob`` or ``spans``.
    """
    rank = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.key, k)])
    per_blob = (
        ledger.where(F.size("spans") > 0)
        .where(F.col("rule").isin(*[r.key for r in rules]))
        .select("blob", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), rank[F.col("rule")].alias("order"), s["end"].alias("end"),
            F.substring_index("rule", "@", 1).alias("kind"),
        )).alias("spans"))
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in files.columns if c not in (text_col, "blob", "spans")]
    # Under numbers until the end, as columns may have any names.
    rows = files.select(blob_id(text).alias("blob"), *[files[c].alias(str(k)) for k, c in enumerate(others)])
    empty = F.array().cast(per_blob.schema["spans"].dataType)
    return rows.join(per_blob, "blob", "left").select(
        *[F.col(str(k)).alias(c) for k, c in enumerate(others)], "blob", F.coalesce("spans", empty).alias("spans")
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document.

    The ledger is kept between runs, so a later run scans only contents and rules that are new.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    found = findings(docs, kept_ledger(docs, scratch_path(spark, "secret_ledger", source_dir)))
    base = [r.kind for r in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(k) for k in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
