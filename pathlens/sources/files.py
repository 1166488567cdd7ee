"""Readers of the raw export files (CSV) that feed the lead and export jobs.

Exports are CSV files with a header row and a byte-order mark. Columns are bound by header name,
for each header layout separately, because a multi-file CSV read binds by position and would silently
swap reordered columns between files.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.sources.schemas import JOURNEY_PAGES, LEADS, VISITOR_EXPORTS

# Header names of the visitor-export files, mapped to our column names.
EXPORT_HEADERS = {
    "Visit Ref": "visit_ref",
    "Company Name": "company_name",
    "Country": "country",
    "First Seen": "first_seen",
    "Last Seen": "last_seen",
    "Page Count": "page_count",
    "Pages Viewed": "pages_viewed",
    "UTM Params": "utm_params",
}


def _layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Every header line with the files that have it. Only the first line of a file reaches the driver."""
    # The header lies in a file's first block, whose lines have rising ids.
    lines = spark.read.text(list(paths)).where("_metadata.file_block_start = 0").select(
        "value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("id")
    )
    first = F.min_by("value", "id").alias("header")
    found: dict[str, list[str]] = {}
    for row in lines.groupBy("path").agg(first).orderBy("path").collect():
        found.setdefault(row["header"].rstrip("\r"), []).append(row["path"])
    return found


def read_csv_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    sep: str = ",",
    rename: dict[str, str] | None = None,
    row_order: str | None = None,
) -> DataFrame:
    """Read CSV files, binding columns by each file's header, and stack them.

    Files with the same header are read together, so the plan has a branch for each layout and not for each
    file. Values are read as text and cast to ``schema``'s types with ``try_cast`` (a bad value is NULL, not
    a failed job). Columns missing from a file are NULL; a file without any line gives no rows. With
    ``row_order`` set, that column receives a running number in file order (``paths``, then the position in
    the file), taken at read time before any shuffle.
    """
    if not paths:
        raise FileNotFoundError("no input files")
    rename = rename or {}
    out = spark.createDataFrame([], schema)
    plain = {spark._jvm.org.apache.hadoop.fs.Path(p).toUri().getPath(): i for i, p in enumerate(paths)}
    for files in _layouts(spark, paths).values():
        # Spark names files by encoded URLs.
        number = {file: plain[unquote(urlsplit(file).path)] for file in files}
        raw = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("encoding", "UTF-8")
            .csv([paths[i] for i in number.values()])
        )
        names = {}
        for c in raw.columns:
            clean = c.lstrip("\ufeff").strip()
            names[rename.get(clean, clean)] = c
        cols = []
        for f in schema.fields:
            if f.name == row_order:
                # A file lies in one partition, so the low bits of the row id rise along it.
                at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
                numbers = F.create_map(*[F.lit(x) for item in number.items() for x in item])
                file = F.element_at(numbers, F.col("_metadata.file_path"))
                cols.append((file * F.lit(1 << 33) + at).alias(f.name))
            elif f.name in names:
                cols.append(F.col(f"`{names[f.name]}`").try_cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        out = out.unionByName(raw.select(*cols))
    return out


def expand_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files a glob pattern (``/exports/*Visitors Export*.csv``) names, in name order.

    Only file-system metadata is read, through the session's Hadoop file system.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p) or []
    return sorted(st.getPath().toString() for st in found if st.isFile())


def read_leads_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lead export files (comma CSV, header, BOM) as the ``leads`` table, ``line_no`` in file order."""
    return read_csv_by_name(spark, paths, LEADS, ",", row_order="line_no")


def read_journey_pages_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lead pageview files as the ``journey_pages`` table, ``line_no`` in file order."""
    return read_csv_by_name(spark, paths, JOURNEY_PAGES, ",", row_order="line_no")


def read_visitor_exports_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Identified-visitor export files (semicolon CSV, header, BOM) as ``visitor_exports``."""
    return read_csv_by_name(spark, paths, VISITOR_EXPORTS, ";", rename=EXPORT_HEADERS)
