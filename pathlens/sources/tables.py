"""Readers of the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathlens.sources.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table (``<source_dir>/<name>.parquet``) with its declared schema.

    The schema is given, never inferred, so a column that changes type upstream fails the read
    instead of silently changing every result. Filters and projections applied later are pushed
    into the Parquet scan by Catalyst.
    """
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


def stream_source(source_dir: str, name: str) -> str:
    """A file-stream path for one table: a glob that matches exactly ``<name>.parquet``.

    The file source of Structured Streaming watches a folder or a glob, not a single file; the
    one-name brace glob keeps it to this table while new files of the same name pattern in
    other folders stay out.
    """
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"
