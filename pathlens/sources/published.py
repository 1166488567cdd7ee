"""Published tables: readers see whole versions, and several tables change at once.

A published folder holds one table per key. Every version of a table is written to a folder of its own and
is never changed. Which version each key has stands in a switch file; publishing writes the next one, so
that all its keys change together and a stop before that changes nothing. Results that read an earlier
version stay valid.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.sources.store import file_system, read_text

#: Tries to write a switch while other jobs publish under the same folder.
TRIES = 100


class Staged(NamedTuple):
    """A written version that no reader sees yet; ``tag`` tells what it was computed from."""

    folder: str
    rows: DataFrame
    tag: str | None = None


def stage(rows: DataFrame, path: str, tag: str | None = None) -> Staged:
    """Write ``rows`` as a version under ``path``, to be checked and then published."""
    folder = f"{path}/versions/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return Staged(folder, rows.sparkSession.read.schema(rows.schema).parquet(folder), tag)


def _switches(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and path of every switch file, the newest first."""
    fs, folder = file_system(spark, f"{path}/switches")
    files = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted(((int(f.getPath().getName()), f.getPath().toString()) for f in files), reverse=True)


def versions(spark: SparkSession, path: str) -> dict[str, dict]:
    """The current version of every key: its ``folder``, ``tag`` and the time ``at`` which it was published."""
    for _, file in _switches(spark, path):
        # A switch that is still being written, or whose writer was stopped, does not count.
        try:
            return json.loads(read_text(spark, file))
        except ValueError:
            continue
    return {}


def publish(spark: SparkSession, path: str, staged: Mapping[str, Staged]) -> None:
    """Make the staged versions the current ones of their keys, all at once; other keys stay."""
    now = datetime.now(timezone.utc).isoformat()
    new = {key: {"folder": s.folder, "tag": s.tag, "at": now} for key, s in staged.items()}
    exists = "FileAlreadyExistsException"
    for _ in range(TRIES):
        last = max((n for n, _ in _switches(spark, path)), default=0)
        state = json.dumps(versions(spark, path) | new)
        fs, file = file_system(spark, f"{path}/switches/{last + 1:012d}")
        try:
            # Only one job can create a file that is not there; another one starts over from its state.
            out = fs.create(file, False)
        except Exception as e:
            if exists in str(e) or fs.exists(file):
                continue
            raise
        try:
            out.write(bytearray(state.encode()))
        finally:
            out.close()
        return
    raise RuntimeError(f"{path} is published to by too many jobs at once")


def read_published(
    spark: SparkSession, path: str, schema: T.StructType | str, keys: Iterable[str], key_col: str = "key"
) -> DataFrame:
    """Rows of the current versions of ``keys``, with their key; a key never published has none."""
    current = versions(spark, path)
    out = spark.createDataFrame([], schema).withColumn(key_col, F.lit("").cast("string"))
    for key in keys:
        if key in current:
            rows = spark.read.schema(schema).parquet(current[key]["folder"])
            out = out.unionByName(rows.withColumn(key_col, F.lit(key)))
    return out


def unused_versions(spark: SparkSession, path: str, before: datetime) -> list[str]:
    """Folders of versions written and replaced before a time: what a retention job may delete.

    A version is unused when it is not current and was not when the newest switch before that time was written.
    Nothing is deleted here, as results of other jobs may still read it.
    """
    fs, folder = file_system(spark, f"{path}/versions")
    if not fs.exists(folder):
        return []
    limit = before.timestamp() * 1000
    used, old = set(), False
    for _, file in _switches(spark, path):
        try:
            state = json.loads(read_text(spark, file))
        except ValueError:
            continue
        if old:
            break
        used |= {version["folder"].rsplit("/", 1)[-1] for version in state.values()}
        old = fs.getFileStatus(file_system(spark, file)[1]).getModificationTime() < limit
    found = [(f.getPath().getName(), f.getModificationTime()) for f in fs.listStatus(folder)]
    return sorted(f"{path}/versions/{name}" for name, at in found if name not in used and at < limit)
