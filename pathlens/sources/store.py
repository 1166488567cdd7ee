"""Scratch tables shared between jobs.

Intermediate tables (the deduplicated pageviews, the paid sessions) are written once and read
back by every later step, which both shares one scan between steps and cuts the lineage so a
lost executor re-reads a file instead of recomputing the plan. They live in the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder for scratch tables: ``<spark.checkpoint.dir>/pathlens``.

    The folder is read from the session. Only a single-machine session (``local`` master)
    without one gets a fresh folder of its own; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pathlens-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/") + "/pathlens"


def scratch_path(spark: SparkSession, name: str, scope: str) -> str:
    """Path of scratch table ``name`` for one input ``scope`` (e.g. a source folder)."""
    tag = hashlib.sha1(scope.encode()).hexdigest()[:12]
    return f"{workspace(spark)}/tables/{name}/scope={tag}"


_RUN = uuid.uuid4().hex[:12]


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it once to a fresh folder of this run and reading it.

    Unlike an RDD checkpoint this computes ``df`` once; the folder sits under the shared
    ``spark.checkpoint.dir``, so the data survives the loss of the executor that wrote it.
    """
    path = f"{workspace(df.sparkSession)}/runs/{_RUN}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bumped whenever the logic of a shared scratch table changes, so older copies are rebuilt.
SCRATCH_VERSION = "2"


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def source_fingerprint(spark: SparkSession, paths: list[str], tag: str) -> str:
    """A digest of every input file's path, size and modification time, plus ``tag``.

    Only file-system metadata is read (the same listing Spark does to plan a scan).
    """
    h = hashlib.sha256((SCRATCH_VERSION + "|" + tag).encode())
    for path in sorted(paths):
        fs, p = file_system(spark, path)
        if not fs.exists(p):
            h.update(f"missing:{path}".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small file."""
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = file_system(spark, path)
    return read_text(spark, path) if fs.exists(p) else None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, p = file_system(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def shared_table(
    spark: SparkSession,
    name: str,
    source_dir: str,
    inputs: list[str],
    build,
    tag: str = "",
    refresh: bool = False,
) -> DataFrame:
    """A scratch table that later jobs reuse while its inputs are unchanged.

    ``build()`` returns the DataFrame to write. A new version is written when ``refresh`` is set
    (the job that owns the table) or when there is none for the fingerprint of ``inputs`` (paths of
    the source tables) and ``tag`` (the configuration). Every version has a folder of its own, so
    results that still read an earlier one stay valid, and settings may alternate. The marker that
    names the current version is switched after the data is written, so a stop between the two only
    causes a rebuild. Old versions are left to the retention of the scratch folder.
    """
    path = scratch_path(spark, name, source_dir)
    marker = f"{path}/_current_{source_fingerprint(spark, inputs, tag)}"
    version = None if refresh else read_marker(spark, marker)
    if version is None:
        version = uuid.uuid4().hex
        build().write.parquet(f"{path}/{version}")
        write_marker(spark, marker, version)
    return spark.read.parquet(f"{path}/{version}")
