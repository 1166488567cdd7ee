"""Reuse of scratch tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pathlens.sources import store


def test_shared_table_rebuilds_only_when_inputs_change(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(folder, "t.parquet")
    spark.range(5).write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).withColumn("x", F.col("id") * 2)

    first = store.shared_table(spark, "doubled", folder, [src], build, "v1")
    assert first.count() == 5 and len(calls) == 1
    store.shared_table(spark, "doubled", folder, [src], build, "v1")
    assert len(calls) == 1
    store.shared_table(spark, "doubled", folder, [src], build, "v2")
    assert len(calls) == 2
    spark.range(7).write.mode("overwrite").parquet(src)
    assert store.shared_table(spark, "doubled", folder, [src], build, "v2").count() == 7
    assert len(calls) == 3
    store.shared_table(spark, "doubled", folder, [src], build, "v2", refresh=True)
    assert len(calls) == 4


def test_earlier_versions_of_a_shared_table_stay_readable(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(3).write.parquet(f"{folder}/in.parquet")
    tables = [
        store.shared_table(spark, "kept", folder, [f"{folder}/in.parquet"], lambda k=k: spark.range(k), f"v{k}")
        for k in (2, 4)
    ]
    store.shared_table(spark, "kept", folder, [f"{folder}/in.parquet"], lambda: spark.range(6), "v2", refresh=True)
    assert [t.count() for t in tables] == [2, 4]
