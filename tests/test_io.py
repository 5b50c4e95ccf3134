"""Dataset lookup over storage roots and the three write modes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from candela.plans.job import run_enrichment_job
from candela.sinks.tables import TableExists, folder_exists, write_folder, write_jdbc
from candela.sources.bars import DatasetNotFound, resolve_dataset


def _small(spark):
    return spark.createDataFrame([(i, float(i)) for i in range(5)], "id int, x double")


def test_folder_modes(spark, scratch):
    path = os.path.join(scratch, "t")
    df = _small(spark)
    write_folder(df, path, "replace")
    assert spark.read.parquet(path).count() == 5
    write_folder(df, path, "append")
    assert spark.read.parquet(path).count() == 10
    write_folder(df, path, "replace")
    assert spark.read.parquet(path).count() == 5
    with pytest.raises(TableExists):
        write_folder(df, path, "fail")
    assert spark.read.parquet(path).count() == 5
    assert not [p for p in os.listdir(scratch) if "staging" in p or "retired" in p]


def test_table_is_restored_after_a_stop_between_renames(spark, scratch):
    path = f"{scratch}/t"
    for rows, left in ((1, "retired-b"), (5, "retired-a")):
        write_folder(spark.range(rows), path)
        os.rename(path, f"{scratch}/.t.{left}")
        os.utime(f"{scratch}/.t.{left}", (rows, rows))
        if rows == 1:
            # The older copy must not hide the newer one.
            os.rename(f"{scratch}/.t.{left}", f"{scratch}/older")
    os.rename(f"{scratch}/older", f"{scratch}/.t.retired-b")
    assert folder_exists(spark, path) and spark.read.parquet(path).count() == 5
    write_folder(spark.range(2), path, "append")
    assert spark.read.parquet(path).count() == 7


def test_jdbc_modes_on_embedded_database(spark, scratch):
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = _small(spark)
    def read():
        return spark.read.jdbc(url, "CRMA_TA", properties=props).count()

    write_jdbc(df, url, "CRMA_TA", "replace", props)
    assert read() == 5
    write_jdbc(df, url, "CRMA_TA", "append", props)
    assert read() == 10
    write_jdbc(df, url, "CRMA_TA", "replace", props)
    assert read() == 5
    with pytest.raises(TableExists):
        write_jdbc(df, url, "CRMA_TA", "fail", props)


def test_dataset_lookup_order(spark, scratch, sf001):
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    _small(spark).write.parquet(os.path.join(second, "only_second.parquet"))
    _small(spark).write.parquet(os.path.join(first, "both.parquet"))
    _small(spark).limit(2).write.parquet(os.path.join(second, "both.parquet"))
    assert resolve_dataset(spark, "both", [first, second]).startswith(first)
    assert resolve_dataset(spark, "only_second", [first, second]).startswith(second)
    with pytest.raises(DatasetNotFound):
        resolve_dataset(spark, "neither", [first, second])
    with pytest.raises(ValueError):
        resolve_dataset(spark, "../etc", [first])


def test_job_replace_then_fail_leaves_table(spark, scratch, sf001):
    path = os.path.join(scratch, "crma_ta")
    status = run_enrichment_job(spark, "daily_bars", [scratch, sf001], path, "replace")
    assert status["status"] == "success" and status["indicator_columns"] == 17
    before = spark.read.parquet(path).count()
    with pytest.raises(TableExists):
        run_enrichment_job(spark, "daily_bars", [sf001], path, "fail")
    assert spark.read.parquet(path).count() == before == status["rows"]
    assert spark.read.parquet(path).where(F.col("Ticker").isNull()).count() == 0


def test_job_into_embedded_database(spark, scratch, sf001):
    url = f"jdbc:derby:{os.path.join(scratch, 'jobdb')};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    first = run_enrichment_job(spark, "daily_bars", [sf001], mode="replace", jdbc_url=url, jdbc_table="CRMA_TA", jdbc_properties=props)
    stored = spark.read.jdbc(url, "CRMA_TA", properties=props)
    assert stored.count() == first["rows"]
    assert len([c for c in stored.columns if c.lower().startswith("crma_ta_")]) == 17
    run_enrichment_job(spark, "daily_bars", [sf001], mode="append", jdbc_url=url, jdbc_table="CRMA_TA", jdbc_properties=props)
    assert spark.read.jdbc(url, "CRMA_TA", properties=props).count() == 2 * first["rows"]
