"""Writing enriched tables: Parquet folders and JDBC tables, with three modes.

* ``replace`` (default): the old contents are gone after the write. A folder
  is written to a staging folder beside the target and swapped in by renames
  once every task has finished, so a stopped job leaves the old contents (or
  nothing) and never a half-written table. If it stops between the renames, the
  next access restores the old contents. A JDBC table is written to a
  staging table and renamed in one transaction.
* ``append``: rows are added; the table is created when absent.
* ``fail``: refuses with ``TableExists`` when the target exists, touching nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

MODES = ("replace", "append", "fail")


class TableExists(RuntimeError):
    pass


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, jvm = _fs(spark, path)
    return _settled(fs, jpath, jvm)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark's readers see; none where it doesn't exist."""
    fs, jpath, _ = _fs(spark, path)
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    names = [entry.getPath().getName() for entry in found if entry.isDirectory()]
    return sorted(name for name in names if name[0] not in "._")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath, _ = _fs(spark, path)
    fs.mkdirs(jpath)


def _beside(path, purpose: str, jvm):
    """A name next to a table folder that Spark's readers skip."""
    return jvm.org.apache.hadoop.fs.Path(path.getParent(), f".{path.getName()}.{purpose}")


def _settled(fs, path, jvm) -> bool:
    """Whether a table exists, after restoring one that a stopped replacement left retired."""
    if not fs.exists(path):
        retired = fs.globStatus(_beside(path, "retired-*", jvm)) or []
        if len(retired):
            # An earlier stop may have left an older copy as well.
            fs.rename(max(retired, key=lambda copy: copy.getModificationTime()).getPath(), path)
    return fs.exists(path)


def write_folder(df: DataFrame, path: str, mode: str = "replace", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet folder at ``path`` in the given mode."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = df.sparkSession
    fs, target, jvm = _fs(spark, path)

    def writer(w):
        return w.partitionBy(*partition_by) if partition_by else w

    exists = _settled(fs, target, jvm)
    if mode == "fail" and exists:
        raise TableExists(f"table at {path} already exists")
    if mode == "append":
        writer(df.write.mode("append")).parquet(path)
        return path
    if mode == "fail":
        writer(df.write.mode("errorifexists")).parquet(path)
        return path
    token = uuid.uuid4().hex[:12]
    staging = _beside(target, f"staging-{token}", jvm)
    retired = _beside(target, f"retired-{token}", jvm)
    writer(df.write.mode("errorifexists")).parquet(staging.toString())
    had_old = exists
    if had_old and not fs.rename(target, retired):
        raise OSError(f"could not retire {path}")
    if not fs.rename(staging, target):
        if had_old:
            fs.rename(retired, target)
        raise OSError(f"could not publish {path}")
    if had_old:
        fs.delete(retired, True)
    return path


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "replace", properties: dict | None = None) -> None:
    """Write ``df`` to a database table over JDBC in the given mode.

    Spark's JDBC writer commits per partition, so ``replace`` writes a staging
    table and swaps it in with one transaction on the driver's connection.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    props = dict(properties or {})
    spark = df.sparkSession
    exists = _jdbc_table_exists(spark, url, table, props)
    if mode == "fail":
        if exists:
            raise TableExists(f"table {table} already exists")
        df.write.jdbc(url, table, mode="errorifexists", properties=props)
        return
    if mode == "append":
        df.write.jdbc(url, table, mode="append", properties=props)
        return
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    df.write.jdbc(url, staging, mode="errorifexists", properties=props)
    _jdbc_swap(spark, url, table, staging, exists, props)


def _connect(spark: SparkSession, url: str, props: dict):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jprops.setProperty(k, str(v))
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def _jdbc_table_exists(spark: SparkSession, url: str, table: str, props: dict) -> bool:
    conn = _connect(spark, url, props)
    try:
        meta = conn.getMetaData()
        for name in {table, table.upper(), table.lower()}:
            rs = meta.getTables(None, None, name, None)
            if rs.next():
                return True
        return False
    finally:
        conn.close()


def _jdbc_swap(spark: SparkSession, url: str, table: str, staging: str, exists: bool, props: dict) -> None:
    conn = _connect(spark, url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        if exists:
            stmt.executeUpdate(f"DROP TABLE {table}")
        stmt.executeUpdate(f"RENAME TABLE {staging} TO {table}" if "derby" in url else f"ALTER TABLE {staging} RENAME TO {table}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
