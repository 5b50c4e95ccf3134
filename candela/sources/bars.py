"""Reading bar tables.

Bars are read from Parquet as they are, with one addition: ``_pos``, the row's
position in the dataset (file order, then row order inside the file). Series
order ties on ``TradingDate`` are broken by it, and the "file order" mode uses
it alone.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

log = logging.getLogger(__name__)

POS = "_pos"
ROW_LABEL = "__index_level_0__"

def _file_position(df: DataFrame) -> Column:
    row = F.col("_metadata.row_index")
    if len(df.inputFiles()) <= 1:
        return row
    return F.struct(F.col("_metadata.file_path").alias("file"), row.alias("row"))


def read_bars(spark: SparkSession, path: str, drop_row_label: bool = True) -> DataFrame:
    """Read a Parquet bar table and add its file position as ``_pos``.

    A stored data-frame row label (``__index_level_0__``) is not data and is
    dropped, as the original writer's index would be.
    """
    df = spark.read.parquet(path)
    df = df.withColumn(POS, _file_position(df))
    if drop_row_label and ROW_LABEL in df.columns:
        df = df.drop(ROW_LABEL)
    return df


def with_position(df: DataFrame) -> DataFrame:
    """Give a frame without file metadata a position column from its row order."""
    if POS in df.columns:
        return df
    return df.withColumn(POS, F.monotonically_increasing_id())


class DatasetNotFound(FileNotFoundError):
    pass


def resolve_dataset(spark: SparkSession, name: str, roots: list[str]) -> str:
    """Find a named dataset under the first storage root that holds it.

    Each root is tried with ``<name>.parquet`` and then ``<name>``; only a
    missing path moves on to the next candidate, any other error is raised.
    Names that are absolute or climb out of the root are refused.
    """
    if not name or name.startswith("/") or ".." in name.replace("\\", "/").split("/"):
        raise ValueError(f"invalid dataset name: {name!r}")
    for root in roots:
        for cand in (f"{name}.parquet", name):
            path = root.rstrip("/") + "/" + cand
            try:
                spark.read.parquet(path).schema
                return path
            except AnalysisException as e:
                if "PATH_NOT_FOUND" in (e.getCondition() or "") or "Path does not exist" in str(e):
                    continue
                raise
    raise DatasetNotFound(f"dataset {name!r} not found under {roots}")


def read_dataset(spark: SparkSession, name: str, roots: list[str]) -> DataFrame:
    path = resolve_dataset(spark, name, roots)
    log.info("reading dataset %s from %s", name, path)
    return read_bars(spark, path)


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")
