"""Column helpers shared by the indicators and the data-quality checks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def no_nan(c: Column) -> Column:
    """NaN counts as missing: turn it into NULL."""
    return F.when(~F.isnan(c), c)


def as_number(df: DataFrame, name: str) -> Column:
    """Working copy of an input column: double, with NaN as NULL."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, INTEGRAL):
        return col.cast("double")
    return no_nan(col.cast("double"))


def is_integral(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, INTEGRAL)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL instead of an error or infinity on a zero divisor."""
    return F.try_divide(num, den)


def null_double() -> Column:
    return F.lit(None).cast("double")


@contextmanager
def faults_as_null(spark: SparkSession) -> Iterator[None]:
    """Expressions added to a DataFrame in here give NULL on rows where they fail.

    An expression keeps the error mode of the moment at which it is added. So a
    division by zero on one series doesn't end a job that computes thousands,
    and the rest of the session keeps its own mode.
    """
    mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", mode)
