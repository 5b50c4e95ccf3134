"""Session helpers: lineage cuts and partition sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint when a shared checkpoint folder is set.

    Multi-pass operators read their input more than once; a checkpoint makes
    each later pass read the written result instead of recomputing it, and a
    lost executor then re-reads files rather than replaying the whole plan.
    Without a checkpoint folder the plan is simply recomputed.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def pin(df: DataFrame) -> DataFrame:
    """Fix a layout that later passes must see identically.

    Operators that number rows by their place in a range-partitioned layout
    read that layout twice (counts and rows); both reads must come from one
    partitioning. A reliable checkpoint does that and cuts lineage. Without a
    checkpoint folder the layout is cached: lost blocks are rebuilt from the
    same shuffle, so they land in the same partitions.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
