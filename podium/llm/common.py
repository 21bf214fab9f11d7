"""Helpers shared by the corpus operators."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.keys import checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, removed when Python exits."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"

    def remove() -> None:
        if spark.sparkContext._jsc is not None:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    atexit.register(remove)
    return path


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` stored as Parquet in the shared folder and read back.

    Cuts lineage like a checkpoint, and the files' size lets Spark choose between a
    broadcast and a shuffled join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_splits(df: DataFrame, key: str, parts: int) -> list:
    """At most ``parts - 1`` ascending values of ``key`` that cut the rows into similar shares."""
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(key, shares, 20 * parts)).first()[0]
    return sorted(set(found or []))


def range_part(key: str, splits: list) -> Column:
    """Number of the share that ``key`` falls in; null keys go first."""
    if not splits:
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, splits)), lambda s: s <= F.col(key))
    return F.when(F.col(key).isNull(), 0).otherwise(F.size(below))
