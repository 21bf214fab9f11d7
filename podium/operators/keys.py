"""Surrogate keys: dense, distributed and independent of partitioning.

A global ``row_number()`` window runs in one task, and
``monotonically_increasing_id`` alone depends on how rows are split. Instead rows
are range-sorted, stored in files (so their places are fixed), counted per file, and
numbered as file offset plus position.
Every step runs in parallel; only one row per file reaches the offsets.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return configured


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into ``spark.checkpoint.dir``."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as a Parquet table in the checkpoint folder, read back.

    Like ``materialise``, this fixes the rows and cuts the lineage. The files take a fraction of the
    space, readers open only the columns they use, and Spark knows the size: it sends a small table to
    the rows it is joined to instead of shuffling them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def index_rows(df: DataFrame, name: str, start: int | Column = 1) -> DataFrame:
    """Add ``name``: consecutive integers from ``start`` in the frame's row order.

    The frame is stored first, so the numbering is stable if tasks are retried. Order is
    partition order, then position inside the partition.
    """
    file, pos = "__file", "__pos"
    with_pos = stored(df).select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(pos))
    sizes = with_pos.groupBy(file).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, whose number the file's name begins with: a tiny frame, so a
    # single-partition window is fine.
    offsets = sizes.select(
        file,
        (F.sum("__n").over(Window.orderBy(F.regexp_extract(file, r"(\d+)", 1).cast("long"), file)) - F.col("__n")).alias("__off"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        with_pos.join(F.broadcast(offsets), file)
        .withColumn(name, (start_col + F.col("__off") + F.col(pos)).cast("long"))
        .drop(file, pos, "__off")
    )


def number_rows(
    df: DataFrame, order: Sequence[str | Column], name: str, start: int | Column = 1
) -> DataFrame:
    """Add ``name`` = ``start`` + rank of the row in ``order`` (ties in any order).

    Equivalent to ``start - 1 + row_number() OVER (ORDER BY order)`` but computed
    with a distributed range sort instead of a single-task window.
    """
    return index_rows(df.orderBy(*order), name, start)


# Buckets of the hash-partitioned numbering; each bucket is numbered by one task,
# so this bounds neither correctness nor scale, only how the work is split.
ID_BUCKETS = 512


def dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    bucket_by: Sequence[str] | None = None,
    buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Add ``name``: distinct consecutive integers from ``start``, deterministically.

    Rows are spread over ``buckets`` by a hash of ``bucket_by`` (default: the
    ``order`` columns), numbered inside each bucket by ``order`` with a window
    partitioned by bucket, and shifted by the sizes of the buckets before them.
    The result depends only on the rows, never on partitioning or task timing, so
    a recomputed task yields the same ids and no checkpoint is needed. Only the
    per-bucket sizes (at most ``buckets`` rows) are broadcast.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    hash_cols = [F.col(c) for c in bucket_by] if bucket_by else cols
    bucket = F.pmod(F.xxhash64(*hash_cols), F.lit(buckets))
    tagged = df.withColumn("__b", bucket)
    ranked = tagged.withColumn("__rn", F.row_number().over(Window.partitionBy("__b").orderBy(*cols)))
    sizes = tagged.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__b", (F.sum("__n").over(Window.orderBy("__b")) - F.col("__n")).alias("__off")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranked.join(F.broadcast(offsets), "__b")
        .withColumn(name, (start_col + F.col("__off") + F.col("__rn") - 1).cast("long"))
        .drop("__b", "__rn", "__off")
    )
