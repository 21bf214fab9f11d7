"""Layer tables on parquet: appends, schema evolution and increment scans.

Tables are folders of parquet files, partitioned by batch where they grow per
batch. Writes of one batch overwrite only that batch's partition, so a retried
write replaces what an interrupted one left behind instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from podium.operators.audit import processed_flag


def read_layer_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a layer table; a missing table is an error, never an empty result."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def scan_unprocessed(spark: SparkSession, path: str, flag: str = "is_processed") -> DataFrame:
    """Rows whose processed flag reads as false, the increment a later layer consumes.

    The flag may be stored as a boolean or as the strings 'true'/'false'; NULL and
    unreadable flags are excluded.
    """
    df = read_layer_table(spark, path)
    return df.where(processed_flag(flag) == F.lit(False))


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows by column name, creating the table on first write."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite makes a per-batch write idempotent: rerunning a
    batch rewrites its folder rather than appending a second copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, in any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def replace_batches(df: DataFrame, path: str, batches: Collection[int], gathered: bool = False) -> None:
    """Make ``df`` the whole content of ``batches`` in a table partitioned by batch_id.

    A batch that had rows and has none now is left with an empty partition. ``df`` may read the
    table itself, as Spark replaces a partition only once all of its new rows are written.

    The rows of a batch are brought together first, or every task would write a file of its own to
    each batch. Spark still splits a batch that is large. Rows that come ``gathered``, straight from a
    table of the same batches, are written as they are.
    """
    places = {b: f"{path.rstrip('/')}/batch_id={b}" for b in batches}
    # Only a batch that is stored already can be left with rows that it no longer has.
    old = {b for b in batches if path_exists(df.sparkSession, places[b])} if path_exists(df.sparkSession, path) else set()
    rows = df if gathered else df.hint("rebalance", F.col("batch_id"))
    if not old:
        overwrite_partitions(rows, path, "batch_id")
        return
    seen = Observation()
    overwrite_partitions(rows.observe(seen, F.collect_set("batch_id").alias("batches")), path, "batch_id")
    for batch in sorted(old - set(seen.get.get("batches") or [])):
        df.drop("batch_id").limit(0).write.mode("overwrite").parquet(places[batch])


def run_together(writes: Iterable[Callable[[], None]], at_once: int = 6) -> None:
    """Run independent writes side by side, so that small tables don't wait for one another."""
    with ThreadPoolExecutor(at_once) as pool:
        for write in [pool.submit(w) for w in writes]:
            write.result()


def append_evolving(df: DataFrame, path: str) -> None:
    """Append rows that may carry new columns; readers merge the schemas by name."""
    df.write.mode("append").parquet(path)


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files differ in columns: matched by name, absent as NULL."""
    return read_layer_table(spark, path, merge_schema=True)
