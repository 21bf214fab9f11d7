"""Replacing batches of stored tables."""

import glob

from podium.sources.tables import replace_batches


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema("a string, batch_id long").parquet(path).collect())


def test_replaced_batches_hold_the_new_rows_only(spark, tmp_path):
    path = f"{tmp_path}/t"
    replace_batches(spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "a string, batch_id long"), path, [1, 2, 3])
    replace_batches(spark.createDataFrame([("new", 1), ("w", 4)], "a string, batch_id long"), path, [1, 2, 4])
    assert _rows(spark, path) == [("new", 1), ("w", 4), ("z", 3)]


def test_gathered_rows_stay_in_their_files(spark, tmp_path):
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    rows = spark.range(1000).selectExpr("cast(id as string) as a", "id % 5 as batch_id").repartition(7)
    replace_batches(rows, first, range(5))
    stored = spark.read.schema("a string, batch_id long").parquet(first)
    replace_batches(stored, second, range(5), gathered=True)
    assert _rows(spark, second) == _rows(spark, first)
    assert len(glob.glob(f"{second}/*/*.parquet")) == len(glob.glob(f"{first}/*/*.parquet"))
