"""Dimensions kept as versions: one row per business key and batch, with a stable id.

Parquet tables cannot be updated in place. A merge therefore stores what each batch said about
a key, and the current row follows from the newest batch that holds it. Batches may come in any
order or be loaded again: only their own versions are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.keys import dense_ids


def batch_versions(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per key and batch: its greatest attribute tuple, NULLs lowest."""
    if not attrs:
        return rows.select(*keys, "batch_id").distinct()
    found = rows.groupBy(*keys, "batch_id").agg(F.max(F.struct(*attrs)).alias("__v"))
    return found.select(*keys, "__v.*", "batch_id")


def latest_versions(
    versions: DataFrame, keys: Sequence[str], attrs: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """The current row of every key: attributes of its newest batch, and its first and last batch.

    An attribute that is NULL in the newest batch is NULL, as an update would leave it. Columns in
    ``first`` keep the value of the first batch.
    """
    agg = versions.groupBy(*keys).agg(
        F.min(F.struct("batch_id", *first)).alias("__first"), F.max(F.struct("batch_id", *attrs)).alias("__last")
    )
    return agg.select(
        *keys,
        *[F.col(f"__last.{a}").alias(a) for a in attrs],
        *[F.col(f"__first.{a}").alias(a) for a in first],
        F.col("__first.batch_id").alias("first_batch_id"),
        F.col("__last.batch_id").alias("last_batch_id"),
    )


def with_ids(
    versions: DataFrame, known: DataFrame | None, keys: Sequence[str], id_col: str, top: int = 0
) -> DataFrame:
    """``versions`` with the id of each key: that in ``known``, else a new one above ``top``.

    New ids follow from the keys alone (``dense_ids``), so a repeated task gives the same ones.
    """
    found = versions.groupBy(*keys).agg(F.min("batch_id").alias("__first"))
    if known is None:
        ids = dense_ids(found, ["__first", *keys], id_col, top + 1, bucket_by=keys)
    else:
        old = known.groupBy(*keys).agg(F.min(id_col).alias(id_col))
        kept = found.join(old, list(keys)).select(*keys, id_col)
        fresh = found.join(old, list(keys), "left_anti")
        fresh = dense_ids(fresh, ["__first", *keys], id_col, top + 1, bucket_by=keys)
        ids = kept.unionByName(fresh.select(*keys, id_col))
    return versions.join(ids.select(*keys, id_col), list(keys))
