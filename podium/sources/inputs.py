"""Access to the input tables of one data folder.

The landing listing (``landing_file``) and the five parsed feed tables are plain
parquet tables named ``<folder>/<table>.parquet``. Reads are lazy, so filters and
projections applied later reach the parquet scan.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from podium.schemas import EVENT, INPERSON, POLL, SESSION, VIRTUAL, Feed


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazily opened input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def feed(self, feed: Feed, batches: Collection[int] | None = None) -> DataFrame:
        """The whole table of a feed; rows carry no batch, so ``batches`` can't narrow it."""
        return self.table(feed.table)

    @cached_property
    def landing(self) -> DataFrame:
        return self.table("landing_file")

    @property
    def events(self) -> DataFrame:
        return self.feed(EVENT)

    @property
    def sessions(self) -> DataFrame:
        return self.feed(SESSION)

    @property
    def inperson(self) -> DataFrame:
        return self.feed(INPERSON)

    @property
    def virtual(self) -> DataFrame:
        return self.feed(VIRTUAL)

    @property
    def polls(self) -> DataFrame:
        return self.feed(POLL)
