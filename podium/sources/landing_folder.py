"""A folder of landed CSV files, offered to a load like the parsed input tables.

Each file lies at ``<anything>/batch=<number>/<feed>.csv`` below the folder. Size, time and
first line of the files form the listing that the landing gate judges.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.schemas import FEEDS, FILE_NAME, Feed
from podium.sources.csv_feed import read_feed_csv

_PLACE = r"/batch=(\d{1,19})/([^/]+)\.csv$"


class LandingFolder:
    """The files below ``root``, without those of the batches in ``loaded``."""

    def __init__(self, spark: SparkSession, root: str, loaded: Collection[int] = ()):
        self.spark = spark
        self.root = root
        self.loaded = sorted(loaded)

    def _files(self, kind: str) -> DataFrame:
        """Rows of a reader with the place of their file; loaded and unknown files are left out."""
        path = F.col("_metadata.file_path")
        found = (
            self.spark.read.format(kind)
            .option("recursiveFileLookup", True)
            .load(self.root)
            .withColumns({
                "file_path": path,
                "batch_id": F.regexp_extract(path, _PLACE, 1).try_cast("long"),
                "feed": F.regexp_extract(path, _PLACE, 2),
            })
        )
        return found.where(F.col("feed").isin([f.name for f in FEEDS]) & ~F.col("batch_id").isin(self.loaded))

    @property
    def files(self) -> DataFrame:
        """Path, batch, feed, size and time of each file, none of which is opened."""
        return self._files("binaryFile").select(
            "file_path", "batch_id", "feed",
            F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
        )

    @cached_property
    def landing(self) -> DataFrame:
        """One row per file: path, batch, feed, size, time and first line.

        Row numbers rise within a partition, and a file's start is read by one task, so the
        lowest number marks its first line. The listing is small and is stored, as every step of
        a load asks for it.
        """
        starts = self._files("text").where(F.col("_metadata.file_block_start") == 0)
        first = (
            starts.select("file_path", "value", F.monotonically_increasing_id().alias("at"))
            .groupBy("file_path").agg(F.min_by("value", "at").alias("header_line"))
        )
        return self.files.join(first, "file_path", "left").checkpoint()

    def feed(self, feed: Feed, batches: Collection[int] | None = None) -> DataFrame:
        """Rows of one feed; with ``batches``, only the files of those are opened."""
        rows = read_feed_csv(self.spark, self.root, feed.schema, file=f"{feed.name}.csv")
        if batches is None:
            return rows
        return rows.where(F.regexp_extract(FILE_NAME, _PLACE, 1).try_cast("long").isin(list(batches)))
