"""CSV feed files read by position with a fixed all-string schema.

Headers are skipped, not used: a feed's declared columns are applied by
position, extra fields are dropped and short rows padded with NULL. Quoted
fields may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.schemas import FILE_NAME


def read_feed_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    root: str | None = None,
    multiline: bool = True,
    file: str | None = None,
) -> DataFrame:
    """Read feed CSV files, adding file_name (path relative to ``root`` if given).

    ``multiline`` allows quoted line breaks; such files cannot be split, so many
    files per feed (one per landing batch) are what gives the read its parallelism.
    Turn it off for feeds known to be single-line, to split large files. With ``file``,
    ``paths`` are folders, searched at any depth for files of that name.
    """
    reader = spark.read.schema(schema)
    if file is not None:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", file)
    df = (
        reader
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    path = F.col("_metadata.file_path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^file:(//)?", "")
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return df.select(*schema.fieldNames(), path.alias(FILE_NAME))
