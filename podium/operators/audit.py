"""Audit columns of the raw and refined layers, and the processed flag.

Every layer table carries who created a row and when, who last modified it and
when, and whether the next layer has consumed it. Values come from a RunContext
fixed once per run, so a retried run stamps the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.context import RunContext
from podium.schemas import FILE_NAME

AUDIT_COLUMNS = (
    FILE_NAME, "create_user", "create_date", "modified_user", "modified_date", "is_processed",
)


def add_audit(df: DataFrame, ctx: RunContext, file_name: Column | None = None) -> DataFrame:
    """Append the six raw-layer audit columns.

    ``file_name`` defaults to the frame's own file_name column when it has one,
    else to the path of the file each row was scanned from (NULL for rows that do
    not come from a file). The row is created by the context's user on its date,
    is not yet modified, and is not processed.
    """
    if file_name is None:
        file_name = F.col(FILE_NAME) if FILE_NAME in df.columns else F.input_file_name()
        file_name = F.nullif(file_name, F.lit(""))
    return df.withColumns(
        {
            FILE_NAME: file_name.cast("string"),
            "create_user": ctx.user_col(),
            "create_date": ctx.date_col(),
            "modified_user": F.lit(None).cast("string"),
            "modified_date": F.lit(None).cast("date"),
            "is_processed": F.lit(False),
        }
    )


def restamp_audit(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Reset the audit columns, except file_name, as rows enter the next layer."""
    return df.withColumns(
        {
            "create_user": ctx.user_col(),
            "create_date": ctx.date_col(),
            "modified_user": F.lit(None).cast("string"),
            "modified_date": F.lit(None).cast("date"),
            "is_processed": F.lit(False),
        }
    )


def processed_flag(col: str = "is_processed") -> Column:
    """The processed flag read as a boolean; strings 'true'/'false' are accepted.

    Anything else (NULL or unreadable) reads as NULL, so it is neither processed
    nor unprocessed.
    """
    return F.col(col).cast("string").try_cast("boolean")


def mark_processed(
    df: DataFrame, ctx: RunContext, consumed: Column | None = None
) -> DataFrame:
    """Flag consumed rows as processed, stamping modifier and date.

    ``consumed`` selects the rows a layer read (default: every unprocessed row);
    only those change. Other rows and columns are returned unchanged.
    """
    hit = consumed if consumed is not None else (processed_flag() == F.lit(False))
    hit = F.coalesce(hit, F.lit(False))
    return df.withColumns(
        {
            "is_processed": F.when(hit, F.lit(True)).otherwise(F.col("is_processed").cast("boolean")),
            "modified_user": F.when(hit, ctx.user_col()).otherwise(F.col("modified_user")),
            "modified_date": F.when(hit, ctx.date_col()).otherwise(F.col("modified_date")),
        }
    )
