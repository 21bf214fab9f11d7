"""Data-quality expectations evaluated as Spark aggregates.

A suite is a list of rules over one table; all rules of a suite are evaluated in
a single aggregation (one scan), and the per-rule results are unpivoted into
rows of (table, rule, column, element_count, unexpected_count, success).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    kind: str  # 'not_null' or 'in_set'
    column: str
    values: tuple = field(default=())

    def counts(self) -> tuple[Column, Column]:
        """(element_count, unexpected_count) aggregate expressions."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return F.count(F.lit(1)), F.count_if(c.isNull())
        if self.kind == "in_set":
            # NULLs are skipped: they are neither elements nor unexpected.
            return F.count(c), F.count_if(c.isNotNull() & ~c.isin(*self.values))
        raise ValueError(f"unknown rule {self.kind}")


def expect_not_null(column: str) -> Rule:
    return Rule("not_null", column)


def expect_in_set(column: str, values: Sequence) -> Rule:
    return Rule("in_set", column, tuple(values))


def validate_suite(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule of one table in one aggregation; one row per rule."""
    aggs = []
    for i, r in enumerate(rules):
        n, bad = r.counts()
        aggs += [n.alias(f"n{i}"), bad.alias(f"u{i}")]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.kind).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("element_count"),
                F.col(f"u{i}").cast("long").alias("unexpected_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return (
        wide.select(F.inline(entries))
        .select(F.lit(table).alias("table_name"), "*")
        .withColumn("success", F.col("unexpected_count") == 0)
    )


def validate_checkpoint(suites: dict[str, tuple[DataFrame, Sequence[Rule]]]) -> DataFrame:
    """Run several suites; one report of all their rules."""
    reports = [validate_suite(df, name, rules) for name, (df, rules) in suites.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
