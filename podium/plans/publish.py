"""Quality checkpoint, publishing and table creation for the trusted layer."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from podium.context import RunContext
from podium.operators.keys import checkpoint_dir, materialise
from podium.operators.quality import expect_in_set, expect_not_null, validate_checkpoint
from podium.plans import trusted
from podium.plans.loads import IncrementalLoad
from podium.plans.layers import layer_schemas
from podium.schemas import ALLOWED_COUNTRIES, FILE_NAME

# The thirteen expectations over the three trusted dimensions.
SUITES = {
    "event_dim": (
        expect_not_null("event_name"),
        expect_not_null("start_date"),
        expect_not_null("end_date"),
        expect_not_null("zipcode"),
        expect_in_set("country", ALLOWED_COUNTRIES),
    ),
    "session_dim": (
        expect_not_null("session_title"),
        expect_not_null("start_time"),
        expect_not_null("end_time"),
    ),
    "registrant_dim": (
        expect_not_null("email_address"),
        expect_not_null("registration_no"),
        expect_not_null("event_name"),
        expect_not_null("event_id"),
        expect_not_null("state"),
    ),
}


def quality_report(dims: dict[str, DataFrame]) -> DataFrame:
    """One row per rule over the given dimension tables."""
    return validate_checkpoint({name: (dims[name], rules) for name, rules in SUITES.items()})


def store_results(report: DataFrame, path: str, ctx: RunContext) -> None:
    """Append a report, stamped with the run time, to the results table."""
    report.withColumn("run_at", ctx.ts_col()).write.mode("append").parquet(path)


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def run_quality_checkpoint(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """Run the thirteen expectations on the trusted dimensions and store the results.

    Returns this run's rows; ``results`` keeps those of all runs with their time.
    """
    model = trusted.model(spark, root)
    report = materialise(quality_report({n: model.table(n) for n in SUITES}))
    path = results or _scratch(spark, "quality-results")
    store_results(report, path, RunContext.now())
    return report


def publish(tables: dict[str, DataFrame], target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Overwrite the published copy of every given table.

    For a JDBC target pass ``fmt="jdbc"`` and connection options; ``dbtable`` is set
    per table.
    """
    for name, df in tables.items():
        w = df.write.format(fmt).mode("overwrite").options(**(options or {}))
        if fmt == "jdbc":
            w.option("dbtable", name).save()
        else:
            w.save(f"{target.rstrip('/')}/{name}")


def publish_trusted_tables(
    spark: SparkSession, root: str, warehouse: str | None = None, target: str | None = None
) -> DataFrame:
    """Publish the current rows of every trusted table; rows per published copy.

    The tables are those of ``warehouse``, which is only read, or else built from the
    feeds. ``target`` is the folder of the copies.
    """
    if warehouse:
        tables = IncrementalLoad(spark, root, warehouse).trusted_tables()
    else:
        model = trusted.model(spark, root)
        tables = {name: model.table(name) for name in trusted.TRUSTED_TABLES}
    target = target or _scratch(spark, "published")
    publish(tables, target)
    counts = [
        spark.read.parquet(f"{target}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in sorted(tables)
    ]
    return reduce(DataFrame.unionByName, counts)


# Comments attached to the columns of created tables.
COLUMN_COMMENTS = {
    FILE_NAME: "path of the landing file the row was read from",
    "batch_id": "landing batch the row arrived in",
    "create_user": "user of the run that created the row",
    "create_date": "run date that created the row",
    "modified_user": "user of the run that last changed the row",
    "modified_date": "run date that last changed the row",
    "is_processed": "true once the next layer has consumed the row",
    "first_batch_id": "batch in which the key first appeared",
    "last_batch_id": "latest batch that delivered the key",
}

def _commented(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, f.dataType, f.nullable, {"comment": COLUMN_COMMENTS[f.name]})
            if f.name in COLUMN_COMMENTS
            else f
            for f in schema.fields
        ]
    )


def create_layer_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Create the raw, refined and trusted databases and typed, commented tables.

    Creation is idempotent (``IF NOT EXISTS``): existing tables are left alone.
    ``root`` is not read; the tables are created empty under ``warehouse``.
    """
    wh = warehouse or _scratch(spark, "layers")
    created = []
    by_layer: dict[str, dict[str, StructType]] = {}
    for (layer, name), schema in layer_schemas().items():
        if layer != "rejects":
            by_layer.setdefault(layer, {})[name] = schema
    for layer, tables in by_layer.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{wh}/{layer}'")
        for name, schema in tables.items():
            full = f"{layer}.{name}"
            if not spark.catalog.tableExists(full):
                spark.catalog.createTable(
                    full, path=f"{wh}/{layer}/{name}", source="parquet", schema=_commented(schema),
                    description=f"{layer} layer table {name}",
                )
            created.append((layer, name, len(schema.fields)))
    return spark.createDataFrame(created, "database string, table_name string, columns int")
