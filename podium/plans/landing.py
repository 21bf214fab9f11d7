"""Landing-gate reports over the file listing of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.sources import landing as gate_ops
from podium.sources.inputs import Inputs


def landing_probe(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file: readable or not, and the header names it carries."""
    return gate_ops.probe(Inputs(spark, root).landing)


def header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each readable file's header against its feed's declared columns."""
    return gate_ops.header_check(Inputs(spark, root).landing)


def landing_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: admitted when all five feeds are present, readable and valid."""
    return gate_ops.gate(Inputs(spark, root).landing)


def admitted_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files of admitted batches: the only files a load may read."""
    return gate_ops.admitted_files(Inputs(spark, root).landing)
