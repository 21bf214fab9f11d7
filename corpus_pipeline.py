"""A corpus pipeline: raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet, and returns a
DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import language, line_quality, packing, secret_scan, simhash
from podium.llm.common import scratch_path

MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the model tells; texts without letters go.

    Documents without an id are told apart by text. Where no document has a language there is
    nothing to learn, and every text with a letter stays.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    model = language.fit_languages(docs.where(~language.held_out(key)))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select("*", language.predict_language(F.col("text"), model).alias("__found"))
    sure = (F.col("__found.lang_pred") != language.UNKNOWN) & (F.col("__found.score") >= MIN_LANGUAGE_SCORE)
    return found.where(sure).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines common to their source."""
    judged = line_quality.judge_documents(docs).where("quality.kept")
    text = line_quality.without_lines(F.col("source"), F.col("text"), F.col("quality.removed_keys"))
    return judged.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, as ids may be null or name several texts.
    """
    keys = [F.xxhash64("doc_id", "text").alias("__k1"), F.xxhash64(F.lit(1), "text", "doc_id").alias("__k2")]
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys)
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.__k1", "doc_id.__k2").distinct()
    kept = docs.select("*", *keys).join(first, ["__k1", "__k2"], "left_semi")
    return kept.dropDuplicates(["__k1", "__k2"]).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    text = secret_scan.masked(F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: their token ids and the documents these come from."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
