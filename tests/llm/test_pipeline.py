"""The corpus pipeline on a small data folder."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_run_packs_documents(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.where(F.octet_length("ids") == 0).count() == 0
    ids = packed.select(F.explode("pieces.doc_id")).distinct().count()
    assert 0 < ids <= spark.read.parquet(f"{small}/documents.parquet").count()


def test_every_group_keeps_a_document_without_unique_ids(spark):
    one, two, three, four = ("".join(f"{w}{i} " for i in range(60)) for w in ("red", "blue", "green", "grey"))
    rows = [(None, one), (None, one), (None, two), (5, three), (5, four), (5, four), (3, four), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, one), (0, two), (5, three), (3, four)])


def test_documents_without_ids_or_languages_stay(spark):
    rows = [(None, f"{'red blue' if i % 2 else 'rouge bleu'} {i} " * 9, "en" if i % 2 else "fr") for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, "12 + 3", "en"), (None, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 60
    assert corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == 60
