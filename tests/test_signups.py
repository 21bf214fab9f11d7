"""Jobs that use sign-ups: clashes of the agenda and the chance of a no-show."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from podium.plans.agenda import AGENDA_CLASHES_SQL, agenda_clashes
from podium.plans.predict import FEATURES, no_show_predictor, predict_no_shows
from tests.compare import assert_same


def test_clashes_equal_the_statement(spark, data_root, odd):
    for folder in (os.path.join(data_root, "sf0.01"), odd):
        assert assert_same(agenda_clashes(spark, folder), folder, AGENDA_CLASHES_SQL) > 0


def test_no_shows_are_told_apart_in_later_batches(spark, data_root):
    found = no_show_predictor(spark, os.path.join(data_root, "sf0.01")).cache()
    assert found.count() == found.select("registration_no", "session_key").distinct().count()
    later = found.where("held_out").withColumn("label", F.col("no_show").cast("double"))
    assert 0 < later.count() < found.count()  # a few large batches: the last holds over half of the rows
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(later)
    assert area > 0.65
    expected, happened = later.agg(F.avg("probability"), F.avg("label")).first()
    assert abs(expected - happened) < 0.05


def test_one_arrival_one_outcome_or_no_rows(spark):
    rows = [(f"R{i}", "talk", False, dt.datetime(2024, 5, 1)) for i in range(40)]
    people = spark.createDataFrame(rows, "registration_no string, session_key string, no_show boolean, arrived_at timestamp")
    known = people.limit(0).select("registration_no", "session_key", *(F.lit(0.0).alias(f) for f in FEATURES))
    found = predict_no_shows(people, known).collect()
    assert len(found) == 40 and 0 < sum(r.held_out for r in found) < 40
    assert all(r.probability < 0.01 for r in found)
    assert predict_no_shows(people.limit(0), known).count() == 0


def test_scoring_takes_only_numbers_into_the_tasks(spark):
    rows = [(f"R{i}", "talk", i % 3 == 0, dt.datetime(2024, 5, 1 + i % 9)) for i in range(90)]
    people = spark.createDataFrame(rows, "registration_no string, session_key string, no_show boolean, arrived_at timestamp")
    known = people.select("registration_no", "session_key", *(F.col("no_show").cast("double").alias(f) for f in FEATURES))
    found = predict_no_shows(people, known)
    assert "UDF" not in found._jdf.queryExecution().toString()
    assert all((r.probability > 0.5) == r.no_show for r in found.collect())
