"""No-show prediction for virtual registrations, with Spark ML.

A person who registered for an online session is a no-show if none of their rows for it has a
login or logout time. The model learns from what was known before the session began: whether the
reminder was opened, and how many of the person's earlier sign-ups ended in a login.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import session_key
from podium.operators.keys import materialise
from podium.schemas import VIRTUAL
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_feed, batch_first_arrival

FEATURES = ("reminder_opened", "reminder_untracked", "earlier_signups", "login_odds")
TRAINING_SHARE = 0.8


def registrations(virtual: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per person and online session: ``no_show``, and when its first batch arrived."""
    rows = virtual.where("registration_no is not null and session_title is not null")
    came = F.col("login_time").isNotNull() | F.col("logout_time").isNotNull()
    return (
        rows.groupBy("registration_no", session_key().alias("session_key"), "batch_id")
        .agg(F.max(came).alias("came"))
        .join(arrivals, "batch_id")
        .groupBy("registration_no", "session_key")
        .agg((~F.max("came")).alias("no_show"), F.min("arrived_at").alias("arrived_at"))
    )


def known_before(signups: DataFrame) -> DataFrame:
    """Features of each person and session from the latest sign-up."""
    latest = signups.groupBy("registration_no", session_key().alias("session_key")).agg(
        F.max(F.struct("signed_up_at", "earlier_signups", "earlier_logins", "reminder_opened")).alias("s")
    )
    logins = F.coalesce("s.earlier_logins", F.lit(0))
    missed = F.greatest(F.coalesce("s.earlier_signups", F.lit(0)) - logins, F.lit(0))
    return latest.select(
        "registration_no",
        "session_key",
        F.coalesce(F.col("s.reminder_opened").cast("double"), F.lit(0.0)).alias("reminder_opened"),
        F.col("s.reminder_opened").isNull().cast("double").alias("reminder_untracked"),
        F.log1p(logins + missed).alias("earlier_signups"),
        F.log((logins + 1) / (missed + 1)).alias("login_odds"),
    )


def predict_no_shows(people: DataFrame, known: DataFrame) -> DataFrame:
    """``people`` with ``held_out`` and ``probability``, the chance that the person won't log in.

    The model learns from the registrations that arrived first and is to be judged by the later,
    held-out ones. If all arrived at once, a fifth of the people is held out. People without a
    sign-up count as having no history. An empty table gives an empty result.
    """
    rows = people.join(known, ["registration_no", "session_key"], "left").fillna(0.0, list(FEATURES))
    rows = materialise(rows)
    first, cut, last = rows.agg(
        F.min("arrived_at"), F.percentile_approx("arrived_at", TRAINING_SHARE), F.max("arrived_at")
    ).first()
    if first is None:
        return rows.select(*people.columns, F.lit(False).alias("held_out"), F.lit(0.0).alias("probability"))
    if first == last:
        held_out = F.pmod(F.xxhash64("registration_no"), F.lit(5)) == 0
    else:
        held_out = F.col("arrived_at") > F.lit(cut) if cut < last else F.col("arrived_at") == F.lit(last)
    rows = rows.withColumn("held_out", held_out)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(rows.where(~F.col("held_out")).withColumn("label", F.col("no_show").cast("double"))).stages[-1]
    # The fitted weights are plain numbers, so scoring needs no model object in the tasks. After people
    # of one kind only, the intercept is infinite and the chance 0 or 1.
    weighted = [F.lit(float(w)) * F.col(f) for f, w in zip(FEATURES, model.coefficients, strict=True)]
    odds = reduce(add, weighted, F.lit(float(model.intercept)))
    return rows.select(*people.columns, "held_out", (1 / (1 + F.exp(-odds))).alias("probability"))


def no_show_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each virtual registration to end as a no-show, beside what happened."""
    inp = Inputs(spark, root)
    people = registrations(admitted_feed(inp, VIRTUAL), batch_first_arrival(inp.landing))
    return predict_no_shows(people, known_before(inp.table("session_signup"))).drop("arrived_at")
