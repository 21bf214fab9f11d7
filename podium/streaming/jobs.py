"""Structured Streaming jobs over arriving landing files.

Every query keeps its progress in a checkpoint location, so a stopped query
resumes where it left off, and writes each micro-batch idempotently (a
micro-batch replayed after a failure overwrites its own output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import session_key
from podium.functions.times import time_of_day_seconds
from podium.plans.layers import layer_schemas
from podium.plans.loads import IncrementalLoad, Warehouse
from podium.plans.refined import refine_events, refine_sessions
from podium.plans.trusted import Refined, Stored, TrustedModel, current_rows
from podium.schemas import EVENT, SESSION, Feed
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_feed, admitted_files, gate
from podium.sources.tables import overwrite_partitions, replace_batches


def _run(query, until_done: bool = True) -> None:
    """Process everything available now, then stop (a batch-sized run of the stream)."""
    if until_done:
        query.awaitTermination()


def _admitted(landing: DataFrame) -> DataFrame:
    return admitted_files(landing).select(F.col("file_path").alias("file_name"), "batch_id")


# ---------------------------------------------------------------- poll counts


def poll_counts_stream(polls: DataFrame, landing: DataFrame) -> DataFrame:
    """Running answers and last batch per (question, session key) of a poll stream."""
    rows = polls.join(_admitted(landing), "file_name")
    rows = rows.where(F.col("poll_question").isNotNull() & F.col("session_title").isNotNull())
    return rows.groupBy("poll_question", session_key().alias("session_key")).agg(
        F.count(F.lit(1)).alias("answers"), F.max("batch_id").alias("last_batch_id")
    )


def run_poll_counts(polls: DataFrame, landing: DataFrame, output: str, checkpoint: str) -> None:
    """Keep the full running counts in ``output``, replaced at every micro-batch."""

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    q = (
        poll_counts_stream(polls, landing)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


# ---------------------------------------------------------------- peak viewers


def viewer_deltas_stream(virtual: DataFrame, landing: DataFrame) -> DataFrame:
    """Per session key and second of day: net viewers joining (+1 in, -1 out)."""
    rows = virtual.join(_admitted(landing), "file_name")
    rows = rows.select(
        session_key().alias("session_key"),
        time_of_day_seconds("login_time").alias("t_in"),
        time_of_day_seconds("logout_time").alias("t_out"),
    ).where(
        F.col("session_key").isNotNull()
        & F.col("t_in").isNotNull()
        & F.col("t_out").isNotNull()
        & (F.col("t_out") >= F.col("t_in"))
    )
    edges = F.explode(
        F.array(
            F.struct(F.col("t_in").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("t_out").alias("t"), F.lit(-1).alias("d")),
        )
    )
    return (
        rows.select("session_key", edges.alias("e"))
        .groupBy("session_key", F.col("e.t").alias("t"))
        .agg(F.sum("e.d").alias("delta"))
    )


def peak_from_deltas(deltas: DataFrame) -> DataFrame:
    """Greatest number of overlapping half-open intervals and its earliest start.

    A sweep over the per-second net changes of one session; the window runs over
    distinct seconds of a day per session, not over viewer rows.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("session_key").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.withColumn("live", F.sum("delta").over(w))
    best = running.groupBy("session_key").agg(
        F.max(F.struct(F.col("live"), (-F.col("t")).alias("neg_t"))).alias("b")
    )
    return best.select(
        "session_key",
        F.col("b.live").cast("long").alias("peak_viewers"),
        (-F.col("b.neg_t") / 60.0).alias("peak_minute"),
    )


def run_peak_viewers(virtual: DataFrame, landing: DataFrame, output: str, checkpoint: str) -> None:
    def write(batch: DataFrame, _epoch: int) -> None:
        peak_from_deltas(batch).write.mode("overwrite").parquet(output)

    q = (
        viewer_deltas_stream(virtual, landing)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


# ---------------------------------------------------------------- raw ingest and upserts


def complete_batches(arrived: DataFrame) -> DataFrame:
    """Batches whose five feed files have all arrived with valid headers."""
    return gate(arrived).where("admitted").select("batch_id")


def run_raw_ingest(
    spark: SparkSession, arrivals: DataFrame, inputs_root: str, warehouse: str, checkpoint: str,
    on_batches=None,
) -> None:
    """Load each landing batch into the raw layer as soon as it is complete.

    ``arrivals`` streams listing rows of arriving files. Arrived files are kept
    in the warehouse ledger; at every micro-batch the batches that became
    complete and valid are loaded (idempotent per batch) and marked done.
    ``on_batches`` is called with the newly loaded batch ids, in order.
    """
    load = IncrementalLoad(spark, inputs_root, warehouse)
    wh = Warehouse(spark, warehouse)

    def step(batch: DataFrame, epoch: int) -> None:
        overwrite_partitions(batch.withColumn("epoch", F.lit(epoch)), wh.path("ledger", "arrived"), "epoch")
        arrived = spark.read.parquet(wh.path("ledger", "arrived")).drop("epoch")
        ready = [r.batch_id for r in complete_batches(arrived).collect()]
        done = set(wh.completed_batches("raw"))
        new = [b for b in ready if b not in done]
        order = (
            arrived.where(F.col("batch_id").isin(new))
            .groupBy("batch_id")
            .agg(F.max(F.struct("modified_at", "file_path")).alias("last"))
            .orderBy("last", "batch_id")
            .collect()
        )
        completed = [row.batch_id for row in order]
        if completed:
            load.load_raw(completed)
            if on_batches:
                on_batches(completed)
            load.complete("raw", completed)

    q = (
        arrivals.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


class SessionUpsert:
    """Merges each completed batch's sessions into the session dimension, in order of completion.

    Called with the ids of the batches that completed, in order. What every batch says about events and sessions
    is kept in the warehouse under its place in that order, so a restarted stream goes on from
    the last merge.
    """

    DIMENSIONS = {"event_dim": "event_id", "session_dim": "session_id"}

    def __init__(self, spark: SparkSession, inputs_root: str, warehouse: str):
        self.inputs = Inputs(spark, inputs_root)
        self.wh = Warehouse(spark, warehouse)
        self.schemas = layer_schemas()

    def _stored(self, name: str) -> DataFrame:
        return self.wh.read("stream", name, schema=self.schemas["trusted", name])

    def __call__(self, batches: list[int]) -> None:
        stored = {d: self._stored(d) for d in self.DIMENSIONS}
        tops = {d: stored[d].agg(F.max("batch_id"), F.max(key)).first() for d, key in self.DIMENSIONS.items()}
        first = 1 + max(top[0] or 0 for top in tops.values())
        order = self.wh.spark.createDataFrame([(b, first + i) for i, b in enumerate(batches)], "batch_id long, place long")

        def rows(feed: Feed) -> DataFrame:
            own = admitted_feed(self.inputs, feed).join(F.broadcast(order), "batch_id")
            return own.withColumn("batch_id", F.col("place")).drop("place")

        events, sessions = refine_events(rows(EVENT))[0], refine_sessions(rows(SESSION))[0]
        ids = {d: top[1] or 0 for d, top in tops.items()}
        model = TrustedModel(Refined(events, sessions, None, None), Stored(stored, stored, ids))
        places = range(first, first + len(batches))
        for d, versions in (("event_dim", model.event_versions), ("session_dim", model.session_versions)):
            replace_batches(versions, self.wh.path("stream", d), places)

    def current(self) -> DataFrame:
        return current_rows("session_dim", self._stored("session_dim")).select(
            "session_title", "session_date", "event_name", "speakers", "supporter", "start_time", "end_time"
        )
