"""Batch loads: landing -> raw -> refined -> trusted, idempotent and in any order.

Warehouse layout under one root folder (any Hadoop file system path):

    raw/<table>/batch_id=<b>/           five string tables with audit columns
    refined/<table>/batch_id=<b>/       four typed tables
    rejects/<table>/batch_id=<b>/       refused rows with their reasons
    trusted/<table>/batch_id=<b>/       bridges, facts and dimension versions
    ledger/files, ledger/batches        loaded file versions, batches held by each layer
    ledger/ids, ledger/erased           highest ids given, people to keep out

A dimension is stored as what each batch said about its keys; its current rows follow from the
newest batches (``trusted_tables``). A load thus writes only the partitions of its own batches.

A batch may arrive late, be delivered again in a corrected version, or lose the rows of erased
people. Newer batches that rely on such rows are then derived again as well. The ledger opens
a batch before its tables change and closes it after the last one is written, so a run that
stops at any point is finished by the next. Rows are "processed" once the next layer holds their
batch; the flag is derived when reading, so raw data isn't rewritten for it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.context import RunContext
from podium.operators.audit import add_audit, restamp_audit
from podium.operators.keys import checkpoint_dir, index_rows
from podium.operators.merge import latest_versions
from podium.plans import refined as refined_ops
from podium.plans.corrections import relying_batches
from podium.plans.layers import layer_schemas
from podium.plans.trusted import (
    DIMENSION_KEYS, DIMENSIONS, TRUSTED_TABLES, Refined, Stored, TrustedModel, trusted_row_counts, with_event_names,
)
from podium.schemas import FEEDS, FILE_NAME, INPERSON, POLL, SESSION, EVENT, VIRTUAL
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_files, admitted_rows, new_files
from podium.sources.landing_folder import LandingFolder
from podium.sources.tables import path_exists, replace_batches, run_together

RAW_TABLES = tuple(f.raw_table for f in FEEDS)
REFINED_TABLES = ("refined_event", "refined_session", "refined_registrant", "refined_poll")
ID_COLUMNS = {
    "refined_event": "event_id",
    "refined_session": "session_id",
    "refined_registrant": "attendee_id",
}
# Tables whose rows are those of one raw table, file by file.
GATHERED = {("refined", "refined_poll"), ("rejects", "refined_poll")}
# The column that names a person in each raw table that holds people.
PERSON_COLUMNS = {
    INPERSON.raw_table: "registration_no",
    VIRTUAL.raw_table: "registration_no",
    POLL.raw_table: "attendee_registration_no",
}

BATCH_LEDGER = (
    "layer string, batch_id long, seq long, held boolean, run_id string, completed_by string, completed_at timestamp"
)
FILE_LEDGER = "file_path string, size_bytes long, modified_at timestamp, loaded_at timestamp, batch_id long"


class Stop(Exception):
    """Raised by a stop hook to interrupt a load (used to rehearse recovery)."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def read(self, *parts: str, schema: StructType | str) -> DataFrame:
        """A table of the warehouse; a missing or empty one reads empty."""
        if path_exists(self.spark, self.path(*parts)):
            return self.spark.read.schema(schema).parquet(self.path(*parts))
        return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ ledger
    def completed(self, layer: str) -> DataFrame:
        """A row per batch that ``layer`` holds in full, by its latest entry in the ledger.

        ``first_by`` and ``first_at`` tell who loaded the batch first.
        """
        entry = F.struct("seq", "held", "completed_by", "completed_at")
        rows = self.read("ledger", "batches", schema=BATCH_LEDGER).where(F.col("layer") == layer)
        last = rows.groupBy("batch_id").agg(
            F.max(entry).alias("last"), F.min(F.when(F.col("held"), entry)).alias("first")
        )
        return last.where("last.held").select(
            "batch_id", "last.completed_by", "last.completed_at",
            F.col("first.completed_by").alias("first_by"), F.col("first.completed_at").alias("first_at"),
        )

    def completed_batches(self, layer: str) -> list[int]:
        """Ids of the batches that ``layer`` holds in full: one small value per batch."""
        return sorted(r.batch_id for r in self.completed(layer).select("batch_id").collect())

    def held(self, layer: str, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose batch ``layer`` holds in full."""
        return rows.join(self.completed(layer).select("batch_id"), "batch_id", "left_semi")

    def record(self, layers: Collection[str], batches: Collection[int], held: bool, run_id: str, ctx: RunContext) -> None:
        """Enter in the ledger that ``layers`` hold ``batches`` in full, or no longer do."""
        seq = 1 + (self.read("ledger", "batches", schema=BATCH_LEDGER).agg(F.max("seq")).first()[0] or 0)
        rows = [(layer, b, seq, held, run_id, ctx.user, ctx.run_ts) for layer in layers for b in batches]
        if rows:
            self.spark.createDataFrame(rows, BATCH_LEDGER).coalesce(1).write.mode("append").parquet(
                self.path("ledger", "batches")
            )


def _stamp(df: DataFrame, ctx: RunContext) -> DataFrame:
    return restamp_audit(df, ctx).drop("is_processed")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _person(column: str) -> Column:
    """A registration number as the list of erased people keeps it."""
    return F.sha2(F.col(column), 256).alias("person")


class IncrementalLoad:
    """Loads admitted landing batches through every layer of a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: str | Inputs | LandingFolder,
        warehouse_root: str,
        ctx: RunContext | None = None,
        stop: Callable[[str, int], None] | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, inputs) if isinstance(inputs, str) else inputs
        self.wh = Warehouse(spark, warehouse_root)
        self.ctx = ctx or RunContext.now()
        self.stop = stop or (lambda stage, batch: None)
        self.run_id = uuid.uuid4().hex
        self.schemas = layer_schemas()

    def _replace(self, frames: dict[tuple[str, str], DataFrame], batches: Collection[int]) -> None:
        """Make ``frames``, by layer and table, the content of ``batches``."""
        run_together([
            partial(replace_batches, df, self.wh.path(*place), batches, place in GATHERED) for place, df in frames.items()
        ])

    def table(self, layer: str, name: str, batches: Collection[int] | None = None) -> DataFrame:
        """A stored table, or its rows of ``batches`` (partition pruning)."""
        df = self.wh.read(layer, name, schema=self.schemas[layer, name])
        return df if batches is None else df.where(F.col("batch_id").isin(list(batches)))

    # ------------------------------------------------------------ planning
    def admitted_batches(self) -> list[int]:
        files = admitted_files(self.inputs.landing)
        return sorted(r.batch_id for r in files.select("batch_id").distinct().collect())

    def pending(self, layer: str, limit: int | None = None, newest_first: bool = False) -> list[int]:
        """Admitted batches that ``layer`` does not hold, at most the first ``limit``."""
        files = admitted_files(self.inputs.landing).select("batch_id").distinct()
        todo = files.join(self.wh.completed(layer), "batch_id", "left_anti")
        todo = todo.orderBy(F.desc("batch_id") if newest_first else "batch_id")
        return sorted(r.batch_id for r in (todo.limit(limit) if limit else todo).collect())

    def _set(self, batches: Collection[int], held: bool, *layers: str) -> None:
        self.wh.record(layers, batches, held, self.run_id, self.ctx)

    def complete(self, layer: str, batches: Collection[int]) -> None:
        """Record that ``layer`` holds ``batches``; written after the layer's tables."""
        self._set(batches, True, layer)

    def reopen(self, layer: str, batches: Collection[int]) -> None:
        """Record that ``layer`` no longer holds ``batches`` in full; written before its tables change."""
        self._set(batches, False, layer)

    def replace(self, layer: str, tables: dict[str, DataFrame], batches: Collection[int]) -> None:
        """Make ``tables``, by name, the content of ``batches`` in a layer."""
        self._replace({(layer, name): df for name, df in tables.items()}, batches)

    # ------------------------------------------------------------ corrections
    def _people(self) -> DataFrame:
        """Attendee rows of the refined layer, refused ones included."""
        columns = ["registration_no", "email_address", "session_title", "batch_id"]
        return _union([self.table(layer, "refined_registrant").select(*columns) for layer in ("refined", "rejects")])

    def relying(self, batches: Collection[int], people: DataFrame | None = None) -> list[int]:
        """Refined batches after the first of ``batches`` that rely on rows of these.

        With ``people``, only on those attendee rows.
        """
        held = self.wh.completed("refined").where(~F.col("batch_id").isin(list(batches)))
        if held.where(F.col("batch_id") > min(batches)).isEmpty():
            return []
        names = ("refined_event", "refined_session", "refined_poll")
        events, sessions, polls = (self.table("refined", n) for n in names)
        mine = F.col("batch_id").isin(list(batches)) & F.lit(people is None)
        changed = Refined(
            events.where(mine), sessions.where(mine), self._people().where(mine) if people is None else people, polls
        )
        others = Refined(events, sessions, self._people(), polls)
        found = relying_batches(changed, others, min(batches))
        return sorted(r.batch_id for r in found.join(held, "batch_id", "left_semi").collect())

    def reopen_changed(self) -> None:
        """Open batches of which a new version of a loaded file has arrived, and those that rely on them."""
        seen = self.wh.read("ledger", "files", schema=FILE_LEDGER)
        changed = self.wh.held("raw", new_files(admitted_files(self.inputs.landing), seen))
        batches = sorted(r.batch_id for r in changed.select("batch_id").distinct().collect())
        if batches:
            self._set([*batches, *self.relying(batches)], False, "refined", "trusted")
            self._set(batches, False, "raw")

    def erase(self, people: DataFrame) -> None:
        """Remove the people whose ``registration_no`` is in ``people`` from all layers, for good.

        Later loads leave them out, too; for this, the warehouse keeps their numbers hashed. Rows
        without a number stay. Asking again, or for an unknown number, changes nothing.
        """
        asked = people.where("registration_no is not null").select(_person("registration_no")).distinct()
        known = self.wh.read("ledger", "erased", schema="person string")
        asked.join(known, "person", "left_anti").write.mode("append").parquet(self.wh.path("ledger", "erased"))
        erased = self.wh.read("ledger", "erased", schema="person string")
        hits = [
            self.table("raw", name).select("batch_id", _person(column)).join(erased, "person", "left_semi")
            for name, column in PERSON_COLUMNS.items()
        ]
        batches = sorted(r.batch_id for r in _union(hits).select("batch_id").distinct().collect())
        if not batches:
            return
        gone = self._people().withColumn("person", _person("registration_no")).join(erased, "person", "left_semi")
        again = sorted({*batches, *self.relying(batches, gone)})
        layers = {layer: set(self.wh.completed_batches(layer)) for layer in ("refined", "trusted")}
        self._set(again, False, *layers)
        self._replace({
            ("raw", name): self._without_erased(name, self.table("raw", name, batches)) for name in PERSON_COLUMNS
        }, batches)
        self.run_layer("refined", [b for b in again if b in layers["refined"]])
        self.run_layer("trusted", [b for b in again if b in layers["trusted"]])

    def _without_erased(self, raw_table: str, rows: DataFrame) -> DataFrame:
        if raw_table not in PERSON_COLUMNS or not path_exists(self.spark, self.wh.path("ledger", "erased")):
            return rows
        erased = self.wh.read("ledger", "erased", schema="person string")
        return rows.join(erased, _person(PERSON_COLUMNS[raw_table]) == erased["person"], "left_anti")

    # ------------------------------------------------------------ layers
    def load_raw(self, batches: list[int]) -> None:
        """Make the raw tables hold the feed rows of ``batches``, without erased people."""
        frames = {}
        for feed in FEEDS:
            rows = admitted_rows(self.inputs.landing, self.inputs.feed(feed, batches))
            rows = rows.where(F.col("batch_id").isin(batches)).select(*feed.columns, FILE_NAME, "batch_id")
            frames["raw", feed.raw_table] = add_audit(self._without_erased(feed.raw_table, rows), self.ctx)
        listing = self.inputs.landing.where(F.col("batch_id").isin(batches))
        versions = listing.select("file_path", "size_bytes", "modified_at", "batch_id").distinct()
        frames["ledger", "files"] = versions.withColumn("loaded_at", self.ctx.ts_col())
        self._replace(frames, batches)

    def refine(self, batches: list[int]) -> None:
        """Type the raw rows of ``batches`` into the refined tables and rejects."""
        events, ev_bad = refined_ops.refine_events(self.table("raw", EVENT.raw_table, batches))
        sessions, se_bad = refined_ops.refine_sessions(self.table("raw", SESSION.raw_table, batches))
        others = self.table("refined", "refined_session").where(~F.col("batch_id").isin(batches))
        pool = self.wh.held("refined", others).select(*sessions.columns).unionByName(sessions)
        people, people_bad = refined_ops.refine_registrants(
            self.table("raw", INPERSON.raw_table, batches), self.table("raw", VIRTUAL.raw_table, batches), pool
        )
        polls, poll_bad = refined_ops.refine_polls(self.table("raw", POLL.raw_table, batches))
        poll_reasons = F.array_compact(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(
                ("attendee_registration_no", "poll_question", "session_title"))])
        )
        outputs = {
            "refined_event": (events, ev_bad.withColumnRenamed("missing", "reasons")),
            "refined_session": (sessions, se_bad.withColumnRenamed("missing", "reasons")),
            "refined_registrant": (people, people_bad),
            "refined_poll": (polls, poll_bad.withColumn("reasons", poll_reasons)),
        }
        frames = {}
        for name, (ok, bad) in outputs.items():
            if name in ID_COLUMNS:
                ok = self._with_ids(name, ok, batches)
            frames["refined", name], frames["rejects", name] = _stamp(ok, self.ctx), bad
        self._replace({place: df.select(*self.schemas[place].names) for place, df in frames.items()}, batches)

    def _with_ids(self, name: str, rows: DataFrame, batches: list[int]) -> DataFrame:
        """Row ids after the highest id of the other batches."""
        col = ID_COLUMNS[name]
        others = self.table("refined", name).where(~F.col("batch_id").isin(batches))
        return index_rows(rows, col, (others.agg(F.max(col)).first()[0] or 0) + 1)

    def _stored(self, batches: list[int]) -> Stored:
        """Dimension versions of the trusted layer, for loading ``batches``."""
        known = {d: self.table("trusted", d) for d in DIMENSIONS}
        valid = {d: self.wh.held("trusted", v.where(~F.col("batch_id").isin(batches))) for d, v in known.items()}
        ids = self.wh.read("ledger", "ids", schema="dimension string, top_id long")
        top = {r[0]: r[1] for r in ids.groupBy("dimension").agg(F.max("top_id")).collect()}
        return Stored(known, valid, top)

    def build_trusted(self, batches: list[int]) -> None:
        """Write what ``batches`` say about the dimensions, and their bridges and facts."""
        model = TrustedModel(Refined(*[self.table("refined", n, batches) for n in REFINED_TABLES]), self._stored(batches))
        ids = [
            model.versions(d).agg(F.max(DIMENSION_KEYS[d][0]).alias("top_id")).select(F.lit(d).alias("dimension"), "top_id")
            for d in DIMENSIONS
        ]
        _union(ids).where("top_id is not null").coalesce(1).write.mode("append").parquet(self.wh.path("ledger", "ids"))
        frames = {("trusted", name): model.table(name) for name in TRUSTED_TABLES[len(DIMENSIONS):]}
        loaded = self.wh.read("ledger", "batches", schema=BATCH_LEDGER).where("layer = 'trusted' and held")
        loaded = loaded.groupBy("batch_id").agg(F.min(F.struct("seq", "completed_by", "completed_at")).alias("load"))
        for name in DIMENSIONS:
            frames["trusted", name] = model.versions(name).join(loaded, "batch_id", "left").withColumns({
                "create_user": F.coalesce("load.completed_by", self.ctx.user_col()),
                "create_date": F.coalesce(F.to_date("load.completed_at"), self.ctx.date_col()),
            }).drop("load")
        first = next(iter(frames))
        self._replace({first: frames.pop(first)}, batches)
        self.stop("trusted", max(batches))
        self._replace(frames, batches)

    # ------------------------------------------------------------ runs
    def run(self, batches_per_run: int | None = None, newest_first: bool = False) -> list[int]:
        """Load pending admitted batches (all, or the first ``batches_per_run``).

        Newer batches that rely on them are derived again in the same run.
        """
        self.reopen_changed()
        batches = self.pending("trusted", batches_per_run, newest_first)
        if not batches:
            return []
        self.run_layer("raw", batches)
        self.stop("raw", max(batches))
        again = self.run_layer("refined", batches)
        self.stop("refined", max(batches))
        self.run_layer("trusted", sorted({*batches, *again}))
        return batches

    def run_layer(self, layer: str, batches: list[int]) -> list[int]:
        """Bring those of ``batches`` into a layer that it lacks.

        Returns the other batches that had to be refined again because they rely on these.
        """
        done = set(self.wh.completed_batches(layer))
        new = [b for b in batches if b not in done]
        again: list[int] = []
        if not new:
            return again
        if layer == "raw":
            self.load_raw(new)
        elif layer == "trusted":
            self.build_trusted(new)
        else:
            self.refine(new)
            again = self.relying(new)
            if again:
                self._set(again, False, "refined", "trusted")
                self.refine(again)
        self.complete(layer, [*new, *again])
        return again

    def run_until_done(self, batches_per_run: int | None = None) -> None:
        while self.run(batches_per_run):
            pass

    # ------------------------------------------------------------ reports
    def _counts(self, layer: str, name: str, held_by: str) -> DataFrame:
        rows = self.wh.held(held_by, self.table(layer, name))
        return rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))

    def raw_counts(self) -> DataFrame:
        return _union([
            self._counts("raw", t, "raw").select(F.lit(t).alias("raw_table"), "batch_id", "row_count")
            for t in RAW_TABLES
        ])

    def refined_counts(self) -> DataFrame:
        frames = []
        for t in REFINED_TABLES:
            bad = self._counts("rejects", t, "refined").withColumnRenamed("row_count", "rejected_count")
            frames.append(
                self._counts("refined", t, "refined").join(bad, "batch_id", "full_outer").select(
                    F.lit(t).alias("refined_table"),
                    "batch_id",
                    F.coalesce("row_count", F.lit(0)).alias("row_count"),
                    F.coalesce("rejected_count", F.lit(0)).alias("rejected_count"),
                )
            )
        return _union(frames)

    def dimension(self, name: str) -> DataFrame:
        """Current rows of a stored dimension, with who created and who last changed each, and when."""
        id_col, keys, attrs = DIMENSION_KEYS[name]
        versions = self.wh.held("trusted", self.table("trusted", name)).withColumns(
            {"modified_user": F.col("create_user"), "modified_date": F.col("create_date")}
        )
        rows = latest_versions(
            versions, (id_col,), (*keys, *attrs, "modified_user", "modified_date"), ("create_user", "create_date")
        )
        changed = F.col("first_batch_id") < F.col("last_batch_id")
        return rows.withColumns({c: F.when(changed, F.col(c)) for c in ("modified_user", "modified_date")})

    def trusted_tables(self) -> dict[str, DataFrame]:
        """The trusted tables as they stand: current dimension rows, bridges and facts."""
        out = {
            name: self.dimension(name) if name in DIMENSIONS else self.wh.held("trusted", self.table("trusted", name))
            for name in TRUSTED_TABLES
        }
        out["registrant_dim"] = with_event_names(out["registrant_dim"], self.table("trusted", "event_dim"))
        return out

    def layer_counts(self) -> DataFrame:
        """Rows per layer and table after the last completed batch."""
        raw = self.raw_counts().groupBy(F.col("raw_table").alias("table_name")).agg(
            F.sum("row_count").alias("row_count")
        ).select(F.lit("raw").alias("layer"), "table_name", "row_count")
        ref = self.refined_counts().groupBy(F.col("refined_table").alias("table_name")).agg(
            F.sum("row_count").alias("row_count")
        ).select(F.lit("refined").alias("layer"), "table_name", "row_count")
        tr = trusted_row_counts(self.trusted_tables()).select(
            F.lit("trusted").alias("layer"), "table_name", "row_count"
        )
        return raw.unionByName(ref).unionByName(tr).withColumn("row_count", F.col("row_count").cast("long"))

    def processed_view(self, layer: str, name: str) -> DataFrame:
        """A layer table with is_processed, modified_user and modified_date derived
        from the batch ledger: rows are processed once the next layer holds their batch."""
        led = self.wh.completed({"raw": "refined", "refined": "trusted"}[layer]).select(
            "batch_id",
            F.lit(True).alias("__done"),
            F.col("completed_by").alias("__by"),
            F.to_date("completed_at").alias("__on"),
        )
        j = self.table(layer, name).join(led, "batch_id", "left")
        done = F.coalesce("__done", F.lit(False))
        return j.withColumns(
            {
                "is_processed": done,
                "modified_user": F.when(done, F.col("__by")),
                "modified_date": F.when(done, F.col("__on")),
            }
        ).drop("__done", "__by", "__on")

    def backlog(self) -> DataFrame:
        """Per raw or refined table and batch: rows the next layer has taken, and rows that wait."""
        taken = F.count_if("is_processed")
        return _union([
            self.processed_view(layer, name).groupBy("batch_id").agg(
                taken.alias("processed_rows"), (F.count(F.lit(1)) - taken).alias("waiting_rows")
            ).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "batch_id",
                     "processed_rows", "waiting_rows")
            for layer, names in (("raw", RAW_TABLES), ("refined", REFINED_TABLES))
            for name in names
        ])


# ---------------------------------------------------------------- jobs


def fresh_warehouse(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for a self-contained run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{name}-{uuid.uuid4().hex}"


def _context() -> RunContext:
    return RunContext("etl", dt.date.today())


def load_raw_feeds(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load admitted batches into the raw tables; rows per raw table and batch.

    Loading twice changes nothing: the second run finds every batch complete.
    """
    load = IncrementalLoad(spark, root, warehouse or fresh_warehouse(spark, "raw"), _context())
    load.run_layer("raw", load.pending("raw"))
    return load.raw_counts()


def refine_raw_feeds(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Type raw rows into the refined tables; accepted and rejected rows per batch."""
    load = IncrementalLoad(spark, root, warehouse or fresh_warehouse(spark, "refined"), _context())
    batches = load.pending("refined")
    load.run_layer("raw", batches)
    load.run_layer("refined", batches)
    return load.refined_counts()


def incremental_batch_load(
    spark: SparkSession, root: str, warehouse: str | None = None, batches_per_run: int | None = None
) -> DataFrame:
    """Carry every admitted batch through all layers; rows per layer and table."""
    load = IncrementalLoad(spark, root, warehouse or fresh_warehouse(spark, "load"), _context())
    load.run_until_done(batches_per_run)
    return load.layer_counts()


def load_landing_folder(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Carry the CSV files of a landing folder through all layers; rows per layer and table.

    Files of batches that the warehouse holds already are not opened again, unless one has come in
    a new version. A batch that the landing gate refuses loads nothing.
    """
    wh = Warehouse(spark, warehouse)
    new = new_files(LandingFolder(spark, folder).files, wh.read("ledger", "files", schema=FILE_LEDGER))
    held = wh.completed("trusted").join(new.select("batch_id"), "batch_id", "left_anti")
    loaded = [r.batch_id for r in held.select("batch_id").collect()]
    load = IncrementalLoad(spark, LandingFolder(spark, folder, loaded), warehouse, _context())
    load.run_until_done()
    return load.layer_counts()


def resume_after_stop(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stop a load inside the trusted writes of its last batch, then start it again.

    The first run loads all but the last admitted batch; the second is stopped
    after writing part of the last batch's trusted tables; the third resumes and
    must finish with the tables an uninterrupted load gives.
    """
    wh = warehouse or fresh_warehouse(spark, "resume")
    first = IncrementalLoad(spark, root, wh, _context())
    batches = first.pending("trusted")
    if len(batches) > 1:
        first.run(len(batches) - 1)

    def halt(stage: str, batch: int) -> None:
        if stage == "trusted":
            raise Stop(f"stopped in {stage} writes of batch {batch}")

    try:
        IncrementalLoad(spark, root, wh, _context(), stop=halt).run()
    except Stop:
        pass
    resumed = IncrementalLoad(spark, root, wh, _context())
    resumed.run_until_done()
    return resumed.layer_counts()
