"""Trusted layer: four dimensions, two bridges and four facts, batch by batch.

The model is computed declaratively for any set of batches beside the dimension versions
that other batches have stored. "As of batch b" lookups (which session a title names, which
registrant a registration number names) join the per-batch versions of a
dimension with a range condition on the batch. Loading several batches in one
run, one by one or out of order therefore gives the same rows.

Rules kept from the original model and made explicit here:
- names, titles, addresses and roles are lower-cased (not trimmed) before keys;
- a title resolves to the one session with that lower-cased title; if several,
  to the one delivered again in the row's batch; otherwise it does not resolve;
- a person's event comes from the resolved session, else from the batch's only
  event; attendance counts rows, not people, beside the batch total.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.times import stamp_on_date
from podium.operators.keys import stored
from podium.operators.merge import batch_versions, latest_versions, with_ids
from podium.plans import refined as refined_ops
from podium.schemas import EVENT, INPERSON, POLL, RATING_QUESTION, SESSION, TARGET_RATING, VIRTUAL
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_feed

EVENT_KEY = ("event_name", "start_date", "end_date")
EVENT_ATTRS = ("addr_line_1", "addr_line_2", "city", "state", "zipcode", "country")
SESSION_KEY = ("session_title", "session_date")
SESSION_ATTRS = (
    "speakers", "supporter", "start_time", "end_time", "exact_start_time",
    "exact_end_time", "event_id", "event_name",
)
REGISTRANT_KEY = ("event_id", "email_address", "first_name", "last_name")
REGISTRANT_ATTRS = ("registration_no", "job_role", "state")
QUESTION_KEY = ("question_text",)

EVENT_DIM_COLUMNS = ("event_id", *EVENT_KEY, *EVENT_ATTRS, "first_batch_id", "last_batch_id")
SESSION_DIM_COLUMNS = (
    "session_id", "session_title", "session_date", "event_id", "event_name", "speakers",
    "supporter", "start_time", "end_time", "exact_start_time", "exact_end_time",
    "first_batch_id", "last_batch_id",
)
REGISTRANT_DIM_COLUMNS = (
    "attendee_id", "event_id", "event_name", "email_address", "first_name", "last_name",
    "registration_no", "job_role", "state", "first_batch_id", "last_batch_id",
)
QUESTION_DIM_COLUMNS = ("question_id", "question_text", "first_batch_id", "last_batch_id")

TRUSTED_TABLES = (
    "event_dim", "session_dim", "registrant_dim", "question_dim",
    "attendee_session_bridge", "question_attendee_bridge", "session_poll_fact",
    "satisfaction_rating", "event_attendee_fact", "attendee_session_fact",
)
DIMENSIONS = TRUSTED_TABLES[:4]
# Id column, business key and attributes of each dimension.
DIMENSION_KEYS = {
    "event_dim": ("event_id", EVENT_KEY, EVENT_ATTRS),
    "session_dim": ("session_id", SESSION_KEY, SESSION_ATTRS),
    "registrant_dim": ("attendee_id", REGISTRANT_KEY, REGISTRANT_ATTRS),
    "question_dim": ("question_id", QUESTION_KEY, ()),
}
FUNNEL_STAGES = ("registrants", "attendees", "poll_respondents", "rating_respondents")

# A poll option read as a whole integer ('4.5', letters and NULL read as NULL).
WHOLE_NUMBER = r"^[+-]?\d+$"


@dataclass(frozen=True)
class Refined:
    """Refined rows of the batches being merged, each with batch_id."""

    events: DataFrame
    sessions: DataFrame
    registrants: DataFrame
    polls: DataFrame


@dataclass(frozen=True)
class Stored:
    """Dimension versions of earlier loads, by dimension.

    ``known`` holds all of them, so that keys keep their ids. ``valid`` leaves out the batches
    that are being loaded. ``top_ids`` has the highest id ever given, also to keys since gone.
    """

    known: dict[str, DataFrame]
    valid: dict[str, DataFrame]
    top_ids: dict[str, int]


def _lower(*names: str) -> dict[str, Column]:
    return {n: F.lower(F.col(n)) for n in names}


def _keep(df: DataFrame) -> DataFrame:
    """Store a frame several trusted tables reuse.

    This both fixes its rows (ids included) if tasks are retried and cuts its
    lineage, so plans built on top stay small.
    """
    return stored(df)


def _as_int(c: Column) -> Column:
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


class TrustedModel:
    """The trusted tables of ``batches``, given the dimension versions stored by others."""

    def __init__(self, batches: Refined, stored: Stored | None = None):
        self.new = batches
        self.stored = stored

    # ------------------------------------------------------------ dimensions
    def versions(self, name: str) -> DataFrame:
        """What the batches say about a dimension: a row per key and batch, with its id."""
        return getattr(self, name.replace("_dim", "_versions"))

    def _versions(self, name: str, rows: DataFrame) -> DataFrame:
        id_col, keys, attrs = DIMENSION_KEYS[name]
        known = self.stored.known[name] if self.stored else None
        top = self.stored.top_ids.get(name, 0) if self.stored else 0
        return _keep(with_ids(batch_versions(rows, keys, attrs), known, keys, id_col, top))

    def history(self, name: str) -> DataFrame:
        """All versions of a dimension that count, stored ones included."""
        new = self.versions(name)
        return self.stored.valid[name].select(*new.columns).unionByName(new) if self.stored else new

    @cached_property
    def event_dim(self) -> DataFrame:
        return current_rows("event_dim", self.history("event_dim")).select(*EVENT_DIM_COLUMNS)

    @cached_property
    def session_dim(self) -> DataFrame:
        return current_rows("session_dim", self.history("session_dim")).select(*SESSION_DIM_COLUMNS)

    @cached_property
    def registrant_dim(self) -> DataFrame:
        return with_event_names(
            current_rows("registrant_dim", self.history("registrant_dim")), self.history("event_dim")
        ).select(*REGISTRANT_DIM_COLUMNS)

    @cached_property
    def question_dim(self) -> DataFrame:
        return current_rows("question_dim", self.history("question_dim")).select(*QUESTION_DIM_COLUMNS)

    # ------------------------------------------------------------ events
    @cached_property
    def event_rows(self) -> DataFrame:
        ev = self.new.events.withColumns(
            _lower("event_name", "addr_line_1", "addr_line_2", "city", "state")
        )
        return ev.select(*EVENT_KEY, *EVENT_ATTRS, "batch_id")

    @cached_property
    def event_versions(self) -> DataFrame:
        return self._versions("event_dim", self.event_rows)

    @cached_property
    def only_event(self) -> DataFrame:
        """batch_id -> event_id for batches whose refined events hold one event."""
        return self.event_versions.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n"), F.max("event_id").alias("only_event_id")
        ).where(F.col("n") == 1).drop("n")

    # ------------------------------------------------------------ sessions
    @cached_property
    def session_rows(self) -> DataFrame:
        """Refined session rows, lower-cased and timed, with their event as of batch."""
        s = self.new.sessions.withColumns(
            _lower("session_title", "event_name", "speakers", "supporter")
        ).select(
            "session_title",
            "session_date",
            "event_name",
            "speakers",
            "supporter",
            stamp_on_date("session_date", "start_time").alias("start_time"),
            stamp_on_date("session_date", "end_time").alias("end_time"),
            stamp_on_date("session_date", "exact_start_time").alias("exact_start_time"),
            stamp_on_date("session_date", "exact_end_time").alias("exact_end_time"),
            "batch_id",
        )
        s = s.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
        need = s.select("event_name", "session_date", "batch_id").distinct()
        cand = self.history("event_dim").groupBy("event_id", *EVENT_KEY).agg(F.min("batch_id").alias("first_batch_id"))
        j = need.join(cand, "event_name").where(F.col("first_batch_id") <= F.col("batch_id"))
        best = F.when(
            F.col("start_date") <= F.col("session_date"),
            F.struct("start_date", "end_date", "event_id"),
        )
        per = j.groupBy("event_name", "session_date", "batch_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.max("event_id").alias("only_id"),
            F.max(best).alias("best"),
        )
        resolved = per.select(
            "event_name",
            "session_date",
            "batch_id",
            F.when(F.col("n") == 1, F.col("only_id")).otherwise(F.col("best.event_id")).alias("event_id"),
        ).where(F.col("event_id").isNotNull())
        return s.join(resolved, ["event_name", "session_date", "batch_id"])

    @cached_property
    def session_versions(self) -> DataFrame:
        return self._versions("session_dim", self.session_rows)

    def resolve_titles(self, titles: DataFrame) -> DataFrame:
        """(title, batch_id) -> session_id, session_title, event_id as of that batch.

        ``titles`` holds lower-cased titles in column ``title``. Unresolved titles
        are absent from the result, which is stored: so Spark can split a title that
        carries a large share of the rows it is joined to.
        """
        need = titles.select("title", "batch_id").distinct()
        hist = self.history("session_dim").select(
            F.col("session_title").alias("title"), "session_date", "session_id",
            F.col("batch_id").alias("vb"), "event_id",
        )
        j = need.join(hist, "title").where(F.col("vb") <= F.col("batch_id"))
        per_key = j.groupBy("title", "batch_id", "session_date").agg(
            F.max(F.struct("vb", "event_id", "session_id")).alias("v")
        )
        is_last = F.col("v.vb") == F.col("batch_id")
        cand = F.struct("session_date", "v.event_id", "v.session_id")
        per_title = per_key.groupBy("title", "batch_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(is_last, 1)).alias("n_last"),
            F.max(cand).alias("any"),
            F.max(F.when(is_last, cand)).alias("own"),
        )
        chosen = F.when(F.col("n") == 1, F.col("any")).when(F.col("n_last") == 1, F.col("own"))
        picked = per_title.select("title", "batch_id", chosen.alias("c")).where(F.col("c").isNotNull())
        return _keep(picked.select(
            "title", "batch_id", "c.session_id", F.col("title").alias("session_title"), "c.event_id"
        ))

    # ------------------------------------------------------------ registrants
    @cached_property
    def registrant_rows(self) -> DataFrame:
        """Refined registrant rows with their event; rows with no event are left out."""
        r = self.new.registrants.select(*refined_ops.REGISTRANT_OUT)
        r = r.withColumns(_lower("first_name", "last_name", "job_role", "state"))
        r = r.withColumn("title", F.lower("session_title")).drop("session_title")
        res = self.resolve_titles(r.where(F.col("title").isNotNull()).select("title", "batch_id"))
        res = res.withColumnRenamed("event_id", "session_event_id")
        r = r.join(res, ["title", "batch_id"], "left")
        r = r.join(self.only_event, "batch_id", "left")
        r = r.withColumn("event_id", F.coalesce("session_event_id", "only_event_id"))
        return _keep(r.where(F.col("event_id").isNotNull()).drop("only_event_id"))

    @cached_property
    def registrant_versions(self) -> DataFrame:
        return self._versions("registrant_dim", self.registrant_rows)

    @cached_property
    def registered(self) -> DataFrame:
        """Registrant rows with their attendee_id."""
        ids = self.registrant_versions.select("attendee_id", *REGISTRANT_KEY, "batch_id")
        return self.registrant_rows.join(ids, [*REGISTRANT_KEY, "batch_id"])

    @cached_property
    def registrant_history(self) -> DataFrame:
        """(attendee_id, event_id, registration_no) valid over batches [vb, next_vb).

        A person merged from several spellings keeps the registration number of each.
        """
        nxt = F.lead("batch_id").over(Window.partitionBy(*REGISTRANT_KEY).orderBy("batch_id"))
        return self.history("registrant_dim").select(
            "attendee_id", "event_id", "registration_no", F.col("batch_id").alias("vb"), nxt.alias("next_vb")
        )

    # ------------------------------------------------------------ questions
    @cached_property
    def equal_answers(self) -> DataFrame:
        """Poll rows that differ in the person only, as one row with their number ``rows``.

        Questions, titles and the facts of answers follow from these few rows.
        """
        by = ("poll_question", "poll_option", "option_text", F.lower("session_title").alias("title"), "batch_id")
        return _keep(self.new.polls.groupBy(*by).agg(F.count(F.lit(1)).alias("rows")))

    @cached_property
    def question_versions(self) -> DataFrame:
        rows = self.equal_answers.select(F.col("poll_question").alias("question_text"), "batch_id")
        return self._versions("question_dim", rows)

    # ------------------------------------------------------------ bridges
    @cached_property
    def attendance(self) -> DataFrame:
        """Registrant rows whose title resolved, with their attendee_id."""
        return self.registered.where(F.col("session_id").isNotNull())

    @cached_property
    def attendee_session_bridge(self) -> DataFrame:
        return self.attendance.select(
            "batch_id", "session_id", "session_title", "attendee_id", "attendee_type",
            "login_time", "logout_time",
        )

    @cached_property
    def answer_sessions(self) -> DataFrame:
        """The session that each title of a poll row names."""
        return self.resolve_titles(self.equal_answers.select("title", "batch_id"))

    def _linked(self, polls: DataFrame) -> DataFrame:
        """Poll rows, whose title is in ``title``, with question_id and their resolved session."""
        qid = self.question_versions.select("question_id", F.col("question_text").alias("poll_question"), "batch_id")
        return polls.join(qid, ["poll_question", "batch_id"]).join(self.answer_sessions, ["title", "batch_id"])

    @cached_property
    def answers(self) -> DataFrame:
        """Refined poll rows with question_id and their resolved session."""
        return self._linked(self.new.polls.withColumn("title", F.lower("session_title")).drop("session_title"))

    @cached_property
    def answer_counts(self) -> DataFrame:
        """Like ``answers``, for rows that differ in the person only."""
        return self._linked(self.equal_answers)

    @cached_property
    def respondents(self) -> DataFrame:
        """Answers with an option whose registrant is known, with attendee_id and event_id."""
        a = self.answers.where(F.col("option_text").isNotNull())
        look = a.select(
            "event_id", F.col("attendee_registration_no").alias("registration_no"), "batch_id"
        ).distinct()
        h = self.registrant_history
        found = (
            look.join(h, ["event_id", "registration_no"])
            .where(
                (F.col("vb") <= F.col("batch_id"))
                & (F.col("next_vb").isNull() | (F.col("batch_id") < F.col("next_vb")))
            )
            .groupBy("event_id", "registration_no", "batch_id")
            .agg(F.min("attendee_id").alias("attendee_id"))
        )
        a = a.withColumnRenamed("attendee_registration_no", "registration_no")
        return a.join(found, ["event_id", "registration_no", "batch_id"])

    @cached_property
    def question_attendee_bridge(self) -> DataFrame:
        return self.respondents.select(
            "batch_id",
            "session_id",
            "session_title",
            "attendee_id",
            "question_id",
            F.col("poll_question").alias("question_text"),
            "option_text",
        )

    # ------------------------------------------------------------ facts
    @cached_property
    def session_poll_fact(self) -> DataFrame:
        return self.answer_counts.groupBy(
            "batch_id", "question_id", F.col("poll_question").alias("question_text"), "session_id", "session_title"
        ).agg(F.sum("rows").cast("int").alias("question_response_count"))

    @cached_property
    def satisfaction_rating(self) -> DataFrame:
        r = self.answer_counts.where(F.col("poll_question") == F.lit(RATING_QUESTION))
        hist = r.groupBy("batch_id", "session_id", "session_title", "question_id", "poll_question", "option_text").agg(
            F.min(_as_int(F.col("poll_option"))).alias("rating"),
            F.sum(F.when(F.col("option_text").isNull(), 0).otherwise(F.col("rows"))).cast("int").alias("rating_count"),
        )
        return hist.select(
            "batch_id", "session_id", "session_title", "question_id", F.col("poll_question").alias("question_text"),
            "option_text", "rating", "rating_count", F.lit(TARGET_RATING).alias("target_rating"),
        )

    @cached_property
    def event_attendee_fact(self) -> DataFrame:
        people = self.registered.groupBy("batch_id", "event_id", "attendee_id").agg(
            F.max(F.col("session_id").isNotNull()).alias("attended")
        )
        return event_attendee_counts(people, self.history("event_dim"))

    @cached_property
    def attendee_session_fact(self) -> DataFrame:
        per_session = self.attendance.groupBy("batch_id", "session_id", "session_title").agg(
            F.count(F.lit(1)).alias("rows")
        )
        total = F.sum("rows").over(Window.partitionBy("batch_id"))
        return per_session.select(
            "batch_id", "session_id", "session_title", total.cast("int").alias("event_total_attendee"),
            F.col("rows").cast("int").alias("session_total_attendee"),
        )

    @cached_property
    def event_funnel(self) -> DataFrame:
        """People per batch and event by how far they took part, each counted once a stage."""
        rated = F.col("poll_question") == F.lit(RATING_QUESTION)

        def stage(rows: DataFrame, **reached: Column) -> DataFrame:
            marks = [reached.get(s, F.lit(False)).alias(s) for s in FUNNEL_STAGES]
            return rows.select("batch_id", "event_id", "attendee_id", *marks)

        steps = stage(
            self.registered, registrants=F.lit(True), attendees=F.col("session_id").isNotNull()
        ).unionByName(stage(self.respondents, poll_respondents=F.lit(True), rating_respondents=rated))
        people = steps.groupBy("batch_id", "event_id", "attendee_id").agg(*[F.max(s).alias(s) for s in FUNNEL_STAGES])
        counts = people.groupBy("batch_id", "event_id").agg(*[F.count_if(s).alias(s) for s in FUNNEL_STAGES])
        names = self.history("event_dim").select("event_id", *EVENT_KEY).distinct()
        return counts.join(names, "event_id").select("batch_id", *EVENT_KEY, *FUNNEL_STAGES)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def current_rows(name: str, versions: DataFrame) -> DataFrame:
    """The current row of every id of a dimension, from its versions."""
    id_col, keys, attrs = DIMENSION_KEYS[name]
    return latest_versions(versions, (id_col,), (*keys, *attrs))


def event_attendee_counts(people: DataFrame, events: DataFrame) -> DataFrame:
    """People and attendees per batch and event; ``people`` has a row per person, with ``attended``."""
    counts = people.groupBy("batch_id", "event_id").agg(
        F.count(F.lit(1)).cast("int").alias("registrant_count"),
        F.count_if("attended").cast("int").alias("attendee_count"),
    ).where(F.col("attendee_count") > 0)
    return with_event_names(counts, events).select(
        "batch_id", "event_id", "event_name", "registrant_count", "attendee_count"
    )


def with_event_names(rows: DataFrame, events: DataFrame) -> DataFrame:
    """``rows`` with the event_name of their event_id; ``events`` are versions of event_dim."""
    return rows.join(events.select("event_id", "event_name").distinct(), "event_id", "left")


def registrant_event_pairs(registrants: DataFrame, events: DataFrame) -> DataFrame:
    """Each distinct person of a batch paired with every event of that batch.

    The unconditioned pairing the attendee feeds imply, since they name no event.
    It is an equi-join on batch_id against the batch's few distinct events; a batch
    without events keeps each person once with a NULL event_name.
    """
    people = registrants.select(
        "batch_id", "email_address", F.lower("first_name").alias("first_name"),
        F.lower("last_name").alias("last_name"),
    ).distinct()
    evs = events.select("batch_id", F.lower("event_name").alias("event_name")).distinct()
    return people.join(evs, "batch_id", "left")


# ---------------------------------------------------------------- jobs


def refined_batches(inp: Inputs) -> Refined:
    """Refined rows of every admitted batch of a data folder."""
    sessions, _ = refined_ops.refine_sessions(admitted_feed(inp, SESSION))
    events, _ = refined_ops.refine_events(admitted_feed(inp, EVENT))
    registrants, _ = refined_ops.refine_registrants(
        admitted_feed(inp, INPERSON), admitted_feed(inp, VIRTUAL), sessions
    )
    polls, _ = refined_ops.refine_polls(admitted_feed(inp, POLL))
    return Refined(events, sessions, registrants, polls)


def model(spark: SparkSession, root: str) -> TrustedModel:
    return TrustedModel(refined_batches(Inputs(spark, root)))


def event_dim(spark: SparkSession, root: str) -> DataFrame:
    """One current row per event (lower-cased name and address) with a stable id."""
    return model(spark, root).event_dim


def session_dim(spark: SparkSession, root: str) -> DataFrame:
    """One current row per session, linked to its event, times as timestamps."""
    return model(spark, root).session_dim


def registrant_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per person and event, the event found through attended sessions."""
    return model(spark, root).registrant_dim


def question_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per exact poll question text with a stable id."""
    return model(spark, root).question_dim


def attendee_session_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each attendance of a registrant at a session per batch, repeats kept."""
    return model(spark, root).attendee_session_bridge


def question_attendee_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Every resolvable poll answer linked to question, session and registrant."""
    return model(spark, root).question_attendee_bridge


def session_poll_fact(spark: SparkSession, root: str) -> DataFrame:
    """Answer rows per batch, question and session."""
    return model(spark, root).session_poll_fact


def satisfaction_rating(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of the rating question per batch, session and option text."""
    return model(spark, root).satisfaction_rating


def event_attendee_fact(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and event: distinct registrants touched and distinct attendees."""
    return model(spark, root).event_attendee_fact


def attendee_session_fact(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and session: attendance rows beside the batch's total rows."""
    return model(spark, root).attendee_session_fact


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and event: registrants, attendees, poll respondents and rating respondents."""
    return model(spark, root).event_funnel


def registrant_event_cross(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct registrant of a batch paired with every event of the batch."""
    r = refined_batches(Inputs(spark, root))
    return registrant_event_pairs(r.registrants, r.events).select(
        "batch_id", "email_address", "first_name", "last_name", "event_name"
    )


def trusted_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per trusted table with its row count, as one union of aggregates."""
    frames = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in TRUSTED_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_trusted_model(spark: SparkSession, root: str) -> DataFrame:
    """Build all ten trusted tables over the admitted batches; report their sizes."""
    m = model(spark, root)
    return trusted_row_counts({n: m.table(n) for n in TRUSTED_TABLES})
