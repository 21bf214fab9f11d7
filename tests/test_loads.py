"""Incremental loads: replays change nothing, and run grouping does not matter."""

import uuid

from pyspark.sql import functions as F

from podium.operators.keys import checkpoint_dir, number_rows, stored
from podium.plans import loads, publish, trusted
from podium.sources.tables import replace_batches


def _wh(spark):
    return f"{checkpoint_dir(spark).rstrip('/')}/test-warehouse-{uuid.uuid4().hex}"


def test_one_batch_per_run_equals_all_at_once_and_replay_is_a_no_op(spark, small):
    wh = _wh(spark)
    all_at_once = sorted(loads.incremental_batch_load(spark, small, warehouse=wh).collect())
    replay = sorted(loads.incremental_batch_load(spark, small, warehouse=wh).collect())
    assert replay == all_at_once
    one_by_one = sorted(loads.incremental_batch_load(spark, small, warehouse=_wh(spark), batches_per_run=1).collect())
    assert one_by_one == all_at_once
    model = {r.table_name: r.row_count for r in trusted.build_trusted_model(spark, small).collect()}
    loaded = {r.table_name: r.row_count for r in all_at_once if r.layer == "trusted"}
    assert loaded == model


def test_refined_rows_plus_rejects_equal_raw_rows(spark, small):
    wh = _wh(spark)
    ref = loads.refine_raw_feeds(spark, small, warehouse=wh).collect()
    raw = {(r.raw_table, r.batch_id): r.row_count for r in loads.load_raw_feeds(spark, small, warehouse=wh).collect()}
    pairs = {"refined_event": ["event"], "refined_session": ["session"], "refined_poll": ["polling_questions"],
             "refined_registrant": ["in_person_attendee", "virtual_attendee"]}
    for r in ref:
        expected = sum(raw.get((t, r.batch_id), 0) for t in pairs[r.refined_table])
        assert r.row_count + r.rejected_count == expected


def _contents(tables: dict) -> dict:
    """Rows of each table without surrogate ids, whose order of assignment is free."""
    return {
        name: sorted(map(repr, df.select(*[c for c in sorted(df.columns) if not c.endswith("_id")]).collect()))
        for name, df in tables.items()
    }


def test_layers_loaded_apart_equal_one_full_load(spark, small):
    apart, whole = _wh(spark), _wh(spark)
    loads.load_raw_feeds(spark, small, warehouse=apart)
    loads.refine_raw_feeds(spark, small, warehouse=apart)
    raw = loads.IncrementalLoad(spark, small, apart).processed_view("raw", "event")
    assert raw.where("not is_processed").count() == 0 < raw.count()
    for wh in (apart, whole):
        loads.incremental_batch_load(spark, small, warehouse=wh)
    tables = loads.IncrementalLoad(spark, small, apart).trusted_tables()
    found = _contents(tables)
    assert all(found.values())
    assert found == _contents(loads.IncrementalLoad(spark, small, whole).trusted_tables())

    # Two snapshots of the dimensions, of which only the current one is published.
    counts = publish.publish_trusted_tables(spark, small, warehouse=apart)
    assert {r.table_name: r.row_count for r in counts.collect()} == {n: len(rows) for n, rows in found.items()}
    assert _contents(loads.IncrementalLoad(spark, small, apart).trusted_tables()) == found


def test_second_quality_run_reports_itself(spark, small):
    results = _wh(spark)
    for _ in range(2):
        report = publish.run_quality_checkpoint(spark, small, results=results)
        assert report.count() == sum(map(len, publish.SUITES.values()))
    assert spark.read.parquet(results).count() == 2 * report.count()


def test_batch_is_written_to_one_file(spark, scratch):
    rows = spark.range(0, 4000, 1, 8).select("id", (F.col("id") % 3).alias("batch_id"))
    replace_batches(rows, f"{scratch}/t", [0, 1, 2])
    table = spark.read.parquet(f"{scratch}/t")
    assert table.select("batch_id", F.input_file_name()).distinct().count() == 3
    assert sorted(r.id for r in table.collect()) == list(range(4000))


def test_row_numbers_follow_the_order_of_rows(spark):
    rows = spark.range(0, 5000, 1, 12).select((5000 - F.col("id")).alias("n"))
    numbered = number_rows(rows, ["n"], "at", 7)
    assert numbered.where("at != n + 6").isEmpty() and numbered.count() == 5000


def test_stored_lookup_is_sent_to_the_rows(spark):
    ids = spark.range(100000)
    lookup = stored(ids.join(ids.withColumnRenamed("id", "other"), F.expr("id = other")).where("id < 50"))
    large = stored(spark.range(2000000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")))
    plan = large.join(lookup, "id")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
