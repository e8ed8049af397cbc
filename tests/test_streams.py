"""Tests that streaming results match batch results after each micro-batch, despite out-of-order data and restarts."""

import os
import random
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snapdiff.plans.running_tables import UpsertTable
from snapdiff.queries import streams
from snapdiff.sources.dataset import KEY_SCHEMA, KEYS, SCHEMAS
from snapdiff.sources.parquet import stream_parquet
from snapdiff.sources.workspace import Table
from snapdiff.streaming import comparisons
from snapdiff.streaming.arrivals import load_line_stream
from tests.awkward_data import generate_edge_case_tables, write_dataset, write_rows
from tests.support import Stopped, assert_matches_sql, to_multiset, stopping_after

STREAMED_TABLES = {
    "stream_new_keys": ["replacement_data"],
    "stream_changed_counts": ["replacement_data"],
    "stream_surplus": ["replacement_data"],
    "stream_both_sides": ["original_data", "replacement_data"],
    "stream_load_lines": ["load_lines"],
    "stream_hourly_unknown_keys": ["load_lines"],
    "stream_snapshot_profile": ["snapshot_history"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_matches_sql_with_backdated_files_and_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    job = getattr(streams, name)
    sql = getattr(streams, f"{name.upper()}_SQL")
    tables = generate_edge_case_tables()
    streamed_tables = STREAMED_TABLES[name]
    input_dir = tmp_path / "inbox"
    workspace_dir = str(tmp_path / "workspace")
    if "original_data" not in streamed_tables:
        write_rows(
            input_dir / "original_data.parquet",
            SCHEMAS["original_data"],
            tables["original_data"],
        )
    for table in streamed_tables:
        random.Random(table).shuffle(tables[table])
    written_rows = {**tables, **{table: [] for table in streamed_tables}}

    def write_batch(batch_id):
        for table in streamed_tables:
            file = input_dir / f"{table}.parquet" / f"{batch_id}.parquet"
            write_rows(file, SCHEMAS[table], tables[table][batch_id::3])
            # Simulate a backfill: each batch's modification time is 30 days earlier than the previous batch's.
            os.utime(file, (time.time(), time.time() - batch_id * 30 * 86_400))
            written_rows[table] += tables[table][batch_id::3]

    def run_and_check(batch_id):
        assert_matches_sql(
            job(spark, str(input_dir), workspace_dir),
            write_dataset(tmp_path / f"so_far_{batch_id}", written_rows),
            sql,
        )

    write_batch(0)
    run_and_check(0)

    write_batch(1)
    with stopping_after(0), pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, str(input_dir), workspace_dir)
    run_and_check(1)

    original_commit = Table._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise Stopped("stopped before Spark learned that the batch was stored")

    write_batch(2)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patched.setattr(Table, "_commit", commit_then_fail)
        job(spark, str(input_dir), workspace_dir)
    run_and_check(2)


def test_original_snapshot_is_fully_loaded_for_first_batch(spark, tmp_path, workspace):
    for file_index in range(3):
        write_rows(
            tmp_path / "old" / f"{file_index}.parquet", KEY_SCHEMA, [(file_index, None)]
        )
        write_rows(
            tmp_path / "new" / f"{file_index}.parquet",
            KEY_SCHEMA,
            [(2 - file_index, None), (None, None)],
        )
    sink = workspace.table("announced")
    file_per_batch_stream = stream_parquet(
        spark, str(tmp_path / "new"), KEY_SCHEMA, bytes_per_batch=1
    )

    comparisons.emit_new_keys(
        workspace, sink, str(tmp_path / "old"), file_per_batch_stream, KEYS
    )
    assert sink.progress == {"batch": 2}
    assert to_multiset(sink.read()) == to_multiset([(None, None)])


def test_resuming_table_from_different_checkpoint_fails(spark, tmp_path, workspace):
    path = str(tmp_path / "keys.parquet")
    sink = workspace.table("announced")
    write_rows(path, KEY_SCHEMA, [(1, 1)])
    sink.append(spark.read.parquet(path), {"batch": 4})

    with pytest.raises(ValueError, match="does not know"):
        comparisons.emit_new_keys(
            workspace, sink, path, stream_parquet(spark, path, KEY_SCHEMA), KEYS
        )


def test_running_query_deletes_key_once_counts_match(spark, tmp_path, workspace):
    write_rows(tmp_path / "old.parquet", KEY_SCHEMA, [(1, None)] * 2 + [(9, 9)])
    write_rows(tmp_path / "new" / "0.parquet", KEY_SCHEMA, [(1, None)])
    write_rows(tmp_path / "1.parquet", KEY_SCHEMA, [(1, None), (2, 2)])
    sink = UpsertTable(workspace.table("live"), KEYS)
    new_stream = stream_parquet(spark, str(tmp_path / "new"), KEY_SCHEMA)
    original_conf = spark.conf.getAll

    query = comparisons.track_changed_counts(
        workspace, sink, str(tmp_path / "old.parquet"), new_stream, every="0.1 seconds"
    )
    try:
        query.processAllAvailable()
        assert to_multiset(sink.read()) == to_multiset([(1, None, 1)])
        (tmp_path / "new" / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        query.processAllAvailable()
        assert to_multiset(sink.read()) == to_multiset([(2, 2, 1)])
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_hot_key_duplicates_are_written_by_multiple_tasks(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(comparisons, "COPIES_PER_CHUNK", 50)
    write_rows(tmp_path / "old.parquet", KEY_SCHEMA, [(7, 7)] * 3)
    write_rows(tmp_path / "new.parquet", KEY_SCHEMA, [(7, 7)] * 1004)
    sink = workspace.table("copies")
    new_stream = stream_parquet(spark, str(tmp_path / "new.parquet"), KEY_SCHEMA)

    comparisons.emit_surplus(
        workspace, sink, str(tmp_path / "old.parquet"), new_stream, KEYS
    )
    assert to_multiset(sink.read()) == to_multiset(
        (7, 7, copy_no) for copy_no in range(4, 1005)
    )
    assert max(to_multiset(sink.read().select(F.input_file_name())).values()) < 500


def test_late_arriving_earlier_record_moves_line_between_loaded_and_quarantine(
    spark, tmp_path, workspace
):
    schema = SCHEMAS["load_lines"]
    loaded, quarantine = (
        UpsertTable(workspace.table(name), ["line_id"])
        for name in ("loaded", "quarantine")
    )
    # The malformed lines are synthetic test data.
    for batch_id, (day, raw_lines) in enumerate(
        [(20, ["1,1", "2,x"]), (19, ["1", "2,2"]), (21, ["3,3", "3,3"])]
    ):
        rows = [
            (line_id, batch_id, None, datetime(2024, 3, day), text)
            for line_id, text in enumerate(raw_lines)
        ]
        write_rows(tmp_path / "lines" / f"{batch_id}.parquet", schema, rows)
        load_line_stream(
            workspace,
            loaded,
            quarantine,
            stream_parquet(spark, str(tmp_path / "lines"), schema),
            KEYS,
        )

    assert to_multiset(loaded.read()) == to_multiset([(1, 1, 2, 2)])
    assert to_multiset(quarantine.read()) == to_multiset([(0, 1, "bad_shape", "1")])
