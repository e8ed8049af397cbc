"""Tests that table writes are atomic and that cleanup only deletes data owned by the current process."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapdiff.plans.running_tables import AppendOnlyTable, UpsertTable, CounterTable
from snapdiff.sources import parquet
from snapdiff.sources.dataset import KEY_SCHEMA, KEYS, SNAPSHOT_SCHEMA
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.parquet import read_with_identity
from snapdiff.sources.scratch import ScratchSpace, cached, get_shared_root
from snapdiff.sources.signatures import compute_input_signature
from snapdiff.sources.workspace import Workspace
from tests.awkward_data import write_rows
from tests.support import (
    NO_BROADCAST,
    Stopped,
    to_multiset,
    make_keys_df,
    settings,
    stopping_after,
)


def test_create_append_replace_and_drop(spark, workspace):
    table = workspace.table("keys")
    assert not table.exists

    table.create(KEY_SCHEMA)
    assert (table.read().columns, table.read().count()) == (list(KEYS), 0)

    table.append(make_keys_df(spark, [(1, None)]), {"load": 1})
    table.append(make_keys_df(spark, [(2, 3)]).select("id2", "id1"), {"load": 2})
    reopened = workspace.table("keys")
    assert (to_multiset(reopened.read()), reopened.progress) == (
        to_multiset([(1, None), (2, 3)]),
        {"load": 2},
    )

    table.replace(table.read().filter("id1 = 2"))
    assert (
        to_multiset(reopened.read())
        == to_multiset(spark.read.parquet(*table.folders()))
        == to_multiset([(2, 3)])
    )

    table.drop()
    assert (reopened.exists, reopened.progress) == (False, {})
    with pytest.raises(FileNotFoundError):
        reopened.read()


def test_append_rejects_schema_mismatch(spark, workspace):
    table = workspace.table("keys")
    table.create("id1 BIGINT, id2 INT")

    with pytest.raises(ValueError, match="schemas differ"):
        table.append(make_keys_df(spark, [(1, 1)]))


def test_interrupted_or_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("keys")
    table.replace(make_keys_df(spark, [(1, 1)]))

    with stopping_after(0), pytest.raises(Stopped):
        table.replace(make_keys_df(spark, [(2, 2)]), {"done": True})
    with pytest.raises(Exception, match="broken row"):
        table.append(
            table.read().withColumn("id1", F.raise_error("broken row").cast("int"))
        )

    reopened = workspace.table("keys")
    assert (to_multiset(reopened.read()), reopened.progress) == (
        to_multiset([(1, 1)]),
        {},
    )


def test_reads_have_snapshot_isolation(spark, workspace):
    table = workspace.table("keys")
    table.replace(make_keys_df(spark, [(1, 1)]))
    snapshot_df = table.read()
    table.replace(make_keys_df(spark, [(2, 2)]))

    assert to_multiset(snapshot_df) == to_multiset([(1, 1)])


def test_version_file_cannot_be_overwritten(workspace):
    (workspace.folder / "version").publish_text("first")

    with pytest.raises(FileExistsError):
        (workspace.folder / "version").publish_text("second")
    assert (workspace.folder / "version").read_text() == "first"


def test_exactly_one_concurrent_commit_succeeds(workspace):
    for version in range(5):
        file = workspace.folder / f"version {version}"
        with ThreadPoolExecutor(8) as pool:
            futures = {
                writer: pool.submit(file.publish_text, writer) for writer in "abcdefgh"
            }

        assert [
            writer for writer, future in futures.items() if not future.exception()
        ] == [file.read_text()]


def test_write_fails_on_concurrent_commit(spark, workspace, monkeypatch):
    slow_writer = workspace.table("keys")
    fast_writer = workspace.table("keys")
    original_write = slow_writer._write

    def write_after_concurrent_commit(df):
        fast_writer.replace(make_keys_df(spark, [(2, 2)]))
        return original_write(df)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.replace(make_keys_df(spark, [(1, 1)]))
    assert to_multiset(slow_writer.read()) == to_multiset([(2, 2)])


def test_extract_is_plain_parquet_folder_with_latest_rows(
    spark, workspace, start_new_process
):
    for rows in ([(1, 1)], [(2, 2)]):
        workspace.extract("out").replace(make_keys_df(spark, rows))
    assert workspace.folder.names() == ["out"]

    start_new_process()
    workspace.extract("out").replace(make_keys_df(spark, [(3, None)]))
    assert to_multiset(spark.read.parquet(workspace.path("out"))) == to_multiset(
        [(3, None)]
    )
    (leftover_folder,) = workspace.leftovers()
    assert pq.read_table(list(Path(leftover_folder).glob("*.parquet"))).to_pylist() == [
        {"id1": 2, "id2": 2}
    ]


def test_extract_does_not_overwrite_unmanaged_folder(spark, workspace):
    make_keys_df(spark, [(1, 1)]).write.parquet(workspace.path("out"))

    with pytest.raises(FileExistsError, match="not an extract"):
        workspace.extract("out").replace(make_keys_df(spark, []))


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with ScratchSpace() as scratch:
        tables = released_df, _, retained_df = [
            scratch.store(spark.range(1, numPartitions=1)) for _ in range(3)
        ]
        files = [
            Path(table.inputFiles()[0].removeprefix("file://")) for table in tables
        ]
        scratch.release(released_df)
        scratch.keep(retained_df)
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, False, True]


def test_input_signature_depends_on_files_and_filters(spark, tmp_path):
    path = tmp_path / "keys" / "100% [odd] name.parquet"

    def compute_signatures():
        table = spark.read.parquet(str(path.parent))
        return [
            compute_input_signature(df)
            for df in (table, table.filter("id1 = 1"), table.filter("id1 = 2"))
        ]

    write_rows(path, KEY_SCHEMA, [(1, 1), (2, 2)])
    initial_signatures = compute_signatures()
    assert len(set(initial_signatures)) == 3
    assert compute_signatures() == initial_signatures
    write_rows(path, KEY_SCHEMA, [(1, 1), (2, 3)])
    assert [
        new == old for new, old in zip(compute_signatures(), initial_signatures)
    ] == [False, True, False]


def test_cleanup_only_removes_folders_written_by_current_process(
    spark, workspace, start_new_process
):
    workspace.table("keys").replace(make_keys_df(spark, [(1, 1)]))
    start_new_process()
    table = workspace.table("keys")
    (inherited_folder,) = table.folders()
    table.replace(make_keys_df(spark, [(2, 2)]))
    (owned_folder,) = table.folders()
    table.replace(make_keys_df(spark, [(3, 3)]))
    assert sorted(table.unused_folders()) == sorted([inherited_folder, owned_folder])

    table.free_unused()
    assert table.unused_folders() == [inherited_folder]
    assert to_multiset(table.read()) == to_multiset([(3, 3)])
    table.drop()
    assert workspace.leftovers() == [inherited_folder]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, workspace
):
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    table = workspace.table("daily")
    schema = "day DATE, n INT"
    all_days_df = create_literal_df(spark, [(day1, 1), (day2, 2), (day3, 3)], schema)
    table.replace_partitions(all_days_df, "day", [day1, day2, day3])
    table.replace_partitions(
        create_literal_df(spark, [(day2, 20)], schema), "day", [day2, day3]
    )

    assert to_multiset(table.read()) == to_multiset([(day1, 1), (day2, 20)])
    assert [Path(folder).name for folder in table.folders()] == [
        "day=2024-03-01",
        "day=2024-03-02",
    ]


def test_compaction_preserves_counter_and_upsert_table_contents(spark, workspace):
    counter_table = CounterTable(workspace.table("sums"), ["id1"], max_parts=2)
    upsert_table = UpsertTable(workspace.table("latest"), ["id1"], max_parts=2)
    totals, latest_values = {}, {}
    for batch_id, updates in enumerate(
        [{None: 1, 1: 5}, {None: 0, 2: 1}, {1: 2}, {None: 4, 2: 0}, {3: 0}]
    ):
        updates_df = make_keys_df(spark, updates.items())
        counter_table.add(updates_df.withColumn("id2", F.col("id2").cast("long")), {})
        upsert_table.upsert(
            updates_df.withColumn(UpsertTable.PRESENT, F.col("id2") != 0), batch_id, {}
        )
        totals.update(
            {key: totals.get(key, 0) + value for key, value in updates.items()}
        )
        latest_values.update(updates)

        assert to_multiset(counter_table.read()) == to_multiset(totals.items())
        assert to_multiset(upsert_table.read()) == to_multiset(
            item for item in latest_values.items() if item[1]
        )
        assert max(len(counter_table.table.parts), len(upsert_table.table.parts)) <= 2


def test_append_only_table_preserves_rows_and_bounds_part_count(spark, workspace):
    table = workspace.table("log")
    for batch_id in range(6):
        AppendOnlyTable(table, max_parts=2).append(
            make_keys_df(spark, [(None, batch_id % 2)]), {"batch": batch_id}
        )
        assert max(len(table.parts), len(table.unused_folders())) <= 2

    assert to_multiset(table.read()) == to_multiset([(None, 0), (None, 1)] * 3)
    assert table.progress == {"batch": 5}


def test_small_upserts_do_not_rewrite_large_base_part(spark, workspace):
    def make_updates(ids_df, present):
        return ids_df.select(
            "id",
            F.xxhash64("id").alias("value"),
            F.lit(present).alias(UpsertTable.PRESENT),
        )

    upsert_table = UpsertTable(workspace.table("live"), ["id"])
    upsert_table.upsert(make_updates(spark.range(50_000), True), 0, {})
    (base_folder,) = upsert_table.table.folders()
    for batch_id in range(1, 101):
        upsert_table.upsert(
            make_updates(spark.range(batch_id, batch_id + 1, numPartitions=1), False),
            batch_id,
            {},
        )

    assert upsert_table.table.folders()[0] == base_folder
    assert len(upsert_table.table.parts) <= upsert_table.max_parts
    assert upsert_table.read().agg(
        F.count("*"), F.count_if(F.col("id") <= 100)
    ).first() == (49_900, 1)


def test_identity_column_is_consecutive_across_files(spark, tmp_path):
    keys = [(value % 7 or None, value % 3) for value in range(500)]
    for file_index, file_keys in enumerate([keys[:120], [], keys[120:121], keys[121:]]):
        write_rows(
            tmp_path / f"part {file_index}.parquet",
            SNAPSHOT_SCHEMA,
            [(9, *key) for key in file_keys],
        )

    rows = read_with_identity(spark, str(tmp_path), KEY_SCHEMA).collect()
    assert sorted(row.id for row in rows) == list(range(1, 501))
    assert to_multiset(row[1:] for row in rows) == to_multiset(keys)


def test_identity_column_is_consecutive_across_file_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_BROADCAST_FILES", 0)
    pq.write_table(
        pa.table({"position": range(1, 5001)}),
        tmp_path / "rows.parquet",
        row_group_size=300,
    )

    with settings(spark, {**NO_BROADCAST, "spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_with_identity(
            spark, str(tmp_path / "rows.parquet"), "position BIGINT"
        )
        assert to_multiset(df) == to_multiset(
            (position, position) for position in range(1, 5001)
        )


def test_small_cached_result_is_coalesced_on_write(spark, workspace):
    table = workspace.table("counts")
    counts_df = spark.range(999).groupBy(-F.col("id")).count()

    with settings(spark, {"spark.sql.shuffle.partitions": "200"}), cached(counts_df):
        table.replace(counts_df.toDF("id", "n"))
    assert len(table.read().inputFiles()) == 1


def test_default_workspace_gets_unique_path_under_shared_root(spark):
    first_path, second_path = (str(Workspace(spark).folder) for _ in range(2))

    assert first_path != second_path
    assert first_path.startswith(get_shared_root(spark))


def test_shared_root_must_be_configured_on_cluster():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None

    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_root(cluster_session) == "hdfs:///shared"
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
