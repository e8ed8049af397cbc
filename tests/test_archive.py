"""Tests for archive retention and repair, using hand-computed expected results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from snapdiff.operators.numbering import with_rank
from snapdiff.plans.archive import (
    apply_retention,
    repair,
    compute_retention_stats,
    archive_snapshots,
)
from snapdiff.sources.dataset import KEYS, SCHEMAS
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import ScratchSpace
from tests.support import to_multiset, settings

NULL = None


def march_date(day):
    return date(2024, 3, day)


def make_history_df(spark, rows):
    """Build a snapshot history DataFrame from ``(day, id, load_hour, *key)`` tuples."""
    typed_rows = [
        (row_id, march_date(day), datetime(2024, 4, 1, hour), *key)
        for day, row_id, hour, *key in rows
    ]
    return create_literal_df(spark, typed_rows, SCHEMAS["snapshot_history"])


def test_retention_drops_expired_partitions_and_keeps_their_counts(spark, workspace):
    archive = workspace.table("archive")
    counts = workspace.table("counts")
    rows = [
        (1, 1, 0, NULL, 1),
        (1, 1, 0, NULL, 1),
        (1, 2, 0, 0, 1),
        (2, 1, 0, 5, 5),
        (8, 1, 0, 5, 5),
    ]
    archive_snapshots(archive, make_history_df(spark, rows))
    (archive.folder / "_notes.txt").publish_text("not the job's")

    for _ in range(2):
        apply_retention(archive, counts, KEYS, days=7)
        assert to_multiset(counts.read()) == to_multiset(
            [(march_date(1), NULL, 1, 2), (march_date(1), 0, 1, 1)]
        )
        assert to_multiset(compute_retention_stats(archive, counts)) == to_multiset(
            [
                (march_date(1), True, 0, 2, 3),
                (march_date(2), False, 1, 0, 0),
                (march_date(8), False, 1, 0, 0),
            ]
        )

    archive_snapshots(archive, make_history_df(spark, [(9, 1, 0, 6, 6)]))
    apply_retention(archive, counts, KEYS, days=7)
    assert sorted(archive.parts) == ["2024-03-08", "2024-03-09"]
    assert counts.read().count() == 3
    assert (archive.folder / "_notes.txt").is_file()


def test_expired_files_from_previous_process_are_reported_but_not_deleted(
    spark, workspace, start_new_process, caplog
):
    archive = workspace.table("archive")
    counts = workspace.table("counts")
    archive_snapshots(
        archive, make_history_df(spark, [(1, 1, 0, 5, 5), (8, 1, 0, 5, 5)])
    )
    expired_dir, _ = archive.folders()

    start_new_process()
    apply_retention(archive, counts, KEYS, days=7)

    assert (archive.parts, counts.parts) == (["2024-03-08"], ["2024-03-01"])
    assert workspace.leftovers() == [expired_dir]
    assert expired_dir in caplog.text


def test_repair_deduplicates_reloads_and_reassigns_conflicting_ids(spark, workspace):
    repaired = workspace.table("repaired")
    quarantine = workspace.table("quarantine")
    reloaded_rows = [(1, 5, 3, NULL, 1), (1, 5, 2, NULL, 1), (1, 5, 2, NULL, 1)]
    conflicting_rows = [(1, 5, 2, 0, 1), (1, 5, 4, 0, 0), (1, 9, 9, 7, 7)]
    null_id_rows = [
        (1, NULL, 2, NULL, 1),
        (1, NULL, 1, 8, 8),
        (2, NULL, 1, 8, 8),
        (2, NULL, 1, 8, 8),
    ]

    repair(
        repaired,
        quarantine,
        make_history_df(spark, reloaded_rows + conflicting_rows + null_id_rows),
        KEYS,
    )
    first_run_df = repaired.read()
    assert to_multiset(
        first_run_df.select(
            F.day("snapshot_date"),
            "id",
            "source_id",
            *KEYS,
            F.hour("loaded_at"),
            "n_loads"
        )
    ) == to_multiset(
        [
            (1, 5, 5, 0, 1, 2, 1),
            (1, 9, 9, 7, 7, 9, 1),
            (1, 10, NULL, 8, 8, 1, 1),
            (1, 11, 5, NULL, 1, 2, 3),
            (1, 12, NULL, NULL, 1, 2, 1),
            (1, 13, 5, 0, 0, 4, 1),
            (2, 1, NULL, 8, 8, 1, 1),
            (2, 2, NULL, 8, 8, 1, 1),
        ]
    )
    assert to_multiset(
        quarantine.read().select("id", *KEYS, F.hour("loaded_at"))
    ) == to_multiset([(5, NULL, 1, 2), (5, NULL, 1, 3)])

    repair(repaired, quarantine, first_run_df, KEYS)
    assert to_multiset(repaired.read().drop("source_id", "n_loads")) == to_multiset(
        first_run_df.drop("source_id", "n_loads")
    )
    assert quarantine.read().isEmpty()


def test_tied_rows_are_ranked_across_multiple_tasks(spark):
    df = spark.range(6000).selectExpr(
        "id % 2 AS half", "if(id < 10, -id, NULL) AS value"
    )

    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), ScratchSpace() as scratch:
        ranked_df = with_rank(df, ["value"], "rank", scratch, within=["half"])
        assert to_multiset(ranked_df.select("half", "rank")) == to_multiset(
            (half, rank) for half in (0, 1) for rank in range(1, 3001)
        )
        assert to_multiset(ranked_df.filter("rank = 1")) == to_multiset(
            [(0, -8, 1), (1, -9, 1)]
        )
        assert len(ranked_df.inputFiles()) > 6
