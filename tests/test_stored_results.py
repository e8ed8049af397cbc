"""Test the tables that multi-step jobs write alongside their result, and their input validation."""

from datetime import date, datetime

import pytest
from snapdiff.plans import scenarios
from snapdiff.plans.backfill import backfill_changes
from snapdiff.plans.counted_tables import merge_snapshot
from snapdiff.plans.daily_counts import update_daily_counts
from snapdiff.plans.loading import append_with_identity, load_lines
from snapdiff.plans.publishing import publish_if_complete, synchronize, upsert
from snapdiff.plans.reconciliation import reconcile
from snapdiff.sources.dataset import KEY_SCHEMA, KEYS, SNAPSHOT_SCHEMA
from snapdiff.sources.literals import create_literal_df
from tests.awkward_data import write_rows
from tests.support import (
    Stopped,
    to_multiset,
    make_keys_df,
    make_snapshot_df,
    stopping_after,
)

N = None
OLD_ROWS = [(1, 1), (1, 1), (N, N), (2, N), (2, N), (9, 9)]
NEW_ROWS = [(1, 1), (1, 1), (1, 1), (N, N), (2, N), (0, 0), (0, 0)]
LINE_SCHEMA = (
    "line_id BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ, raw_line STRING"
)


def march_date(day):
    return date(2024, 3, day)


def create_lines_df(spark, lines):
    rows = [
        (line_id, day, datetime(2024, 3, day), raw_line)
        for line_id, day, raw_line in lines
    ]
    return create_literal_df(spark, rows, LINE_SCHEMA)


@pytest.fixture
def sources(spark, tmp_path):
    paths = str(tmp_path / "old.parquet"), str(tmp_path / "new.parquet")
    for path, keys in zip(paths, (OLD_ROWS, NEW_ROWS)):
        write_rows(
            path, SNAPSHOT_SCHEMA, [(10 * i, *key) for i, key in enumerate(keys)]
        )
    return {"drift": paths}


def test_default_scenario_writes_numbered_snapshots_counts_and_result(
    workspace, sources
):
    scenarios.write_scenario_result(
        workspace, scenarios.run(workspace, sources, KEY_SCHEMA)
    )

    for name, keys in (("original", OLD_ROWS), ("replacement", NEW_ROWS)):
        assert to_multiset(workspace.table(name).read()) == to_multiset(
            (row_id, *key) for row_id, key in enumerate(keys, 1)
        )
    old_counts_df = workspace.table("old").read()
    new_counts_df = workspace.table("new").read()
    assert (old_counts_df.columns, new_counts_df.columns) == (
        ["oid1", "oid2", "oc"],
        ["nid1", "nid2", "nc"],
    )
    assert to_multiset(old_counts_df) == to_multiset(
        [(1, 1, 2), (N, N, 1), (2, N, 2), (9, 9, 1)]
    )
    assert to_multiset(workspace.table("answer").read()) == to_multiset([(0, 0)])


@pytest.mark.parametrize("selector", [0, 10, 11, -3, "3"])
def test_unknown_scenario_raises_before_loading(workspace, sources, selector):
    with pytest.raises(scenarios.UnknownScenarioError, match="choose from 1 to 9"):
        scenarios.run(workspace, sources, KEY_SCHEMA, selector)

    assert workspace.folder.names() == []


def test_scenario_runs_on_custom_tables_and_keys(spark, tmp_path, workspace):
    paths = str(tmp_path / "old.parquet"), str(tmp_path / "new.parquet")
    for path, rows in zip(
        paths, ([(7, "a", 1)], [(7, "a", 2), (7, N, 3), (7, "a", 4)])
    ):
        write_rows(path, "id INT, c STRING, other INT", rows)

    assert to_multiset(
        scenarios.run_on_tables(workspace, *paths, ["id", "c"], 9).answer()
    ) == to_multiset([(7, "a", 1), (7, N, 1)])
    assert workspace.table("replacement").read().columns == ["row_id", "id", "c"]


@pytest.mark.parametrize(
    ("keys", "selector"), [([], 3), (["absent"], 3), (["id2"], 3), (["id1"], 0)]
)
def test_invalid_scenario_on_custom_tables_raises_before_loading(
    tmp_path, workspace, keys, selector
):
    paths = str(tmp_path / "old.parquet"), str(tmp_path / "new.parquet")
    for path, schema in zip(paths, (KEY_SCHEMA, "id1 INT, id2 BIGINT")):
        write_rows(path, schema, [(1, 1)])

    with pytest.raises(ValueError):
        scenarios.run_on_tables(workspace, *paths, keys, selector)
    assert workspace.folder.names() == []


def test_identity_column_continues_sequence_across_appends(spark, workspace):
    table = workspace.table("loads")
    table.create(f"row_id BIGINT, {SNAPSHOT_SCHEMA}")
    for keys in ([], OLD_ROWS[:2], NEW_ROWS[:1]):
        append_with_identity(
            table,
            make_snapshot_df(spark, keys),
            "id",
            identity="row_id",
            seed=-10,
            step=-5,
        )

    assert to_multiset(table.read().select("row_id", "id")) == to_multiset(
        [(-10, 1), (-15, 2), (-20, 1)]
    )


def test_merge_logs_inserts_updates_and_deletes(spark, workspace):
    counts_table = workspace.table("counts")
    log_table = workspace.table("log")
    for name, keys in (
        ("monday", OLD_ROWS),
        ("tuesday", NEW_ROWS),
        ("tuesday", NEW_ROWS),
    ):
        merge_snapshot(counts_table, log_table, make_keys_df(spark, keys), KEYS, name)

    assert to_multiset(log_table.read().drop("merge")) == to_multiset(
        [
            (1, 1, 3, 2, "updated"),
            (2, N, 1, 2, "updated"),
            (0, 0, 2, N, "inserted"),
            (9, 9, 0, 1, "deleted"),
        ]
    )


@pytest.mark.parametrize(
    ("replacement", "decision", "lost"),
    [
        ([*OLD_ROWS, (5, 5)], (0, True), None),
        (OLD_ROWS, (0, False), []),
        (NEW_ROWS, (2, False), [(2, N, 2, 1), (9, 9, 1, 0)]),
    ],
)
def test_replacement_is_published_only_if_strict_superset(
    spark, workspace, replacement, decision, lost
):
    live_table = workspace.table("live")
    lost_keys_table = workspace.table("lost")
    old_df = make_snapshot_df(spark, OLD_ROWS)
    new_df = make_snapshot_df(spark, replacement, first_id=100)
    live_table.replace(old_df)

    assert (
        publish_if_complete(live_table, lost_keys_table, new_df, KEYS, "tuesday")
        == decision
    )
    assert to_multiset(live_table.read()) == to_multiset(
        new_df if lost is None else old_df
    )
    assert (
        not lost_keys_table.exists
        if lost is None
        else to_multiset(lost_keys_table.read()) == to_multiset(lost)
    )


def test_sync_writes_minimal_change_set(spark, workspace):
    target_table = workspace.table("target")
    changes_table = workspace.table("changes")
    target_table.replace(make_snapshot_df(spark, OLD_ROWS))
    synchronize(
        target_table,
        changes_table,
        make_snapshot_df(spark, NEW_ROWS, first_id=100),
        "tuesday",
    )

    assert to_multiset(changes_table.read()) == to_multiset(
        [
            ("delete", 5, 2, N),
            ("delete", 6, 9, 9),
            ("insert", 7, 1, 1),
            ("insert", 8, 0, 0),
            ("insert", 9, 0, 0),
        ]
    )
    assert to_multiset(target_table.read().drop("id")) == to_multiset(NEW_ROWS)


def test_upsert_ignores_stale_versions(spark, workspace):
    target_table = workspace.table("records")
    schema = "id BIGINT, code STRING, version INT"
    upsert(
        target_table,
        create_literal_df(spark, [(1, N, 5), (2, "", 5), (3, "a", 5)], schema),
        ["code"],
        "version",
        "old",
    )
    upsert(
        target_table,
        create_literal_df(spark, [(7, N, 4), (8, "", N), (0, "a", 5)], schema),
        ["code"],
        "version",
        "new",
    )

    latest_df = target_table.read().select("code", "side", "source_id")
    assert to_multiset(latest_df) == to_multiset(
        [(N, "old", 1), ("", "old", 2), ("a", "new", 0)]
    )


def test_later_load_ignores_already_loaded_or_quarantined_lines(spark, workspace):
    loaded_table = workspace.table("loaded")
    quarantine_table = workspace.table("quarantine")
    # The malformed lines are synthetic test data.
    load_lines(
        loaded_table,
        quarantine_table,
        create_lines_df(spark, [(1, 1, "5,NULL"), (2, 1, "5,x"), (3, 1, N)]),
        KEYS,
    )
    load_lines(
        loaded_table,
        quarantine_table,
        create_lines_df(spark, [(1, 2, "5"), (2, 2, "5,6"), (4, 2, ",7")]),
        KEYS,
    )

    assert to_multiset(loaded_table.read()) == to_multiset([(1, 1, 5, N), (4, 2, 0, 7)])
    assert to_multiset(quarantine_table.read()) == to_multiset(
        [(2, 1, "bad_value", "5,x"), (3, 1, "bad_shape", N)]
    )


def test_daily_counts_respect_cutoff_date_and_count_original_once(spark, workspace):
    tables = workspace.table("counts"), workspace.table("parsed")
    lines_df = create_lines_df(
        spark, [(1, 1, "1,1"), (1, 2, "1,1"), (2, 2, "1,1"), (3, 2, "4,4")]
    )

    first_day_df = update_daily_counts(
        *tables, make_keys_df(spark, [(1, 1)]), lines_df, KEYS, through=march_date(1)
    )
    assert to_multiset(first_day_df) == to_multiset([(1, 1, 1, 2)])
    assert list(tables[0].progress) == ["2024-03-01"]
    assert to_multiset(
        update_daily_counts(*tables, make_keys_df(spark, []), lines_df, KEYS)
    ) == to_multiset([(1, 1, 2, 3), (4, 4, 1, 1)])


def test_only_days_with_late_arriving_lines_are_reprocessed(spark, workspace):
    counts_table = workspace.table("counts")
    parsed_table = workspace.table("parsed")
    log_lines = [(1, 1, "1,1"), (2, 2, "2,2"), (3, 3, "3,3")]

    def run_update():
        return to_multiset(
            update_daily_counts(
                counts_table,
                parsed_table,
                make_keys_df(spark, [(1, 1)]),
                create_lines_df(spark, log_lines),
                KEYS,
            )
        )

    assert run_update() == to_multiset([(1, 1, 1, 2), (2, 2, 1, 1), (3, 3, 1, 1)])
    first_day_dir, second_day_dir, _ = parsed_table.folders()

    log_lines += [(4, 3, "NULL,"), (1, 3, "9,9")]
    assert run_update() == to_multiset(
        [(1, 1, 1, 2), (2, 2, 1, 1), (3, 3, 1, 1), (N, 0, 1, 1)]
    )
    assert parsed_table.folders()[:2] == [first_day_dir, second_day_dir]

    # An earlier delivery of line 2 arrives late, and another line arrives between the interruption and the restart.
    log_lines += [(2, 1, "1,1")]
    with stopping_after(1), pytest.raises(Stopped):
        run_update()
    log_lines += [(5, 1, "3,3")]
    assert run_update() == to_multiset([(1, 1, 2, 3), (3, 3, 2, 2), (N, 0, 1, 1)])
    assert (
        len(parsed_table.parts),
        parsed_table.folders()[0],
        workspace.leftovers(),
    ) == (3, second_day_dir, [])


def test_backfill_writes_only_pending_forced_or_stale_dates(spark, workspace):
    def create_history_df(keys_by_day):
        rows = [
            (march_date(day), *key) for day, keys in keys_by_day.items() for key in keys
        ]
        return create_literal_df(spark, rows, f"snapshot_date DATE, {KEY_SCHEMA}")

    table = workspace.table("changes")
    keys_by_day = {1: [(1, N)], 2: [(1, N)], 4: [(1, N), (2, 2)], 5: [(2, 2)]}
    with stopping_after(2), pytest.raises(Stopped):
        backfill_changes(
            table, create_history_df(keys_by_day), KEYS, dates_per_commit=1
        )
    assert backfill_changes(table, create_history_df(keys_by_day), KEYS) == [
        march_date(4),
        march_date(5),
    ]
    assert backfill_changes(table, create_history_df(keys_by_day), KEYS) == []

    keys_by_day[5] = keys_by_day[4]
    unchanged_dir = table.folders()[0]
    assert backfill_changes(
        table, create_history_df(keys_by_day), KEYS, redo=[march_date(5)]
    ) == [march_date(5)]
    assert table.folders() == [unchanged_dir]

    keys_by_day[3] = keys_by_day[4]
    assert backfill_changes(table, create_history_df(keys_by_day), KEYS) == [
        march_date(3),
        march_date(4),
    ]
    assert to_multiset(table.read()) == to_multiset(
        [(march_date(3), march_date(2), 2, 2, 0, 1)]
    )


def test_reconciliation_writes_all_results_and_resumes_after_invalid_pair(
    spark, workspace
):
    old_df = make_snapshot_df(spark, OLD_ROWS)
    new_df = make_snapshot_df(spark, NEW_ROWS)
    with pytest.raises(ValueError, match="replacement of pair 'second' has 7 rows"):
        reconcile(
            workspace,
            {"first": (old_df, new_df), "second": (old_df, new_df.union(new_df))},
            KEYS,
        )
    assert not workspace.table("summary").exists

    completed_dirs = workspace.table("pairs/first/surplus").folders()
    summary_df = reconcile(
        workspace, {"first": (old_df, new_df), "second": (old_df, old_df)}, KEYS
    )
    assert workspace.table("pairs/first/surplus").folders() == completed_dirs
    assert to_multiset(summary_df) == to_multiset(
        [("first", 6, 7, 1, 1, 1, 1, 1, 3, 2), ("second", 6, 6, 0, 0, 0, 0, 4, 0, 0)]
    )
    expected_tables = {
        "new_keys": [(0, 0)],
        "changed_counts": [(0, 0, 2), (1, 1, 3), (2, N, 1)],
        "surplus": [(0, 0, 2), (1, 1, 1)],
        "lost_records": [(2, N, 2, 1), (9, 9, 1, 0)],
    }
    for name, rows in expected_tables.items():
        assert to_multiset(
            workspace.table(f"pairs/first/{name}").read()
        ) == to_multiset(rows)


def test_completed_pair_is_recomputed_when_input_files_or_keys_change(
    spark, workspace, sources
):
    old_df, new_df = map(spark.read.parquet, sources["drift"])

    def reconcile_and_get_counts(pair, keys):
        return (
            reconcile(workspace, {"pair": pair}, keys)
            .select("surplus_rows", "keys_added")
            .first()
        )

    assert reconcile_and_get_counts((old_df, new_df), KEYS) == (3, 1)
    assert reconcile_and_get_counts((new_df, old_df), KEYS) == (2, 1)
    reconcile_and_get_counts((new_df, old_df), ["id2"])
    assert workspace.table("pairs/pair/new_keys").read().columns == ["id2"]
