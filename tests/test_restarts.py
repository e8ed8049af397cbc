"""Test that jobs write the same tables whether they run once, are rerun, or are interrupted before each commit."""

from pathlib import Path

import pytest

from snapdiff.queries.catalog import discover_jobs
from snapdiff.sources.workspace import Workspace
from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.support import Stopped, to_multiset, stopping_after

RESUMING_JOBS = [
    "backfill_history_diffs",
    "expire_snapshots",
    "incremental_counts",
    "load_text_lines",
    "merge_counts",
    "register_new_keys",
    "replace_snapshot",
    "sync_snapshot",
    "upsert_records",
]
RESETTING_JOBS = {
    "scenario_surplus_drift": 3,
    "load_with_identity": 2,
    "materialize_counts": 1,
    "new_key_rows": 0,
    "repair_history": 1,
}
SKIPPING_JOBS = [
    "diff_changed_ranges",
    "expire_snapshots",
    "merge_counts",
    "reconciliation_report",
    "replace_snapshot",
    "sync_snapshot",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("dataset"), generate_edge_case_tables()
    )


def read_stored_tables(spark, workspace_dir: Path):
    names = [
        str(versions_dir.parent.relative_to(workspace_dir))
        for versions_dir in workspace_dir.rglob("_versions")
    ]
    tables = {name: Workspace(spark, str(workspace_dir)).table(name) for name in names}
    return {
        name: to_multiset(table.read())
        for name, table in tables.items()
        if table.exists
    }


def run_job_and_collect(spark, job_name, data_dir, workspace_dir):
    return to_multiset(
        discover_jobs()[job_name](spark, data_dir, str(workspace_dir))
    ), read_stored_tables(spark, workspace_dir)


@pytest.mark.parametrize("name", RESUMING_JOBS)
def test_repeatedly_interrupted_job_matches_uninterrupted_run(
    spark, data_dir, tmp_path, name
):
    expected = run_job_and_collect(spark, name, data_dir, tmp_path / "undisturbed")

    interruptions = 0
    while True:
        try:
            # Allow one commit per attempt at first, then more, so jobs that repeat idempotent commits can finish.
            with stopping_after(1 + interruptions // 3):
                resumed = run_job_and_collect(
                    spark, name, data_dir, tmp_path / "stopped"
                )
            break
        except Stopped:
            interruptions += 1

    assert interruptions > 0
    assert resumed == expected
    assert run_job_and_collect(spark, name, data_dir, tmp_path / "stopped") == expected


@pytest.mark.parametrize(("name", "commits"), RESETTING_JOBS.items())
def test_resetting_job_discards_state_from_previous_runs(
    spark, data_root, data_dir, tmp_path, name, commits
):
    expected = run_job_and_collect(spark, name, data_dir, tmp_path / "undisturbed")

    discover_jobs()[name](spark, str(data_root / "sf0.001"), str(tmp_path / "reused"))
    with stopping_after(commits), pytest.raises(Stopped):
        run_job_and_collect(spark, name, data_dir, tmp_path / "reused")

    assert run_job_and_collect(spark, name, data_dir, tmp_path / "reused") == expected


@pytest.mark.parametrize("name", SKIPPING_JOBS)
def test_completed_work_is_skipped_until_input_files_change(spark, tmp_path, name):
    data_dir = write_dataset(tmp_path / "data", generate_edge_case_tables(seed=2))
    workspace_dir = tmp_path / "reused"

    def list_commits():
        always_rewritten_tables = ("summary", "lost_keys")
        return {
            path
            for path in workspace_dir.rglob("_versions/*")
            if path.parents[1].name not in always_rewritten_tables
        }

    first_run = run_job_and_collect(spark, name, data_dir, workspace_dir)
    first_commits = list_commits()
    assert (
        to_multiset(discover_jobs()[name](spark, data_dir, str(workspace_dir))),
        list_commits(),
    ) == (first_run[0], first_commits)

    write_dataset(data_dir, generate_edge_case_tables(seed=3))
    assert (
        run_job_and_collect(spark, name, data_dir, workspace_dir)
        == run_job_and_collect(spark, name, data_dir, tmp_path / "fresh")
        != first_run
    )


@pytest.mark.parametrize(
    "name", ["scenario_keys_drift", "new_key_rows", "expire_snapshots"]
)
def test_reruns_do_not_accumulate_files(spark, data_dir, tmp_path, name):
    def run_and_count_files():
        discover_jobs()[name](spark, data_dir, str(tmp_path))
        return len(list(tmp_path.rglob("part-*.parquet")))

    assert run_and_count_files() == run_and_count_files()
    assert Workspace(spark, str(tmp_path)).leftovers() == []
