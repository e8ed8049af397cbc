"""Test that each built-in job with a reference SQL query returns the same rows as that query."""

import inspect

import pytest

from snapdiff.operators import skew
from snapdiff.queries.catalog import discover_jobs
from snapdiff.sources.dataset import read_table
from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.support import NO_BROADCAST, assert_matches_sql, settings

JOBS = discover_jobs()
REFERENCE_SQL = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}

# These jobs have no exact expected output. Their guarantees are tested in test_estimates and test_matching.
WITHOUT_SQL = {
    "approx_key_overlap",
    "approx_history_similarity",
    "screen_new_keys",
    "sample_tally",
    "range_fingerprints",
    "score_record_matches",
    "link_rekeyed_records",
}
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "GlobalLimit",
)


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "no originals"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sf0.01":
        return str(data_root / request.param)
    tables = generate_edge_case_tables()
    if request.param == "no originals":
        tables = {
            name: rows
            for name, rows in tables.items()
            if name in ("replacement_data", "replacement_clean")
        }
    return write_dataset(tmp_path_factory.mktemp("dataset"), tables)


@pytest.mark.parametrize(
    "name", ["diff_after_remaps", "remap_families", "diff_changed_ranges"]
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, data_root, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    small_data_dir = str(data_root / "sf0.001")

    with settings(spark, NO_BROADCAST):
        assert_matches_sql(
            JOBS[name](spark, small_data_dir), small_data_dir, REFERENCE_SQL[name]
        )
