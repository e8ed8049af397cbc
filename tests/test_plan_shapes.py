"""Test the physical plans of the main jobs when their inputs are too large to broadcast."""

import re

import pytest
from snapdiff.operators.methods import compare_methods
from snapdiff.queries.catalog import discover_jobs
from snapdiff.sources.dataset import KEYS, read_pair
from tests.support import NO_BROADCAST, physical_plan, settings


@pytest.fixture
def plan_of(spark, data_root):
    with settings(spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "500"}):
        yield lambda job_name: physical_plan(
            discover_jobs()[job_name](spark, str(data_root / "sf0.001"))
        )


@pytest.mark.parametrize(
    "name",
    [
        f"diff_{kind}"
        for kind in ("keys", "counts", "surplus", "strict_nulls", "blank_nulls")
    ]
    + ["key_tally", "changed_records"],
)
def test_diff_uses_partial_aggregation_with_one_shuffle_and_no_join(plan_of, name):
    plan = plan_of(name)

    assert plan.count("Exchange ") == 1
    assert "partial_" in plan.split("Exchange ")[1]
    assert "Join" not in plan


def test_bucketed_counts_are_compared_without_a_shuffle(plan_of):
    assert "Exchange" not in plan_of("diff_bucketed_counts")


def test_keys_are_sampled_before_the_shuffle(plan_of):
    post_shuffle, pre_shuffle = plan_of("sample_tally").split("Exchange ")

    assert "xxhash64" in pre_shuffle
    assert "xxhash64" not in post_shuffle


def test_top_n_limit_is_applied_before_the_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_surplus_keys"))


@pytest.mark.parametrize(
    "name",
    [
        "keys_not_in",
        "join_not_in",
        "keys_blank_lateral",
        "new_key_rows",
        "explain_new_keys",
    ],
)
def test_unbounded_inputs_are_not_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["keys_left_join", "keys_not_exists", "keys_lateral", "surplus_left_join"]
)
def test_strict_join_reuses_aggregation_partitioning(plan_of, name):
    assert plan_of(name).count("Exchange ") == 2


@pytest.mark.parametrize(
    ("question", "n_scans"), [("keys", 0), ("counts", 0), ("surplus", 2)]
)
def test_compare_methods_materializes_or_reuses_key_counts(
    spark, data_root, question, n_scans
):
    with settings(spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "500"}):
        result_df = compare_methods(
            *read_pair(spark, str(data_root / "sf0.001"), "clean"), KEYS, question
        )
        result_df.collect()
        executed_plan = physical_plan(result_df).split("== Initial Plan ==")[0]

    assert len(re.findall(r"FileScan .*_clean\.parquet", executed_plan)) == n_scans


def test_changed_range_filters_are_pushed_down(plan_of):
    assert (
        len(
            re.findall(
                r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(id1",
                plan_of("diff_changed_ranges"),
            )
        )
        == 2
    )
