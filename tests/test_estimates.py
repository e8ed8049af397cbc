"""Tests for the guarantees of estimates, samples and sketches, checked against exact results."""

import math
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from snapdiff import diff, tally
from snapdiff.operators import sketches
from snapdiff.operators.counting import union_all
from snapdiff.operators.ranges import RangePartitioning, compute_fingerprints
from snapdiff.plans.screening import find_definitely_new_keys, write_bloom_filter
from snapdiff.queries import estimates
from snapdiff.sources.dataset import KEYS, read_pair
from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.support import to_multiset, make_keys_df, run_duckdb_query


@pytest.fixture(scope="module", params=["sf0.1", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sf0.1":
        return str(data_root / request.param)
    return write_dataset(
        tmp_path_factory.mktemp("dataset"),
        generate_edge_case_tables() if request.param == "awkward" else {},
    )


def test_pairwise_snapshot_similarity_approximates_jaccard(spark, data_dir):
    keys_by_date = defaultdict(list)
    for snapshot_date, *key in run_duckdb_query(
        data_dir, "SELECT snapshot_date, id1, id2 FROM snapshot_history"
    )[1]:
        keys_by_date[snapshot_date].append(tuple(key))

    rows = estimates.approx_history_similarity(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(keys_by_date), 2)
    )
    for row in rows:
        old_keys = keys_by_date[row.old_date]
        new_keys = keys_by_date[row.new_date]
        assert (row.old_rows, row.new_rows) == (len(old_keys), len(new_keys))
        assert row.similarity == pytest.approx(
            len(set(old_keys) & set(new_keys)) / len({*old_keys, *new_keys}), abs=0.03
        )


def test_sketches_stay_small_and_accurate_for_large_snapshots(spark):
    id_ranges = {
        date(2024, 3, 1): (0, 600_000),
        date(2024, 3, 2): (200_000, 800_000),
        date(2024, 3, 3): (0, 50),
    }
    history_df = union_all(
        spark.range(*id_range).withColumn("snapshot_date", F.lit(day))
        for day, id_range in id_ranges.items()
    )
    sketches_df = sketches.build_snapshot_sketches(history_df, ["id"])

    assert max(len(row.sketch) for row in sketches_df.collect()) < 140_000
    similarities = [
        row.similarity
        for row in sorted(
            sketches.estimate_snapshot_similarities(sketches_df).collect()
        )
    ]
    assert similarities == pytest.approx([0.5, 0, 0], abs=0.03)


def test_stored_bloom_filter_is_reusable_and_rejects_mismatched_key_types(
    spark, workspace
):
    old_df = make_keys_df(spark, [(1, None), (None, None)])
    new_df = make_keys_df(spark, [(1, None), (None, 1), (None, None)])
    write_bloom_filter(workspace.table("filter"), old_df, KEYS)

    assert to_multiset(
        find_definitely_new_keys(workspace.table("filter"), new_df, KEYS)
    ) == to_multiset(diff(old_df, new_df, KEYS, "surplus"))
    with pytest.raises(ValueError, match="types"):
        find_definitely_new_keys(
            workspace.table("filter"),
            new_df.withColumn("id1", new_df.id1.cast("long")),
            KEYS,
        )


def test_sampling_depends_only_on_key_values(spark, data_root):
    old_df, new_df = read_pair(spark, data_root / "sf0.001")
    keys_df = tally(old_df, new_df, KEYS).select(*KEYS).repartition(3)

    samples = [
        to_multiset(sketches.compare_sampled_key_counts(*pair, KEYS, 0.1).select(*KEYS))
        for pair in [(old_df, new_df), (keys_df, old_df)]
    ]
    assert samples[0] == samples[1]


def test_digest_is_order_independent_and_detects_subtle_changes(spark):
    def compute_digest(keys):
        return (
            compute_fingerprints(
                make_keys_df(spark, keys), KEYS, RangePartitioning("id1", 256)
            )
            .first()
            .digest
        )

    keys = [(1, 2), (2, 1), (3, None)]
    assert compute_digest(keys) == compute_digest(reversed(keys))
    variants = [
        [*keys, (1, 2), (1, 2)],
        [*keys, (2, 1), (2, 1)],
        [(1, 2), (2, 1), (3, 0)],
        [(1, 1), (2, 2), (3, None)],
    ]
    assert len({compute_digest(variant) for variant in [keys, *variants]}) == 5
