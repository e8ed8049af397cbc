"""Test that row-level operators give exact results and avoid oversized groups when one key holds a third of the rows."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import zip_longest

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from snapdiff.operators import skew
from snapdiff.operators.deliveries import audit_batches
from snapdiff.operators.numbering import find_sequence_gaps, with_sequence
from snapdiff.operators.rows import (
    find_unmatched_rows,
    build_row_crosswalk,
    rows_with_new_keys,
)
from snapdiff.operators.skew import SLICE, profile_skew, null_safe_join, salted_join
from snapdiff.sources.dataset import KEYS, SNAPSHOT_SCHEMA
from snapdiff.sources.literals import create_literal_df
from tests.support import NO_BROADCAST, to_multiset, make_keys_df, settings

HOT_KEY = (None, 7)
ID_LAYOUTS = {
    "dense": lambda rng, n: rng.sample(range(-100, n + 200), n),
    "scattered": lambda rng, n: rng.sample(range(-(2**61), 2**61), n),
    "clustered with outliers": lambda rng, n: [
        *range(2**60, 2**60 + n - 2),
        -(2**62),
        2**62 - 1,
    ],
}


def generate_skewed_rows(n, layout="dense", seed=0, hot=(HOT_KEY,)):
    rng = random.Random(seed)
    keys = [
        (
            rng.choice(hot)
            if i < n // 3
            else (rng.randrange(2000), rng.choice([None, 0, 1]))
        )
        for i in range(n)
    ]
    rows = [(row_id, *key) for row_id, key in zip(ID_LAYOUTS[layout](rng, n), keys)]
    rng.shuffle(rows)
    return rows


def group_ids_by_key(rows):
    ids_by_key = defaultdict(list)
    for row_id, *key in sorted(rows, key=lambda row: row[0]):
        ids_by_key[tuple(key)].append(row_id)
    return ids_by_key


@pytest.mark.parametrize("layout", ID_LAYOUTS)
def test_slices_are_balanced_for_any_id_distribution(spark, layout):
    df = create_literal_df(spark, generate_skewed_rows(30_000, layout), SNAPSHOT_SCHEMA)
    skew_profile = profile_skew(df, KEYS, "id")

    assert to_multiset(
        df.filter(skew_profile.is_hot(KEYS)).select(*KEYS).distinct()
    ) == to_multiset([HOT_KEY])
    sliced_rows = sorted(
        skew_profile.with_slice(df, "id").select("id", SLICE).collect()
    )
    assert [slice_id for _, slice_id in sliced_rows] == sorted(
        slice_id for _, slice_id in sliced_rows
    )
    assert max(Counter(slice_id for _, slice_id in sliced_rows).values()) < 2500


@pytest.mark.parametrize("layout", ID_LAYOUTS)
def test_sequence_and_gaps_match_sorted_reference(spark, layout):
    rows = generate_skewed_rows(9000, layout)
    df = create_literal_df(spark, rows, SNAPSHOT_SCHEMA)
    ids = sorted(row[0] for row in rows)

    numbered_df = with_sequence(df, "id", "number", seed=100, step=-3).select(
        "id", "number"
    )
    assert to_multiset(numbered_df) == to_multiset(
        (value, 100 - 3 * position) for position, value in enumerate(ids)
    )
    assert to_multiset(find_sequence_gaps(df, "id")) == to_multiset(
        (a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b > a + 1
    )


@pytest.mark.parametrize("start", [-(2**63), -70, 2**63 - 200])
def test_gap_detection_handles_bigint_bounds_and_duplicates(spark, start):
    ids = [start + offset for offset in (0, 1, 3, 62, 63, 65, 128, 191, 192, 199)]
    df = create_literal_df(
        spark, [(value,) for value in [*ids, *ids[:3], None]], "id BIGINT"
    )

    assert to_multiset(find_sequence_gaps(df, "id")) == to_multiset(
        (a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b > a + 1
    )


@pytest.mark.parametrize(
    ("layout", "may_broadcast"),
    [("dense", True), ("scattered", False), ("clustered with outliers", True)],
)
def test_duplicates_are_paired_in_id_order(spark, monkeypatch, layout, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    old_rows = generate_skewed_rows(
        24_000, layout, seed=1, hot=[HOT_KEY, HOT_KEY, (1, 1), (-5, -5)]
    )
    new_rows = generate_skewed_rows(
        27_000, layout, seed=2, hot=[HOT_KEY, (1, 1), (1, 1), (-6, -6)]
    )
    old_ids = group_ids_by_key(old_rows)
    new_ids = group_ids_by_key(new_rows)
    aligned_rows = [
        (*pair, *key, occurrence)
        for key in {*old_ids, *new_ids}
        for occurrence, pair in enumerate(zip_longest(old_ids[key], new_ids[key]), 1)
    ]
    dfs = [
        create_literal_df(spark, rows, SNAPSHOT_SCHEMA) for rows in (old_rows, new_rows)
    ]

    with settings(spark, NO_BROADCAST):
        assert to_multiset(build_row_crosswalk(*dfs, KEYS)) == to_multiset(
            row for row in aligned_rows if None not in row[:2]
        )
        assert to_multiset(find_unmatched_rows(*dfs, KEYS)) == to_multiset(
            ("new", new_id, *rest) if old_id is None else ("old", old_id, *rest)
            for old_id, new_id, *rest in aligned_rows
            if None in (old_id, new_id)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_literal_df(
        spark, generate_skewed_rows(15_000, hot=[HOT_KEY, (-5, -5)]), SNAPSHOT_SCHEMA
    )
    lookup_df = make_keys_df(
        spark, [HOT_KEY, *((value, None) for value in range(0, 3000, 2))]
    ).withColumn("found", F.lit(1))
    skew_profile = profile_skew(df, KEYS)

    assert len(skew_profile.hot_hashes) == 2
    assert to_multiset(
        salted_join(df, lookup_df, KEYS, how, skew_profile)
    ) == to_multiset(null_safe_join(df, lookup_df, KEYS, how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = create_literal_df(spark, generate_skewed_rows(60_000), SNAPSHOT_SCHEMA)

    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            df, make_keys_df(spark, [HOT_KEY]), KEYS, "inner", profile_skew(df, KEYS)
        )
        rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 20_000
    assert max(rows_per_partition.values()) < 20_000 / 2


@pytest.mark.parametrize("known", [[HOT_KEY, (1, None)], [(1, None)], []])
def test_rows_with_new_keys_preserves_duplicates(spark, known):
    rows = generate_skewed_rows(9000)

    new_key_rows_df = rows_with_new_keys(
        make_keys_df(spark, known * 2),
        create_literal_df(spark, rows, SNAPSHOT_SCHEMA),
        KEYS,
    )
    assert to_multiset(new_key_rows_df) == to_multiset(
        row for row in rows if row[1:] not in known
    )


def test_batch_audit_handles_heavily_redelivered_line(spark):
    start = datetime(2024, 3, 18)
    unique_lines = [(line_id, 1, start, "1,1") for line_id in range(1, 6001)]
    redelivered_lines = [
        (0, 2 + n % 2, start + timedelta(seconds=n), None if n % 2 else "2,2")
        for n in range(1500)
    ] * 2
    schema = (
        "line_id BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ, raw_line STRING"
    )
    lines_df = create_literal_df(spark, unique_lines + redelivered_lines, schema)

    assert profile_skew(lines_df, ["line_id"]).hot_hashes
    assert to_multiset(audit_batches(lines_df)) == to_multiset(
        [(1, 6000, 6000, 0, 0), (2, 1500, 1, 1499, 0), (3, 1500, 0, 1500, 1500)]
    )


def test_sequence_is_deterministic_when_task_retries_reorder_rows(spark, workspace):
    rows = generate_skewed_rows(9000)

    def randomize_row_order(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(batch.num_rows), batch.num_rows)
            )

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure that is made up for the test")

    df = (
        create_literal_df(spark, rows, SNAPSHOT_SCHEMA)
        .coalesce(3)
        .mapInArrow(randomize_row_order, SNAPSHOT_SCHEMA)
    )
    numbered_df = with_sequence(
        df.mapInArrow(fail_first_attempt, SNAPSHOT_SCHEMA), "id", "number"
    )
    table = workspace.table("numbered")
    table.replace(numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema))

    assert to_multiset(table.read()) == to_multiset(
        (*row, n) for n, row in enumerate(sorted(rows, key=lambda row: row[0]), 1)
    )


def test_with_sequence_rejects_non_integer_order_column(spark):
    with pytest.raises(ValueError, match="must be an integer"):
        with_sequence(create_literal_df(spark, [], "name STRING"), "name", "id")
