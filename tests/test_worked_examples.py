"""Tests for operators on schemas other than the dataset's, using hand-computed expected results."""

from datetime import date

import pytest

from snapdiff import tally
from snapdiff.operators.breakdowns import roll_up_changes, surplus_quantiles
from snapdiff.operators.history import (
    count_intervals,
    counts_as_of,
    find_reappearing_keys,
    forecast_volume,
)
from snapdiff.operators.key_discovery import find_minimal_keys
from snapdiff.operators.methods import method_answers
from snapdiff.operators.ranges import RangePartitioning, detect_load_incidents
from snapdiff.operators.records import mismatch_rates
from snapdiff.operators.respelling import diagnose_lost_keys
from snapdiff.operators.values import compute_distribution_shift, classify_new_keys
from snapdiff.sources.literals import create_literal_df
from tests.support import to_multiset

N = None
SCHEMA = "site STRING, item INT"
KEYS = ["site", "item"]


@pytest.fixture
def frames(spark):
    return lambda *tables, schema=SCHEMA: [
        create_literal_df(spark, rows, schema) for rows in tables
    ]


def march_date(day):
    return date(2024, 3, day)


def test_blank_method_treats_null_string_key_as_empty_string(frames):
    results_df = method_answers(
        *frames([("", 1)], [(N, 1), (" ", 1), ("", 0)]),
        KEYS,
        "keys",
        ["blank", "guarded"]
    )

    assert to_multiset(results_df) == to_multiset(
        [("blank", " ", 1), ("blank", "", 0), ("guarded", " ", 1)]
    )


def test_rollup_does_not_net_added_and_removed_rows(frames):
    rollup_df = roll_up_changes(tally(*frames([("a", 1)], [("a", N)]), KEYS), KEYS)

    assert to_multiset(rollup_df) == to_multiset(
        [
            ("site", "a", 1, 1, 2, 1, 1),
            ("item", "1", 1, 0, 1, 0, 1),
            ("item", N, 0, 1, 1, 1, 0),
            ("all", N, 1, 1, 2, 1, 1),
        ]
    )


def test_quantiles_are_not_interpolated(frames):
    new_rows = [
        ("a", item)
        for item, row_count in enumerate([1] * 8 + [5, 100])
        for _ in range(row_count)
    ]

    quantiles_df = surplus_quantiles(
        tally(*frames([], new_rows), KEYS), [0, 800, 801, 1000]
    )
    assert to_multiset(quantiles_df) == to_multiset(
        [(0, 1, 10), (800, 1, 10), (801, 5, 10), (1000, 100, 10)]
    )


def test_classifies_new_keys_for_three_column_key(frames):
    snapshots = frames(
        [(1, 1, N), (2, 2, 2)],
        [(1, 2, N), (9, 2, 9), (9, N, 9)],
        schema="a INT, b INT, c INT",
    )

    assert to_multiset(classify_new_keys(*snapshots, ["a", "b", "c"])) == to_multiset(
        [
            (1, 2, N, 1, "new_combination"),
            (9, 2, 9, 1, "a_c_new"),
            (9, N, 9, 1, "all_new"),
        ]
    )


def test_detects_duplicated_and_missing_ranges(frames):
    old_rows = [("a", item) for item in range(-10, 20)]

    incidents_df = detect_load_incidents(
        *frames(old_rows, old_rows[:10] + old_rows[:9] + old_rows[10:20]),
        KEYS,
        RangePartitioning("item", 10)
    )
    assert to_multiset(incidents_df) == to_multiset(
        [(-1, "loaded_twice", 10, 9), (1, "lost", 10, 10)]
    )


def test_lost_key_cause_is_least_aggressive_matching_normalization(frames):
    old_rows = [("a", "x"), ("b", "x"), ("c", "?"), ("d", N), ("e", "x"), ("E", "x")]
    new_rows = [("a ", "x"), ("A", "x"), ("B ", "x"), ("c", N), ("", "d"), ("E", "x")]

    causes_df = diagnose_lost_keys(
        *frames(old_rows, new_rows, schema="code STRING, site STRING"),
        ["code", "site"],
        {"site": "?"}
    )
    assert dict(causes_df.select("code", "cause").collect()) == {
        "a": "outer_spaces",
        "b": "case",
        "c": "missing_mark",
        "d": "swapped_columns",
        "e": "gone",
    }


def test_lost_key_diagnosis_handles_unicode_whitespace_and_normalization_forms(frames):
    old_rows = [
        ("a",),
        ("b",),
        ("\N{LATIN SMALL LETTER E WITH ACUTE}",),
        ("\N{LATIN SMALL LETTER O WITH ACUTE}",),
    ]
    new_rows = [
        ("a\N{NO-BREAK SPACE}",),
        ("\tb\N{EM SPACE}",),
        ("E\N{COMBINING ACUTE ACCENT} ",),
        ("o",),
    ]

    causes = dict(
        diagnose_lost_keys(
            *frames(old_rows, new_rows, schema="code STRING"), ["code"], {}
        )
        .drop("oc")
        .collect()
    )
    assert [causes[code] for (code,) in old_rows] == [
        "outer_spaces",
        "outer_spaces",
        "unicode_form",
        "gone",
    ]


def test_distribution_shift_is_scale_invariant(frames):
    shift_df = compute_distribution_shift(
        *frames([("a", 1), (N, 2)], [("a", 1), ("a", 1), (N, 1), (N, 3)]), KEYS
    )

    assert to_multiset(shift_df) == to_multiset(
        [("site", 2, 2, 2, 0.0), ("item", 2, 2, 1, 0.5)]
    )


def test_tolerance_applies_only_to_finite_values(frames):
    inf, nan = float("inf"), float("nan")
    values = [
        (1.0, 1.05),
        (nan, nan),
        (inf, inf),
        (N, N),
        (1.0, 1.2),
        (inf, 1e308),
        (nan, 1.0),
        (1.0, N),
        (N, 0.0),
    ]
    old_rows, new_rows = (
        [(key, pair[side]) for key, pair in enumerate(values)] for side in (0, 1)
    )

    rates_df = mismatch_rates(
        *frames(old_rows, new_rows, schema="k INT, v DOUBLE"), ["k"], ["v"], {"v": 0.1}
    )
    assert to_multiset(rates_df) == to_multiset([("v", 4, 1, 1, 3, 5 / 9)])


def test_key_discovery_returns_only_minimal_keys(frames):
    rows = [(n % 2, n, n // 2 % 2, n // 4 or N) for n in range(8)]
    old_df, new_df = frames(
        rows * 2, rows[:4], schema="a INT, serial INT, b INT, c INT"
    )

    assert to_multiset(
        find_minimal_keys(old_df, new_df, old_df.columns)
    ) == to_multiset([("serial", 1, 8, 4), ("a,b,c", 3, 8, 4)])


@pytest.fixture
def history(frames):
    counts_by_day = {
        1: {"a": 2, N: 1},
        2: {"a": 2, N: 2},
        4: {"a": 2, N: 4},
        5: {N: 5},
        9: {"a": 2, N: 3},
    }
    rows = [
        (march_date(day), site)
        for day, counts in counts_by_day.items()
        for site, n in counts.items()
        for _ in range(n)
    ]
    return frames(rows, schema="snapshot_date DATE, site STRING")[0]


def test_missing_key_closes_interval_but_missing_snapshot_does_not(history):
    intervals_df = count_intervals(history, ["site"])

    assert to_multiset(intervals_df.filter("site = 'a'")) == to_multiset(
        [("a", march_date(1), march_date(5), 2), ("a", march_date(9), N, 2)]
    )
    assert to_multiset(counts_as_of(intervals_df, march_date(3))) == to_multiset(
        [("a", 2), (N, 2)]
    )
    assert to_multiset(find_reappearing_keys(history, ["site"])) == to_multiset(
        [("a", march_date(9), march_date(4), 1)]
    )


def test_forecast_uses_calendar_days_and_predicts_at_least_one_row(history):
    assert to_multiset(forecast_volume(history, ["site"])) == to_multiset(
        [(N, 9.0, 3, 1 / 3), ("a", 1.0, 2, 2.0)]
    )
    assert forecast_volume(
        history.filter("snapshot_date < '2024-03-04'"), ["site"]
    ).isEmpty()
