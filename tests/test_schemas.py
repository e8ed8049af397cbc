"""Test that schema evolution neither introduces false differences nor hides real ones."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from snapdiff.operators.schemas import align_schemas, find_renamed_columns
from snapdiff.plans.evolution import write_evolved_schema_diff
from snapdiff.sources.literals import create_literal_df
from tests.support import to_multiset

N, NAN = None, float("nan")

# Each case is (old type, new type, equal value pairs, unequal value pairs).
TYPE_WIDENING_CASES = [
    ("INT", "BIGINT", [(7, 7), (N, N)], [(0, 2**32), (N, 0)]),
    ("FLOAT", "DOUBLE", [(0.5, 0.5), (NAN, NAN), (-0.0, 0.0)], [(0.1, 0.1)]),
    (
        "DECIMAL(9, 2)",
        "DECIMAL(6, 4)",
        [(Decimal("1.5"), Decimal("1.5"))],
        [(Decimal(1), Decimal("1.0001"))],
    ),
    (
        "BIGINT",
        "DOUBLE",
        [(2**53, 2.0**53), (0, -0.0), (-100, -100.0)],
        [(2**53 + 1, 2.0**53), (0, NAN), (0, 1e-30)],
    ),
    (
        "DECIMAL(9, 3)",
        "DOUBLE",
        [(Decimal("-2.375"), -2.375)],
        [(Decimal("0.1"), 0.1), (N, 1e300)],
    ),
    (
        "DECIMAL(38, 0)",
        "DECIMAL(38, 30)",
        [(Decimal(10), Decimal(10))],
        [(Decimal(0), Decimal("1e-30"))],
    ),
    (
        "DATE",
        "TIMESTAMP_NTZ",
        [(date(2024, 3, 10), datetime(2024, 3, 10))],
        [(date(1, 1, 1), datetime(1, 1, 1, 1))],
    ),
    (
        "ARRAY<INT>",
        "ARRAY<BIGINT>",
        [([1, N], [1, N]), ([], [])],
        [([1, 2], [2, 1]), (N, [])],
    ),
    (
        "MAP<INT, INT>",
        "MAP<INT, BIGINT>",
        [([(1, 2), (3, 4)], [(3, 4), (1, 2)])],
        [([(1, 2)], [(1, 3)])],
    ),
    (
        "STRUCT<w: INT, h: INT, gone: INT>",
        "STRUCT<h: BIGINT, w: INT>",
        [({"w": 1, "h": 2}, {"h": 2, "w": 1}), ({"gone": 1}, N)],
        [({"w": 1, "h": 2}, {"h": 1, "w": 2})],
    ),
]


@pytest.mark.parametrize(
    ("old_type", "new_type", "equal", "unequal"),
    TYPE_WIDENING_CASES,
    ids=[case[0] for case in TYPE_WIDENING_CASES],
)
def test_values_compare_exactly_across_types(
    spark, workspace, old_type, new_type, equal, unequal
):
    pairs = list(enumerate(unequal + equal))
    old_df, new_df = (
        create_literal_df(
            spark,
            [(row_id, row_id, pair[side]) for row_id, pair in pairs],
            f"id INT, k INT, v {data_type}",
        )
        for side, data_type in enumerate([old_type, new_type])
    )

    diff_df = write_evolved_schema_diff(workspace, old_df, new_df, {}).select(
        "side", "source_id"
    )
    assert to_multiset(diff_df) == to_multiset(
        (side, row_id) for side in ("old", "new") for row_id in range(len(unequal))
    )


def test_report_lists_every_schema_change(spark):
    old_df = create_literal_df(
        spark,
        [],
        "a INT, b DATE, grade INT, gone INT, same INT, box STRUCT<x: INT, y: INT>",
    )
    new_df = create_literal_df(
        spark,
        [],
        "box STRUCT<z: INT, u: INT>, a DATE, b BIGINT, grade STRING, same INT",
    )

    aligned = align_schemas(old_df, new_df, {"a": "b", "b": "a", "box.x": "u"})
    assert aligned.old.dtypes == aligned.new.dtypes
    assert aligned.new.dtypes == [
        ("box", "struct<u:int>"),
        ("a", "date"),
        ("b", "bigint"),
        ("same", "int"),
    ]
    assert to_multiset(aligned.report) == to_multiset(
        [
            ("a", "renamed", "b", "date", "date"),
            ("b", "renamed", "a", "int", "bigint"),
            ("b", "widened", "a", "int", "bigint"),
            ("grade", "not_comparable", "grade", "int", "string"),
            ("gone", "dropped", "gone", "int", N),
            ("box.u", "renamed", "box.x", "int", "int"),
            ("box.y", "dropped", "box.y", "int", N),
            ("box.z", "added", N, N, "int"),
        ]
    )


@pytest.mark.parametrize(
    ("renames", "message"),
    [
        ({"absent": "c"}, "original lacks"),
        ({"a": "absent"}, "replacement lacks"),
        ({"a": "b"}, "two columns"),
        ({"a": "c", "b": "c"}, "two columns"),
    ],
)
def test_invalid_rename_raises_before_writing(spark, workspace, renames, message):
    old_df = create_literal_df(spark, [], "id INT, a INT, b INT")
    new_df = create_literal_df(spark, [], "id INT, b INT, c INT")

    with pytest.raises(ValueError, match=message):
        write_evolved_schema_diff(workspace, old_df, new_df, renames)
    assert workspace.folder.names() == []


def test_rename_detection_requires_majority_of_unique_keys_and_no_tie(spark):
    old_rows = [
        (N, "a", 1),
        (1, "b", 2),
        (2, N, 3),
        (3, "repeated", 0),
        (3, "repeated", 0),
        (4, "lost", 0),
    ]
    new_rows = [
        (N, "a", "a", Decimal(1)),
        (1, "b", "b", Decimal(2)),
        (2, N, "", Decimal("3.01")),
        (3, "x", "x", N),
    ]
    dfs = create_literal_df(
        spark, old_rows, "k INT, t STRING, n INT"
    ), create_literal_df(
        spark, new_rows, "k BIGINT, u STRING, v STRING, m DECIMAL(5, 2)"
    )

    candidates_df = find_renamed_columns(*dfs, ["k"])
    assert to_multiset(candidates_df) == to_multiset(
        [("t", "u", 2, 2, False), ("t", "v", 3, 2, False), ("n", "m", 3, 2, True)]
    )
