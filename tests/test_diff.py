"""Tests for the three diff types under the three null-handling rules, checked against a pure-Python reference."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapdiff import diff, diff_all, differences, key_counts, tally
from snapdiff.operators.questions import NULL_RULES, QUESTIONS, with_text_normalized
from snapdiff.sources.dataset import KEYS
from snapdiff.sources.literals import create_literal_df
from tests.support import to_multiset, make_keys_df

values = st.sampled_from([None, 0, -1, 1])
snapshots = st.lists(st.tuples(values, values), max_size=25)


def compute_expected_diffs(old_keys, new_keys, nulls):
    if nulls == "blank":
        old_keys, new_keys = (
            [tuple(value or None for value in key) for key in rows]
            for rows in (old_keys, new_keys)
        )
    old_counts = Counter(
        key for key in old_keys if nulls != "strict" or None not in key
    )
    for key, new_count in Counter(new_keys).items():
        if not old_counts[key]:
            yield "keys", *key, None
        if old_counts[key] != new_count:
            yield "counts", *key, new_count
        if old_counts[key] < new_count:
            yield "surplus", *key, new_count - old_counts[key]


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(snapshots, snapshots, st.sampled_from(NULL_RULES), st.sampled_from(QUESTIONS))
def test_diff_matches_python_reference(spark, old_keys, new_keys, nulls, question):
    dfs = make_keys_df(spark, old_keys), make_keys_df(spark, new_keys)
    expected = list(compute_expected_diffs(old_keys, new_keys, nulls))

    assert to_multiset(diff_all(*dfs, KEYS, nulls)) == to_multiset(expected)
    diff_df = diff(*dfs, KEYS, question, nulls)
    assert to_multiset(diff_df) == to_multiset(
        row[1 : 1 + len(diff_df.columns)] for row in expected if row[0] == question
    )


@pytest.mark.parametrize("nulls", NULL_RULES)
def test_pre_aggregated_inputs_give_same_results(spark, nulls):
    old_keys = [(1, 1)] * 2 + [(0, 2), (None, 2)]
    new_keys = [(1, 1)] * 5 + [(None, 2)] * 2 + [(3, None)]
    count_dfs = [
        key_counts(make_keys_df(spark, rows), KEYS) for rows in (old_keys, new_keys)
    ]

    assert to_multiset(diff_all(*count_dfs, KEYS, nulls, weight="n")) == to_multiset(
        compute_expected_diffs(old_keys, new_keys, nulls)
    )


def test_diff_of_identical_tables_is_empty(spark):
    df = make_keys_df(spark, [(None, None), (1, None), (None, 1), (1, 1), (1, 1)])

    assert diff_all(df, df, KEYS).isEmpty()


def test_key_columns_support_special_characters_and_nested_types(spark):
    schema = "`a.b` ARRAY<INT>, `c ``d` STRUCT<x: DOUBLE>"
    old_df = create_literal_df(
        spark, [([1, None], {"x": 0.0}), ([], {"x": float("nan")})], schema
    )
    new_df = create_literal_df(
        spark,
        [([1, None], {"x": -0.0}), ([], {"x": float("nan")}), ([None, 1], None)],
        schema,
    )

    assert diff(old_df, new_df, ["a.b", "c `d"], "surplus").collect() == [
        ([None, 1], None, 1)
    ]


def test_composite_keys_with_same_concatenation_are_distinct(spark):
    old_df, new_df = (
        create_literal_df(spark, [row], "a STRING, b STRING")
        for row in [("ab", "c"), ("a", "bc")]
    )

    assert to_multiset(differences(old_df, new_df, ["a", "b"])) == to_multiset(
        [("ab", "c", 1, 0), ("a", "bc", 0, 1)]
    )


def test_normalization_lowercases_unicode_and_trims_only_trailing_spaces(spark):
    texts = ["İSTANBUL ", "ΟΔΟΣ", "STRAẞE", " Å\t", "A\u00a0", "   "]
    normalized_df = with_text_normalized(
        create_literal_df(spark, [(text, 1) for text in texts], "t STRING, n INT"),
        ["t", "n"],
    )

    assert to_multiset(normalized_df) == to_multiset(
        (text.rstrip(" ").lower(), 1) for text in texts
    )


def test_type_without_default_blank_requires_explicit_value(spark):
    old_df, new_df = (
        create_literal_df(spark, [(day,)], "day DATE")
        for day in (None, date(1900, 1, 1))
    )

    with pytest.raises(ValueError, match="no natural blank"):
        diff(old_df, new_df, ["day"], "keys", nulls="blank")
    assert diff(
        old_df, new_df, ["day"], "keys", nulls="blank", blanks={"day": date(1900, 1, 1)}
    ).isEmpty()


@pytest.mark.parametrize(
    ("keys", "question", "nulls", "message"),
    [
        (["a"], "rows", "safe", "unknown question"),
        (["a"], "keys", "lenient", "unknown null rule"),
        ([], "keys", "safe", "one or more"),
        ("a", "keys", "safe", "one or more"),
        (["a", "a"], "keys", "safe", "twice"),
        (["only_old"], "keys", "safe", "the replacement lacks"),
        (["nowhere"], "keys", "blank", "the original lacks"),
        (["b"], "keys", "safe", "int in the original but bigint"),
        (["m"], "keys", "safe", "cannot be compared"),
        (["nc"], "counts", "safe", "result column"),
    ],
)
def test_rejects_invalid_arguments(spark, keys, question, nulls, message):
    old_df = create_literal_df(
        spark, [], "a INT, b INT, m MAP<INT, INT>, nc INT, only_old INT"
    )
    new_df = create_literal_df(spark, [], "a INT, b BIGINT, m MAP<INT, INT>, nc INT")

    with pytest.raises(ValueError, match=message):
        diff(old_df, new_df, keys, question, nulls)


def test_columns_are_matched_by_name_not_position(spark):
    old_df = make_keys_df(spark, [(1, 2)])

    assert to_multiset(tally(old_df, old_df.select("id2", "id1"), KEYS)) == to_multiset(
        [(1, 2, 1, 1)]
    )


def test_keys_can_reuse_count_column_names_not_needed_in_output(spark):
    old_df, new_df = (
        create_literal_df(spark, rows, "oc INT, NC INT")
        for rows in ([(1, None)], [(1, 0), (1, 0), (2, 5)])
    )

    assert diff(old_df, new_df, ["oc", "NC"], "keys").columns == ["oc", "NC"]
    assert to_multiset(
        diff(old_df, new_df, ["oc", "NC"], "keys", "blank")
    ) == to_multiset([(2, 5)])
    assert to_multiset(
        diff(old_df, new_df, ["oc"], "surplus", "strict")
    ) == to_multiset([(1, 1), (2, 1)])
