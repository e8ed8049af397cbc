"""Tests that the hand-written query formulations agree on well-behaved data and show their known flaws on edge cases."""

from functools import partial

import pytest

from snapdiff import diff
from snapdiff.operators import formulations as forms
from snapdiff.operators.counting import union_with_label
from snapdiff.operators.methods import METHODS, compare_methods, method_answers
from snapdiff.operators.values import filter_not_in
from snapdiff.plans.scenarios import SCENARIOS
from snapdiff.sources.dataset import KEYS
from tests.support import to_multiset, make_keys_df

NULL = None


def get_formulations(question, method):
    """Return the formulations of ``question`` with the semantics of ``method``, as functions of (old, new, keys)."""
    nulls = "strict" if method == "strict" else "blank"
    outer_joins = [
        partial(formulation, question=question, nulls=nulls)
        for formulation in (forms.by_outer_join, forms.by_lateral_join)
    ]
    union = partial(forms.surplus_by_union, nulls=nulls)
    null_safe_diff = partial(diff, question=question)
    if question == "surplus":
        return {
            "safe": [null_safe_diff],
            "strict": [*outer_joins, union],
            "blank": outer_joins,
            "split": [union],
        }[method]
    anti_join = partial(forms.by_not_exists, question=question, nulls=nulls)
    return {
        "safe": [null_safe_diff, partial(forms.by_except, question=question)],
        "strict": [*outer_joins, anti_join],
        "per_column": [partial(forms.by_not_in, question=question)],
        "blank": [anti_join],
        "guarded": outer_joins,
    }[method]


def assert_diff_results(spark, old_keys, new_keys, question, expected):
    """Assert that every formulation and ``method_answers`` return the ``expected`` rows for each method."""
    diff_args = (
        make_keys_df(spark, old_keys).coalesce(1),
        make_keys_df(spark, new_keys).coalesce(1),
        KEYS,
    )
    result_dfs, expected_rows = {}, []
    for method, method_rows in expected.items():
        for index, formulation in enumerate(get_formulations(question, method)):
            result_dfs[f"{method} {index}"] = formulation(*diff_args)
            expected_rows += [(f"{method} {index}", *row) for row in method_rows]
    assert to_multiset(union_with_label(result_dfs, "formulation")) == to_multiset(
        expected_rows
    )
    method_results_df = method_answers(*diff_args, question, list(expected))
    assert to_multiset(method_results_df) == to_multiset(
        (method, *row)
        for method, method_rows in expected.items()
        for row in method_rows
    )


# One example per data variant: the original keys, the replacement keys and the expected result of each diff type.
CLEAN_OLD = [(1, 1), (1, 1), (2, 1)]
CLEAN_NEW = [(1, 1), (1, 1), (1, 1), (2, 1), (3, 2)]
NULLS_OLD = [*CLEAN_OLD, (NULL, NULL), (1, NULL)]
NULLS_NEW = [*CLEAN_NEW, (NULL, NULL), (1, NULL), (NULL, 2)]
CLEAN_EXPECTED = {
    "keys": [(3, 2)],
    "counts": [(1, 1, 3), (3, 2, 1)],
    "surplus": [(1, 1, 1), (3, 2, 1)],
}
NULLS_EXPECTED = {
    "keys": [(3, 2), (NULL, 2)],
    "counts": [(1, 1, 3), (3, 2, 1), (NULL, 2, 1)],
    "surplus": [(1, 1, 1), (3, 2, 1), (NULL, 2, 1)],
}
EXAMPLES = {
    "clean": (CLEAN_OLD, CLEAN_NEW, CLEAN_EXPECTED),
    "nulls": (NULLS_OLD, NULLS_NEW, NULLS_EXPECTED),
    "drift": ([*NULLS_OLD, (10, 10)], NULLS_NEW, NULLS_EXPECTED),
}


@pytest.mark.parametrize("selector", SCENARIOS)
def test_all_formulations_agree_on_scenario_example(spark, selector):
    scenario = SCENARIOS[selector]
    old_keys, new_keys, expected_by_question = EXAMPLES[scenario.data]

    expected = dict.fromkeys(
        ["safe", *scenario.methods], expected_by_question[scenario.question]
    )
    assert_diff_results(spark, old_keys, new_keys, scenario.question, expected)


EDGE_CASES = {
    "new combination of known values": (
        [(1, 1), (2, 2)],
        [(1, 1), (2, 2), (1, 2)],
        {
            "keys": {"safe": [(1, 2)], "per_column": []},
            "counts": {"safe": [(1, 2, 1)], "per_column": []},
        },
    ),
    "unchanged key with a null": (
        [(1, NULL)],
        [(1, NULL), (3, 2)],
        {
            "keys": {
                "strict": [(1, NULL), (3, 2)],
                "per_column": [],
                "blank": [(3, 2)],
            },
            "counts": {"strict": [(1, NULL, 1), (3, 2, 1)], "per_column": [(3, 2, 1)]},
            "surplus": {"safe": [(3, 2, 1)], "strict": [(1, NULL, 1), (3, 2, 1)]},
        },
    ),
    "zero replaced by null": (
        [(0, 1)],
        [(NULL, 1)],
        {
            "keys": {"safe": [(NULL, 1)], "per_column": [], "blank": [], "guarded": []},
            "surplus": {"safe": [(NULL, 1, 1)], "blank": [], "split": []},
        },
    ),
    "new key of only zeros": (
        [(1, 1)],
        [(1, 1), (0, 0)],
        {
            "keys": {"per_column": [(0, 0)], "blank": [(0, 0)], "guarded": []},
            "counts": {"blank": [(0, 0, 1)], "guarded": []},
        },
    ),
    "count falls": (
        [(1, 1)] * 3,
        [(1, 1)],
        {
            "counts": dict.fromkeys(METHODS["counts"], [(1, 1, 1)]),
            "surplus": dict.fromkeys(METHODS["surplus"], []),
        },
    ),
    "partly null key grows": (
        [(1, NULL)],
        [(1, NULL)] * 3,
        {
            "surplus": {
                "safe": [(1, NULL, 2)],
                "strict": [(1, NULL, 3)],
                "blank": [(1, NULL, 2)],
                "split": [],
            }
        },
    ),
    "wholly null key grows": (
        [(NULL, NULL)],
        [(NULL, NULL)] * 3,
        {
            "counts": {
                "per_column": [(NULL, NULL, 3)],
                "blank": [(NULL, NULL, 3)],
                "guarded": [],
            },
            "surplus": {"blank": [(NULL, NULL, 2)], "split": [(NULL, NULL, 3)]},
        },
    ),
    "wholly null key shrinks": (
        [(NULL, NULL)] * 3,
        [(NULL, NULL)],
        {
            "surplus": {
                "safe": [],
                "blank": [(NULL, NULL, 1)],
                "split": [(NULL, NULL, 1)],
            }
        },
    ),
    "original holds both zero and null": (
        [(0, 1), (NULL, 1)],
        [(0, 1)] * 3,
        {
            "surplus": {
                "safe": [(0, 1, 2)],
                "blank": [(0, 1, 2)] * 2,
                "split": [(0, 1, 2)],
            }
        },
    ),
    "unchanged key has a smaller partner": (
        [(0, 1), (0, 1), (NULL, 1)],
        [(0, 1), (0, 1)],
        {"surplus": {"safe": [], "blank": [(0, 1, 1)], "split": []}},
    ),
    "original is empty": (
        [],
        [(NULL, NULL)],
        {
            "keys": {
                "safe": [(NULL, NULL)],
                "strict": [(NULL, NULL)],
                "per_column": [(NULL, NULL)],
                "blank": [(NULL, NULL)],
                "guarded": [],
            }
        },
    ),
    "replacement is empty": (
        [(1, NULL)],
        [],
        {question: dict.fromkeys(METHODS[question], []) for question in METHODS},
    ),
}


@pytest.mark.parametrize("pitfall", EDGE_CASES)
def test_formulations_preserve_known_edge_case_behavior(spark, pitfall):
    old_keys, new_keys, expected_by_question = EDGE_CASES[pitfall]

    for question, expected in expected_by_question.items():
        assert_diff_results(spark, old_keys, new_keys, question, expected)


def test_duplicate_of_correct_row_counts_as_extra(spark):
    old_df = make_keys_df(spark, [(0, 1), (NULL, 1), (2, NULL)])
    new_df = make_keys_df(spark, [(0, 1)] * 3 + [(2, NULL)] * 2)

    assert to_multiset(compare_methods(old_df, new_df, KEYS, "surplus")) == to_multiset(
        [("safe", 2, 0, 0), ("strict", 2, 1, 1), ("blank", 3, 0, 1), ("split", 1, 1, 0)]
    )


@pytest.mark.parametrize("listed", [[], [1], [1, NULL], [NULL]])
def test_filter_not_in_matches_sql_not_in(spark, listed):
    df = make_keys_df(spark, [(1, 1), (2, 1), (2, 1), (NULL, 1)])
    other_df = make_keys_df(spark, [(value, 0) for value in listed])

    expected_df = spark.sql(
        "SELECT * FROM {rows} WHERE id1 NOT IN (SELECT id1 FROM {other})",
        rows=df,
        other=other_df,
    )
    assert to_multiset(filter_not_in(df, other_df, "id1")) == to_multiset(expected_df)


def test_rejects_method_unsupported_for_diff_type(spark):
    df = make_keys_df(spark, [])

    with pytest.raises(ValueError, match="unknown method"):
        method_answers(df, df, KEYS, "keys", ["split"])
    with pytest.raises(ValueError, match="unknown question"):
        forms.by_except(df, df, KEYS, "surplus")
