"""End-to-end queries for the nine scenarios, and accuracy checks for their diff methods."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.concurrency import map_concurrently
from snapdiff.operators.checks import unexpected_rows
from snapdiff.operators.counting import key_counts, union_with_label, union_all
from snapdiff.operators.methods import METHODS, compare_methods, method_answers
from snapdiff.operators.questions import diff
from snapdiff.plans import scenarios
from snapdiff.queries.shared import per_pair, per_pair_sql, tally_sql, union_sql
from snapdiff.session import briefly
from snapdiff.sources.dataset import (
    INTEGER_PAIRS,
    KEY_SCHEMA,
    KEYS,
    PAIRS,
    pair_paths,
    read_pair,
)
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import materialize
from snapdiff.sources.workspace import Workspace

_log = getLogger(__name__)

# Maps each key column to the SQL literal for its blank value, which replaces NULL in join conditions.
_INTEGER_BLANKS = {"id1": "0", "id2": "0"}
_RECORD_BLANKS = {"key1": "''", "key2": "''", "amount": "0"}


def _unseen_sql(column: str) -> str:
    return f"""(
        NOT EXISTS (FROM known)
        OR (k.{column} IS NOT NULL
            AND NOT EXISTS (FROM known WHERE known.{column} = k.{column})
            AND NOT EXISTS (FROM known WHERE known.{column} IS NULL))
    )"""


def method_rows_sql(
    question: str,
    method: str,
    old: str,
    new: str,
    blanks: Mapping[str, str] = _INTEGER_BLANKS,
) -> str:
    """Build reference SQL for a method's result, based on its semantics rather than the SQL it emulates."""
    keys_match = " AND ".join(
        f"coalesce(p.{key}, {blank}) = coalesce(k.{key}, {blank})"
        for key, blank in blanks.items()
    )
    no_match = f"NOT EXISTS (FROM known p WHERE {keys_match})"
    null_key_match = f"FROM known p WHERE {keys_match} AND {' AND '.join(f'p.{key} IS NULL' for key in blanks)}"
    has_null = f"({' OR '.join(f'k.{key} IS NULL' for key in blanks)})"
    has_non_blank = (
        f"({' OR '.join(f'k.{key} <> {blank}' for key, blank in blanks.items())})"
    )
    key_cols = ", ".join(f"k.{key}" for key in blanks)
    no_count_match = f"NOT EXISTS (FROM known p WHERE {keys_match} AND p.oc = k.nc)"

    def select_sql(condition: str, count_expr: str = "k.nc", source: str = "k") -> str:
        return f"SELECT {key_cols}{'' if question == 'keys' else f', {count_expr} AS nc'} FROM {source} WHERE {condition}"

    rules = {
        ("keys", "safe"): [select_sql("k.oc = 0")],
        ("keys", "strict"): [select_sql(f"k.oc = 0 OR {has_null}")],
        ("keys", "per_column"): [
            select_sql(f"{_unseen_sql('id1')} AND {_unseen_sql('id2')}")
        ],
        ("keys", "blank"): [select_sql(no_match)],
        ("keys", "guarded"): [select_sql(f"{no_match} AND {has_non_blank}")],
        ("counts", "safe"): [select_sql("k.oc <> k.nc")],
        ("counts", "strict"): [select_sql(f"k.oc <> k.nc OR {has_null}")],
        ("counts", "per_column"): [
            select_sql(
                f"{_unseen_sql('id1')} OR {_unseen_sql('id2')} OR NOT EXISTS (FROM known WHERE known.oc = k.nc)"
            )
        ],
        ("counts", "blank"): [select_sql(no_count_match)],
        ("counts", "guarded"): [select_sql(f"{no_count_match} AND {has_non_blank}")],
        ("surplus", "safe"): [select_sql("k.nc > k.oc", "k.nc - k.oc")],
        ("surplus", "strict"): [
            select_sql(has_null),
            select_sql(f"NOT {has_null} AND k.nc > k.oc", "k.nc - k.oc"),
        ],
        ("surplus", "blank"): [
            select_sql(f"{no_match} OR EXISTS ({null_key_match} AND p.oc > k.nc)"),
            select_sql("p.oc < k.nc", "k.nc - p.oc", f"k JOIN known p ON {keys_match}"),
        ],
        ("surplus", "split"): [
            select_sql(f"{no_match} OR EXISTS ({null_key_match} AND p.oc <> k.nc)"),
            select_sql(
                f"NOT {has_null} AND k.oc BETWEEN 1 AND k.nc - 1", "k.nc - k.oc"
            ),
        ],
    }
    return f"""
        WITH counts AS {tally_sql(old, new, ", ".join(blanks))},
             known AS (FROM counts WHERE oc > 0), k AS (FROM counts WHERE nc > 0)
        {union_sql(rules[question, method])}
    """


def _scenario_sql(question: str, pair: str, methods: Sequence[str]) -> str:
    return union_sql(
        f"SELECT '{method}' AS method, * FROM ({method_rows_sql(question, method, *PAIRS[pair])})"
        for method in methods
    )


def _run_on_dataset(
    workspace: Workspace, data_dir: str, selector: int
) -> scenarios.ScenarioRun:
    return scenarios.run(
        workspace,
        {pair: pair_paths(data_dir, pair) for pair in INTEGER_PAIRS},
        KEY_SCHEMA,
        selector,
    )


SCENARIO_KEYS_CLEAN_SQL = _scenario_sql(
    "keys", "clean", ["safe", "strict", "per_column"]
)


def scenario_keys_clean(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 1: find new keys in snapshots expected to have no missing values or deleted rows."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 1).answers_by_method()


SCENARIO_KEYS_NULLS_SQL = _scenario_sql("keys", "nulls", ["safe", "blank", "guarded"])


def scenario_keys_nulls(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 2: find new keys in snapshots with missing values."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 2).answers_by_method()


SCENARIO_KEYS_DRIFT_SQL = _scenario_sql("keys", "drift", ["safe", "blank", "guarded"])


def scenario_keys_drift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 3: find new keys in snapshots with missing values and deleted rows."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 3).answers_by_method()


SCENARIO_COUNTS_CLEAN_SQL = _scenario_sql(
    "counts", "clean", ["safe", "strict", "per_column"]
)


def scenario_counts_clean(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 4: find new keys and changed counts in snapshots expected to have no missing values or deleted rows."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 4).answers_by_method()


SCENARIO_COUNTS_NULLS_SQL = _scenario_sql(
    "counts", "nulls", ["safe", "blank", "guarded"]
)


def scenario_counts_nulls(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 5: find new keys and changed counts in snapshots with missing values."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 5).answers_by_method()


SCENARIO_COUNTS_DRIFT_SQL = _scenario_sql(
    "counts", "drift", ["safe", "blank", "guarded"]
)


def scenario_counts_drift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 6: find new keys and changed counts in snapshots with missing values and deleted rows."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 6).answers_by_method()


SCENARIO_SURPLUS_CLEAN_SQL = _scenario_sql("surplus", "clean", ["strict"])


def scenario_surplus_clean(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 7: count surplus rows per key in snapshots expected to have no missing values or deleted rows."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 7).answers_by_method()


SCENARIO_SURPLUS_NULLS_SQL = _scenario_sql("surplus", "nulls", ["blank", "split"])


def scenario_surplus_nulls(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 8: count surplus rows per key in snapshots with missing values."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 8).answers_by_method()


SCENARIO_SURPLUS_DRIFT_SQL = _scenario_sql("surplus", "drift", ["blank", "split"])


def scenario_surplus_drift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Scenario 9: count surplus rows per key in snapshots with missing values and deleted rows."""
    return _run_on_dataset(Workspace(spark, workspace), data_dir, 9).answers_by_method()


def _accepted_run_sql(
    run_no: int, selector: int, question: str, pair: str, result_filter: str
) -> str:
    return f"""
        SELECT {run_no} AS run_no, {selector} AS scenario, true AS accepted, '{question}' AS question,
               coalesce(sum(oc), 0)::BIGINT AS old_rows, coalesce(sum(nc), 0)::BIGINT AS new_rows,
               count(*) FILTER (oc > 0) AS old_keys, count(*) FILTER (nc > 0) AS new_keys,
               count(*) FILTER (nc > 0 AND {result_filter}) AS n_answer
        FROM {tally_sql(*PAIRS[pair])}
    """


RUN_SCENARIO_SQL = union_sql(
    [
        _accepted_run_sql(1, 4, "counts", "clean", "nc <> oc"),
        _accepted_run_sql(2, 8, "surplus", "nulls", "nc > oc"),
        "SELECT 3, 10, false, NULL, NULL, NULL, NULL, NULL, NULL",
        _accepted_run_sql(4, 3, "keys", "drift", "oc = 0"),
    ]
)
_RUN_LOG_SCHEMA = (
    "run_no INT, scenario INT, accepted BOOLEAN, question STRING, "
    "old_rows BIGINT, new_rows BIGINT, old_keys BIGINT, new_keys BIGINT, n_answer BIGINT"
)


def run_scenario(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    selectors: Sequence[int | None] = (4, 8, 10, None),
) -> DataFrame:
    """Run scenarios sequentially in one workspace, write each result, and return one summary row per run.

    ``None`` selects the default scenario. An unknown selector is rejected without loading any data.
    """
    ws = Workspace(spark, workspace)
    runs = []
    for run_no, requested_selector in enumerate(selectors, 1):
        selector = (
            scenarios.DEFAULT_SCENARIO
            if requested_selector is None
            else requested_selector
        )
        try:
            scenario_run = _run_on_dataset(ws, data_dir, selector)
        except scenarios.UnknownScenarioError as exc:
            _log.warning("run %d refused: %s", run_no, exc)
            runs.append((run_no, selector, False, *[None] * 6))
            continue
        counts = scenario_run.sizes(
            scenarios.write_scenario_result(ws, scenario_run)
        ).first()
        runs.append((run_no, selector, True, scenario_run.scenario.question, *counts))
    return create_literal_df(spark, runs, _RUN_LOG_SCHEMA)


def _with_scenario_number_sql(
    selector: int, rows_sql: str, method: str | None = None
) -> str:
    method_col = "" if method is None else f"'{method}' AS method, "
    null_count_col = (
        ", NULL::BIGINT AS nc"
        if scenarios.SCENARIOS[selector].question == "keys"
        else ""
    )
    return f"SELECT {selector} AS scenario, {method_col}*{null_count_col} FROM ({rows_sql})"


def _with_scenario_number(selector: int, result_df: DataFrame) -> DataFrame:
    """Prepend the scenario number to ``result_df`` and add a null ``nc`` column if it has none."""
    missing_cols = (
        [] if "nc" in result_df.columns else [F.lit(None).cast("long").alias("nc")]
    )
    return result_df.select(F.lit(selector).alias("scenario"), "*", *missing_cols)


def _get_scenarios_for_pair(data: str) -> dict[int, scenarios.Scenario]:
    return {
        selector: scenario
        for selector, scenario in scenarios.SCENARIOS.items()
        if scenario.data == data
    }


SCENARIO_OWN_TABLES_SQL = union_sql(
    _with_scenario_number_sql(
        selector,
        method_rows_sql(scenario.question, method, *PAIRS["records"], _RECORD_BLANKS),
        method,
    )
    for selector, scenario in _get_scenarios_for_pair("drift").items()
    for method in scenario.methods
)


def scenario_own_tables(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run scenarios 3, 6 and 9 on the record tables, keyed by code, site and amount. The data is loaded only once."""
    paths = pair_paths(data_dir, "records")
    base_run = scenarios.run_on_tables(
        Workspace(spark, workspace), *paths, list(_RECORD_BLANKS)
    )
    return union_all(
        _with_scenario_number(
            selector, replace(base_run, scenario=scenario).answers_by_method()
        )
        for selector, scenario in _get_scenarios_for_pair("drift").items()
    )


def _result_mismatches_sql(selector: int, method: str) -> str:
    scenario = scenarios.SCENARIOS[selector]
    results_sql = union_sql(
        _with_scenario_number_sql(
            selector,
            method_rows_sql(scenario.question, name, *PAIRS[scenario.data]),
            name,
        )
        for name in ("safe", method)
    )
    return f"""
        SELECT scenario, id1, id2, nc,
               count(*) FILTER (method = 'safe') AS n_expected, count(*) FILTER (method <> 'safe') AS n_actual
        FROM ({results_sql}) GROUP BY ALL HAVING n_expected <> n_actual
    """


VERIFY_SCENARIO_ANSWERS_SQL = union_sql(
    _result_mismatches_sql(selector, method)
    for selector, method in enumerate(
        ["strict", "guarded", "guarded"] * 2 + ["strict", "blank", "blank"], 1
    )
)


def verify_scenario_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between each scenario's outer join result and its expected result."""

    def find_mismatches(pair: str) -> DataFrame:
        old, new = (
            materialize(key_counts(snapshot, KEYS))
            for snapshot in read_pair(spark, data_dir, pair)
        )
        expected_dfs, actual_dfs = [], []
        for selector, scenario in _get_scenarios_for_pair(pair).items():
            method_df = method_answers(
                old,
                new,
                KEYS,
                scenario.question,
                [scenario.outer_join_method],
                weight="n",
            )
            actual_dfs.append(_with_scenario_number(selector, method_df.drop("method")))
            expected_dfs.append(
                _with_scenario_number(
                    selector, diff(old, new, KEYS, scenario.question, weight="n")
                )
            )
        results_df = materialize(
            union_with_label(
                {"actual": union_all(actual_dfs), "expected": union_all(expected_dfs)},
                "side",
            )
        )
        return unexpected_rows(
            *(
                results_df.filter(F.col("side") == side).drop("side")
                for side in ("actual", "expected")
            )
        )

    # A pair's six results are co-partitioned, so Spark would otherwise hold all their aggregation state in one task.
    with briefly(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        return union_all(map_concurrently(spark, find_mismatches, INTEGER_PAIRS))


def _method_scores_sql(question: str) -> str:
    def score_sql(method: str, old: str, new: str) -> str:
        return f"""
            WITH found AS ({method_rows_sql(question, method, old, new)}),
                 correct AS ({method_rows_sql(question, "safe", old, new)})
            SELECT '{method}' AS method, (SELECT count(*) FROM found) AS n_rows,
                   (SELECT count(*) FROM (FROM correct EXCEPT ALL FROM found)) AS n_missing,
                   (SELECT count(*) FROM (FROM found EXCEPT ALL FROM correct)) AS n_extra
        """

    return per_pair_sql(
        lambda old, new: union_sql(
            score_sql(method, old, new) for method in METHODS[question]
        )
    )


COMPARE_METHODS_KEYS_SQL = _method_scores_sql("keys")


def compare_methods_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each method for finding new keys against the correct result, per snapshot pair."""
    return per_pair(
        spark, data_dir, lambda old, new: compare_methods(old, new, KEYS, "keys")
    )


COMPARE_METHODS_COUNTS_SQL = _method_scores_sql("counts")


def compare_methods_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each method for finding changed counts against the correct result, per snapshot pair."""
    return per_pair(
        spark, data_dir, lambda old, new: compare_methods(old, new, KEYS, "counts")
    )


COMPARE_METHODS_SURPLUS_SQL = _method_scores_sql("surplus")


def compare_methods_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each method for counting surplus rows against the correct result, per snapshot pair."""
    return per_pair(
        spark, data_dir, lambda old, new: compare_methods(old, new, KEYS, "surplus")
    )
