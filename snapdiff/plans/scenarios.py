"""Nine diff scenarios: three diff types (keys, counts, surplus) under three sets of assumptions about the data.

A run resets its workspace, loads both snapshots into tables with a generated identity column and stores their key
counts. Diffs are computed from those counts, using every method that applies under the scenario's assumptions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapdiff.concurrency import map_concurrently
from snapdiff.operators.counting import NEW, OLD, union_with_label
from snapdiff.operators.methods import method_answers
from snapdiff.operators.questions import diff
from snapdiff.plans.counted_tables import write_side_counts
from snapdiff.sources.literals import as_schema
from snapdiff.sources.parquet import read_with_identity
from snapdiff.sources.workspace import Workspace
from snapdiff.validation import check_keys


@dataclass(frozen=True)
class Scenario:
    question: str
    # clean: no missing values or deleted rows. nulls: missing values. drift: missing values and deleted rows.
    data: str
    methods: tuple[str, ...]

    @property
    def outer_join_method(self) -> str:
        """The method equivalent to the baseline outer join, which treats null as blank unless the data is clean."""
        if self.data == "clean":
            return "strict"
        return "blank" if self.question == "surplus" else "guarded"


SCENARIOS = {
    1: Scenario("keys", "clean", ("safe", "strict", "per_column")),
    2: Scenario("keys", "nulls", ("safe", "blank", "guarded")),
    3: Scenario("keys", "drift", ("safe", "blank", "guarded")),
    4: Scenario("counts", "clean", ("safe", "strict", "per_column")),
    5: Scenario("counts", "nulls", ("safe", "blank", "guarded")),
    6: Scenario("counts", "drift", ("safe", "blank", "guarded")),
    7: Scenario("surplus", "clean", ("strict",)),
    8: Scenario("surplus", "nulls", ("blank", "split")),
    9: Scenario("surplus", "drift", ("blank", "split")),
}
DEFAULT_SCENARIO = 3

SNAPSHOT_TABLES = {OLD: "original", NEW: "replacement"}
RESULT_TABLE = "answer"


class UnknownScenarioError(ValueError):
    """Raised when a scenario ID is not in ``SCENARIOS``."""


@dataclass(frozen=True)
class ScenarioRun:
    """The tables of a scenario run, keyed by side. They become invalid once a later run resets the workspace."""

    scenario: Scenario
    keys: list[str]
    snapshots: Mapping[str, DataFrame]
    counts: Mapping[str, DataFrame]

    def answer(self) -> DataFrame:
        """Return the reference result for the scenario's diff type."""
        return diff(
            self.counts[OLD],
            self.counts[NEW],
            self.keys,
            self.scenario.question,
            weight="n",
        )

    def answers_by_method(self) -> DataFrame:
        """Return each method's result. The results agree as long as the data meets the scenario's assumptions."""
        diff_type = self.scenario.question
        methods = self.scenario.methods
        return method_answers(
            self.counts[OLD],
            self.counts[NEW],
            self.keys,
            diff_type,
            methods,
            weight="n",
        )

    def sizes(self, result_df: DataFrame) -> DataFrame:
        """Return a single row of counts: ``[old_rows, new_rows, old_keys, new_keys, n_answer]``."""
        tables = {
            **{f"{side}_rows": df for side, df in self.snapshots.items()},
            **{f"{side}_keys": df for side, df in self.counts.items()},
            "n_answer": result_df,
        }
        labeled_df = union_with_label(
            {name: df.select() for name, df in tables.items()}, "table"
        )
        return labeled_df.agg(
            *(F.count_if(F.col("table") == name).alias(name) for name in tables)
        )


def run(
    workspace: Workspace,
    source_paths: Mapping[str, tuple[str, str]],
    key_schema: StructType | str,
    scenario_id: int = DEFAULT_SCENARIO,
) -> ScenarioRun:
    """Run the given scenario. An unknown ID raises ``UnknownScenarioError`` before the workspace is modified.

    ``source_paths`` maps each required ``Scenario.data`` value to the Parquet paths of the old and new snapshots.
    """
    scenario, key_schema = _get_scenario(scenario_id), as_schema(key_schema)
    identity_col = "id"
    while identity_col in map(str.lower, key_schema.names):
        identity_col = f"row_{identity_col}"
    paths = dict(zip(SNAPSHOT_TABLES, source_paths[scenario.data]))
    for name in [RESULT_TABLE, *SNAPSHOT_TABLES, *SNAPSHOT_TABLES.values()]:
        workspace.table(name).drop()

    def load_and_count(side: str) -> tuple[DataFrame, DataFrame]:
        table = workspace.table(SNAPSHOT_TABLES[side])
        table.create(
            StructType(
                [StructField(identity_col, LongType(), nullable=False), *key_schema]
            )
        )
        table.append(
            read_with_identity(workspace.spark, paths[side], key_schema, identity_col)
        )
        snapshot_df = table.read()
        return snapshot_df, write_side_counts(
            workspace, side, snapshot_df, key_schema.names
        )

    snapshots, counts = zip(*map_concurrently(workspace.spark, load_and_count, paths))
    return ScenarioRun(
        scenario,
        key_schema.names,
        dict(zip(paths, snapshots)),
        dict(zip(paths, counts)),
    )


def run_on_tables(
    workspace: Workspace,
    old_path: str,
    new_path: str,
    keys: Sequence[str],
    scenario_id: int = DEFAULT_SCENARIO,
) -> ScenarioRun:
    """Run a scenario on any two Parquet tables without modifying them.

    Raises ``ValueError`` before loading any data if validation fails.
    """
    scenario = _get_scenario(scenario_id)
    old_df, new_df = map_concurrently(
        workspace.spark,
        lambda path: workspace.spark.read.parquet(path),
        [old_path, new_path],
    )
    check_keys(old_df, new_df, keys, reserved=("oc", "nc", "n", "method"))
    key_schema = StructType(
        [StructField(key, old_df.schema[key].dataType) for key in keys]
    )
    return run(
        workspace, {scenario.data: (old_path, new_path)}, key_schema, scenario_id
    )


def write_scenario_result(workspace: Workspace, scenario_run: ScenarioRun) -> DataFrame:
    """Write a run's result to the workspace and return the stored table."""
    table = workspace.table(RESULT_TABLE)
    table.replace(scenario_run.answer())
    return table.read()


def _get_scenario(scenario_id: int) -> Scenario:
    if scenario_id not in SCENARIOS:
        raise UnknownScenarioError(
            f"there is no scenario {scenario_id!r}; choose from {min(SCENARIOS)} to {max(SCENARIOS)}"
        )
    return SCENARIOS[scenario_id]
