"""Resumable reconciliation of snapshot pairs: validates each pair, stores its results and writes a summary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from snapdiff.concurrency import map_concurrently
from snapdiff.functions.columns import cols
from snapdiff.operators.checks import count_bad_ids, summarize
from snapdiff.operators.counting import lost_rows, tally
from snapdiff.operators.questions import answer, answer_columns
from snapdiff.sources.literals import create_literal_df
from snapdiff.sources.scratch import cached
from snapdiff.sources.signatures import compute_input_signature
from snapdiff.sources.workspace import Workspace
from snapdiff.validation import check_same_schema

RESULT_TABLES = {"keys": "new_keys", "counts": "changed_counts", "surplus": "surplus"}
LOST_RECORDS_TABLE = "lost_records"


def reconcile(
    workspace: Workspace,
    pairs: Mapping[str, tuple[DataFrame, DataFrame]],
    keys: Sequence[str],
    id_col: str = "id",
) -> DataFrame:
    """Write each pair's results under ``pairs/NAME``, then write and return the ``summary`` table, one row per pair.

    A pair that fails validation raises ``ValueError`` once the others are done. A restart skips completed pairs unless
    their snapshots or keys have changed.
    """
    if not pairs:
        raise ValueError("give at least one pair of snapshots")

    def reconcile_one(name: str) -> Mapping[str, int]:
        return _reconcile_pair(
            workspace.child(f"pairs/{name}"), name, *pairs[name], keys, id_col
        )

    pair_metrics = map_concurrently(workspace.spark, reconcile_one, pairs)
    schema = ", ".join(
        ["pair STRING", *(f"{metric} BIGINT" for metric in pair_metrics[0])]
    )
    rows = [(name, *metrics.values()) for name, metrics in zip(pairs, pair_metrics)]
    summary = workspace.table("summary")
    summary.replace(create_literal_df(workspace.spark, rows, schema).coalesce(1))
    return summary.read()


def _reconcile_pair(
    workspace: Workspace,
    name: str,
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> Mapping[str, int]:
    # This table is written last; its commit stores the pair's metrics and marks the pair as complete.
    lost_records = workspace.table(LOST_RECORDS_TABLE)
    inputs = [compute_input_signature(old, new), id_col, *keys]
    if lost_records.progress.get("inputs") != inputs:
        lost_records.drop()
        _validate_pair(name, old, new, id_col)
        with cached(tally(old, new, keys)) as counts:
            metrics = summarize(counts).collect()[0].asDict()
            for diff_mode, table in RESULT_TABLES.items():
                condition, row_count = answer(diff_mode, *cols(["oc", "nc"]))
                workspace.table(table).replace(
                    counts.filter(condition).select(
                        *answer_columns(keys, diff_mode, row_count)
                    )
                )
            lost_records.replace(
                counts.filter(lost_rows() > 0), {"inputs": inputs, "figures": metrics}
            )
    return lost_records.progress["figures"]


def _validate_pair(name: str, old: DataFrame, new: DataFrame, id_col: str) -> None:
    check_same_schema(old.schema, new.schema)
    for role, snapshot in (("original", old), ("replacement", new)):
        if n_invalid := count_bad_ids(snapshot, id_col):
            raise ValueError(
                f"the {role} of pair {name!r} has {n_invalid} rows whose {id_col} is null or repeated"
            )
