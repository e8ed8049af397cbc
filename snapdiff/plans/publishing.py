"""Strategies for publishing a replacement to a live table: full overwrite, minimal change set, or upsert by key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols, total
from snapdiff.operators.counting import NEW, OLD, lost_rows
from snapdiff.operators.numbering import with_sequence
from snapdiff.operators.questions import differences
from snapdiff.operators.records import get_latest_records
from snapdiff.operators.rows import find_unmatched_rows
from snapdiff.plans.loading import get_next_identity
from snapdiff.sources.scratch import cached
from snapdiff.sources.workspace import Table
from snapdiff.validation import check_same_schema

DELETE, INSERT = "delete", "insert"


class PublishResult(NamedTuple):
    lost_rows: int
    replaced: bool


def initialize_table(
    table: Table, original: DataFrame, input_signature: str | None = None
) -> None:
    """Initialize ``table`` with ``original``, unless an earlier run already has.

    If an ``input_signature`` from ``compute_input_signature`` is given, a table built from other inputs is recreated.
    """
    if input_signature is not None and table.progress.get("inputs") != input_signature:
        table.drop()
    if not table.exists:
        table.replace(original, {"inputs": input_signature})


def publish_if_complete(
    target: Table,
    lost_keys: Table,
    replacement: DataFrame,
    keys: Sequence[str],
    name: str,
) -> PublishResult:
    """Overwrite ``target`` with the replacement identified by ``name`` if it adds rows and loses none.

    Otherwise ``target`` is left unchanged, and ``[*keys, oc, nc]`` for keys that lost rows is written to ``lost_keys``.
    """
    if target.progress.get("published") == name:
        return PublishResult(0, True)
    current = target.read()
    check_same_schema(current.schema, replacement.schema)
    with cached(differences(current, replacement, keys)) as changes:
        n_lost, net_gain = changes.agg(
            total(lost_rows()), total(F.col("nc") - F.col("oc"))
        ).collect()[0]
        if n_lost > 0 or net_gain <= 0:
            lost_keys.replace(changes.filter(lost_rows() > 0))
            return PublishResult(n_lost, False)
    lost_keys.drop()
    target.replace(replacement, {"published": name})
    return PublishResult(0, True)


def synchronize(
    target: Table,
    change_set: Table,
    replacement: DataFrame,
    name: str,
    id_col: str = "id",
) -> None:
    """Sync ``target`` to the replacement identified by ``name``, ignoring ``id_col``, with minimal deletes and inserts.

    Unchanged rows keep their ids. Among duplicates, the latest are deleted or inserted, and inserted rows continue the
    target's id sequence. The change set is persisted first and applied in one commit, so a restart repeats neither step.
    """
    if target.progress.get("synchronized") == name:
        return
    current = target.read()
    check_same_schema(current.schema, replacement.schema)
    if change_set.progress.get("prepared") != name:
        data_cols = [column for column in current.columns if column != id_col]
        with cached(
            find_unmatched_rows(current, replacement, data_cols, id_col).drop("copy_no")
        ) as unmatched:
            deletes, inserts = (
                unmatched.filter(F.col("side") == side) for side in (OLD, NEW)
            )
            inserts = with_sequence(
                inserts, id_col, "__id", get_next_identity(target, id_col)
            )
            changes = deletes.select(
                F.lit(DELETE).alias("change"), col(id_col), *cols(data_cols)
            ).union(inserts.select(F.lit(INSERT), "__id", *cols(data_cols)))
            change_set.replace(changes, {"prepared": name})

    deletes, inserts = (
        change_set.read().filter(F.col("change") == op).drop("change")
        for op in (DELETE, INSERT)
    )
    target.replace(
        current.join(deletes, id_col, "left_anti").unionByName(inserts),
        {"synchronized": name},
    )


def upsert(
    target: Table,
    updates: DataFrame,
    keys: Sequence[str],
    version: str,
    side: str,
    id_col: str = "id",
) -> None:
    """Upsert ``updates`` into ``target``, which holds one row per key, tagged with its ``side`` and ``source_id``.

    The row with the highest ``version`` is kept, with nulls lowest, so a stale row never overwrites a newer one. Ties
    go to the incoming row and then to the highest id, which makes the upsert idempotent.
    """
    incoming = updates.withColumnRenamed(id_col, "source_id").withColumn(
        "side", F.lit(side)
    )
    candidates = incoming.withColumn("__delivered", F.lit(True))
    if target.exists:
        existing = target.read()
        check_same_schema(existing.schema, incoming.schema)
        candidates = candidates.unionByName(
            existing.withColumn("__delivered", F.lit(False))
        )
    target.replace(
        get_latest_records(
            candidates, keys, [version, "__delivered", "source_id"]
        ).drop("__delivered")
    )
