"""Table loads: appending with an identity column, registering keys, and ingesting text lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols
from snapdiff.functions.lines import LOADED
from snapdiff.operators.counting import union_snapshots
from snapdiff.operators.deliveries import deduplicate_deliveries, is_loaded, parse_lines
from snapdiff.operators.numbering import with_sequence
from snapdiff.sources.literals import as_schema
from snapdiff.sources.scratch import cached
from snapdiff.sources.workspace import Table

QUARANTINE_SCHEMA = "line_id BIGINT, batch_id BIGINT, outcome STRING, raw_line STRING"


def get_next_identity(table: Table, identity: str, seed: int = 1, step: int = 1) -> int:
    """Return the next value of the ``identity`` column, or ``seed`` if the table has no values yet."""
    if step == 0:
        raise ValueError("an identity's step must not be 0")
    if not table.parts:
        return seed
    metadata = table.progress.get("identity", {})
    if (metadata.get("version"), metadata.get("column"), metadata.get("step")) == (
        table.version,
        identity,
        step,
    ):
        return metadata["next"]
    last_id = (
        table.read().agg((F.max if step > 0 else F.min)(col(identity))).collect()[0][0]
    )
    return seed if last_id is None else last_id + step


def append_with_identity(
    table: Table,
    df: DataFrame,
    order_by: str,
    identity: str = "id",
    seed: int = 1,
    step: int = 1,
) -> None:
    """Append ``df``, continuing the table's ``identity`` without gaps in ascending ``order_by``, a unique integer.

    The next value is saved in the commit metadata, so an append that directly follows need not scan the table.
    """
    first_id = get_next_identity(table, identity, seed, step)
    n_rows = df.count()
    metadata = {
        "version": table.version + 1,
        "column": identity,
        "step": step,
        "next": first_id + step * n_rows,
    }
    table.append(
        with_sequence(df, order_by, identity, first_id, step, n_rows),
        {"identity": metadata} if n_rows else None,
    )


def register_keys(
    registry: Table,
    snapshot: DataFrame,
    keys: Sequence[str],
    side: str,
    identity: str = "id",
) -> None:
    """Append the snapshot's new keys to ``registry`` (``[key_id, *keys, side]``), numbered by first occurrence.

    Existing rows never change, and reapplying a snapshot adds nothing.
    """
    incoming = snapshot.select(*cols(keys), col(identity).alias("__first"))
    existing = (
        registry.read().withColumn("__first", F.lit(None))
        if registry.exists
        else incoming.filter(F.lit(False))
    )
    unregistered = (
        union_snapshots(existing, incoming, incoming.columns)
        .groupBy(*cols(keys))
        .agg(F.min("__first").alias("__first"), F.max("oc").alias("oc"))
        .filter("oc = 0")
        .drop("oc")
    )
    with cached(unregistered):
        numbered = with_sequence(
            unregistered, "__first", "key_id", get_next_identity(registry, "key_id")
        )
        registry.append(
            numbered.select("key_id", *cols(keys), F.lit(side).alias("side"))
        )


def load_lines(
    target: Table, quarantine: Table, lines: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Load each line's first delivery into ``target`` if it is valid, or into ``quarantine`` with its raw text if not.

    Lines already in either table are skipped, so reruns and later redeliveries create no duplicates. Returns
    ``[line_id, batch_id, outcome, *fields]`` for all stored lines.
    """
    new_lines = deduplicate_deliveries(lines)
    target_schema = as_schema("line_id BIGINT, batch_id BIGINT")
    for name in fields:
        target_schema.add(name, "integer")
    for table, schema in ((target, target_schema), (quarantine, QUARANTINE_SCHEMA)):
        if table.exists:
            new_lines = new_lines.join(table.read(), "line_id", "left_anti")
        else:
            table.create(schema)

    with cached(parse_lines(new_lines, fields).drop("received_at")) as parsed:
        target.append(parsed.filter(is_loaded()).select(*cols(target_schema.names)))
        quarantine.append(
            parsed.filter(~is_loaded()).select(as_schema(QUARANTINE_SCHEMA).names)
        )

    valid_lines = target.read().select(
        "line_id", "batch_id", F.lit(LOADED).alias("outcome"), *cols(fields)
    )
    return valid_lines.unionByName(
        quarantine.read().drop("raw_line"), allowMissingColumns=True
    )
