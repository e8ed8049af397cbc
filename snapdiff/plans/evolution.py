"""Snapshot comparison across schema evolution, stored together with a report of the schema changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from snapdiff.operators.counting import is_changed
from snapdiff.operators.records import distinct_records
from snapdiff.operators.schemas import align_schemas
from snapdiff.sources.workspace import Workspace


def write_evolved_schema_diff(
    workspace: Workspace,
    old: DataFrame,
    new: DataFrame,
    renames: Mapping[str, str],
    id_col: str = "id",
) -> DataFrame:
    """Write the ``differing_records`` and ``schema_changes`` extracts, and return the former.

    Records are compared on all comparable columns except ``id_col``. Each record whose count differs is reported as
    ``[side, source_id, *columns, oc, nc]``, using the new column names and the widened types.
    """
    aligned = align_schemas(old, new, renames)
    changed_records = distinct_records(aligned.old, aligned.new, id_col).filter(
        is_changed()
    )
    stored = workspace.extract("differing_records").replace(changed_records)
    workspace.extract("schema_changes").replace(aligned.report)
    return stored
