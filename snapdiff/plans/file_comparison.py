"""Comparison of snapshots delivered as exported files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snapdiff.operators.questions import diff
from snapdiff.sources.exports import read_export
from snapdiff.sources.workspace import ParquetExtract


class Export(NamedTuple):
    path: str
    file_format: str


def write_export_surplus(
    surplus: ParquetExtract,
    original: Export,
    replacement: Export,
    schema: StructType | str,
) -> DataFrame:
    """Overwrite ``surplus`` with ``[*columns, nc]``, the replacement's extra copies of each record, and return it.

    The exports may differ in format. A record that does not match ``schema`` fails the job and leaves the output as is.
    """
    old, new = (
        read_export(surplus.spark, *export, schema)
        for export in (original, replacement)
    )
    return surplus.replace(diff(old, new, old.columns, "surplus"))
