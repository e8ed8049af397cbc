"""Run NumPy code on the executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import snapdiff
from snapdiff.functions.columns import total
from snapdiff.llm.arrays import lengths_to_offsets
from snapdiff.session import briefly, filter_unset_settings
from snapdiff.sources.scratch import ScratchSpace, new_scratch_path

# Intermediate arrays are about 30x the size of the input text, so this limit keeps them close to the CPU cache size.
MAX_SLICE_BYTES = 2**20
# Fixed per-row cost added to the text size, so that slices of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CONTEXTS_WITH_PACKAGE: WeakSet = WeakSet()


class ShuffleCleanupScratch(ScratchSpace):
    """A ``ScratchSpace`` that deletes each step's shuffle files once its output is stored, to limit disk usage."""

    def store(self, df: DataFrame) -> DataFrame:
        with briefly(
            df.sparkSession,
            filter_unset_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF),
        ):
            return super().store(df)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip through shared storage, so executors can import it without installing it."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(snapdiff.__file__).parent
    # If this is not a directory, the package was imported from an archive that Spark has already distributed.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        zip_path = new_scratch_path(spark) / f"snapdiff-{uuid4().hex}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from a dict of NumPy arrays, Arrow arrays or lists keyed by column name."""
    return pa.RecordBatch.from_pydict(
        {field.name: pa.array(columns[field.name], field.type) for field in schema}
    )


def estimate_row_bytes() -> Column:
    """Estimate a document's size in bytes, for partitioning work by size."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(total(estimate_row_bytes())).first()[0]


def slice_by_bytes(texts: pa.Array, limit: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``limit`` bytes. An oversized text gets its own slice and is not split."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the size of its ``text`` column, using ``slice_by_bytes``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], limit):
            yield batch[row_slice]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "__result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., dict],
    ddl: str,
    *inputs: Column,
    limit: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to each slice of ``inputs`` (``text`` by default).

    There is no shuffle, and only ``inputs`` are sent to the Python workers. Slices are bounded by the size of the first
    input.
    """
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], limit)
        )
        return pa.concat_arrays(
            [to_record_batch(schema, result).to_struct_array() for result in results]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into a downstream filter and evaluate it twice.
    batch_udf = F.arrow_udf(apply_to_slices, ddl).asNondeterministic()
    return with_struct_fields(
        df, batch_udf(*(inputs or [F.col("text").cast("string")]))
    )
