"""Incremental merge-on-read tables whose write cost scales with the batch size rather than the table size.

Each batch is appended as a new part and merged with the others at read time. Once the part limit is reached, the newest
parts are compacted into one. Compaction is size-tiered: an older part is included only when the newer parts total at
least half its size, so each row is rewritten a logarithmic number of times and small batches do not rewrite a large table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapdiff.functions.columns import col, cols
from snapdiff.operators.records import get_latest_records
from snapdiff.sources.workspace import Progress, Table

MAX_PARTS = 16
# Append-only tables need no merge on read, so they can accumulate more parts before compaction.
MAX_APPENDED_PARTS = 256


class _IncrementalTable(ABC):
    def __init__(self, table: Table, keys: Sequence[str], max_parts: int = MAX_PARTS):
        self.table = table
        self.keys = list(keys)
        self.max_parts = max_parts

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge the rows of several consecutive batches into one equivalent batch."""

    def _as_first_change(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` to be the oldest part by dropping rows that only affect earlier batches, such as tombstones."""
        return df

    def _merged(self) -> DataFrame:
        df, parts = self.table.read_with_parts()
        return self._merge(df) if len(parts) > 1 else df

    def _store(self, batch_df: DataFrame, progress: Progress) -> None:
        older_parts = self.table.parts
        if len(older_parts) < self.max_parts:
            self.table.append(
                batch_df if older_parts else self._as_first_change(batch_df), progress
            )
            return
        parts_to_compact = [older_parts.pop()]
        total_bytes = self.table.part_bytes(parts_to_compact[0])
        while (
            older_parts
            and (next_part_bytes := self.table.part_bytes(older_parts[-1]))
            <= 2 * total_bytes
        ):
            parts_to_compact.append(older_parts.pop())
            total_bytes += next_part_bytes
        merged_df = self._merge(
            self.table.read_with_parts(parts_to_compact)[0].unionByName(batch_df)
        )
        self.table.replace_parts(
            merged_df if older_parts else self._as_first_change(merged_df),
            parts_to_compact,
            progress,
        )


class AppendOnlyTable(_IncrementalTable):
    """An append-only table that compacts its parts to avoid accumulating small files."""

    def __init__(self, table: Table, max_parts: int = MAX_APPENDED_PARTS):
        super().__init__(table, [], max_parts)

    def append(self, df: DataFrame, progress: Progress) -> None:
        self._store(df, progress)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df


class CounterTable(_IncrementalTable):
    """A table of per-key counters. Each batch must have one row per key and is added to the stored values."""

    def add(self, increments_df: DataFrame, progress: Progress) -> None:
        self._store(increments_df, progress)

    def read(self) -> DataFrame:
        return self._merged()

    def _merge(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(col(name)).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*cols(self.keys)).agg(*sum_exprs)


class UpsertTable(_IncrementalTable):
    """A table with one row per key that supports upserts and deletes.

    Each batch must have one row per key and a ``PRESENT`` column, where false is a tombstone that deletes the key.
    """

    PRESENT = "__present"

    def create_if_absent(self, batch_schema: StructType) -> None:
        self.table.create_if_absent(
            StructType([*batch_schema, StructField("__sequence", LongType())])
        )

    def upsert(
        self, batch_df: DataFrame, sequence_number: int, progress: Progress
    ) -> None:
        """Apply the upserts and deletes in ``batch_df``. ``sequence_number`` must increase with every call."""
        self._store(
            batch_df.withColumn("__sequence", F.lit(sequence_number).cast("long")),
            progress,
        )

    def read(self) -> DataFrame:
        return (
            self._merged().filter(F.col(self.PRESENT)).drop(self.PRESENT, "__sequence")
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, ["__sequence"]).select(
            *cols(df.columns)
        )

    def _as_first_change(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(self.PRESENT))
