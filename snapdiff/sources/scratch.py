"""Scratch space for intermediate results, on shared storage that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapdiff.session import briefly, filter_unset_settings, is_local_mode
from snapdiff.sources.filesystem import SharedPath

# By default, cached plans do not coalesce small shuffle partitions, so each one becomes a separate file on write.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_root()


@cache
def _create_local_root() -> str:
    """Create a temporary directory for local mode that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="snapdiff-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def new_scratch_path(spark: SparkSession) -> SharedPath:
    return SharedPath(spark, get_shared_root(spark)) / f"snapdiff-{uuid4().hex}"


class ScratchSpace:
    """Context manager for a computation's intermediate tables. Tables not passed to ``keep`` are deleted on exit.

    Each table is written as Parquet to a new directory under the shared root, and only those directories are deleted.
    ``DataFrame.checkpoint`` would retain the plan's size estimate, which squares with each self-join in a loop until
    planning takes minutes. A Parquet table has accurate size statistics and allows column pruning downstream.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, SharedPath] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` and truncate its lineage."""
        path = new_scratch_path(df.sparkSession)
        df.write.parquet(str(path))
        table = df.sparkSession.read.schema(df.schema).parquet(str(path))
        self._folders[table] = path
        return table

    def store_with_count(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Store ``df`` and return it with its row count, counting only rows that match ``where`` if given."""
        table, metrics = self.store_with_figures(
            df, n=F.count("*") if where is None else F.count_if(where)
        )
        return table, metrics["n"]

    def store_with_figures(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Store ``df`` and return it with ``aggregates`` over all rows, collected as observed metrics on write."""
        observation = Observation()
        table = self.store(
            df.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return table, observation.get

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a stored table from cleanup so that results can still read it after the ``with`` block exits."""
        del self._folders[table]
        return table


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back."""
    return ScratchSpace().store(df)


def materialize_with_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, counting only rows that match ``where`` if given."""
    return ScratchSpace().store_with_count(df, where)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions. Lineage is preserved, so blocks lost with an executor are recomputed."""
    with briefly(
        df.sparkSession, filter_unset_settings(df.sparkSession, _CACHE_SETTINGS)
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
