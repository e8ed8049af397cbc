"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a job that fails midway loses both the old and the new rows. Here
every write goes to a new directory, and a numbered manifest file then lists the directories that make up the table::

    TABLE/snapdiff_write=3f2a.../part-*.parquet
    TABLE/_versions/00000002.json

The manifest also records job progress, so data and progress are committed together and stay consistent after a
failure. Tables support one writer at a time: a write fails if another write was committed while it ran.

Dropping a table frees its storage immediately. Replaced data is retained until the next overwrite, so that readers of
the previous version can finish. In both cases a process deletes only the directories that it created. Those created by
earlier processes are left unreferenced, and ``Workspace.leftovers`` lists them.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from logging import getLogger
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdiff.functions.columns import cols
from snapdiff.sources.filesystem import SharedPath
from snapdiff.sources.literals import as_schema, create_literal_df
from snapdiff.sources.scratch import new_scratch_path
from snapdiff.validation import check_same_schema

Progress = Mapping[str, Any]

STREAM_CHECKPOINT = "checkpoint"

_log = getLogger(__name__)

# Uses partition-style naming so that Spark reads the partitioned directories of multiple writes as one table.
_WRITE_PREFIX = "snapdiff_write="
_VERSIONS_DIR = "_versions"
_EXTRACT_PREFIX = "_snapdiff_extract-"

# Directories created by this process and not yet deleted, keyed by table or extract path.
_made_here: defaultdict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    # Maps each part name to its directory, or to None for a partition that is known to be empty.
    parts: dict[str, str | None] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    def schema_for(self, df: DataFrame) -> dict:
        """Validate ``df`` against the table schema and return it, or the schema of ``df`` if the table has none."""
        schema = self.schema or df.schema.jsonValue()
        check_same_schema(StructType.fromJson(schema), df.schema)
        return schema

    def progress_with(self, updates: Progress | None) -> dict[str, Any]:
        return {**self.progress, **(updates or {})}


class Table:
    """A versioned Parquet table. Each write method can record ``progress`` in the same commit."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.spark = folder.spark
        self._latest: _TableVersion | None = None

    @property
    def exists(self) -> bool:
        return self._current().schema is not None

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current().number

    @property
    def progress(self) -> Progress:
        """The merged progress metadata of all writes since the table was created."""
        return self._current().progress

    @property
    def parts(self) -> list[str]:
        """The append names or partition values that make up the table."""
        return list(self._current().parts)

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current version, for use by external tools."""
        return self._folders(self._current())

    def read(self) -> DataFrame:
        return self.read_with_parts()[0]

    def read_with_parts(
        self, part_names: Collection[str] | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows and part names from a single table version, regardless of concurrent writes."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        if part_names is not None:
            version = replace(
                version, parts={name: version.parts[name] for name in part_names}
            )
        schema = StructType.fromJson(version.schema)
        folders = self._folders(version)
        if not folders:
            return create_literal_df(self.spark, [], schema), list(version.parts)
        reader = self.spark.read.schema(schema).option("basePath", str(self.folder))
        return reader.parquet(*folders).select(*cols(schema.names)), list(version.parts)

    def part_bytes(self, name: str) -> int:
        part = self._current().parts[name]
        return (self.folder / part).size() if part else 0

    def create(self, schema: StructType | str) -> None:
        """Create an empty table with a schema that appends must match, dropping any existing table."""
        self._commit(self._current(), as_schema(schema).jsonValue(), {}, {})
        self.free_unused()

    def create_if_absent(self, schema: StructType | str) -> None:
        if not self.exists:
            self.create(schema)

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists:
            self._commit(self._current(), None, {}, {})
        self.free_unused()

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with ``df``, which may read from the table itself."""
        self.free_unused()
        base = self._current()
        write_dir = self._write(df)
        self._commit(
            base,
            df.schema.jsonValue(),
            {write_dir: write_dir},
            base.progress_with(progress),
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append ``df`` without rewriting existing data, creating the table if it does not exist."""
        base = self._current()
        schema = base.schema_for(df)
        write_dir = self._write(df)
        self._commit(
            base,
            schema,
            base.parts | {write_dir: write_dir},
            base.progress_with(progress),
        )

    def replace_parts(
        self, df: DataFrame, names: Collection[str], progress: Progress | None = None
    ) -> None:
        """Replace the appended parts ``names`` with ``df``, which may read from them. Other parts are unchanged."""
        self.free_unused()
        base = self._current()
        schema = base.schema_for(df)
        write_dir = self._write(df)
        retained_parts = {
            name: part for name, part in base.parts.items() if name not in names
        }
        self._commit(
            base,
            schema,
            retained_parts | {write_dir: write_dir},
            base.progress_with(progress),
        )

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values: Iterable,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite partitions ``values`` (dates or integers) of ``column``; those missing from ``df`` become empty."""
        self.free_unused()
        base = self._current()
        schema = base.schema_for(df)
        write_dir = self._write(df, column)
        written = set((self.folder / write_dir).names())
        parts = {
            str(value): (
                f"{write_dir}/{column}={value}"
                if f"{column}={value}" in written
                else None
            )
            for value in values
        }
        self._commit(base, schema, base.parts | parts, base.progress_with(progress))

    def drop_partitions(
        self, values: Iterable, progress: Progress | None = None
    ) -> None:
        """Drop the partitions ``values`` and free their storage."""
        base = self._current()
        dropped = set(map(str, values))
        if dropped & base.parts.keys():
            retained_parts = {
                name: part for name, part in base.parts.items() if name not in dropped
            }
            self._commit(
                base, base.schema, retained_parts, base.progress_with(progress)
            )
        self.free_unused()

    def unused_folders(self) -> list[str]:
        """Return the directories left by earlier versions and uncommitted writes."""
        write_dirs = [
            name for name in self.folder.names() if name.startswith(_WRITE_PREFIX)
        ]
        return [str(self.folder / name) for name in self._unused(write_dirs)]

    def free_unused(self) -> None:
        """Delete the ``unused_folders`` that this process created."""
        owned_dirs = _made_here[str(self.folder)]
        for name in self._unused(owned_dirs):
            (self.folder / name).remove()
            owned_dirs.discard(name)

    def _unused(self, write_dirs: Collection[str]) -> list[str]:
        """Return the write directories, or partitions within them, that the current version does not reference."""
        used = (
            {part for part in self._current().parts.values() if part}
            if write_dirs
            else set()
        )
        partly_used = {part.split("/")[0] for part in used}
        unused = []
        for write_dir in sorted(set(write_dirs) - used):
            if write_dir in partly_used:
                unused += [
                    f"{write_dir}/{name}"
                    for name in (self.folder / write_dir).names()
                    if "=" in name
                ]
            else:
                unused.append(write_dir)
        return [name for name in unused if name not in used]

    def _folders(self, version: _TableVersion) -> list[str]:
        return [str(self.folder / part) for part in version.parts.values() if part]

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        name = f"{_WRITE_PREFIX}{uuid4()}"
        _made_here[str(self.folder)].add(name)
        df.write.partitionBy(*partition_by).parquet(str(self.folder / name))
        return name

    def _version_file(self, number: int) -> SharedPath:
        return self.folder / _VERSIONS_DIR / f"{number:08d}.json"

    def _current(self) -> _TableVersion:
        if self._latest is None:
            names = (self.folder / _VERSIONS_DIR).names()
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        else:
            number = self._latest.number
        while self._version_file(number + 1).is_file():
            number += 1
        if self._latest is None or number != self._latest.number:
            self._latest = (
                _TableVersion(**json.loads(self._version_file(number).read_text()))
                if number
                else _TableVersion()
            )
        return self._latest

    def _commit(
        self,
        base: _TableVersion,
        schema: dict | None,
        parts: dict[str, str | None],
        progress: dict,
    ) -> None:
        version = _TableVersion(base.number + 1, schema, parts, progress)
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))
        self._latest = version
        _log.info(
            "committed version %d of %s, with %d parts",
            version.number,
            self.folder,
            len(parts),
        )


class ParquetExtract:
    """An export for external tools: a plain Parquet directory that contains only the latest rows.

    New rows are written to a staging directory and swapped in by renaming, so a failed write changes nothing.
    """

    def __init__(self, parent: SharedPath, name: str):
        self.folder = parent / name
        self.spark = parent.spark
        self._parent = parent

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` and return the stored data. An extract from an earlier process is renamed, not deleted."""
        # Each extract contains an empty marker file named after its staging directory.
        previous_name = next(
            (name for name in self.folder.names() if name.startswith(_EXTRACT_PREFIX)),
            None,
        )
        if previous_name is None and self.folder.exists():
            raise FileExistsError(
                f"{self.folder} is not an extract, so it is not replaced"
            )
        owned_dirs = _made_here[str(self.folder)]
        name = f"{_EXTRACT_PREFIX}{uuid4()}"
        owned_dirs.add(name)
        staging_dir = self._parent / name
        df.write.parquet(str(staging_dir))
        (staging_dir / name).publish_text("")

        if previous_name is not None:
            self.folder.move_to(self._parent / previous_name)
        staging_dir.move_to(self.folder)
        for stale_dir in owned_dirs - {name}:
            (self._parent / stale_dir).remove()
            owned_dirs.discard(stale_dir)
        return self.spark.read.schema(df.schema).parquet(str(self.folder))


class Workspace:
    """The directory that contains a job's tables. Rerun a job with the same ``path`` to resume it.

    Defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            new_scratch_path(spark) if path is None else SharedPath(spark, path)
        )

    def table(self, name: str) -> Table:
        return Table(self.folder / name)

    def extract(self, name: str) -> ParquetExtract:
        return ParquetExtract(self.folder, name)

    def leftovers(self) -> list[str]:
        """Return orphaned directories that no table or extract uses. They are safe to delete when no job is running."""
        orphaned_dirs = []
        for name in sorted(self.folder.names()):
            if name.startswith(_EXTRACT_PREFIX):
                orphaned_dirs += (
                    [] if (self.folder / name).is_file() else [self.path(name)]
                )
            elif (self.folder / name / _VERSIONS_DIR).exists():
                orphaned_dirs += self.table(name).unused_folders()
            elif name != STREAM_CHECKPOINT and not (self.folder / name).is_file():
                orphaned_dirs += self.child(name).leftovers()
        return orphaned_dirs

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def child(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path(name))
