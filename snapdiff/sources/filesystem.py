"""Path operations on any file system Spark is configured for: HDFS, an object store or a local disk."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

_CHUNK_BYTES = 2**20


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, which Spark's readers and writers also use."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _local_path(self) -> Path:
        fs, path = self._resolve()
        return Path(fs.makeQualified(path).toUri().getPath())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def is_local(self) -> bool:
        return self._resolve()[0].getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            for offset in range(0, len(content), _CHUNK_BYTES):
                stream.write(bytearray(content[offset : offset + _CHUNK_BYTES]))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist.

        On HDFS and local disks, one of two concurrent calls fails. Object stores offer no such guarantee.
        """
        temp_path = SharedPath(self.spark, f"{self}.{uuid4().hex}.draft")
        if not self.is_local():
            temp_path.write_bytes(text.encode())
            temp_path.move_to(self)
            return
        # A local rename would overwrite an existing target, whereas creating a hard link fails.
        local_temp_path = temp_path._local_path()
        local_temp_path.parent.mkdir(parents=True, exist_ok=True)
        local_temp_path.write_bytes(text.encode())
        try:
            self._local_path().hardlink_to(local_temp_path)
        finally:
            local_temp_path.unlink()

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory. ``target`` must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise FileExistsError(f"{target} was written by another process")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
