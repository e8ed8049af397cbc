"""Write streams to tables with exactly-once semantics.

Spark may replay a micro-batch after a restart. Each table therefore records the batch ID in the same commit as the
batch's rows, and skips batches that it has already committed.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapdiff.session import (
    briefly,
    filter_unset_settings,
    is_local_mode,
    get_shuffle_partitions,
)
from snapdiff.sources.filesystem import SharedPath
from snapdiff.sources.scratch import cached
from snapdiff.sources.workspace import STREAM_CHECKPOINT, Progress, Table, Workspace

# Without a watermark, state is never evicted. RocksDB keeps it on disk and uploads only each batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk a plain rename is atomic, and the default checkpoint manager spawns shell commands for every file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_ALL_PARTITIONS = 2**31 - 1


class MicroBatch(NamedTuple):
    rows: DataFrame
    number: int

    @property
    def progress(self) -> Progress:
        """The progress metadata that must be committed with this batch."""
        return {"batch": self.number}


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    workspace: Workspace,
    writers: Mapping[Table, Callable[[MicroBatch], None]],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream_df`` to the writer of every table that has not yet committed it.

    Without ``every``, block until all available input is processed. With a trigger interval such as ``"1 minute"``,
    return the running query. In both cases, a later call with the same workspace resumes from the checkpoint.
    """
    checkpoint = workspace.folder / STREAM_CHECKPOINT
    if (
        any("batch" in table.progress for table in writers)
        and "offsets" not in checkpoint.names()
    ):
        raise ValueError(
            f"the tables hold batches that {checkpoint} does not know; use their workspace or new tables"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_writers = [
            writer
            for table, writer in writers.items()
            if table.progress.get("batch", -1) < batch_id
        ]
        if not pending_writers:
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        elif len(pending_writers) == 1:
            pending_writers[0](MicroBatch(batch_df, batch_id))
        else:
            # This no-op coalesce hides the batch's sort order, which Spark 4.1 fails to propagate to a cached plan.
            with cached(batch_df.coalesce(_ALL_PARTITIONS)) as cached_df:
                for writer in pending_writers:
                    writer(MicroBatch(cached_df, batch_id))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    sink = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with briefly(
        workspace.spark,
        _build_query_settings(checkpoint, large_state=output_mode == "update"),
    ):
        query = sink.option("checkpointLocation", str(checkpoint)).start()
    if every is None:
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query


def _build_query_settings(checkpoint: SharedPath, large_state: bool) -> dict[str, str]:
    spark = checkpoint.spark
    settings = (
        filter_unset_settings(spark, _LARGE_STATE_SETTINGS) if large_state else {}
    )
    if checkpoint.is_local():
        settings |= filter_unset_settings(spark, _LOCAL_DISK_SETTINGS)
    if is_local_mode(spark):
        # Each partition has its own state store and files, so local mode gains nothing from more partitions than cores.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings
