"""Read a Parquet table as a stream or with a generated identity column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.functions.columns import cols
from snapdiff.sources.filesystem import SharedPath
from snapdiff.sources.literals import create_literal_df

BYTES_PER_BATCH = 64 * 2**30
MAX_BROADCAST_FILES = 2_000_000
# By default, Spark ignores files that are more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with a declared schema.

    Each micro-batch reads at least one file, then more up to ``bytes_per_batch``; ``None`` reads all available files.
    Every file is read once, even if it arrives with an old modification time.
    """
    if SharedPath(spark, path).is_file():
        # The streaming file source accepts a single file only as a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def read_with_identity(
    spark: SparkSession, path: str, schema: StructType | str, identity: str = "id"
) -> DataFrame:
    """Read a Parquet table with ``schema`` and prepend an identity column of consecutive IDs starting at 1.

    A row's ID is its position in its file plus the row count of all preceding files. This avoids shuffling the rows and
    is deterministic across task retries. Only one count per file is collected, which is less than Spark's file listing.
    """
    source_df = spark.read.schema(schema).parquet(path)
    indexed_df = source_df.withColumns(
        {
            "__file": F.xxhash64("_metadata.file_path"),
            "__row": F.col("_metadata.row_index"),
        }
    )

    file_offsets, next_id = [], 1
    for file_hash, n_rows in sorted(indexed_df.groupBy("__file").count().collect()):
        file_offsets.append((file_hash, next_id))
        next_id += n_rows

    offsets_df = create_literal_df(spark, file_offsets, "__file BIGINT, __first BIGINT")
    if len(file_offsets) <= MAX_BROADCAST_FILES:
        offsets_df = F.broadcast(offsets_df)
    row_id = F.col("__first") + F.col("__row")
    return indexed_df.join(offsets_df, "__file").select(
        row_id.alias(identity), *cols(source_df.columns)
    )
