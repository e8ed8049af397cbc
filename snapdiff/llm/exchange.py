"""Packed shuffles for the billions of small records, such as word hashes, derived from a corpus.

As individual Spark rows, these records would each cost several times their own size and microseconds to process.
Instead, all records from one document batch for one key bucket are packed into a single row with a binary payload.
Spark still performs the shuffle and grouping as usual.

Records are elements of a NumPy structured array with a hashed ``key``. Callers pre-aggregate equal keys within each
batch, so even a hot key adds only one record per batch to its bucket.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import cols
from snapdiff.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    make_structured_array,
    run_start_mask,
    run_lengths,
)
from snapdiff.llm.batches import (
    arrow_schema,
    to_record_batch,
    split_batches,
    ship_package,
)
from snapdiff.session import get_shuffle_partitions

BATCH_BYTES = 4 * 2**20
# Use several buckets per partition so that hash partitioning distributes them evenly.
BUCKETS_PER_PARTITION = 3

# Payloads with at least this many records are byte-transposed (all first bytes, then all second bytes, and so on) so
# that zeros compress well. Shorter ones are left as is: with millions of buckets nearly all payloads are short, and
# the per-payload Python overhead would dominate.
_MIN_TRANSPOSE_RECORDS = 16
_PAYLOAD_DDL = "bucket BIGINT, origin BIGINT, payload BINARY"
_PAYLOAD_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "origin": pa.int64(), "payload": pa.binary()}
)


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to keep bucket size constant as the data grows and to use every shuffle partition."""
    return max(
        total_size // bucket_size, BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    )


def by_key(
    docs: DataFrame,
    emit: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    combine: Callable[[np.ndarray], dict],
    ddl: str,
    n_buckets: int,
) -> DataFrame:
    """Map batches of ``docs`` to records with ``emit``, shuffle by key, and reduce each bucket with ``combine``."""
    ship_package(docs.sparkSession)
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield _pack_by_bucket(emit(batch), n_buckets, origin=0)

    def reduce_bucket(packed: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(schema, combine(_unpack_records(packed, dtype)))
        )

    return (
        docs.mapInArrow(map_partition, _PAYLOAD_DDL)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, ddl)
    )


def pack_records(df: DataFrame, dtype: np.dtype, n_buckets: int) -> DataFrame:
    """Pack the rows of ``df`` into per-bucket payloads. Once stored, these are cheap to shuffle repeatedly."""
    ship_package(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(
                make_structured_array(
                    dtype, **{name: batch[name].to_numpy() for name in dtype.names}
                )
            )
            if sum(records.nbytes for records in buffered) >= BATCH_BYTES:
                yield _pack_by_bucket(np.concatenate(buffered), n_buckets, origin=0)
                buffered = []
        if buffered:
            yield _pack_by_bucket(np.concatenate(buffered), n_buckets, origin=0)

    return df.mapInArrow(pack_partition, _PAYLOAD_DDL)


class CorpusLookup(Protocol):
    """Request/response protocol for looking up a batch's keys across the whole corpus and processing the results."""

    question: np.dtype
    reply: np.dtype
    # Record dtype of the stored table, if any.
    entry: np.dtype
    # Schema of the columns returned by ``conclude``.
    ddl: str

    def ask(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the context to pass to ``conclude`` and the batch's lookup requests."""

    def answer(
        self, requests: np.ndarray, *stored: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process one bucket, returning the ascending indices of the answered requests and their responses."""

    def conclude(self, context: pa.RecordBatch, responses: np.ndarray) -> dict:
        """Build the batch's output columns from its context and responses."""


def round_trip(
    docs: DataFrame,
    inquiry: CorpusLookup,
    n_buckets: int,
    stored: DataFrame | None = None,
    batch_bytes: int = BATCH_BYTES,
    sum_by: str | None = None,
) -> DataFrame:
    """Route each batch's requests to their buckets and the responses back to the batch, using two shuffles.

    If ``stored`` is given, each bucket also receives that table's records for its keys. The table must come from
    ``pack_records`` with the same ``n_buckets``.
    If ``sum_by`` is given, consecutive responses to a batch with the same value in that field are merged before the
    shuffle by summing their other fields.
    """
    ship_package(docs.sparkSession)
    schema = arrow_schema(inquiry.ddl)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for origin, batch in enumerate(
            split_batches(batches, batch_bytes), TaskContext.get().partitionId() << 32
        ):
            context, requests = inquiry.ask(batch)
            yield _pack_by_bucket(requests, n_buckets, origin)
            # Each batch's context passes through its own bucket, which has a negative id.
            yield to_record_batch(
                _PAYLOAD_SCHEMA,
                {
                    "bucket": [-1 - origin],
                    "origin": [origin],
                    "payload": [_serialize_batch(context)],
                },
            )

    def handle_requests(packed: pa.Table, *stored_records: np.ndarray) -> pa.Table:
        if not len(packed) or packed["bucket"][0].as_py() < 0:
            return packed
        request_idx, responses = inquiry.answer(
            _unpack_records(packed, inquiry.question), *stored_records
        )
        request_counts = (
            pc.binary_length(packed["payload"]).to_numpy() // inquiry.question.itemsize
        )
        row_idx = lengths_to_run_ids(request_counts)[request_idx]
        if sum_by:
            responses, row_idx = _sum_runs(responses, row_idx, sum_by)
        answered_rows, payloads = _pack_runs(responses, row_idx)
        return (
            packed.drop_columns("payload")
            .take(answered_rows)
            .append_column("payload", payloads)
        )

    def handle_responses(packed: pa.Table) -> pa.Table:
        packed = packed.sort_by("bucket")
        context = pa.ipc.open_stream(packed["payload"][0].as_py()).read_next_batch()
        return pa.table(
            to_record_batch(
                schema,
                inquiry.conclude(context, _unpack_records(packed[1:], inquiry.reply)),
            )
        )

    # Responses refer to batches by number, so sort the rows to ensure a retried task produces identical batches.
    buckets = (
        docs.sortWithinPartitions(*cols(docs.columns))
        .mapInArrow(emit_requests, _PAYLOAD_DDL)
        .groupBy("bucket")
    )
    if stored is None:
        responses_df = buckets.applyInArrow(
            lambda packed: handle_requests(packed), _PAYLOAD_DDL
        )
    else:
        cogrouped = buckets.cogroup(stored.groupBy("bucket"))
        responses_df = cogrouped.applyInArrow(
            lambda packed, stored_rows: handle_requests(
                packed, _unpack_records(stored_rows, inquiry.entry)
            ),
            _PAYLOAD_DDL,
        )
    return responses_df.groupBy("origin").applyInArrow(handle_responses, inquiry.ddl)


def sum_by_key(records: np.ndarray, *fields: str) -> np.ndarray:
    """Sum ``fields`` by key, returning one record per key in sorted order. Other fields must be constant per key."""
    order = np.argsort(records["key"])
    run_starts = np.flatnonzero(run_start_mask(records["key"][order]))
    totals = records.take(order[run_starts])
    for field in fields:
        totals[field] = np.add.reduceat(records[field][order], run_starts)
    return totals


def _sum_runs(
    records: np.ndarray, labels: np.ndarray, key_field: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record and its label per run of equal ``labels`` and ``key_field``, summing the other fields."""
    run_starts = np.flatnonzero(run_start_mask(labels, records[key_field]))
    totals = records.take(run_starts)
    for name in set(records.dtype.names) - {key_field}:
        totals[name] = np.add.reduceat(records[name], run_starts)
    return totals, labels[run_starts]


def _pack_by_bucket(records: np.ndarray, n_buckets: int, origin: int) -> pa.RecordBatch:
    buckets = (records["key"].view(np.int64) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bucket_ids, payloads = _pack_runs(records.take(order), buckets[order])
    return to_record_batch(
        _PAYLOAD_SCHEMA,
        {
            "bucket": bucket_ids,
            "origin": np.full(len(bucket_ids), origin),
            "payload": payloads,
        },
    )


def _pack_runs(records: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the label and binary payload for each run of equal ``labels``."""
    is_run_start = run_start_mask(labels)
    data = records.view(np.uint8).copy()
    offsets = lengths_to_offsets(run_lengths(is_run_start)) * records.itemsize
    for run in _iter_long_runs(data, offsets, records.itemsize):
        run[:] = run.reshape(-1, records.itemsize).T.ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return labels[is_run_start], pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).cast(pa.binary())


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    payloads = packed["payload"].cast(pa.large_binary())
    data = np.concatenate(
        [
            np.empty(0, np.uint8),
            *(_payload_bytes(chunk) for chunk in payloads.chunks if len(chunk)),
        ]
    )
    for run in _iter_long_runs(
        data, lengths_to_offsets(pc.binary_length(payloads).to_numpy()), dtype.itemsize
    ):
        run[:] = run.reshape(dtype.itemsize, -1).T.ravel()
    return data.view(dtype)


def _iter_long_runs(
    data: np.ndarray, offsets: np.ndarray, record_bytes: int
) -> Iterator[np.ndarray]:
    for run_idx in np.flatnonzero(
        np.diff(offsets) >= _MIN_TRANSPOSE_RECORDS * record_bytes
    ):
        yield data[offsets[run_idx] : offsets[run_idx + 1]]


def _payload_bytes(payloads: pa.LargeBinaryArray) -> np.ndarray:
    _, offsets, data = payloads.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [payloads.offset, payloads.offset + len(payloads)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()
