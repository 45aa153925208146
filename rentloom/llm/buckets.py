"""Group records by key when there are far too many to shuffle as individual rows.

Each task sends one compressed payload of records per bucket. It first reduces its records locally
(a map-side combine), so a hot key that makes up a third of the corpus is sent once per sender.
With more buckets than ``FAN_OUT``, payloads would shrink to single records, so the shuffle runs in
several stages instead, each of which narrows the bucket range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.limits import Limit
from rentloom.llm.arrays import runs, mix64
from rentloom.llm.batches import Batches, map_batches
from rentloom.llm.expressions import integer_divide

# Target size of the records a task buffers at once. Its working memory is about five times this.
BUCKET_BYTES = Limit("spark.rentloom.llm.bucketBytes", 16 << 20)

# Maximum number of payloads that one chunk of records is split into.
FAN_OUT = Limit("spark.rentloom.llm.fanOut", 2048)

# Assigning several buckets to each task evens out task sizes.
_BUCKETS_PER_PARTITION = 4

# Reducing needs many times the memory of its input, so records are processed in this many parts.
_PARTS = 4

_PAYLOAD_SCHEMA = "bucket long, sender long, parcel binary"

# A sender ID and the records that sender holds in memory at once.
RecordChunk = tuple[int, pa.RecordBatch]


def bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of buckets needed for ``n_bytes`` of records."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(n_bytes / BUCKET_BYTES.of(spark)), _BUCKETS_PER_PARTITION * partitions
    )


def task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of tasks for ``n_bytes`` of records, keeping the size per task bounded."""
    n_tasks = math.ceil(n_bytes / BUCKET_BYTES.of(spark) / _BUCKETS_PER_PARTITION)
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def chunk_records(
    records: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[RecordChunk]:
    """Group the current task's records into chunks of about ``n_bytes``."""
    sender = TaskContext.get().partitionId()
    buffer = []
    buffered_bytes = 0
    for batch in records:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            yield sender, _drain_buffer(buffer)
            sender, buffered_bytes = sender + (1 << 32), 0
    if buffer:
        yield sender, _drain_buffer(buffer)


@dataclass(frozen=True)
class BucketExchange:
    """A bucketed shuffle that reduces records with the same key.

    ``route`` names the 64-bit shuffle key column. ``settle`` is the reduce function: it takes a
    batch of records and returns its results, with the schema ``findings``, and the remaining
    records that must still be compared with others. It is called on each chunk, and then on each
    bucket, where records arrive in sender order.
    """

    route: str
    settle: Callable[[pa.RecordBatch], tuple[pa.RecordBatch, pa.RecordBatch]]
    findings: str

    def run(
        self,
        df: DataFrame,
        sort_columns: Sequence[str],
        produce_chunks: Callable[[Batches], Iterator[RecordChunk]],
        n_bytes: int,
    ) -> DataFrame:
        """Return all results for the records that ``produce_chunks`` builds from ``df``.

        Results may contain duplicates. ``n_bytes`` is the total size of the records. Each task
        sorts its rows by ``sort_columns`` so that a retry sends the same payloads.
        """
        spark = df.sparkSession
        fan_out = FAN_OUT.of(spark)
        bucket_bytes = BUCKET_BYTES.of(spark)
        n_buckets = bucket_count(spark, n_bytes)
        n_tasks = task_count(spark, n_bytes)
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT.setting} must be at least 2")

        def map_stage(width: int, batches: Batches) -> Batches:
            for sender, chunk in produce_chunks(batches):
                results, chunk = self._settle_in_parts(chunk)
                yield from _forward_results(sender, results)
                yield from self._post(sender, chunk, width)

        def rebucket_stage(width: int, batches: Batches) -> Batches:
            for (bucket, sender_group), incoming in _read_payloads(batches):
                if bucket < 0:
                    yield from (
                        p
                        for results in incoming
                        for p in _forward_results(sender_group, results)
                    )
                else:
                    yield from self._post(
                        sender_group, pa.concat_batches(list(incoming)), width
                    )

        def reduce_stage(batches: Batches) -> Batches:
            for (bucket, _), incoming in _read_payloads(batches):
                yield from (
                    incoming if bucket < 0 else self._settle_all(incoming, bucket_bytes)
                )

        width = min(fan_out, n_buckets)
        payloads = map_batches(
            df.sortWithinPartitions(*sort_columns),
            partial(map_stage, width),
            _PAYLOAD_SCHEMA,
        )
        while width < n_buckets:
            width = min(width * fan_out, n_buckets)
            with_sender_group = payloads.withColumn(
                "lane", integer_divide(F.col("sender"), fan_out)
            )
            payloads = _repartition_by_bucket(with_sender_group, n_tasks).mapInArrow(
                partial(rebucket_stage, width), _PAYLOAD_SCHEMA
            )
        shuffled = _repartition_by_bucket(
            payloads.withColumn("lane", F.lit(0)), n_tasks
        )
        return shuffled.mapInArrow(reduce_stage, self.findings)

    def _post(self, sender: int, records: pa.RecordBatch, width: int) -> Batches:
        """Range-partition records by hashed key into ``width`` buckets and serialize each one."""
        hashes = (mix64(records[self.route].to_numpy()) >> np.uint64(33)).astype(
            np.int64
        )
        buckets = (hashes * width >> 31).astype(np.min_scalar_type(width))
        order = np.argsort(buckets, kind="stable")
        groups = (order[start : start + n] for start, n in zip(*runs(buckets[order])))
        return _build_payload_batches(
            sender,
            {
                int(buckets[idx[0]]): _serialize_batch(records.take(idx))
                for idx in groups
            },
        )

    def _settle_in_parts(
        self, records: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        part_ids = mix64(records[self.route].to_numpy()) % np.uint64(_PARTS)
        results, remaining = zip(
            *(self.settle(records.filter(part_ids == n)) for n in range(_PARTS))
        )
        return pa.concat_batches(results), pa.concat_batches(remaining)

    def _settle_all(self, batches: Batches, bucket_bytes: int) -> Batches:
        """Yield the results for one bucket, reducing it incrementally if it is oversized."""
        buffer, pending_bytes = [], 0
        for records in batches:
            buffer.append(records)
            pending_bytes += records.nbytes
            if pending_bytes > max(2 * bucket_bytes, buffer[0].nbytes):
                results, remaining = self._settle_in_parts(_drain_buffer(buffer))
                buffer, pending_bytes = [remaining], 0
                yield results
        yield self._settle_in_parts(_drain_buffer(buffer))[0]


def _drain_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and clear the buffer to free their memory."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def _forward_results(sender: int, results: pa.RecordBatch) -> Batches:
    """Send results through the same shuffle as the records, using negative bucket IDs."""
    bucket = -1 - TaskContext.get().partitionId()
    return _build_payload_batches(
        sender, {bucket: _serialize_batch(results)} if results.num_rows else {}
    )


def _build_payload_batches(sender: int, payloads: dict[int, bytes]) -> Batches:
    if payloads:
        columns = [list(payloads), [sender] * len(payloads), list(payloads.values())]
        yield pa.record_batch(columns, ["bucket", "sender", "parcel"])


def _read_payloads(batches: Batches) -> Iterator[tuple[tuple[int, int], Batches]]:
    """Deserialize shuffled payloads, grouped by bucket and sender group (``lane``)."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["bucket"].tolist(), batch["lane"].tolist(), batch["parcel"]
        )
    )
    for key, group in groupby(rows, itemgetter(0, 1)):
        yield key, (_deserialize_batch(payload) for _, _, payload in group)


def _repartition_by_bucket(payloads: DataFrame, n_tasks: int) -> DataFrame:
    """Assign buckets to tasks round-robin. Hashing them would give some tasks twice their share."""
    partition_id = F.pmod(F.col("bucket") + F.hash("lane"), F.lit(n_tasks)).cast("int")
    return payloads.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "bucket", "sender"
    )


def _serialize_batch(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
