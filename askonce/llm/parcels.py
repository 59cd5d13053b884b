"""Shuffle billions of small records as compressed blocks instead of one Spark row per record."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from askonce.llm.arrays import changes, mix64, runs

PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"

# Use enough buckets to balance tasks, but limit the fan-out per shuffle to keep blocks large.
_MIN_BITS = 8
_MAX_BITS_PER_SHUFFLE = 11


class RecordShuffle:
    """Hash-partition NumPy records so that equal ``key(records)`` hashes share a bucket.

    With millions of buckets, each block would hold a single record. In that case records are
    partitioned over multiple shuffles, each of which determines some bits of the bucket id.
    """

    def __init__(
        self, dtype: np.dtype, key: Callable[[np.ndarray], np.ndarray], buckets: int
    ):
        bits = max(_MIN_BITS, (buckets - 1).bit_length())
        self._dtype = dtype
        self._key = key
        self._shuffles = math.ceil(bits / _MAX_BITS_PER_SHUFFLE)
        self._step_bits = math.ceil(bits / self._shuffles)
        self.bits = self._shuffles * self._step_bits

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into :data:`PACKED_RECORDS_SCHEMA` rows, preserving order within a block."""
        # The initial bucket is arbitrary, but it must be deterministic across task retries,
        # regardless of record order.
        source_bucket = (
            int(mix64(self._key(records)).sum()) >> 64 - self.bits
            if self._shuffles > 1
            else 0
        )
        return self._wrap(records, source_bucket, 0)

    def receive(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle records to their final buckets and apply ``func`` to each bucket's records."""
        for step in range(1, self._shuffles):
            blocks = self._per_bucket(
                blocks, partial(self._wrap, step=step), PACKED_RECORDS_SCHEMA
            )
        return self._per_bucket(blocks, lambda records, _: func(records), schema)

    def _per_bucket(self, blocks: DataFrame, func: Callable, schema: str) -> DataFrame:
        def process_bucket(table: pa.Table) -> pa.Table:
            return pa.table(
                func(self._unwrap(table["parcel"]), table["bucket"][0].as_py())
            )

        return blocks.groupBy("bucket").applyInArrow(process_bucket, schema)

    def _wrap(
        self, records: np.ndarray, source_bucket: int, step: int
    ) -> pa.RecordBatch:
        shift = step * self._step_bits
        mask = (1 << self._step_bits) - 1
        digits = (self._key(records) >> shift & mask).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        digits = digits[order]
        starts, counts = runs(changes(digits))
        record_bytes = (
            records.view(np.uint8).reshape(-1, self._dtype.itemsize).take(order, axis=0)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        # Transpose into byte planes for better compression, since high-order bytes rarely vary.
        blocks = [
            compress(record_bytes[i : i + count].T.tobytes())
            for i, count in zip(starts, counts)
        ]
        buckets = (
            source_bucket & ~(mask << shift) | digits[starts].astype(np.int64) << shift
        )
        return pa.record_batch(
            {"bucket": buckets, "parcel": pa.array(blocks, pa.binary())}
        )

    def _unwrap(self, blocks: pa.ChunkedArray) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            np.frombuffer(decompress(block), np.uint8) for block in blocks.to_pylist()
        ]
        record_bytes = [
            plane.reshape(self._dtype.itemsize, -1).T.ravel() for plane in planes
        ]
        return np.concatenate(record_bytes).view(self._dtype)


def make_records(
    dtype: np.dtype, count: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """Create a structured array with the given fields populated and all others set to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records
