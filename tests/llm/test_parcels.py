import numpy as np
import pyarrow as pa

from askonce.llm.arrays import mix64
from askonce.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle, make_records
from tests.llm.support import collect_sorted_rows

RECORD_DTYPE = np.dtype([("key", "<i8"), ("value", "<i4")])


def test_multi_stage_shuffle_colocates_records_by_key(spark):
    shuffle = RecordShuffle(
        RECORD_DTYPE, lambda records: mix64(records["key"]), buckets=5_000_000
    )

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield shuffle.send(
                make_records(RECORD_DTYPE, len(ids), key=ids % 50 - 9, value=ids)
            )

    def sum_by_key(records):
        table = pa.table({name: records[name].copy() for name in RECORD_DTYPE.names})
        return table.group_by("key").aggregate([("value", "sum")]).to_batches()[0]

    packed_df = spark.range(1000).mapInArrow(pack_batches, PACKED_RECORDS_SCHEMA)
    sums_df = shuffle.receive(packed_df, sum_by_key, "key long, value_sum long")
    assert collect_sorted_rows(sums_df) == [
        (key - 9, sum(range(key, 1000, 50))) for key in range(50)
    ]
