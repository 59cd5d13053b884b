"""Prefilter a large table to the keys of a small batch before it is shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askonce.operators.skew import estimated_bytes, is_small

# At 8 bytes per hash, this caps the broadcast at 16 MB.
MAX_BROADCAST_HASHES = 2_000_000


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows in ``df`` that match ``keys`` on all of its columns.

    Uses a broadcast semi-join on the key hashes. If there are too many hashes or little to gain,
    returns ``df`` unchanged and leaves the filtering to the downstream join.
    """
    if is_small(df) or estimated_bytes(keys) > estimated_bytes(df):
        return df
    key_hash = F.xxhash64(*keys.columns)
    hashes = keys.select(key_hash.alias("_wanted")).distinct()
    if hashes.count() > MAX_BROADCAST_HASHES:
        return df
    return df.join(F.broadcast(hashes), key_hash == F.col("_wanted"), "left_semi")
