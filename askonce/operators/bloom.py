"""A Bloom filter stored as a table, so it is not limited by a single machine's memory.

All bits of a key fall into one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters"). Building is then a ``bit_or`` per word and probing an equi-join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.sources.workspace import store

# A word and its index take 16 bytes: 3.2 bytes per key, with a false positive rate of about 0.8%.
KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
_WORDS_SCHEMA = "word_no bigint, bits bigint"


@dataclass(frozen=True)
class KeyFilter:
    """A persisted Bloom filter over a set of keys. It has no false negatives."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, keys: DataFrame, key: str, path: str) -> "KeyFilter":
        """Build a filter from a column of distinct keys and write it to a new directory."""
        word_count = max(1, math.ceil(keys.count() / KEYS_PER_WORD))
        words = keys.groupBy(_word_index(key, word_count)).agg(
            F.bit_or(_mask(key)).alias("bits")
        )
        size_df = keys.sparkSession.sql(
            "SELECT bigint(?) AS word_count", args=[word_count]
        )
        stored_words = store(words, f"{path}/words")
        size_df.write.parquet(f"{path}/size")
        return cls(stored_words, word_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyFilter":
        """Load a previously built filter from ``path``."""
        size_row = (
            spark.read.schema("word_count bigint").parquet(f"{path}/size").first()
        )
        return cls(
            spark.read.schema(_WORDS_SCHEMA).parquet(f"{path}/words"),
            size_row.word_count,
        )

    def check(self, keys: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col`` to rows with distinct keys; false means definitely absent."""
        probes = keys.select(
            "*", _word_index(key, self.word_count), _mask(key).alias("_mask")
        )
        might_contain = F.expr("(bits & _mask) <=> _mask").alias(output_col)
        return probes.join(self.words, "word_no", "left").select(
            *keys.columns, might_contain
        )


def _word_index(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count)).alias("word_no")


def _mask(key: str) -> Column:
    # A shift uses only the low six bits of its distance, so one hash supplies all bit positions.
    positions = [
        f"int((xxhash64(1, `{key}`) >> {6 * bit}) & 63)" for bit in range(_BITS_PER_KEY)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
