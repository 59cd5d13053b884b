"""Text normalization for keys that should not depend on case, whitespace or Unicode form."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalize_nfc_udf(texts: pd.Series) -> pd.Series:
    return texts.astype("string").str.normalize("NFC")


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in, so a UDF handles only the non-ASCII text."""
    non_ascii = F.when(F.octet_length(text) != F.length(text), text)
    return F.coalesce(F.pandas_udf(_normalize_nfc_udf, StringType())(non_ascii), text)


def fold(text: Column) -> Column:
    """Normalize to NFC, lowercase, collapse whitespace to single spaces and trim."""
    return F.trim(
        F.regexp_replace(F.lower(normalize_nfc(text)), r"\p{IsWhite_Space}+", " ")
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
