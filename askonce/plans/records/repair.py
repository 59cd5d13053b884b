"""Recover quarantined records that can be parsed unambiguously.

The decoder is strict, so an extra field or incorrect quoting invalidates the whole posting. This
job repairs formatting issues only:

* payloads with no multibyte UTF-8 characters are decoded as Latin-1;
* byte order marks are stripped;
* single quotes and arrays wrapping exactly one object are accepted;
* field names are matched case-insensitively, and unknown fields are dropped;
* values that cannot be cast to the field type become null. A nulled level is looked up as usual.

Records stay in quarantine if they are truncated, mix encodings, or lack a company or title after
repair.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from askonce.functions.postings import has_company_and_title
from askonce.schemas import POSTING_SCHEMA
from askonce.seniority import decode_postings, encode_postings, with_cache_key
from askonce.sources.tables import read_table
from askonce.sources.workspace import new_workspace_path, store

# Matches a two-, three- or four-byte UTF-8 sequence in text decoded as Latin-1.
_UTF8_CHARACTER = (
    r"[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
)
_PADDING = "\ufeff \t\r\n"


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Return repairable rejects as valid records, keeping their original rejection ``reason``."""
    utf8 = F.expr("try_validate_utf8(string(payload))")
    latin1 = F.decode("payload", "ISO-8859-1")
    text = F.trim(
        F.coalesce(utf8, F.when(~latin1.rlike(_UTF8_CHARACTER), latin1)),
        F.lit(_PADDING),
    )
    json_array = F.when(text.startswith("["), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    objects = F.from_json(
        json_array, "array<map<string, variant>>", {"allowSingleQuotes": "true"}
    )
    postings = (
        rejects.select("seq", "reason", F.explode(F.array(objects)).alias("objects"))
        .filter("array_size(objects) = 1")
        .withColumn("members", F.expr("map_entries(objects[0])"))
        .select("seq", "reason", *[_salvage_field(field) for field in POSTING_SCHEMA])
    )
    return encode_postings(
        with_cache_key(postings.filter(has_company_and_title())), "reason"
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed feed records where possible and store them for replay."""
    decoded = decode_postings(read_table(spark, data_dir, "posting_feed"))
    repaired = repair_rejects(decoded.filter("reason IS NOT NULL"))
    stored = store(repaired, new_workspace_path(spark, "repaired"))
    return stored.withColumn("payload", F.col("payload").cast("string"))


def _salvage_field(field: StructField) -> Column:
    value_sql = f"try_element_at(filter(members, each -> lower(each.key) = '{field.name}'), -1).value"
    scalar = F.expr(
        f"if(left(to_json({value_sql}), 1) IN ('[', '{{'), NULL, string({value_sql}))"
    )
    if not isinstance(field.dataType, StringType):
        scalar = scalar.try_cast("decimal(38, 18)").try_cast(field.dataType)
    return scalar.alias(field.name)
