"""Schemas for the posting record and its derived tables. Every read specifies one of them."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# The wire format of a job posting, with fields in serialization order.
POSTING_SCHEMA = StructType(
    [
        StructField("company", StringType()),
        StructField("location", StringType()),
        StructField("seniority", IntegerType()),
        StructField("scraped_on", LongType()),
        StructField("title", StringType()),
        StructField("url", StringType()),
        StructField("uuid", StringType()),
    ]
)
POSTING_FIELDS = tuple(POSTING_SCHEMA.fieldNames())
POSTING_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in POSTING_SCHEMA
)

# Level 0 means "unknown". Every other value counts as known, but only 1 to 7 are valid grades.
UNKNOWN_LEVEL = 0
GRADES = range(1, 8)

TABLE_SCHEMAS = {
    "postings": f"seq bigint, produced_at timestamp_ntz, {POSTING_DDL}",
    "posting_feed": (
        "seq bigint, produced_at timestamp_ntz, feed_partition int, record_key string,"
        " payload binary"
    ),
    "bucket_files": "file_path string, landed_at timestamp_ntz, body string",
    "cache_log": (
        f"seq bigint, written_at timestamp_ntz, cache_key string, posting {POSTING_SCHEMA.simpleString()}"
    ),
    "cache_feed": "seq bigint, produced_at timestamp_ntz, record_key string, payload binary",
    "cache_snapshot": "cache_key string, seniority int, written_at timestamp_ntz",
    "service_calls": (
        "call_id bigint, sent_at timestamp_ntz, worker string, status string, duration_ms int,"
        " requests array<struct<uuid: string, company: string, title: string>>,"
        " responses array<struct<uuid: string, seniority: int>>"
    ),
    "output_receipts": "posting_seq bigint, acked_at timestamp_ntz, status string",
    "reviewed_titles": "title string, seniority int",
    "advert_versions": (
        "version_id bigint, advert_id bigint, company string, language string, title string"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint",
}
