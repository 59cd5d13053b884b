"""Column expressions for a posting's cache key, seniority level and service request."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from askonce.functions.urls import has_request_id, last_path_segment
from askonce.schemas import GRADES, POSTING_SCHEMA, UNKNOWN_LEVEL


def cache_key(company: str = "company", title: str = "title") -> Column:
    """Build the ``<company>_<title>`` key from raw values, using ``"null"`` for missing ones."""
    null_placeholder = F.lit("null")
    return F.concat(
        F.coalesce(company, null_placeholder),
        F.lit("_"),
        F.coalesce(title, null_placeholder),
    )


def level(seniority: str | Column = "seniority") -> Column:
    """Return the seniority, replacing null with ``UNKNOWN_LEVEL``."""
    return F.coalesce(seniority, F.lit(UNKNOWN_LEVEL))


def is_known(seniority: str = "seniority") -> Column:
    """Check whether the seniority is set. There is no range check: -1 and 99 count as known."""
    return level(seniority) != UNKNOWN_LEVEL


def is_valid_grade(seniority: str = "seniority") -> Column:
    """Check whether the seniority is within the range of ``GRADES``."""
    return level(seniority).between(GRADES[0], GRADES[-1])


def has_company_and_title() -> Column:
    """Check whether company and title are both non-null."""
    return F.expr("company IS NOT NULL AND title IS NOT NULL")


def is_lookup_eligible() -> Column:
    """Check whether the posting has the fields required for a request. Never returns null."""
    return has_company_and_title() & has_request_id(F.col("url"))


def build_seniority_request() -> Column:
    """Build the service request struct for a lookup-eligible posting."""
    return F.struct(last_path_segment(F.col("url")).alias("uuid"), "company", "title")


def build_level_only_posting(seniority: str = "seniority") -> Column:
    """Build a cache value with only seniority set, for sources that lack the original posting."""
    null_posting = F.struct(
        *[
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in POSTING_SCHEMA
        ]
    )
    return null_posting.withField("seniority", F.col(seniority))
