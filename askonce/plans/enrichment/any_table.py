"""Cache-backed enrichment for arbitrary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from askonce.operators.enrich import Enrichment, enrich
from askonce.service.client import Service
from askonce.service.standins import CustomerTierStandIn
from askonce.sources.cache_store import CacheStore
from askonce.sources.journal import Journal
from askonce.sources.tables import read_table
from askonce.sources.workspace import new_workspace_path


def enrich_table(
    df: DataFrame,
    *,
    key: str,
    order: str,
    value: str,
    service: Service,
    path: str,
    run: str,
) -> DataFrame:
    """Add the ``value`` and ``outcome`` columns using a service that is queried by key alone.

    The key is sent as the service's id field. The cache and output are persisted under ``path``,
    so a later ``run`` only looks up new and previously failed keys. Returns every row of this run,
    with a null value where the lookup failed or the key is null.
    """
    spark = df.sparkSession
    spec = Enrichment(
        key=key,
        order=order,
        value=value,
        request=F.struct(F.col(key).alias(service.id_field)),
        askable=F.col(key).isNotNull(),
    )
    record_field = StructField("record", StructType().add(value, service.answer_type))
    cache = CacheStore(spark, f"{path}/cache", df.schema[key], record_field)
    unenriched = df.withColumn(value, F.lit(None).cast(service.answer_type))
    enriched = enrich(unenriched, spec, cache, service, run).select(
        *unenriched.columns, "outcome"
    )
    return Journal(spark, f"{path}/enriched", enriched.schema).append(run, enriched)


def enrich_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's tier, using one lookup per customer."""
    tier_service = Service(
        CustomerTierStandIn,
        id_field="customer",
        answer_field="tier",
        answer_type=StringType(),
    )
    return enrich_table(
        read_table(spark, data_dir, "orders"),
        key="o_custkey",
        order="o_orderkey",
        value="tier",
        service=tier_service,
        path=new_workspace_path(spark, "customer-tiers"),
        run="orders",
    )
