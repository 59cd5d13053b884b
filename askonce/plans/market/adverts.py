"""Deduplicate repeatedly scraped postings into adverts and vacancies."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.functions.postings import is_known
from askonce.operators.graph import connected_components
from askonce.operators.skew import join_with_skew_handling
from askonce.seniority import label_from_cache
from askonce.sources.journal import Journal, KeyedTable
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import materialize, new_workspace_path

_LATEST_COLUMNS = ("last_seq", "company", "title", "location", "seniority")
_ADVERT_SCHEMA = (
    "url string, last_seq bigint, company string, title string, location string, seniority int,"
    " first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint"
)


class AdvertTable:
    """One row per URL with its latest posting, first and last seen times, and occurrence count."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(Journal(spark, path, _ADVERT_SCHEMA), self._merge)

    def upsert(self, batch_id: str, labelled: DataFrame) -> None:
        """Upsert postings that have a known seniority and a URL. Idempotent per ``batch_id``."""
        updates = labelled.filter(is_known() & (F.col("url") != "")).withColumns(
            {
                "last_seq": F.col("seq"),
                "first_seen": F.col("produced_at"),
                "last_seen": F.col("produced_at"),
                "sightings": F.lit(1),
            }
        )
        self._table.upsert(batch_id, self._merge(updates))

    def read(self) -> DataFrame:
        """Return the current state of each advert."""
        return self._table.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        merged = df.groupBy("url").agg(
            F.max_by(
                F.struct(*_LATEST_COLUMNS), F.struct("last_seen", "last_seq")
            ).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        return merged.select("url", "latest.*", "first_seen", "last_seen", "sightings")


def group_into_vacancies(postings: DataFrame) -> DataFrame:
    """Group postings that are transitively connected by a shared URL or UUID.

    Each URL or UUID is represented by its first posting. Only postings whose two representatives
    differ add an edge, so the graph scales with the reposts rather than the full archive.
    """
    posting_ids = postings.selectExpr(
        "seq", "nullif(url, '') AS url", "nullif(uuid, '') AS uuid"
    )
    posting_nodes = posting_ids
    for join_key in ("url", "uuid"):
        first_seqs = (
            posting_ids.dropna(subset=join_key)
            .groupBy(join_key)
            .agg(F.min("seq").alias(f"{join_key}_seq"))
        )
        posting_nodes = join_with_skew_handling(
            posting_nodes,
            first_seqs,
            [join_key],
            spread_by="seq",
            keys_like=posting_ids,
        )
    posting_nodes = materialize(
        posting_nodes.selectExpr(
            "seq", "url_seq", "uuid_seq", "least(seq, url_seq, uuid_seq) AS node"
        )
    )
    components = connected_components(
        posting_nodes.selectExpr("url_seq AS source", "uuid_seq AS target")
    )
    members = materialize(
        join_with_skew_handling(
            posting_nodes, components, ["node"], spread_by="seq"
        ).selectExpr(
            "seq",
            "coalesce(root, node) AS vacancy_seq",
            "seq <=> url_seq AS brings_url",
        )
    )
    vacancy_stats = members.groupBy("vacancy_seq").agg(
        F.count("*").alias("sightings"), F.count_if("brings_url").alias("urls")
    )
    members_with_stats = join_with_skew_handling(
        members, vacancy_stats, ["vacancy_seq"], spread_by="seq"
    )
    return members_with_stats.select("seq", "vacancy_seq", "sightings", "urls")


def advert_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert postings in date-range batches, keeping one current row per advert."""
    postings, snapshot = read_tables(spark, data_dir, "postings", "cache_snapshot")
    table = AdvertTable(spark, new_workspace_path(spark, "adverts"))
    for index, date_filter in enumerate(
        _build_range_filters(postings, date_of("produced_at"), num_batches)
    ):
        table.upsert(
            f"increment-{index}",
            label_from_cache(postings.filter(date_filter), snapshot),
        )
    return table.read()


def advert_repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link repeated scrapes and reposts so that each vacancy is counted once."""
    return group_into_vacancies(read_table(spark, data_dir, "postings"))


def _build_range_filters(
    df: DataFrame, range_col: Column, num_ranges: int
) -> list[Column]:
    """Build filters that split ``df`` into ``num_ranges`` ascending ranges of similar size."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    split_points = (
        df.agg(F.percentile_approx(range_col, quantiles, 100)).first()[0]
        if quantiles
        else []
    )
    bounds = [None, *(split_points or [None] * len(quantiles)), None]
    unbounded = F.lit(True)
    return [
        (unbounded if low is None else range_col > low)
        & (unbounded if high is None else range_col <= high)
        for low, high in pairwise(bounds)
    ]
