"""Seniority reports by employer, location, date and title."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.functions.postings import is_valid_grade, is_known, has_company_and_title
from askonce.schemas import GRADES
from askonce.seniority import count_by_level, get_current_entries, label_from_cache
from askonce.sources.tables import read_tables
from askonce.sources.workspace import materialize

SENIORITY_BANDS = {"junior": (1, 2), "middle": (3, 4), "senior": (5, 7)}
SMOOTHING_DAYS = 7
TOP_TITLES = 10


def build_employer_profiles(postings: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Count each company's postings by seniority band and compute its mean and median grade."""

    def build_count_sql(low: int, high: int) -> str:
        return f"sum(if(seniority BETWEEN {low} AND {high}, postings, 0))"

    graded_count_sql = build_count_sql(GRADES[0], GRADES[-1])
    weighted_sum = F.sum(
        F.when(is_valid_grade(), F.col("seniority") * F.col("postings"))
    )
    median_cases = " ".join(
        f"WHEN 2 * {build_count_sql(GRADES[0], grade)} >= nullif({graded_count_sql}, 0) THEN {grade}"
        for grade in GRADES
    )
    level_counts = count_by_level(
        postings.filter("company IS NOT NULL"), cache_entries, "company"
    )
    return level_counts.groupBy("company").agg(
        F.expr("sum(postings) AS postings"),
        F.expr(f"{graded_count_sql} AS graded"),
        *[
            F.expr(f"{build_count_sql(*bounds)} AS {band}")
            for band, bounds in SENIORITY_BANDS.items()
        ],
        F.try_divide(weighted_sum, F.expr(graded_count_sql)).alias("mean_level"),
        F.expr(f"CASE {median_cases} END AS median_level"),
    )


def compute_location_totals(postings: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Count labelled postings, adverts and employers by location and level, with all subtotals.

    Postings are pre-aggregated by advert and employer, so the grouping sets expand only those rows.
    Computing both distinct counts directly would expand each posting into twelve rows.
    """
    labelled = label_from_cache(postings, cache_entries).filter(is_known())
    unpivot_sql = "stack(2, true, url, false, company) AS (is_advert, name)"
    unpivoted = labelled.selectExpr("location", "seniority", unpivot_sql)
    dimensions = ("location", "seniority")
    entity_cols = ("is_advert", "name")
    grouping_sets = [
        (*entity_cols, *subset)
        for subset in (dimensions, dimensions[:1], dimensions[1:], ())
    ]
    totals = (
        unpivoted.groupBy(*dimensions, *entity_cols)
        .count()
        .groupingSets(grouping_sets, *entity_cols, *dimensions)
        .agg(
            F.expr(
                "array('location_level', 'location', 'level', 'all')[grouping_id()] AS grain"
            ),
            F.sum("count").alias("postings"),
        )
        .groupBy("grain", *dimensions)
        .agg(
            F.expr("sum(postings) FILTER (WHERE is_advert) AS postings"),
            F.expr("count(name) FILTER (WHERE is_advert) AS adverts"),
            F.expr("count(name) FILTER (WHERE NOT is_advert) AS employers"),
        )
    )
    return totals.select(
        "grain", "location", "seniority", "postings", "adverts", "employers"
    )


def compute_weekly_trend(postings: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Count postings per day and grade, zero-filling gaps, with rolling 7-day sums and shares."""
    dated = postings.withColumn("posting_date", date_of("produced_at"))
    daily_counts = materialize(
        count_by_level(dated, cache_entries, "posting_date")
        .filter(is_valid_grade())
        .groupBy("posting_date", "seniority")
        .agg(F.sum("postings").alias("postings"))
    )
    date_spine = (
        daily_counts.agg(
            F.expr("sequence(min(posting_date), max(posting_date)) AS dates")
        )
        .selectExpr("explode(dates) AS posting_date")
        .withColumn("seniority", F.explode(F.lit(list(GRADES))))
    )
    grade_window = Window.partitionBy("seniority").orderBy("posting_date")
    rolling_window = grade_window.rowsBetween(1 - SMOOTHING_DAYS, 0)
    total_7d = F.sum("postings_7d").over(Window.partitionBy("posting_date"))
    return (
        date_spine.join(daily_counts, ["posting_date", "seniority"], "left")
        .fillna(0, "postings")
        .withColumn("postings_7d", F.sum("postings").over(rolling_window))
        .withColumn("share_7d", F.try_divide("postings_7d", total_7d))
    )


def get_top_titles(
    postings: DataFrame, cache_entries: DataFrame, top_n: int = TOP_TITLES
) -> DataFrame:
    """Return the ``top_n`` titles per grade, ranked by distinct employer count."""
    title_counts = (
        count_by_level(
            postings.filter(has_company_and_title()), cache_entries, "company", "title"
        )
        .filter(is_valid_grade())
        .groupBy("seniority", "title")
        .agg(
            F.count_distinct("company").alias("employers"),
            F.sum("postings").alias("postings"),
        )
    )
    # Spark applies the limit within each task before shuffling the titles by grade.
    sort_order = [F.desc("employers"), F.desc("postings"), F.asc("title")]
    rank = F.row_number().over(Window.partitionBy("seniority").orderBy(sort_order))
    ranked = title_counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    return ranked.select("seniority", "place", "title", "employers", "postings")


def company_seniority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employer's seniority distribution and label coverage."""
    return build_employer_profiles(*_load_postings_and_cache(spark, data_dir))


def location_seniority_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hiring totals by location and seniority level."""
    return compute_location_totals(*_load_postings_and_cache(spark, data_dir))


def seniority_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily demand for each seniority level."""
    return compute_weekly_trend(*_load_postings_and_cache(spark, data_dir))


def top_titles_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten titles per level as a sanity check on the seniority labels."""
    return get_top_titles(*_load_postings_and_cache(spark, data_dir))


def _load_postings_and_cache(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    return postings, get_current_entries(cache_log)
