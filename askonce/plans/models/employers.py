"""Estimate employer effects and segments from cached seniority levels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.postings import is_valid_grade, has_company_and_title
from askonce.operators.skew import join_with_skew_handling
from askonce.operators.two_way_ridge import fit_row_effects
from askonce.plans.models.fitting import MAX_ITERATIONS, check_converged
from askonce.schemas import GRADES
from askonce.seniority import get_current_entries
from askonce.sources.tables import read_table
from askonce.sources.workspace import materialize, materialize_with_metrics

EFFECT_PENALTY = 2.0
EFFECT_TOLERANCE = 0.005
NUM_SEGMENTS = 4

_SEEDS = range(10)


def fit_company_effects(cache_entries: DataFrame) -> DataFrame:
    """Estimate each company's effect on seniority, controlling for title.

    Levels are modelled as the overall mean plus a company effect and a title effect. A ridge
    penalty shrinks both toward 0 to avoid overfitting companies with few entries.
    """
    company_title_stats, metrics = materialize_with_metrics(
        cache_entries.filter(is_valid_grade() & has_company_and_title())
        .groupBy(F.col("company").alias("row"), F.col("title").alias("col"))
        .agg(F.count("*").alias("n"), F.sum("seniority").alias("levels")),
        mean=F.expr("sum(levels) / sum(n)"),
    )
    centred = company_title_stats.withColumn(
        "total", F.col("levels") - F.col("n") * (metrics["mean"] or 0.0)
    )
    companies = company_title_stats.groupBy("row").agg(
        F.expr("sum(n) AS entries"), F.expr("sum(levels) / sum(n) AS mean_level")
    )
    effects = fit_row_effects(centred, EFFECT_PENALTY, EFFECT_TOLERANCE)
    return companies.join(effects, "row").withColumnRenamed("row", "company")


def segment_companies(
    cache_entries: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster equally weighted companies by the grade distribution of their cache entries.

    Most companies share one of a few profiles, so k-means runs on the distinct profiles.
    """
    shares_sql = ", ".join(
        f"count_if(seniority = {grade}) / count(*)" for grade in GRADES
    )
    companies = materialize(
        cache_entries.filter(is_valid_grade() & F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.expr("count(*) AS entries"), F.expr(f"array({shares_sql}) AS profile"))
    )
    profiles, metrics = materialize_with_metrics(
        companies.groupBy("profile").agg(F.count("*").alias("weight")),
        profiles=F.count("*"),
    )
    if metrics["profiles"] <= num_segments:
        row_number = F.row_number().over(Window.orderBy("profile"))
        assignments = profiles.withColumn("segment", row_number - 1)
    else:
        assignments = _run_kmeans(profiles, num_segments)
    segmented = join_with_skew_handling(
        companies, assignments, ["profile"], spread_by="company"
    )
    return segmented.select("company", "entries", "segment")


def employer_title_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate title inflation per company; a negative effect means titles overstate seniority."""
    cache_log = read_table(spark, data_dir, "cache_log")
    return fit_company_effects(
        get_current_entries(cache_log, "posting.company", "posting.title")
    )


def employer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers into four segments by the seniority mix of the roles they advertise."""
    cache_log = read_table(spark, data_dir, "cache_log")
    return segment_companies(get_current_entries(cache_log, "posting.company"))


def _run_kmeans(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=num_segments,
        weightCol="weight",
        predictionCol="segment",
        tol=0.0,
        maxIter=MAX_ITERATIONS,
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(features)
        check_converged("k-means", model.summary.numIter)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(features)
    raise RuntimeError(f"k-means found no {num_segments} non-empty segments")
