"""Forecast a week of traffic and backtest it against the last week of the archive."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import DAY, HOUR, from_epoch_micros
from askonce.plans.models.fitting import MAX_ITERATIONS, check_converged
from askonce.seniority import with_cache_key
from askonce.sources.tables import read_table
from askonce.sources.workspace import materialize_with_metrics

TEST_DAYS = 7
# Half-life of the exponential decay used to weight historical days in the forecast.
HALF_LIFE_DAYS = 28

_DAY_NO = "bigint(unix_date(date(produced_at))) AS day"


def hourly_forecast(postings: DataFrame) -> DataFrame:
    """Return the last week's actual hourly posting counts with a forecast based on earlier days.

    The forecast is the weekday's weighted mean total times the hour's share of daily volume. One
    hourly profile shared by all weekdays needs far less history than 168 separate means.
    """
    hourly_counts, day_bounds = materialize_with_metrics(
        postings.selectExpr(_DAY_NO, "hour(produced_at) AS hour")
        .groupBy("day", "hour")
        .count(),
        last=F.max("day"),
    )
    cutoff = (day_bounds["last"] or 0) - TEST_DAYS + 1
    date_spine = hourly_counts.selectExpr(
        "explode(sequence(min(day), max(day))) AS day"
    )
    weight_sql = f"pow(0.5, ({cutoff} - day) / {HALF_LIFE_DAYS})"
    history = hourly_counts.filter(f"day < {cutoff}").withColumn(
        "weighted", F.expr(f"count * {weight_sql}")
    )
    weekday = F.expr("pmod(day, 7) AS weekday")
    weekday_means = (
        date_spine.filter(f"day < {cutoff}")
        .join(
            history.groupBy("day").agg(F.sum("weighted").alias("weighted")),
            "day",
            "left",
        )
        .groupBy(weekday)
        .agg(F.expr(f"coalesce(sum(weighted), 0) / sum({weight_sql}) AS daily"))
    )
    hourly_profile = history.groupBy("hour").agg(F.sum("weighted").alias("usual"))
    # With less than a week of history, impute missing weekdays with the mean of the others.
    daily_volume = F.coalesce("daily", weekday_means.agg(F.avg("daily")).scalar())
    hourly_share = F.try_divide("usual", F.sum("usual").over(Window.partitionBy("day")))
    return (
        hourly_counts.selectExpr(
            f"explode(sequence(max(day) - {TEST_DAYS - 1}, max(day))) AS day"
        )
        .select("day", weekday, F.expr("explode(sequence(0, 23)) AS hour"))
        .join(hourly_counts, ["day", "hour"], "left")
        .join(weekday_means, "weekday", "left")
        .join(hourly_profile, "hour", "left")
        .select(
            from_epoch_micros(F.expr(f"day * {DAY} + hour * {HOUR}")).alias(
                "hour_start"
            ),
            F.expr("coalesce(count, 0) AS actual"),
            F.coalesce(daily_volume * hourly_share, F.lit(0.0)).alias("forecast"),
        )
    )


def reuse_chances(postings: DataFrame) -> DataFrame:
    """Return the reuse probability and actual outcome for each key seen before the last week.

    A logistic regression on frequency and recency features is trained with a cutoff one week
    earlier, so its labels come entirely from the history before the test week.
    """
    activity, day_bounds = materialize_with_metrics(
        with_cache_key(postings)
        .selectExpr("cache_key", _DAY_NO)
        .groupBy("cache_key", "day")
        .count(),
        first=F.min("day"),
        last=F.max("day"),
    )
    first_day = day_bounds["first"] or 0
    cutoff = (day_bounds["last"] or 0) - TEST_DAYS + 1
    train_df, train_metrics = materialize_with_metrics(
        _build_examples_as_of(
            activity.filter(f"day < {cutoff}"), first_day, cutoff - TEST_DAYS
        ),
        keys=F.count("*"),
        returned=F.count_if("seen_again"),
    )
    test_df = _build_examples_as_of(activity, first_day, cutoff)
    if 0 < train_metrics["returned"] < train_metrics["keys"]:
        labelled = train_df.withColumn("label", F.col("seen_again").cast("int"))
        model = LogisticRegression(regParam=0.001, maxIter=MAX_ITERATIONS).fit(labelled)
        check_converged("The reuse model", model.summary.totalIterations)
        test_df = model.transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(
            (train_metrics["returned"] + 1) / (train_metrics["keys"] + 2)
        )
    return test_df.select(
        "cache_key", "past_postings", "seen_again", probability.alias("chance")
    )


def posting_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly volume, to size replicas and the rate limit."""
    return hourly_forecast(read_table(spark, data_dir, "postings"))


def key_reuse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which cache keys will be reused, to decide which entries are worth refreshing."""
    return reuse_chances(read_table(spark, data_dir, "postings"))


def _build_examples_as_of(
    activity: DataFrame, first_day: int, cutoff: int
) -> DataFrame:
    """Build each key's pre-cutoff features and label whether it recurs on or after the cutoff."""
    history_filter = f"FILTER (WHERE day < {cutoff})"
    observed_days = max(1, cutoff - first_day)
    features_sql = f"""array(
        ln(past_postings / {observed_days}),
        ln(active_days / {observed_days}),
        ln({cutoff} - last_day),
        ln(past_postings / active_days))"""
    return (
        activity.groupBy("cache_key")
        .agg(
            F.expr(f"sum(count) {history_filter} AS past_postings"),
            F.expr(f"count(*) {history_filter} AS active_days"),
            F.expr(f"max(day) {history_filter} AS last_day"),
            F.expr(f"max(day) >= {cutoff} AS seen_again"),
        )
        .filter("active_days > 0")
        .withColumn("features", array_to_vector(F.expr(features_sql)))
    )
