"""Tests for the streaming job that replaces service calls with model predictions."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from askonce.plans.models.title_levels import LevelModel
from askonce.seniority import create_cache_from_log, open_cache
from askonce.service.standins import TitleWordStandIn
from askonce.sources.replay import replay
from askonce.streaming.learned import (
    PREDICTED,
    LearnedEnrichment,
    stream_learned_enrichment,
)
from tests import model
from tests.support import (
    to_multiset,
    make_dataframe,
    make_log_row,
    get_physical_plan,
    posting,
    read_rows,
    settings_changed,
    table,
    write_tables,
)

RANKS = [("Intern", 1), ("Chief", 7)]


def test_model_trained_in_stream_saves_calls_and_is_accurate(
    spark, medium_dir, tmp_path, calls
):
    cache = open_cache(spark, f"{tmp_path}/cache")
    job = LearnedEnrichment(cache, calls.service(TitleWordStandIn), str(tmp_path))
    for (postings_df,) in replay(spark, medium_dir, "postings", deliveries=2):
        job.start(postings_df).awaitTermination()
    rows = job.output.enriched().collect()
    assert len(rows) + job.output.unresolved().count() == len(
        read_rows(medium_dir, "postings")
    )
    predictions = {
        row.cache_key: row for row in rows if row.outcome == PREDICTED and row.title
    }
    correct = [
        row.seniority == TitleWordStandIn().grade(row.title)
        for row in predictions.values()
    ]
    assert len(correct) > 100 and sum(correct) >= 0.95 * len(correct)
    assert all(row.confidence >= 0.8 for row in predictions.values())
    assert not predictions.keys() & calls.keys().keys()
    assert Counter(row.cache_key for row in cache.entries().collect()) == calls.keys()


def test_restart_reuses_saved_model(spark, tmp_path, calls):
    log = [
        make_log_row(n, f"{n}_{title}", level, title=title)
        for n in range(30)
        for title, level in RANKS
    ]
    cache = create_cache_from_log(table(spark, "cache_log", log), f"{tmp_path}/cache")
    write_tables(
        tmp_path, postings=[posting(seq, f"New {seq}", "Intern") for seq in range(4)]
    )
    with patch.object(LevelModel, "fit_counts", wraps=LevelModel.fit_counts) as fit_spy:
        for (postings_df,) in replay(spark, str(tmp_path), "postings", deliveries=2):
            job = LearnedEnrichment(cache, calls.service(), f"{tmp_path}/job")
            job.start(postings_df).awaitTermination()
    assert (fit_spy.call_count, len(job.predictions.commits())) == (1, 2)
    assert to_multiset(job.output.enriched().select("seniority", "outcome")) == {
        (1, PREDICTED): 4
    }


def test_stream_trains_on_large_vocabulary_in_shards(spark, tmp_path, wordy_log):
    postings = [posting(seq, f"New {seq}", "Junior cook") for seq in range(4)]
    data_dir = write_tables(tmp_path, postings=postings, cache_log=wordy_log)
    enriched_df = stream_learned_enrichment(spark, data_dir).select(
        "seniority", "outcome"
    )
    assert to_multiset(enriched_df) == {(2, PREDICTED): 4}


def test_batch_predictions_and_lookup_results_are_not_broadcast(spark, tmp_path, calls):
    log = [
        make_log_row(n, f"{n}_{title}", level, title=title)
        for n in range(30)
        for title, level in RANKS
    ]
    cache = create_cache_from_log(table(spark, "cache_log", log), f"{tmp_path}/cache")
    titles = ["Intern", "Cook"] * 1500
    write_tables(
        tmp_path,
        postings=[posting(n, f"New {n}", title) for n, title in enumerate(titles)],
    )
    job = LearnedEnrichment(cache, calls.service(TitleWordStandIn), f"{tmp_path}/job")
    with (
        settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "128k"}),
        patch.object(cache, "write", wraps=cache.write) as cache_spy,
        patch.object(job.output, "append", wraps=job.output.append) as output_spy,
    ):
        for (postings_df,) in replay(spark, str(tmp_path), "postings"):
            job.start(postings_df).awaitTermination()
        plans = [
            get_physical_plan(spy.call_args.args[1]).splitlines()
            for spy in (cache_spy, output_spy)
        ]
    last_joins = [next(line for line in plan if "Join" in line) for plan in plans]
    assert [join for join in last_joins if "Broadcast" in join] == []
    enriched_df = job.output.enriched().select("seniority", "outcome")
    assert to_multiset(enriched_df) == {(1, PREDICTED): 1500, (3, "lookup"): 1500}


def test_retraining_collects_no_gradient_for_unused_features(spark):
    titles = [
        (f"{rank} {job}", level)
        for rank, level in RANKS
        for job in ("cook", "clerk", "")
    ]
    examples_df = make_dataframe(spark, "title string, seniority int", titles)
    original_fit = LogisticRegression.fit
    with patch.object(
        LogisticRegression, "fit", autospec=True, side_effect=original_fit
    ) as fit_spy:
        fitted_model = LevelModel.fit(examples_df)
    estimator, training_df = fit_spy.call_args.args
    full_model = estimator.copy().setFeaturesCol("features").fit(training_df)
    assert 4 * fitted_model.stages.stages[-1].numFeatures <= full_model.numFeatures
    expected = [
        row.probability
        for row in full_model.transform(training_df).sort("title").collect()
    ]
    actual = [
        row.chances for row in fitted_model.chances(examples_df).sort("title").collect()
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-9)


def test_cache_hits_override_predictions_and_all_eligible_postings_are_enriched(
    spark, awkward_dir
):
    cached = model.current_levels(read_rows(awkward_dir, "cache_log"))
    rows_by_seq = {
        row.seq: row for row in stream_learned_enrichment(spark, awkward_dir).collect()
    }
    for posting in read_rows(awkward_dir, "postings"):
        row, key = rows_by_seq.get(posting["seq"]), model.key_of(posting)
        assert row or not model.is_askable(posting)
        if cached.get(key):
            assert (row.seniority, row.outcome) == (cached[key], "hit")
