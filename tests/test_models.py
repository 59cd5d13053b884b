"""Tests that evaluate models on held-out data or against an exact solution."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from askonce.plans.models.call_skipping import confident_call_skipping
from askonce.plans.models.employers import employer_segments, employer_title_inflation
from askonce.plans.models.title_levels import LevelModel, title_level_classifier
from askonce.plans.models.traffic import (
    hourly_forecast,
    key_reuse_prediction,
    posting_volume_forecast,
    reuse_chances,
)
from askonce.schemas import GRADES
from askonce.sources.tables import read_table
from tests import model
from tests.support import (
    to_multiset,
    make_dataframe,
    make_log_row,
    posting,
    read_rows,
    table,
    write_tables,
)

LAST_WEEK_START = datetime(2025, 3, 24)


def graded_entries(data_dir, *required_fields):
    entries = model.current_entries(read_rows(data_dir, "cache_log"))
    return {
        key: entry
        for key, entry in entries.items()
        if entry["seniority"] in GRADES
        and all(entry[name] is not None for name in required_fields)
    }


def test_classifier_matches_held_out_manual_labels(spark, medium_dir):
    predicted = dict(title_level_classifier(spark, medium_dir).collect())
    labeled_rows = [
        row for row in read_rows(medium_dir, "reviewed_titles") if row["seniority"]
    ]
    assert (
        np.mean([predicted[row["title"]] == row["seniority"] for row in labeled_rows])
        >= 0.75
    )


def test_classifier_predicts_a_level_for_every_edge_case_title(spark, awkward_dir):
    predicted = dict(title_level_classifier(spark, awkward_dir).collect())
    rows = read_rows(awkward_dir, "postings") + read_rows(
        awkward_dir, "reviewed_titles"
    )
    assert predicted.keys() == {row["title"] for row in rows} - {None}
    assert set(predicted.values()) <= set(GRADES)
    assert predicted["Cook"] == predicted["cook"]


@pytest.mark.parametrize(
    ("examples", "wanted"),
    [([("Intern", 1), ("Chief", 7)], [1, 7]), ([("", 3)], [3, 3]), ([], [None, None])],
)
def test_saved_model_predicts_after_reload(spark, tmp_path, examples, wanted):
    LevelModel.fit(make_dataframe(spark, "title string, seniority int", examples)).save(
        spark, str(tmp_path)
    )
    titles_df = make_dataframe(spark, "title string", [(" INTERN ",), ("chief cook",)])
    rows = LevelModel.load(spark, str(tmp_path)).predict(titles_df).collect()
    assert [row.predicted for row in rows] == wanted


def test_large_vocabulary_model_predictions_match_after_reload(
    spark, tmp_path, wordy_log
):
    fitted_model = LevelModel.fit(
        table(spark, "cache_log", wordy_log).select("posting.*")
    )
    fitted_model.save(spark, str(tmp_path))
    titles_df = make_dataframe(
        spark, "title string", [(" INTERN cook ",), ("junior cook",), ("",)]
    )
    rows = LevelModel.load(spark, str(tmp_path)).predict(titles_df).collect()
    assert rows == fitted_model.predict(titles_df).collect()
    assert [row.predicted for row in rows[:2]] == [1, 2] and rows[2].predicted in GRADES


def test_confident_predictions_meet_coverage_and_accuracy_thresholds(spark, large_dir):
    rows = confident_call_skipping(spark, large_dir).collect()
    examples = graded_entries(large_dir, "title")
    expected = [
        (key, len(key) % 5, entry["seniority"]) for key, entry in examples.items()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(row.skip_call == (row.confidence >= 0.8) for row in rows)
    correct = [row.predicted == row.seniority for row in rows if row.skip_call]
    assert len(correct) >= 0.4 * len(rows) and np.mean(correct) >= 0.8


def test_large_vocabulary_folds_are_fitted_in_shards(spark, tmp_path, wordy_log):
    rows = confident_call_skipping(
        spark, write_tables(tmp_path, cache_log=wordy_log)
    ).collect()
    assert to_multiset((row.cache_key.split()[0], row.predicted) for row in rows) == {
        ("A_Intern", 1): 600,
        ("A_Junior", 2): 600,
    }


def test_predictions_are_out_of_fold(spark, tmp_path):
    log = [
        make_log_row(1, "k", 2, title="Cook"),
        make_log_row(2, "kk", 6, title="Cook"),
    ]
    rows = confident_call_skipping(
        spark, write_tables(tmp_path, cache_log=log)
    ).collect()
    assert {row.seniority: row.predicted for row in rows} == {2: 6, 6: 2}


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_company_effects_match_exact_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries = pd.DataFrame(graded_entries(data_dir, "company", "title").values())
    company_dummies = pd.get_dummies(entries.company)
    title_dummies = pd.get_dummies(entries.title)
    design = np.hstack([company_dummies, title_dummies]).astype(float)
    centred = entries.seniority - entries.seniority.mean()
    exact = np.linalg.solve(
        design.T @ design + 2 * np.eye(design.shape[1]), design.T @ centred
    )
    rows = employer_title_inflation(spark, data_dir).collect()
    effects = {row.company: row.effect for row in rows}
    assert effects == pytest.approx(dict(zip(company_dummies.columns, exact)), abs=0.01)
    company_stats = entries.groupby("company").seniority.agg(["size", "mean"])
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        company_stats.itertuples()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_segments_form_compact_converged_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = defaultdict(lambda: np.zeros(len(GRADES)))
    for entry in graded_entries(data_dir, "company").values():
        counts[entry["company"]][entry["seniority"] - 1] += 1
    rows = employer_segments(spark, data_dir).collect()
    assert {row.company: row.entries for row in rows} == {
        c: n.sum() for c, n in counts.items()
    }
    profiles = np.array([counts[row.company] / row.entries for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert (assigned_distances <= distances.min(axis=1) + 0.02).all()
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_segment_count_is_limited_by_distinct_profiles(spark, tmp_path):
    log = [
        make_log_row(0, name, level, company=name)
        for name, level in zip("abc", [2, 2, 5])
    ]
    rows = employer_segments(spark, write_tables(tmp_path, cache_log=log)).collect()
    a, b, c = (row.segment for row in sorted(rows))
    assert a == b and {a, c} == {0, 1}


def test_forecast_outperforms_hourly_mean_baseline(spark, large_dir):
    times = [row["produced_at"] for row in read_rows(large_dir, "postings")]
    actual = Counter(time.replace(minute=0, second=0, microsecond=0) for time in times)
    rows = sorted(posting_volume_forecast(spark, large_dir).collect())
    hours = [LAST_WEEK_START + timedelta(hours=hour) for hour in range(168)]
    assert [row[:2] for row in rows] == [(hour, actual[hour]) for hour in hours]
    history_hours = (LAST_WEEK_START.date() - min(times).date()).days * 24
    hourly_mean = sum(time < LAST_WEEK_START for time in times) / history_hours
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error <= 0.6 * sum(abs(hourly_mean - row.actual) for row in rows)


def test_reuse_probabilities_rank_recurring_keys_higher(spark, large_dir):
    postings = read_rows(large_dir, "postings")
    past_counts = Counter(
        model.key_of(row) for row in postings if row["produced_at"] < LAST_WEEK_START
    )
    holdout_keys = {
        model.key_of(row) for row in postings if row["produced_at"] >= LAST_WEEK_START
    }
    rows = key_reuse_prediction(spark, large_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (key, past_counts[key], key in holdout_keys) for key in past_counts
    )
    positive_ranks = pd.Series([row.chance for row in rows]).rank()[
        [row.seen_again for row in rows]
    ]
    mann_whitney_u = (
        positive_ranks.sum() - len(positive_ranks) * (len(positive_ranks) + 1) / 2
    )
    assert mann_whitney_u >= 0.68 * len(positive_ranks) * (
        len(rows) - len(positive_ranks)
    )


@pytest.mark.parametrize("predict", [hourly_forecast, reuse_chances])
def test_holdout_week_does_not_leak_into_predictions(spark, small_dir, predict):
    postings_df = read_table(spark, small_dir, "postings")
    filtered_df = postings_df.where(
        f"produced_at < TIMESTAMP_NTZ '{LAST_WEEK_START}' OR day(produced_at) = 30"
    )
    expected, actual = (
        {row[0]: row[-1] for row in predict(df).collect()}
        for df in (postings_df, filtered_df)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_forecast_applies_single_day_of_history_to_whole_week(spark):
    times = [LAST_WEEK_START - timedelta(hours=15)] * 3 + [
        LAST_WEEK_START + timedelta(days=6)
    ]
    postings = [posting(seq, produced_at=time) for seq, time in enumerate(times)]
    rows = (
        hourly_forecast(table(spark, "postings", postings))
        .where("forecast > 0")
        .collect()
    )
    assert to_multiset((row.hour_start.hour, row.forecast) for row in rows) == {
        (9, 3): 7
    }


def test_predictions_without_any_history(spark, awkward_dir):
    assert {
        row.forecast for row in posting_volume_forecast(spark, awkward_dir).collect()
    } == {0}
    assert key_reuse_prediction(spark, awkward_dir).isEmpty()
