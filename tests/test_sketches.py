"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from askonce.operators.bloom import KeyFilter
from askonce.plans.cache.sketches import (
    approx_distinct_keys,
    approx_hot_keys,
    approx_key_overlap,
    cache_membership_filter,
    build_daily_key_sketches,
    estimate_cumulative_distinct_keys,
    estimate_daily_key_overlap,
)
from askonce.plans.calls.load import PERCENTILES, approx_call_latency
from tests import model
from tests.support import read_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def keys_by_day(data_dir):
    daily_keys = defaultdict(list)
    for row in read_rows(data_dir, "postings"):
        daily_keys[row["produced_at"].date()].append(model.key_of(row))
    return dict(sorted(daily_keys.items()))


def test_distinct_keys(spark, data_dir):
    rows = sorted(approx_distinct_keys(spark, data_dir).collect())
    seen = set()
    for row, (date, keys) in zip(rows, keys_by_day(data_dir).items(), strict=True):
        seen.update(keys)
        assert row[:2] == (date, len(keys))
        assert row[2:] == pytest.approx((len(set(keys)), len(seen)), rel=0.05)


def test_key_overlap(spark, data_dir):
    daily_keys = keys_by_day(data_dir)
    rows = sorted(approx_key_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(daily_keys, 2))
    for row in rows:
        earlier = set(daily_keys[row.earlier_date])
        later = set(daily_keys[row.later_date])
        exact = (len(earlier | later), len(earlier & later))
        assert row[2:] == pytest.approx(exact, abs=0.05 * exact[0])


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    postings_df = spark.range(200_000).selectExpr(
        "timestamp_ntz'2025-03-03' + make_dt_interval(int(id div 100000)) AS produced_at",
        "string(id - id div 100000 * 30000) AS company",
        "'CEO' AS title",
        "0 AS seniority",
    )
    sketches_df = build_daily_key_sketches(postings_df)
    last_day = max(estimate_cumulative_distinct_keys(sketches_df).collect())
    assert last_day[2:] == pytest.approx((100_000, 170_000), rel=0.05)
    (overlap,) = estimate_daily_key_overlap(sketches_df).collect()
    assert overlap[2:] == pytest.approx((170_000, 30_000), abs=8_500)


def test_hot_keys(spark, data_dir):
    counts = Counter(map(model.key_of, read_rows(data_dir, "postings")))
    estimates = dict(approx_hot_keys(spark, data_dir).collect())
    assert {
        key for key in counts if counts[key] >= 0.005 * counts.total()
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * counts.total()
        assert abs(estimate - counts[key]) <= math.ceil(0.001 * counts.total())


def test_call_latency(spark, data_dir):
    groups = defaultdict(dict)
    for call in read_rows(data_dir, "service_calls"):
        if call["duration_ms"] is not None:
            groups[call["sent_at"].date(), call["status"]][call["call_id"]] = call[
                "duration_ms"
            ]
    rows = approx_call_latency(spark, data_dir).collect()
    assert {row[:2]: row.calls for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        durations = sorted(groups[row[:2]].values())
        for percentile, estimate in zip(PERCENTILES, row[3:]):
            low, high = (
                math.ceil((percentile + offset) * row.calls / 100) for offset in (-1, 1)
            )
            assert durations[low - 1] <= estimate <= durations[high - 1]


def test_membership_filter_has_no_false_negatives(spark, data_dir):
    cached = model.current_levels(read_rows(data_dir, "cache_log"))
    rows = cache_membership_filter(spark, data_dir).collect()
    counts = Counter(map(model.key_of, read_rows(data_dir, "postings")))
    assert {row.cache_key: row.postings for row in rows} == counts
    assert all(row.maybe_cached for row in rows if row.cache_key in cached)
    false_positive_flags = [
        row.maybe_cached for row in rows if row.cache_key not in cached
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_stored_bloom_filter_is_compact_and_reloadable(spark, tmp_path):
    members_df = spark.range(50_000)
    non_members_df = spark.range(50_000, 100_000)
    KeyFilter.build(members_df, "id", str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 4 * 50_000 + 4096
    )
    bloom_filter = KeyFilter.load(spark, str(tmp_path))
    assert bloom_filter.check(members_df, "id", "maybe").filter("NOT maybe").isEmpty()
    assert (
        bloom_filter.check(non_members_df, "id", "maybe").filter("maybe").count()
        <= 1000
    )
