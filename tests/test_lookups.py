"""Tests for jobs that send lookup requests, verified against what the service receives."""

import math
from collections import Counter

import pytest

from askonce.plans.lookups.requests import get_first_requests
from askonce.plans.lookups.sending import (
    adaptive_rate_lookup,
    batched_lookup,
    send_with_retries,
    remote_lookup,
    throttled_lookup,
)
from askonce.service.standins import SingleRequestStandIn
from tests import model
from tests.support import to_multiset, posting, read_rows, table, write_tables


def first_request_ids(data_dir):
    eligible_postings = filter(
        model.is_askable, reversed(read_rows(data_dir, "postings"))
    )
    return {
        model.key_of(row): model.request_id(row["url"]) for row in eligible_postings
    }


def uncached_answers(data_dir):
    cached = model.current_levels(read_rows(data_dir, "cache_log"))
    return [
        (key, model.stand_in(key))
        for key in first_request_ids(data_dir)
        if not cached.get(key)
    ]


def test_rereading_stored_results_makes_no_extra_calls(spark, awkward_dir, calls):
    results_df = remote_lookup(
        spark, awkward_dir, calls.service(SingleRequestStandIn, batch_size=1)
    )
    assert to_multiset(results_df) == to_multiset(results_df)
    assert [len(call) for call in calls.batches()] == [1] * len(
        uncached_answers(awkward_dir)
    )


@pytest.mark.parametrize("batch_size", [1, 7, 100])
def test_batches_respect_size_limit_and_have_unique_request_ids(
    spark, awkward_dir, calls, batch_size
):
    rows = batched_lookup(
        spark, awkward_dir, calls.service(batch_size=batch_size)
    ).collect()
    expected = [
        (key, request_id, model.stand_in(key))
        for key, request_id in first_request_ids(awkward_dir).items()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for call in calls.batches():
        assert len({request["uuid"] for request in call}) == len(call) <= batch_size
    reported_sizes = Counter(row.call_label for row in rows).values()
    assert sorted(reported_sizes) == sorted(map(len, calls.batches()))


@pytest.mark.parametrize("sharing", [0, 1000])
def test_call_count_is_near_minimum(spark, tmp_path, calls, sharing):
    postings = [posting(seq, f"Company {seq}", url="same") for seq in range(sharing)]
    postings += [posting(seq, f"Company {seq}") for seq in range(sharing, 3000)]
    batched_lookup(
        spark, write_tables(tmp_path, postings=postings), calls.service(workers=4)
    )
    assert len(calls.batches()) < max(math.ceil(3000 / 100), sharing) + 4


def test_rate_limit_is_enforced_across_workers(spark, awkward_dir, calls):
    limit = 40
    rows = throttled_lookup(
        spark, awkward_dir, calls.service(rate_limit=limit)
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        uncached_answers(awkward_dir)
    )
    send_times = sorted(row.sent_ms for row in rows)
    assert len(send_times) > limit
    assert all(
        later - earlier >= 1000
        for earlier, later in zip(send_times, send_times[limit:])
    )


def test_adaptive_lookup_drops_no_keys_under_overload(spark, medium_dir):
    rows = adaptive_rate_lookup(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        uncached_answers(medium_dir)
    )
    assert max(row.attempts for row in rows) > 1


def test_retries_resume_from_stored_attempts(spark, tmp_path, calls):
    failing_title = "x" * 11
    requests_df = get_first_requests(
        table(spark, "postings", [posting(1), posting(2, title=failing_title)])
    )
    send_with_retries(
        requests_df, lambda _: calls.service(), str(tmp_path), max_attempts=2
    )
    results_df = send_with_retries(
        requests_df, lambda _: calls.service(), str(tmp_path), max_attempts=3
    )
    assert to_multiset(results_df) == to_multiset(
        [("A_CEO", 1, 6), (f"A_{failing_title}", 3, 0)]
    )
    assert calls.keys() == {"A_CEO": 1, f"A_{failing_title}": 3}
