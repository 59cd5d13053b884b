"""Test that TTL renewals computed in parallel match a sequential scan of the events."""

import random

import pytest

from askonce.operators.expiry import renewals
from tests.support import to_multiset, make_dataframe


@pytest.mark.parametrize("max_list", [1, 100, 10_000])
def test_renewals_match_sequential_scan(spark, max_list):
    rng = random.Random(max_list)
    ttls = [1, 97, 1000, 100_000]
    events = [
        (key, rng.randrange(-3000, 3000))
        for key, count in enumerate([1, 5, 40, 300, 5000])
        for _ in range(count)
    ]
    expected = []
    for ttl in ttls:
        fetch_times_by_key = {}
        for key, event_time in sorted(events):
            fetch_times = fetch_times_by_key.setdefault(key, [])
            if not fetch_times or event_time - fetch_times[-1] >= ttl:
                expected.append((key, ttl, len(fetch_times), event_time))
                fetch_times.append(event_time)
    result_df = renewals(
        make_dataframe(spark, "key bigint, time bigint", events), ttls, max_list
    )
    assert to_multiset(result_df) == to_multiset(expected)
