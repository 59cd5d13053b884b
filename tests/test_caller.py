"""Tests for per-worker batching, response matching, rate limiting and backoff, without Spark."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from askonce import Client, Service, ServiceError, ServiceOverloaded
from askonce.operators.lookup import compute_worker_count
from askonce.service import caller
from askonce.service.caller import RateLimitedCaller, pack_batches
from askonce.service.standins import CongestedStandIn, KeyLengthStandIn


class ScriptedClient(Client):
    def __init__(self, *replies):
        self.replies = list(replies)

    def call(self, requests):
        reply = self.replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return [{"uuid": request_id, "seniority": level} for request_id, level in reply]


class SpyClient(CongestedStandIn):
    """Client that records the time and batch size of every call, including rejected calls."""

    def __init__(self, **congestion_options):
        super().__init__(**congestion_options)
        self.times, self.sizes = [], []

    def call(self, requests):
        self.times.append(caller.time.monotonic())
        self.sizes.append(len(requests))
        return super().call(requests)


class FakeClock:
    """Clock that advances only when `sleep` is called."""

    now = 0.0

    def sleep(self, seconds):
        self.now += seconds

    def monotonic(self):
        return self.now

    def time_ns(self):
        return round(self.now * 1e9)


@pytest.fixture(autouse=True)
def clock(monkeypatch):
    monkeypatch.setattr(caller, "time", FakeClock())


def ask(client, ids, allowance=None, **service_options):
    requests = [
        {"uuid": request_id, "company": "A", "title": "B"} for request_id in ids
    ]
    service = Service(lambda: client, rate_limit=allowance, **service_options)
    return RateLimitedCaller(service, client, allowance).ask(requests)


@given(st.lists(st.integers(0, 12)), st.integers(1, 8))
def test_pack_batches_minimizes_batch_count_with_unique_ids_per_batch(ids, batch_size):
    batches = pack_batches(ids, batch_size)
    assert sorted(index for batch in batches for index in batch) == list(
        range(len(ids))
    )
    assert all(
        len({ids[i] for i in batch}) == len(batch) <= batch_size for batch in batches
    )
    assert len(batches) == max(
        [math.ceil(len(ids) / batch_size), *Counter(ids).values()]
    )


def test_matches_responses_by_id_and_keeps_first_duplicate():
    replies = ask(ScriptedClient([("c", 3), ("stray", 9), ("a", 1), ("a", 2)]), "abc")
    assert [reply[:2] for reply in replies] == [
        (1, None),
        (None, "no response"),
        (3, None),
    ]


def test_single_request_uses_first_response_regardless_of_id():
    replies = ask(ScriptedClient([("other", 5), ("a", 6)], []), "ab", batch_size=1)
    assert [reply.answer for reply in replies] == [5, None]


def test_failed_call_is_isolated_and_not_retried():
    client = ScriptedClient(ServiceError("DOWN"), ServiceOverloaded(), [("c", 3)])
    replies = ask(client, "abc", batch_size=1)
    assert [reply.error for reply in replies] == ["DOWN", "ServiceOverloaded", None]


@pytest.mark.parametrize("allowance", [1, 7, 100, 625])
def test_requests_per_second_never_exceed_rate_limit(allowance):
    replies = ask(KeyLengthStandIn(), range(5 * allowance), allowance)
    times = sorted(reply.sent_ms for reply in replies)
    assert all(
        later - earlier >= 1000 for earlier, later in zip(times, times[allowance:])
    )
    assert times[-1] < 5500


@pytest.mark.parametrize("cores", [1, 4, 32, 128, 8000])
def test_batch_size_and_throughput_are_stable_across_core_counts(cores):
    workers = compute_worker_count(Service(KeyLengthStandIn, rate_limit=5000), cores)
    replies = ask(KeyLengthStandIn(), range(10_000), 5000 // workers)
    assert workers <= cores and {reply.call_size for reply in replies} == {100}
    assert (
        4400 < workers * 9900 / (max(reply.sent_ms for reply in replies) / 1000) < 5050
    )


@pytest.mark.parametrize("allowance", [100, 2000])
def test_overload_reduces_batch_size_until_service_recovers(allowance):
    client = CongestedStandIn(busy_calls=8, calm_calls=10_000)
    replies = ask(client, range(3000), allowance, overload_retries=8)
    assert all(reply.answer for reply in replies)
    sizes = [
        size
        for _, size in sorted({(reply.sent_ms, reply.call_size) for reply in replies})
    ]
    assert sizes[0] <= client.busy_batch_size
    assert sizes[-1] == 100


def test_rejected_batch_is_halved_even_when_far_below_max_size():
    client = SpyClient()
    replies = ask(client, range(24), 400, overload_retries=8)
    assert client.sizes == [24, 12, 6, 6, 6, 6]
    assert [reply.attempts for reply in replies] == [3] * 12 + [2] * 12


def test_small_batches_from_skewed_ids_retain_most_throughput_under_overload():
    client, allowance = SpyClient(), 400
    ids = [number if number % 25 else "common" for number in range(10_000)]
    replies = ask(client, ids, allowance, overload_retries=8)
    assert all(reply.answer for reply in replies)
    times = [
        sent_at
        for sent_at, size in zip(client.times, client.sizes)
        for _ in range(size)
    ]
    assert all(later - earlier >= 1 for earlier, later in zip(times, times[allowance:]))
    assert len(times) < 1.15 * len(ids)
    assert times[-1] < 1.5 * len(ids) / allowance


def test_halving_rejected_batch_does_not_reduce_backoff():
    client = SpyClient(busy_calls=8, busy_batch_size=0)
    replies = ask(client, range(25), 100, overload_retries=8)
    assert all(reply.answer for reply in replies)
    delays = [
        later - earlier for earlier, later in zip(client.times, client.times[1:9])
    ]
    assert delays == pytest.approx([0.25, 0.5, 1, 1.04, 1.12, 1.28, 1.28, 1.28])


def test_persistent_overload_fails_after_max_retries():
    (reply,) = ask(
        ScriptedClient(*[ServiceOverloaded("BUSY")] * 3), "a", 100, overload_retries=2
    )
    assert (reply.answer, reply.error, reply.attempts) == (None, "BUSY", 3)


@pytest.mark.parametrize(
    "terms", [{"batch_size": 0}, {"rate_limit": 0}, {"overload_retries": 1}]
)
def test_rejects_invalid_service_options(terms):
    with pytest.raises(ValueError):
        Service(KeyLengthStandIn, **terms)
