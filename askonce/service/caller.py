"""Per-task service calls: request batching, rate limiting and response matching."""

import math
import time
import uuid
from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import Any, NamedTuple

from askonce.service.client import (
    Client,
    Message,
    Service,
    ServiceError,
    ServiceOverloaded,
)

# Sliding window for the rate limit: one second plus a margin for clock rounding.
_RATE_WINDOW_SECONDS = 1.002

# An overload halves the rate factor, down to the minimum. Each successful call adds one step.
_MIN_RATE_FACTOR = 1 / 64
_RATE_FACTOR_STEP = 1 / 8


class Reply(NamedTuple):
    """The result of one request, with call metadata from its last attempt."""

    answer: Any
    error: str | None
    call_label: str
    call_size: int
    sent_ms: int
    attempts: int


def pack_batches(ids: Sequence[Hashable], batch_size: int) -> list[list[int]]:
    """Split request indices into the fewest batches such that no batch has duplicate ids."""
    indices_by_id = defaultdict(list)
    for index, request_id in enumerate(ids):
        indices_by_id[request_id].append(index)
    n_batches = max(
        [math.ceil(len(ids) / batch_size), *map(len, indices_by_id.values())]
    )
    grouped_indices = [index for indices in indices_by_id.values() for index in indices]
    return [grouped_indices[batch_index::n_batches] for batch_index in range(n_batches)]


class RateLimitedCaller:
    """Send at most ``allowance`` requests through one client in any one-second window.

    Batches are kept full and evenly spaced. ``phase``, from 0 to 1, delays the first call by that
    fraction of the call interval, to stagger workers that start at the same time.
    """

    def __init__(
        self,
        service: Service,
        client: Client,
        allowance: int | None = None,
        phase: float = 0.0,
    ):
        self._service = service
        self._client = client
        self._allowance = allowance or math.inf
        self._batch_size = min(service.batch_size, self._allowance)
        self._speed = 1.0
        self._ready_at = time.monotonic() + phase * self._batch_size / self._allowance
        self._sent_at: deque[float] = deque(maxlen=allowance or 0)

    def ask(self, requests: Sequence[Message]) -> list[Reply]:
        """Send requests in batches and return one reply per request, in input order.

        Duplicate ids can make batches so small that halving the batch size limit does not shrink a
        rejected batch. In that case the batch itself is halved until a chunk succeeds, and the
        remainder is sent in chunks of at most that size until the rate has recovered.
        """
        ids = [request[self._service.id_field] for request in requests]
        queue = deque((batch, 1) for batch in pack_batches(ids, self._batch_size))
        replies = {}
        remaining = chunk_size = 0
        while queue:
            batch, attempt = queue.popleft()
            full_size = min(remaining or len(batch), self._largest_call())
            send_size = min(full_size, chunk_size) if remaining else full_size
            if len(batch) > send_size:
                queue.appendleft((batch[send_size:], attempt))
                batch = batch[:send_size]
            sent_ms = self._wait_for_turn(len(batch))
            try:
                results = self._send([requests[index] for index in batch])
                self._speed = min(1.0, self._speed + _RATE_FACTOR_STEP)
            except ServiceError as error:
                # Back off as long for a failed chunk as for the full batch. Otherwise an outage
                # would quickly exhaust its retries.
                self._ready_at += self._time_for(full_size - len(batch))
                if self._back_off(error) and attempt <= self._service.overload_retries:
                    if len(batch) <= self._largest_call():
                        remaining, chunk_size = remaining or len(batch), math.ceil(
                            len(batch) / 2
                        )
                    queue.appendleft((batch, attempt + 1))
                    continue
                results = [(None, str(error) or type(error).__name__)] * len(batch)
            remaining = max(0, remaining - len(batch)) if self._speed < 1 else 0
            call_label = uuid.uuid4().hex
            for index, result in zip(batch, results):
                replies[index] = Reply(
                    *result, call_label, len(batch), sent_ms, attempt
                )
        return [replies[index] for index in range(len(requests))]

    def _largest_call(self) -> int:
        return math.ceil(self._batch_size * self._speed)

    def _time_for(self, requests: int) -> float:
        return requests / (self._allowance * self._speed)

    def _wait_for_turn(self, requests: int) -> int:
        excess_requests = len(self._sent_at) + requests - self._allowance
        if excess_requests > 0:
            self._ready_at = max(
                self._ready_at,
                self._sent_at[excess_requests - 1] + _RATE_WINDOW_SECONDS,
            )
        delay = self._ready_at - time.monotonic()
        if delay > 0:
            time.sleep(delay)
        sent_ms = time.time_ns() // 1_000_000
        now = time.monotonic()
        self._sent_at.extend([now] * requests)
        self._ready_at = now + self._time_for(requests)
        return sent_ms

    def _back_off(self, error: ServiceError) -> bool:
        should_back_off = (
            isinstance(error, ServiceOverloaded) and self._service.overload_retries > 0
        )
        if should_back_off:
            self._speed = max(_MIN_RATE_FACTOR, self._speed / 2)
        return should_back_off

    def _send(self, requests: list[Message]) -> list[tuple[Any, str | None]]:
        """Send one batch and match responses to requests by id.

        A single-request batch uses the first response regardless of its id.
        """
        id_field = self._service.id_field
        answer_field = self._service.answer_field
        responses = self._client.call(requests)
        if len(requests) == 1:
            matched = responses[:1] or [None]
        else:
            first_by_id = {
                response[id_field]: response for response in reversed(responses)
            }
            matched = [first_by_id.get(request[id_field]) for request in requests]
        return [
            (
                (None, "no response")
                if response is None
                else (response[answer_field], None)
            )
            for response in matched
        ]
