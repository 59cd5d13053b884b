"""Offline fakes of the paid service, for dry runs, failure testing and capacity planning.

Results depend only on the request, so runs are reproducible and verifiable. The fakes also
simulate real failure modes: failed calls, missing responses, mismatched ids and overload.
"""

import re

from askonce.service.client import Client, Message, ServiceError, ServiceOverloaded


class KeyLengthStandIn(Client):
    """Returns ``1 + n mod 7`` for a key of n code points, and fails if n is a multiple of 13.

    Responses are returned in reverse order, and failed requests are omitted.
    """

    def call(self, requests: list[Message]) -> list[Message]:
        key_lengths = [
            (request["uuid"], len(f"{request['company']}_{request['title']}"))
            for request in requests
        ]
        return [
            {"uuid": request_id, "seniority": 1 + length % 7}
            for request_id, length in reversed(key_lengths)
            if not self.fails(length)
        ]

    def fails(self, key_length: int) -> bool:
        """Return whether to drop the response for a key of this length."""
        return key_length % 13 == 0


class SingleRequestStandIn(KeyLengthStandIn):
    """Handles single-request calls: raises on failure and returns a mismatched id on success."""

    def call(self, requests: list[Message]) -> list[Message]:
        responses = super().call(requests)
        if not responses:
            raise ServiceError("UNAVAILABLE")
        return [{**response, "uuid": "unrelated"} for response in responses]


class FlakyByDayStandIn(KeyLengthStandIn):
    """Fails for a third of the keys, and for a different third on the next day."""

    def __init__(self, day_of_month: int):
        self.day_of_month = day_of_month

    def fails(self, key_length: int) -> bool:
        return (key_length + self.day_of_month) % 3 == 0


class RecoveringStandIn(KeyLengthStandIn):
    """Also fails the first ``n mod 4`` attempts for a key of n code points."""

    def __init__(self, attempt: int):
        self.attempt = attempt

    def fails(self, key_length: int) -> bool:
        return super().fails(key_length) or self.attempt <= key_length % 4


class CongestedStandIn(KeyLengthStandIn):
    """Alternates between overloaded and normal periods, rejecting large batches when overloaded."""

    def __init__(
        self, busy_calls: int = 6, calm_calls: int = 14, busy_batch_size: int = 8
    ):
        self.busy_calls = busy_calls
        self.calm_calls = calm_calls
        self.busy_batch_size = busy_batch_size
        self._calls = 0

    def call(self, requests: list[Message]) -> list[Message]:
        is_overloaded = (
            self._calls % (self.busy_calls + self.calm_calls) < self.busy_calls
        )
        self._calls += 1
        if is_overloaded and len(requests) > self.busy_batch_size:
            raise ServiceOverloaded("RESOURCE_EXHAUSTED")
        return super().call(requests)


class TitleWordStandIn(Client):
    """Classifies titles by seniority keywords, which gives models a learnable signal."""

    # The first matching pattern applies. Titles without a seniority keyword are mid-level.
    RANKS = (
        (r"\b(intern|trainee|apprentice|student)\b", 1),
        (r"\b(junior|graduate|assistant)\b", 2),
        (r"\bchief\b", 7),
        (r"\bpresident\b", 6),
        (r"\b(head|director)\b", 5),
        (r"\b(lead|principal|supervisor|manager)\b", 4),
        (r"", 3),
    )

    def call(self, requests: list[Message]) -> list[Message]:
        return [
            {"uuid": request["uuid"], "seniority": self.grade(request["title"])}
            for request in requests
        ]

    def grade(self, title: str) -> int:
        """Return the level of the first pattern that matches the title."""
        return next(
            level for pattern, level in self.RANKS if re.search(pattern, title.lower())
        )


class CustomerTierStandIn(Client):
    """A fake for another domain: returns customer tiers, omitting ids that are multiples of 13."""

    def call(self, requests: list[Message]) -> list[Message]:
        customer_ids = [request["customer"] for request in requests]
        return [
            {"customer": customer_id, "tier": f"tier-{customer_id % 5}"}
            for customer_id in customer_ids
            if customer_id % 13
        ]
