"""The client interface, exceptions and configuration for a lookup service."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import DataType, IntegerType

Message = dict[str, Any]


class ServiceError(Exception):
    """A call failed. Its requests get no response and the job continues.

    Any other exception from a client is treated as a bug and fails the job.
    """


class ServiceOverloaded(ServiceError):
    """A call was rejected because the service is overloaded."""


class Client(ABC):
    """One connection to the service. Each task opens its own and closes it at the end."""

    @abstractmethod
    def call(self, requests: list[Message]) -> list[Message]:
        """Send one batch. Responses may come in any order, and some may be missing."""

    def close(self) -> None:
        """Release the connection."""


@dataclass(frozen=True)
class Service:
    """Connection, batching and rate limit settings for a service.

    Attributes:
        connect: The client factory. It is sent to the executors, so it must be picklable.
        batch_size: Maximum number of requests per call.
        workers: Number of concurrent tasks; by default one per core, up to 1,000. Under a rate
            limit, this is capped so that each worker can send a full batch every second.
        rate_limit: Requests per second across all workers; unlimited by default.
        overload_retries: Maximum retries per request after an overload. If this is set,
            workers also back off and shrink their batches until the service recovers.
        id_field: The field that correlates a response with its request.
        answer_field: The response field that holds the lookup result.
        answer_type: The Spark type of the lookup result.
    """

    connect: Callable[[], Client]
    batch_size: int = 100
    workers: int | None = None
    rate_limit: int | None = None
    overload_retries: int = 0
    id_field: str = "uuid"
    answer_field: str = "seniority"
    answer_type: DataType = field(default_factory=IntegerType)

    def __post_init__(self) -> None:
        for name in ("batch_size", "workers", "rate_limit"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
        if self.overload_retries and self.rate_limit is None:
            raise ValueError("overload_retries needs a rate_limit to slow down from")
