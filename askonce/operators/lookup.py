"""Call the service from the executors."""

from collections.abc import Iterator
from contextlib import closing
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askonce.service.caller import RateLimitedCaller
from askonce.service.client import Service

REQUEST = "request"

# Each worker holds a connection and ends with a partial batch, so higher counts are opt-in.
_MAX_DEFAULT_WORKERS = 1000


def compute_worker_count(service: Service, cores: int) -> int:
    """Return the number of tasks that call the service concurrently.

    A rate limit caps the number of full-batch calls per second. Each worker gets a whole number of
    them, so adding cores never shrinks the batches and little of the rate limit goes unused.
    """
    max_workers = service.workers or min(cores, _MAX_DEFAULT_WORKERS)
    if service.rate_limit is None:
        return max_workers
    call_rate = max(1, service.rate_limit // service.batch_size)
    return next(
        n for n in range(max_workers, 0, -1) if 10 * (call_rate % n) <= call_rate
    )


def lookup(requests: DataFrame, service: Service) -> DataFrame:
    """Send each row's ``request`` struct to the service and append the response columns.

    The new columns are ``answer`` (null if there is none), ``error``, ``call_label`` (shared by
    requests in the same call), ``call_size``, ``sent_ms`` and ``attempts``. A failed call produces
    rows with an error and does not affect other calls.

    The rate limit is divided evenly among a fixed number of tasks, so they need no coordination to
    enforce it. Speculative execution would break the limit and should be disabled.

    The result is lazy, so every action on it repeats the service calls. Write it out once and
    read it back, as :func:`askonce.operators.enrich.enrich` does.
    """
    num_workers = compute_worker_count(
        service, requests.sparkSession.sparkContext.defaultParallelism
    )
    worker_rate_limit = service.rate_limit and service.rate_limit // num_workers
    response_schema = (
        StructType()
        .add("answer", service.answer_type)
        .add("error", "string")
        .add("call_label", "string")
        .add("call_size", "integer")
        .add("sent_ms", "long")
        .add("attempts", "integer")
    )
    arrow_fields = list(to_arrow_schema(response_schema))

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with closing(service.connect()) as client:
            caller = RateLimitedCaller(
                service,
                client,
                worker_rate_limit,
                TaskContext.get().partitionId() / num_workers,
            )
            for batch in chain([first_batch], batches):
                responses = caller.ask(batch.column(REQUEST).to_pylist())
                for field in arrow_fields:
                    values = [getattr(response, field.name) for response in responses]
                    batch = batch.append_column(field, pa.array(values, field.type))
                yield batch

    # Requests with the same id cannot share a call, so spread them evenly by hash. Partitioning by
    # the key instead would let Spark reuse an earlier shuffle and coalesce it into one task.
    shuffled = requests.repartition(num_workers, REQUEST).sortWithinPartitions(
        F.xxhash64(REQUEST)
    )
    return shuffled.mapInArrow(
        call_service, StructType([*requests.schema, *response_schema])
    )
