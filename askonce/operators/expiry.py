"""Find the events that trigger a refresh of a cached answer with a time to live (TTL).

Each refresh depends on the previous one, so a key's events must be scanned in order as one array.
Events are counted per key first, and for hot keys nearly all of them are pruned in parallel.

To prune, divide time into periods of one TTL and bucket events by their offset within the period
(time modulo TTL). An answer expires exactly one period after it was fetched, in the same bucket.
So a refresh is either its bucket's first event in a period, or the first event at or after the
expiry of a refresh in the same bucket. Each bucket applies this rule independently and keeps at
most n events in the n-th period, a bound that depends on the time span, not on event volume.
Scanning the remaining events gives the same refreshes as scanning all of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askonce.operators.skew import join_with_skew_handling
from askonce.sources.workspace import materialize_with_metrics

MAX_LIST_SIZE = 100_000

_BANDS_PER_SPLIT = 64

# Events are sorted by offset (`place`). Once an event is kept, its period (`turn`) is closed to
# further events until an event kept in the previous period reopens it.
_PRUNE_EVENTS_SQL = """aggregate(
    events,
    named_struct('closed', array_remove(array(0L), 0L), 'kept', array_remove(array(0L), 0L)),
    (state, event) -> if(
        array_contains(state.closed, event.turn),
        state,
        named_struct(
            'closed', array_append(array_remove(state.closed, event.turn + lifetime), event.turn),
            'kept', array_append(state.kept, event.turn + event.place))),
    state -> state.kept)"""

_RENEWALS_SQL = """aggregate(
    times,
    slice(times, 1, 1),
    (found, time) -> if(time - element_at(found, -1) >= lifetime, found || array(time), found))"""


def renewals(
    events: DataFrame, ttls: Sequence[int], max_list_size: int = MAX_LIST_SIZE
) -> DataFrame:
    """Compute the fetch times for events ``(key, time)`` under each TTL.

    A key's first event triggers a fetch, as does the first event at least one TTL after the
    previous fetch. Returns ``key``, ``lifetime``, ``renewal`` (0 for the first) and ``time``.
    ``max_list_size`` only controls when events are pruned first; it never changes the result.
    """
    exploded_ttls = F.explode(F.lit(list(ttls)).cast("array<bigint>"))
    sorted_times = F.sort_array(F.collect_list("time")).alias("times")
    hot_keys, metrics = materialize_with_metrics(
        events.groupBy("key").count().filter(F.col("count") > max_list_size),
        keys=F.count("*"),
    )
    cold_events = join_with_skew_handling(
        events, hot_keys, ["key"], spread_by="time", how="left_anti"
    )
    timelines = (
        cold_events.groupBy("key")
        .agg(sorted_times)
        .withColumn("lifetime", exploded_ttls)
    )
    if metrics["keys"]:
        hot_events = join_with_skew_handling(
            events, hot_keys, ["key"], spread_by="time", how="left_semi"
        )
        with_ttl = hot_events.withColumn("lifetime", exploded_ttls)
        candidates = _prune_events(with_ttl, _BANDS_PER_SPLIT, max(ttls), max_list_size)
        timelines = timelines.unionByName(
            candidates.groupBy("key", "lifetime").agg(sorted_times)
        )
    return timelines.selectExpr(
        "key", "lifetime", f"posexplode({_RENEWALS_SQL}) AS (renewal, time)"
    )


def _prune_events(
    events: DataFrame, num_buckets: int, max_buckets: int, max_list_size: int
) -> DataFrame:
    """Keep each bucket's refresh candidates, pruning finer buckets first if any is too large."""
    offset = "pmod(time, lifetime)"
    bucket_cols = [
        "key",
        "lifetime",
        F.expr(f"floor({offset} / lifetime * {num_buckets}) AS band"),
    ]
    largest_bucket_size = (
        events.groupBy(bucket_cols).count().agg(F.max("count")).first()[0]
    )
    if largest_bucket_size > max_list_size and num_buckets < max_buckets:
        events = _prune_events(
            events, num_buckets * _BANDS_PER_SPLIT, max_buckets, max_list_size
        )
    event_struct = f"struct({offset} AS place, time - {offset} AS turn)"
    return (
        events.groupBy(bucket_cols)
        .agg(F.expr(f"sort_array(collect_set({event_struct})) AS events"))
        .selectExpr("key", "lifetime", f"explode({_PRUNE_EVENTS_SQL}) AS time")
    )
