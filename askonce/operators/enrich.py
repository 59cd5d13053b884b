"""Read-through enrichment: probe the cache, look up each missing key once, store and apply.

The result is equivalent to processing the rows sequentially:

1. A row takes its key's cached value, even if unknown, and otherwise keeps its own.
2. If the value is still unknown and the row can form a request, it calls the service.
3. The answer (unknown on failure) is cached immediately and applies to all later rows of the key.

Only a key's first cache miss can change anything, so no ordered pass is needed. The first scan
reduces the rows to the two candidates per key for that miss. After the service calls, a second
scan joins the rows once to their cache entries and answers. Nothing is persisted on the executors
in between, and the rows are shuffled at most once. A failing key is tried once per batch, not once
per row.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askonce.operators.lookup import REQUEST, lookup
from askonce.operators.reduce import first_per_key
from askonce.operators.skew import (
    SaltedJoiner,
    join_with_skew_handling,
    with_shuffle_hint,
)
from askonce.service.client import Service
from askonce.sources.cache_store import CacheStore
from askonce.sources.workspace import new_workspace_path, store

logger = logging.getLogger(__name__)

# Row outcomes. The first three have a value, the last two do not.
HIT = "hit"
LOOKUP = "lookup"
PASSTHROUGH = "passthrough"
UNRESOLVED = "unresolved"
BAD_REQUEST = "bad_request"


@dataclass(frozen=True, eq=False)
class Enrichment:
    """The columns and expressions that define an enrichment.

    Attributes:
        key: The cache key column. Rows with equal keys share an answer.
        order: The arrival order column, of any sortable type; non-null and unique within a key.
        value: The column to fill. It initially holds each row's own value.
        request: The struct that a row sends to the service.
        askable: Whether a row can form a request; never null.
        unknown: The sentinel that, like null, marks a missing value.
    """

    key: str
    order: str
    value: str
    request: Column
    askable: Column
    unknown: Any = None

    def or_unknown(self, value: str | Column) -> Column:
        """Replace null with the ``unknown`` sentinel."""
        return F.coalesce(value, F.lit(self.unknown))

    def lacks_value(self) -> Column:
        """Return whether a row's value is still unknown after probing the cache."""
        return F.col(self.value).eqNullSafe(self.unknown)


def is_resolved() -> Column:
    """Return whether an enriched row has a known value."""
    return F.col("resolved")


def probe_cache(df: DataFrame, entries: DataFrame, spec: Enrichment) -> DataFrame:
    """Replace each row's value with its cache entry, if any, and flag hits in ``matched``."""
    joined = join_with_skew_handling(
        df, _prepare_cache_entries(entries, spec), [spec.key], spec.order
    )
    return _merge_cache_entry(joined, spec)


def select_lookup_candidates(
    df: DataFrame, spec: Enrichment, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the first askable row with a value and the first without, per key and scope.

    No other row can trigger a lookup, regardless of the cache contents.
    """
    eligible = df.filter(spec.askable).withColumn("_lacks_value", spec.lacks_value())
    candidates = first_per_key(eligible, [spec.key, *scope, "_lacks_value"], spec.order)
    return candidates.drop("_lacks_value")


def select_first_misses(
    probed: DataFrame, spec: Enrichment, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the first askable cache miss per key and ``scope``, and add its ``request``."""
    misses = probed.filter(spec.lacks_value() & spec.askable)
    return first_per_key(misses, [spec.key, *scope], spec.order).withColumn(
        REQUEST, spec.request
    )


def ask(misses: DataFrame, service: Service, spec: Enrichment) -> DataFrame:
    """Set each cache miss's value to the service's answer, or to unknown on failure."""
    return lookup(misses, service).withColumn(spec.value, spec.or_unknown("answer"))


def fill_cache(
    probed: DataFrame,
    spec: Enrichment,
    cache: CacheStore,
    service: Service,
    *labels: str,
) -> DataFrame:
    """Look up each missing key once and append the answers, including failures, to the cache.

    Keys are hash-partitioned across the labels, and each label's answers are saved before the next
    are requested. Returns the stored key, order and new value of the rows that triggered a lookup.
    """
    required_cols = dict.fromkeys([spec.key, spec.order, *cache.record_fields, REQUEST])
    all_misses = select_first_misses(probed, spec).select(*required_cols)
    for label, misses in zip(
        labels, _split_into_batches(all_misses, spec.key, len(labels))
    ):
        cache.write(label, cache.answer_records(ask(misses, service, spec), spec.order))
    stored = cache.log.history(labels)
    if logger.isEnabledFor(logging.INFO):
        num_keys, num_failed = stored.selectExpr("count(*)", "count(error)").first()
        logger.info(
            "Batch %s asked for %d keys, of which %d failed",
            labels[0],
            num_keys,
            num_failed,
        )
    return cache.askers(stored, probed.schema[spec.order], spec.value)


def apply_answers(
    probed: DataFrame, answers: DataFrame, spec: Enrichment, scope: Sequence[str] = ()
) -> DataFrame:
    """Apply each answer to the requesting row and all later rows with the same key and scope.

    ``answers`` holds the key, scope, order and value columns of the requesting rows; any other
    columns are carried through the join. Adds ``resolved`` and ``outcome``. ``matched`` then
    indicates whether the key was cached when the row arrived, including answers to earlier rows.
    """
    answers_by_key = with_shuffle_hint(_prepare_answers(answers, spec))
    joined = join_with_skew_handling(
        probed, answers_by_key, [spec.key, *scope], spec.order
    )
    return _merge_answer(joined, spec)


def enrich(
    df: DataFrame,
    spec: Enrichment,
    cache: CacheStore,
    service: Service,
    label: str,
    num_chunks: int = 1,
) -> DataFrame:
    """Enrich one batch through a durable cache; see :func:`apply_answers` for the result.

    Answers are written to the cache before this returns. Rerunning a ``label`` is idempotent: it
    reuses those answers and the original cache snapshot, so it returns the same rows and makes no
    calls. A label must therefore not be used for two different batches on one cache. If the calls
    will take hours, raise ``num_chunks`` to checkpoint them: a crash then loses at most one chunk.
    """
    chunk_labels = [f"{label}-{i + 1}-of-{num_chunks}" for i in range(num_chunks)]
    labels = chunk_labels if num_chunks > 1 else [label]
    joiner = SaltedJoiner(df, [spec.key], spread_by=spec.order)
    entries = _prepare_cache_entries(
        cache.entries(spec.value, before=labels[0], only=df), spec
    )
    # With a tiny cache, it is cheaper to filter out the hits first and deduplicate only the misses.
    candidates = (
        select_lookup_candidates(df, spec) if joiner.may_shuffle_much(entries) else df
    )
    probed = _merge_cache_entry(candidates.join(entries, spec.key, "left"), spec)
    answers = _prepare_answers(fill_cache(probed, spec, cache, service, *labels), spec)

    combined = entries.unionByName(answers, allowMissingColumns=True)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name) for name in combined.columns[1:]
    ]
    joined = joiner.join(df, combined.groupBy(spec.key).agg(*agg_exprs))
    return _merge_answer(_merge_cache_entry(joined, spec), spec)


def _split_into_batches(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    if num_batches == 1:
        return [df]
    batched = df.withColumn("installment", F.pmod(F.xxhash64(key), F.lit(num_batches)))
    stored = store(
        batched, new_workspace_path(df.sparkSession, "misses"), "installment"
    )
    return [stored.filter(F.col("installment") == i) for i in range(num_batches)]


def _prepare_cache_entries(entries: DataFrame, spec: Enrichment) -> DataFrame:
    return entries.select(
        spec.key, F.lit(True).alias("_cached"), F.col(spec.value).alias("_entry")
    )


def _prepare_answers(answers: DataFrame, spec: Enrichment) -> DataFrame:
    return answers.withColumnsRenamed({spec.order: "_asker", spec.value: "_answer"})


def _merge_cache_entry(joined: DataFrame, spec: Enrichment) -> DataFrame:
    matched = F.col("_cached").isNotNull()
    value = F.when(matched, F.col("_entry")).otherwise(F.col(spec.value))
    updates = {"matched": matched, spec.value: spec.or_unknown(value)}
    return joined.withColumns(updates).drop("_cached", "_entry")


def _merge_answer(joined: DataFrame, spec: Enrichment) -> DataFrame:
    row_order = F.col(spec.order)
    lookup_order = F.col("_asker")
    matched = F.col("matched")
    updates = {
        spec.value: F.when(row_order >= lookup_order, F.col("_answer")).otherwise(
            F.col(spec.value)
        ),
        "matched": matched | (row_order > lookup_order).eqNullSafe(True),
    }
    lacks_value = spec.lacks_value()
    outcome = (
        F.when(lacks_value, F.when(spec.askable, UNRESOLVED).otherwise(BAD_REQUEST))
        .when(row_order == lookup_order, LOOKUP)
        .when(matched, HIT)
        .otherwise(PASSTHROUGH)
    )
    return (
        joined.withColumns(updates)
        .withColumns({"resolved": ~lacks_value, "outcome": outcome})
        .drop("_asker", "_answer")
    )
