"""Sample sources by target weight and shard the result, using only DataFrame functions.

1. Each source gets a target word count. Its documents are sampled up to that target, in the same
   random order for every epoch, and split into blocks. This determines its exact block quota.
2. A binary tree over the shards splits the quotas. Each node allocates blocks to its left child
   with one multivariate hypergeometric draw. Shard sizes differ by at most one block, and their
   composition is equivalent to a global shuffle of all blocks.
3. Each shard is thereby assigned a disjoint range of each source's permuted block numbers.
4. Documents are shuffled within each shard.

All randomness comes from hashing the seed and the data, so reruns and task retries are
deterministic. Neither a source's documents nor the list of sources, which may be web domains, has
to fit in one task.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askonce.llm.corpus import (
    nest_rows,
    let,
    deduplicate_by_id,
    repartition_small_input,
    stored,
    add_prefix_sum,
    text_or_empty,
)
from askonce.operators.skew import join_with_skew_handling

# Maps a source's name and zero-based index (code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Materialise and repartition the nodes after this many tree levels (a 64x fan-out).
_LEVELS_PER_STEP = 6

# Maximum number of source quotas in one row of the tree.
_BUNDLE_SIZE = 128


@dataclass(frozen=True)
class Mixture:
    """Result of :func:`mix_sources`.

    Attributes:
        docs: The input, deduplicated by id.
        sources: One row per ``source``, with its ``source_no``, ``source_size`` and ``target``.
        sizes: Each ``doc_id`` with its ``size`` and its source's columns.
        draws: One row each time a document is sampled: ``doc_id``, ``epoch``, ``shard`` and a
            random ``position`` used as the sort key within the shard.
    """

    docs: DataFrame
    sources: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return one input row per draw, partitioned by shard and shuffled within each shard."""
        row = (
            F.col("row").withField(shard_column, F.col("shard"))
            if shard_column
            else F.col("row")
        )
        return (
            nest_rows(self.docs)
            .join(self.draws, "doc_id")
            .repartition("shard")
            .sortWithinPartitions("shard", "position")
            .select(row.alias("row"))
            .select("row.*")
        )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Look up weights by source name. The ``None`` key matches the null source."""

    def get_weight(source: Column, source_no: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column, source_no: Column) -> Column:
        return F.lit([float(weight) for weight in cycle])[source_no % len(cycle)]

    return get_weight


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 4096,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the corpus word count, allocated across sources by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by at most half a document.
    Within a source, per-document sample counts differ by at most one.

    Null is treated as a regular source. Null or empty text has size 0 and is sampled like adjacent
    documents, unless its source's target is 0. Rows are deduplicated by id. Rows with a null id are
    never sampled and do not count towards the source size. Other columns are passed through.
    """
    docs = deduplicate_by_id(docs)
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes = repartition_small_input(docs.select("doc_id", "source", "text"))
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct(F.col("source").cast("string").alias("source"))
    doc_sizes = stored(
        doc_sizes.select("doc_id", key.alias("key"), n_words.alias("size")), "mix-sizes"
    )
    sources = _with_targets(_summarize_sources(doc_sizes, weights), budget, max_epochs)
    sizes = join_with_skew_handling(
        doc_sizes, sources, ["key"], spread_by="doc_id"
    ).drop("key")

    quotas = sources.select(
        "source_no", F.ceil(F.col("target") / block_words).alias("quota")
    )
    shard_map = _assign_blocks_to_shards(quotas, shard_blocks, seed)
    draws = _blocks(sizes, max_epochs, block_words, seed).join(
        shard_map, ["source_no", "block"]
    )
    position = F.xxhash64(F.lit(seed), "shard", "doc_id", "epoch").alias("position")
    draws = draws.select("doc_id", "epoch", "shard", position)
    return Mixture(docs, sources.drop("key"), sizes, draws)


def split_quotas(
    quotas: DataFrame, n_shards: int, seed: int = 0, bundle: int = _BUNDLE_SIZE
) -> DataFrame:
    """Split each ``(source_no, quota)``, numbered from 0, exactly across equally sized shards.

    Returns ``shard``, ``source_no``, ``quota`` and the shard's range within that quota (``first``
    and ``count``). Shard-source pairs with no blocks are omitted.

    Each node samples across groups of ``bundle`` sources first, then within each group. This has
    the same distribution as a single draw over all sources, and keeps rows small.
    """
    if n_shards < 1 or bundle < 2:
        raise ValueError(
            "There must be a shard, and a bundle must hold two sources or more"
        )
    n_sources = (quotas.agg(F.max("source_no")).first()[0] or 0) + 1
    *_, leaves = _iter_tree_levels(quotas, n_sources, n_shards, seed, bundle, tier=0)
    return leaves


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, including ``successes`` success states. Uses the Gumbel-max
    trick, computing log probabilities incrementally from the ratio between consecutive outcomes.
    Outcomes more than 5 * sqrt(successes) from the mean are skipped: their combined probability is
    below 1e-21, too small to sample at double precision.
    """
    mean = successes * (draws / F.greatest(total, F.lit(1)))
    radius = 5 * F.sqrt(successes)
    lower = F.greatest(F.lit(0), draws - (total - successes), F.floor(mean - radius))
    upper = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_weight.alias("weight"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / float(
            1 << 52
        )
        numerator = (successes - outcome) / (outcome + 1) * (draws - outcome)
        log_weight = acc["weight"] + F.log(
            numerator / (total - successes - draws + outcome + 1)
        )
        next_state = make_state(
            log_weight, acc["weight"] - F.log(-F.log(uniform)), outcome
        )
        return next_state.withField("best", F.greatest(next_state["best"], acc["best"]))

    initial_state = make_state(F.lit(0.0), F.lit(-math.inf), lower)
    return F.aggregate(F.sequence(lower, upper), initial_state, update_state)["best"][
        "outcome"
    ]


def _summarize_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Compute each source's size, index and weight, numbering range partitions in parallel."""
    eligible_size = F.when(F.col("doc_id").isNotNull(), F.col("size")).otherwise(0)
    by_name = F.col("source").asc_nulls_last()
    partitioned = stored(
        doc_sizes.groupBy("key")
        .agg(F.sum(eligible_size).alias("source_size"))
        .withColumn("source", F.col("key.source"))
        .repartitionByRange(by_name)
        .withColumn("range", F.spark_partition_id()),
        "mix-ranges",
    )
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("start"))
    )
    index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(by_name))
        - 1
    )
    return stored(
        partitioned.join(partition_offsets, "range")
        .select("key", "source", index.alias("source_no"), "source_size")
        .withColumn(
            "weight",
            F.greatest(weights(F.col("source"), F.col("source_no")), F.lit(0.0)),
        ),
        "mix-sources",
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add targets by water-filling: raise words per unit weight until no new source is capped."""
    size = F.col("source_size").cast("double")
    weight = F.col("weight")
    cap, level = max_epochs * size, 0.0
    while True:
        is_capped = level * weight > cap
        words_left = budget * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0))
        new_level = sources.agg(
            F.try_divide(words_left, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_level is None or not new_level > level:
            return sources.withColumn("target", F.least(level * weight, cap)).drop(
                "weight"
            )
        level = new_level


def _blocks(
    sizes: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return the starting block of each (document, epoch) whose midpoint is below the target."""
    eligible_docs = sizes.filter("doc_id IS NOT NULL").drop("source")
    return (
        add_prefix_sum(
            eligible_docs, "source_no", F.xxhash64(F.lit(seed), "doc_id"), F.col("size")
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("start", F.expr("epoch * source_size + before"))
        .filter("start + size / 2 < target")
        .selectExpr("doc_id", "epoch", "source_no", f"start DIV {block_words} AS block")
    )


def _assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Map each ``(source_no, block)`` to a ``shard`` by ranking the source's slots by hash."""
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    leaves = split_quotas(quotas, max(1, math.ceil(n_blocks / shard_blocks)), seed)
    slot = F.expr("explode(sequence(first, first + count - 1)) AS slot")
    slots = (
        stored(leaves, "mix-shards")
        .filter("count > 0")
        .select("shard", "source_no", slot)
    )
    sort_key = F.xxhash64(F.lit(seed), "source_no", "slot")
    permuted = add_prefix_sum(slots, "source_no", sort_key, F.lit(1))
    return permuted.select("source_no", F.col("before").alias("block"), "shard")


def _iter_tree_levels(
    quotas: DataFrame, n_sources: int, n_shards: int, seed: int, bundle: int, tier: int
) -> Iterator[DataFrame]:
    """Yield each level's allocations per node and source. Nodes are keyed by their first ``shard``.

    If there are multiple bundles, they act as the sources of a tree one tier up, which determines
    how many blocks each bundle allocates to a node's left child.
    """
    full_range = F.expr("struct(source_no, quota, 0L AS first, quota AS count)")
    bundles = quotas.groupBy(F.expr(f"source_no DIV {bundle} AS bundle")).agg(
        F.sort_array(F.collect_list(full_range)).alias("parts"),
        F.sum("quota").alias("quota"),
    )
    parent_tier = None
    if n_sources > bundle:
        totals = bundles.selectExpr("bundle AS source_no", "quota")
        parent_tier = _iter_tree_levels(
            totals, math.ceil(n_sources / bundle), n_shards, seed, bundle, tier + 1
        )

    nodes = bundles.selectExpr(
        "bundle", "0L AS shard", f"{n_shards}L AS shards", "parts"
    )
    for level in range(max(1, (n_shards - 1).bit_length())):
        if level and level % _LEVELS_PER_STEP == 0:
            n_partitions = min(
                1 << level, nodes.sparkSession.sparkContext.defaultParallelism
            )
            nodes = stored(nodes, "mix-tree").repartition(n_partitions)
        total = F.expr("aggregate(parts.count, 0L, (a, b) -> a + b)")
        nodes = nodes.withColumns(
            {"total": total, "half": F.expr("(shards + 1) DIV 2")}
        )
        if parent_tier is None:
            nodes = nodes.withColumn("draws", F.expr("total * half DIV shards"))
        else:
            draws = next(parent_tier).selectExpr(
                "shard", "source_no AS bundle", "count AS draws"
            )
            nodes = nodes.join(draws, ["shard", "bundle"], "left").fillna(0, "draws")
        nodes = _split_nodes(nodes, F.xxhash64(F.lit(seed), F.lit(tier)))
        if tier:
            # Materialise the nodes, since both the next level and the tier below read them.
            nodes = stored(nodes, "mix-tier")
        yield nodes.select("shard", F.inline("parts"))


def _split_nodes(nodes: DataFrame, seed: Column) -> DataFrame:
    """Allocate ``draws`` of each row's ``total`` blocks to its first ``half`` shards, by source."""

    def make_state(total: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, part: Column) -> Column:
        draw_seed = F.xxhash64(seed, "shard", "shards", part["source_no"])
        total, draws = acc["total"], acc["draws"]
        return let(
            sample_hypergeometric(part["count"], total, draws, draw_seed),
            lambda n: make_state(
                total - part["count"], draws - n, F.array_append(acc["drawn"], n)
            ),
        )

    def get_remainder(part: Column, n: Column) -> Column:
        return part.withField("first", part["first"] + n).withField(
            "count", part["count"] - n
        )

    initial_state = make_state(
        F.col("total"), F.col("draws"), F.array().cast("array<long>")
    )
    left_parts = F.zip_with(
        "parts", "drawn", lambda part, n: part.withField("count", n)
    )
    right_parts = F.zip_with("parts", "drawn", get_remainder)
    return (
        nodes.withColumn(
            "drawn", F.aggregate("parts", initial_state, sample_source)["drawn"]
        )
        .withColumn("to_left", F.filter(left_parts, lambda part: part["count"] > 0))
        .withColumn("to_right", F.filter(right_parts, lambda part: part["count"] > 0))
        .selectExpr(
            "bundle",
            """inline(array(
                struct(shard, half AS shards, to_left AS parts),
                struct(shard + half AS shard, shards - half AS shards, to_right AS parts)
            ))""",
        )
        .filter("size(parts) > 0")
    )
