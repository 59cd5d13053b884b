import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from askonce.llm.mixing import (
    sample_hypergeometric,
    mix_sources,
    named_weights,
    split_quotas,
)
from askonce.llm.queries import source_mixing, build_standard_mixture
from tests.llm.support import documents, collect_sorted_rows, read_table_tuples
from tests.support import settings_changed


def redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if budget_per_weight * weights[name] > 2 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(budget_per_weight * weights.pop(name), 2 * sizes[name])
    return targets


def test_source_mixing_samples_each_source_to_target(spark, medium_dir):
    rows = read_table_tuples(medium_dir, "documents", "doc_id", "text", "source")
    word_counts = {doc_id: len(text.encode().split()) for doc_id, text, _ in rows}
    sizes = Counter()
    for doc_id, _, source in rows:
        sizes[source] += word_counts[doc_id]
    result = source_mixing(spark, medium_dir).collect()
    by_source = defaultdict(list)
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        word_counts.items()
    )
    for row in result:
        by_source[row.source].append(row)
    for source, target in redistributed_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target / sizes[source]
        assert {row.taken / row.size for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_sampler_matches_hypergeometric_distribution(spark):
    successes, population, draws = (F.lit(value).cast("long") for value in (7, 20, 12))
    histogram_df = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(successes, population, draws, F.col("id")))
        .count()
    )
    counts = Counter(dict(histogram_df.collect()))
    for outcome in range(8):
        probability = (
            math.comb(7, outcome) * math.comb(13, 12 - outcome) / math.comb(20, 12)
        )
        assert counts[outcome] / 20_000 == pytest.approx(probability, abs=0.01)


@pytest.mark.parametrize("bundle", [3, 128])
def test_split_quotas_preserves_totals_and_balances_shards(spark, bundle):
    quotas = [1_000_000, 0, 3, 54_321]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_no int, quota long"
    )
    shard_sizes = Counter()
    allocated = [0] * len(quotas)
    for shard, source, _, start, count in collect_sorted_rows(
        split_quotas(quotas_df, 100, bundle=bundle)
    ):
        assert start == allocated[source]
        assert (
            abs(count - quotas[source] / 100) < 6 * math.sqrt(quotas[source] / 100) + 3
        )
        allocated[source] += count
        shard_sizes[shard] += count
    assert allocated == quotas
    assert (
        len(shard_sizes) == 100
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_hierarchical_sampling_matches_single_draw_distribution(spark):
    num_sources = 40_000
    quotas_df = spark.range(num_sources).selectExpr("id AS source_no", "3L AS quota")
    first_shard_df = split_quotas(quotas_df, 3).filter("shard = 0")
    counts = Counter(count for (count,) in first_shard_df.select("count").collect())
    assert sum(count * frequency for count, frequency in counts.items()) == num_sources
    for count in (1, 2, 3):
        combinations = math.comb(num_sources, count) * math.comb(
            2 * num_sources, 3 - count
        )
        assert counts[count] / num_sources == pytest.approx(
            combinations / math.comb(3 * num_sources, 3), abs=0.01
        )


def test_many_sources_meet_targets_across_partitions(spark, no_broadcast):
    sizes = {f"{'aéZ😀'[n % 4]}{n}": 1 + n * n % 97 for n in range(3000)} | {None: 5000}
    rows = [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())]
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_changed(spark, multi_partition_conf):
        mixture = build_standard_mixture(documents(spark, rows))
        doc_counts = Counter(
            source for (source,) in mixture.documents().select("source").collect()
        )
    targets = redistributed_targets(sizes)
    assert dict(
        collect_sorted_rows(mixture.sources, "source", "target")
    ) == pytest.approx(targets)
    assert all(
        abs(doc_counts[name] * size - targets[name]) <= size / 2
        for name, size in sizes.items()
    )


def test_excludes_unweighted_source_even_when_budget_is_unmet(spark):
    docs = documents(spark, [(1, "one two", "small"), (2, "w " * 100, "unwanted")])
    mixture = mix_sources(docs, named_weights({"small": 1}))
    assert collect_sorted_rows(mixture.sources, "source", "target") == [
        ("small", 4),
        ("unwanted", 0),
    ]
    assert collect_sorted_rows(mixture.documents(), "doc_id") == [(1,), (1,)]


def test_shards_are_mixed_and_independent_of_input_partitioning(spark, no_broadcast):
    docs = documents(
        spark, [(n, "four words in each", "ab"[n % 3 == 0]) for n in range(600)]
    )

    def collect_shards(df):
        mixture = mix_sources(
            df, named_weights({"a": 1, "b": 3}), block_words=8, shard_blocks=60
        )
        ids_by_shard = defaultdict(list)
        for row in mixture.documents("shard").collect():
            ids_by_shard[row.shard].append(row.doc_id)
        return ids_by_shard

    baseline = collect_shards(docs)
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert collect_shards(docs.repartition(3)) == baseline
    assert [len(doc_ids) for doc_ids in baseline.values()] == [120] * 5
    for doc_ids in baseline.values():
        assert doc_ids != sorted(doc_ids)
        assert 60 < sum(n % 3 == 0 for n in doc_ids) < 100


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "A"),
        (1, "a b", "A"),
        (None, "no id", "A"),
        (2, None, "é"),
        (3, "", "é"),
    ]
    rows += [(4, "w " * 200_000, None), (5, "w\t" * 200_000, None)]
    docs = documents(spark, rows, clashing=True)
    mixture = build_standard_mixture(docs)
    targets = redistributed_targets({"A": 2, "é": 0, None: 400_000})
    assert dict(
        collect_sorted_rows(mixture.sources, "source", "target")
    ) == pytest.approx(targets)
    mixed_df = mixture.documents()
    assert mixed_df.dtypes == docs.dtypes
    assert (
        collect_sorted_rows(mixed_df, "source", "shard")
        == [(None, "extra")] * 3 + [("A", "extra")] * 2
    )
