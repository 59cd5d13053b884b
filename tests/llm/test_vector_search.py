import math

import numpy as np
import pytest

from askonce.llm.corpus import read_corpus
from askonce.llm.queries import exact_top_k
from askonce.llm.statements import TOP_INNER_PRODUCTS_SQL
from askonce.llm.vector_search import (
    ApproximationFile,
    build_index,
    quantize_embeddings,
    search,
)
from tests.llm.support import assert_matches_sql, collect_sorted_rows


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "'extra' AS vector", "'extra' AS shard", "'extra' AS scaled"
    )


def brute_force(vectors, k):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(vectors.items())
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )[:k],
            start=1,
        )
    ]


def test_exact_top_k_matches_reference_sql(spark, large_dir):
    assert_matches_sql(
        exact_top_k(spark, large_dir), TOP_INNER_PRODUCTS_SQL, large_dir, "embeddings"
    )


@pytest.mark.parametrize("bits, largest", [(1, 3), (3, 10**9)])
def test_ties_and_large_scores_are_exact_across_shards_and_blocks(spark, bits, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest, (150, 4))
    vectors = quantize_embeddings(
        embeddings(spark, list(enumerate((matrix * 1.0).tolist()))), scale=1
    )
    top_k_df = search(
        build_index(vectors, bits, shard_rows=40), vectors, k=5, block_rows=60
    )
    assert collect_sorted_rows(top_k_df) == brute_force(
        dict(enumerate(matrix.tolist())), 5
    )


def test_search_prunes_most_exact_vector_reads(spark, large_dir):
    vectors = quantize_embeddings(read_corpus(spark, large_dir, "embeddings"), scale=64)
    index = ApproximationFile(build_index(vectors).toArrow())
    queries = vectors.toArrow()
    assert len(
        list(index.search(queries["vec_id"].to_numpy(), queries["vector"], 20))
    ) == len(queries)
    assert index.reads < 0.1 * len(queries) ** 2


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 1.0, 2.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    vectors = quantize_embeddings(embeddings(spark, rows), scale=64)
    expected = brute_force({1: [32, -1], 2: [64], 3: [], 4: [0, 64, 128]}, 20)
    assert (
        collect_sorted_rows(search(build_index(vectors, shard_rows=2), vectors, k=20))
        == expected
    )
