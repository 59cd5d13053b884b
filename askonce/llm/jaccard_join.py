"""Exact Jaccard self-join of word shingles with a token-group matrix (Li, Yu and Koudas, "LES3").

1. Reduce each document to its shared shingles (tokens), and prune documents with too few tokens to
   reach the threshold. Documents that link to each other and have the same tokens and size are
   collapsed into one equivalence class, keyed by ``twins``. This covers all exact duplicates.
2. Partition similar documents into groups of bounded size and store each group's token union.
   These unions are the columns of the matrix.
3. Filter candidates: a document's overlap with any group member is at most its overlap with the
   union. A join on the matrix first applies a prefix filter on the document's rarest tokens, then
   the task that receives the union checks the bound using all of its tokens. The group's bitmap is
   unpacked only if the document passes both filters.
4. Verify candidates against the group with a single matrix product. This yields a link count and
   one spanning edge per document, rather than every matching pair.

Grouping affects only performance. Every link is found regardless of how documents are grouped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from askonce.llm.corpus import deduplicate_by_id, stored, select_texts
from askonce.llm.shingles import map_shared_shingles, count_shingles
from askonce.operators.graph import connected_components
from askonce.operators.skew import join_with_skew_handling

SHINGLE_WORDS = 5
THRESHOLD = 0.8
GROUP_SIZE = 512

_LONG_LIST_TYPE = pa.list_(pa.int64())
_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "twins": pa.binary(),
        "locality": pa.int64(),
        "tokens": pa.binary(),
    }
)
_GROUPS_SCHEMA = pa.schema(
    {name: _LONG_LIST_TYPE for name in ("ids", "sizes", "weights", "tokens", "probes")}
    | {"cells": pa.binary()}
)
_LINKS_SCHEMA = "doc_id long, root long, n_links long"

# Per-group memory limits: total tokens across members, and bitmap cells (members x union size).
_GROUP_TOKENS = 1 << 21
_GROUP_CELLS = 1 << 23
_OUTPUT_BYTES = 4 << 20


def jaccard_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Cluster documents by linking those with a shingle Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``n_links``. Shingles are compared by 64-bit hash; see
    :func:`askonce.llm.shingles.hash_shingles`. Documents with null text or no words have no links.
    Rows are deduplicated by id. Rows with a null id have no links and a null component. Other
    columns are ignored.
    """
    return _compute_components(
        select_texts(deduplicate_by_id(docs)), words, threshold, group_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Keep the full row with the smallest id in each component (see :func:`jaccard_components`)."""
    docs = deduplicate_by_id(docs)
    components = _compute_components(
        select_texts(docs).where("doc_id IS NOT NULL"), words, threshold, group_size
    )
    duplicates = stored(
        components.where("doc_id != component_id").select("doc_id"), "near-copies"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_components(
    docs: DataFrame, words: int, threshold: float, group_size: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(1_000_000)
    profile_fn = partial(_build_profiles, least=least)
    schema = from_arrow_schema(_PROFILES_SCHEMA)
    profiles = map_shared_shingles(
        docs.where("doc_id IS NOT NULL"), words, profile_fn, schema
    )
    profiles = stored(profiles, "shingle-profiles")
    candidates = profiles.where("twins IS NOT NULL")
    classes = candidates.groupBy("twins").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("weight"),
        F.min_by(F.struct("n_shingles", "locality", "tokens"), "doc_id").alias("first"),
    )
    links = stored(
        _find_links(_build_token_groups(classes, least, group_size), least),
        "jaccard-links",
    )

    roots = connected_components(links.selectExpr("doc_id AS source", "root AS target"))
    link_counts = links.groupBy(F.col("doc_id").alias("node")).agg(
        F.sum("n_links").alias("outside")
    )
    class_components = (
        classes.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "twins",
            "coalesce(root, node) AS component_id",
            "coalesce(outside, 0) + weight - 1 AS n_links",
        )
    )
    members = candidates.select("doc_id", "n_shingles", "twins")
    clustered = join_with_skew_handling(
        members, stored(class_components, "jaccard-classes"), ["twins"], "doc_id"
    )
    singletons = profiles.where("twins IS NULL").select("doc_id", "n_shingles")
    singletons = singletons.union(count_shingles(docs.where("doc_id IS NULL"), words))
    singletons = singletons.selectExpr("*", "doc_id AS component_id", "0L AS n_links")
    return singletons.unionByName(clustered.drop("twins"))


def _build_token_groups(
    classes: DataFrame, least: Fraction, group_size: int
) -> DataFrame:
    """Build the token-group matrix, with one row per group.

    Range partitioning spreads a skewed locality key across multiple groups and tasks.
    """

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for members in _batch_by_locality(batches, group_size):
            for row in _build_group_rows(members, least):
                rows.append(row)
                buffered_bytes += row["tokens"].nbytes + len(row["cells"])
            if buffered_bytes > _OUTPUT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _GROUPS_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _GROUPS_SCHEMA)

    groups = (
        classes.select("node", "weight", "first.*")
        .repartitionByRange("locality", "n_shingles", "node")
        .sortWithinPartitions("locality", "n_shingles", "node")
        .mapInArrow(group_partition, from_arrow_schema(_GROUPS_SCHEMA))
    )
    summary_exprs = (
        "ids[0] AS group",
        "array_min(sizes) AS least",
        "array_max(sizes) AS most",
    )
    return stored(groups.selectExpr(*summary_exprs, "*"), "token-groups")


def _find_links(groups: DataFrame, least: Fraction) -> DataFrame:
    """Find links with similarity >= ``least`` within groups and between candidate group pairs."""
    probes = groups.selectExpr("group AS asker", "most", "explode(probes) AS token")
    matrix = groups.selectExpr("group", "least", "explode(tokens) AS token")
    # Links are symmetric, so a pair that matches in only one direction can be pruned.
    candidate_pairs = (
        probes.join(matrix, "token")
        .where(
            f"asker != group AND most * {least.denominator} >= least * {least.numerator}"
        )
        .groupBy(
            F.least("asker", "group").alias("a"),
            F.greatest("asker", "group").alias("b"),
        )
        .agg((F.min("asker") != F.max("asker")).alias("is_mutual"))
        .where("is_mutual")
    )
    group_struct = F.struct("ids", "sizes", "weights", "tokens", "cells")
    inter_group = (
        candidate_pairs.join(
            groups.select(F.col("group").alias("a"), group_struct.alias("queries")), "a"
        )
        .join(
            groups.select(F.col("group").alias("b"), group_struct.alias("members")), "b"
        )
        .select("queries", "members")
    )
    intra_group = groups.where("size(ids) > 1").select(group_struct.alias("queries"))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [np.empty((3, 0), np.int64)]
            for query_struct, member_struct in zip(batch["queries"], batch["members"]):
                queries = _Group.read(query_struct)
                members = (
                    _Group.read(member_struct) if member_struct.is_valid else queries
                )
                results.append(_compare_groups(queries, members, least))
            yield pa.record_batch(
                list(np.hstack(results)), ["doc_id", "root", "n_links"]
            )

    return inter_group.unionByName(intra_group, allowMissingColumns=True).mapInArrow(
        compare_partition, _LINKS_SCHEMA
    )


class _GroupMember(NamedTuple):
    node: int
    weight: int
    size: int
    tokens: np.ndarray


class _Group(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> "_Group":
        arrays = [row[name].values.to_numpy() for name in cls._fields[:-1]]
        return cls(*arrays, np.frombuffer(row["cells"].as_buffer(), np.uint8))

    def open(self, columns: np.ndarray) -> np.ndarray:
        """Unpack the member-by-token bitmap and return the given token columns."""
        return np.unpackbits(self.cells.reshape(len(self.ids), -1), axis=1).take(
            columns, axis=1
        )


def _min_overlap(size: int | np.ndarray, least: Fraction) -> int | np.ndarray:
    return -(-size * least.numerator // least.denominator)


def _build_profiles(documents: Iterator[tuple], least: Fraction) -> pa.RecordBatch:
    """Return each document's shingle count and, for link candidates, its tokens, rarest first."""
    rows = []
    for doc_id, size, tokens, frequencies in documents:
        row = {"doc_id": doc_id, "n_shingles": size}
        if size and len(tokens) >= _min_overlap(size, least):
            tokens = tokens.astype(np.int64)
            frequencies = frequencies.astype(np.int64)
            can_collapse = len(tokens) >= _min_overlap(2 * size - len(tokens), least)
            class_key = np.append(
                np.sort(tokens), [size] if can_collapse else [size, doc_id]
            )
            frequency_order = np.lexsort((tokens, frequencies))
            # Min-hash tokens near the median frequency, so edits and boilerplate are excluded.
            is_near_median = (
                np.abs(frequencies - frequencies[frequency_order[len(tokens) // 2]])
                <= 1
            )
            row["twins"] = xxhash.xxh3_128_digest(class_key.tobytes())
            row["locality"] = tokens[is_near_median].min()
            row["tokens"] = tokens[frequency_order].tobytes()
        rows.append(row)
    return pa.RecordBatch.from_pylist(rows, _PROFILES_SCHEMA)


def _batch_by_locality(
    batches: Iterator[pa.RecordBatch], group_size: int
) -> Iterator[list[_GroupMember]]:
    """Yield size-limited groups of consecutive rows with the same locality key."""
    members = []
    token_count = 0
    current_locality = None
    for batch in batches:
        numeric_columns = (
            batch[name].to_pylist()
            for name in ("locality", "node", "weight", "n_shingles")
        )
        for tokens, locality, *fields in zip(batch["tokens"], *numeric_columns):
            is_full = len(members) == group_size or token_count > _GROUP_TOKENS
            if members and (is_full or locality != current_locality):
                yield members
                members, token_count = [], 0
            members.append(
                _GroupMember(*fields, np.frombuffer(tokens.as_py(), np.int64))
            )
            token_count = token_count + len(members[-1].tokens)
            current_locality = locality
    if members:
        yield members


def _build_group_rows(members: list[_GroupMember], least: Fraction) -> Iterator[dict]:
    """Yield one matrix row for the members, splitting recursively if the bitmap is too large."""
    ids, weights, sizes, tokens = zip(*members)
    union, columns = np.unique(np.concatenate(tokens), return_inverse=True)
    if len(members) > 1 and len(members) * len(union) > _GROUP_CELLS:
        yield from _build_group_rows(members[: len(members) // 2], least)
        yield from _build_group_rows(members[len(members) // 2 :], least)
        return
    bitmap = np.zeros((len(members), len(union)), bool)
    bitmap[
        np.repeat(np.arange(len(members)), [len(doc_tokens) for doc_tokens in tokens]),
        columns,
    ] = True
    # Prefix filter: a member cannot reach the minimum overlap with a union that contains none of
    # its prefix tokens.
    prefixes = [
        doc_tokens[: len(doc_tokens) - _min_overlap(size, least) + 1]
        for doc_tokens, size in zip(tokens, sizes)
    ]
    yield {
        "ids": ids,
        "sizes": sizes,
        "weights": weights,
        "tokens": union,
        "probes": np.unique(np.concatenate(prefixes)),
        "cells": np.packbits(bitmap, axis=1).tobytes(),
    }


def _compare_groups(queries: _Group, members: _Group, least: Fraction) -> np.ndarray:
    """Compare two groups and return a 3 x N array of linked ids, roots and link counts.

    A root is the smallest connected id. Roots and counts are local to this pair of groups.
    """
    _, query_columns, member_columns = np.intersect1d(
        queries.tokens, members.tokens, True, return_indices=True
    )
    query_matrix = queries.open(query_columns)
    candidates = np.flatnonzero(
        query_matrix.sum(axis=1) >= _min_overlap(queries.sizes, least)
    )
    if not len(candidates):
        return np.empty((3, 0), np.int64)

    exact_dtype = np.float32 if len(query_columns) < 1 << 24 else np.float64
    member_matrix = members.open(member_columns).astype(exact_dtype)
    overlap = (query_matrix[candidates].astype(exact_dtype) @ member_matrix.T).astype(
        np.int64
    )
    union_sizes = queries.sizes[candidates, None] + members.sizes - overlap
    ids = queries.ids[candidates]
    is_link = (overlap >= _min_overlap(union_sizes, least)) & (
        ids[:, None] != members.ids
    )

    roots = ids
    member_roots = members.ids
    sentinel = np.iinfo(np.int64).max
    while True:
        member_roots = np.minimum(
            member_roots, np.where(is_link, roots[:, None], sentinel).min(axis=0)
        )
        new_roots = np.minimum(
            roots, np.where(is_link, member_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_roots, roots):
            break
        roots = new_roots
    # Avoid double counting: in a self-comparison, every document is already counted as a query.
    member_link_counts = (
        queries.weights[candidates] @ is_link * (members is not queries)
    )
    results = np.hstack(
        [
            [ids, roots, is_link @ members.weights],
            [members.ids, member_roots, member_link_counts],
        ]
    )
    return results[:, np.append(is_link.any(axis=1), is_link.any(axis=0))]
