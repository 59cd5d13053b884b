"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names, and every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from askonce.llm.corpus import read_corpus, stored
from askonce.llm.jaccard_join import drop_near_duplicates
from askonce.llm.line_dedup import drop_repeated_lines
from askonce.llm.packing import pack_chunks
from askonce.llm.queries import (
    chunk_with_checksums,
    build_standard_mixture,
    fit_toxicity_chain,
)
from askonce.llm.toxicity import drop_flagged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labels in ``sf_dir``.

    Each row, including duplicates, is classified by its text alone. Null and empty texts are
    treated as non-toxic.
    """
    return drop_flagged(docs, fit_toxicity_chain(spark, sf_dir), ["toxic"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of lines, and drop documents with no remaining content.

    Rows are deduplicated by ID. Null and empty texts, and rows with a null ID, pass through
    unchanged.
    """
    return drop_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Rows are deduplicated by ID. Texts with no words and rows with a null ID are all kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, producing shuffled shards.

    A document sampled twice yields two identical rows. Null is treated as its own source, and rows
    with a null ID are never sampled.
    """
    return build_standard_mixture(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks, with their token IDs, into sequences of 1,024 tokens.

    Null text is treated as empty, and duplicate rows are packed once per occurrence.
    """
    return pack_chunks(chunk_with_checksums(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
