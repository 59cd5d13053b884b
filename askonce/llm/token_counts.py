"""Compute exact corpus token counts from a histogram of tokenized document lengths.

Texts are tokenized once and never shuffled. All further statistics are derived from the
histogram, which fits in a single task: T tokens allow at most sqrt(2T) + 1 distinct lengths.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askonce.llm.corpus import (
    limit_arrow_batch_size,
    repartition_small_input,
    text_or_empty,
)
from askonce.llm.encoding import Encoder, load_tokenizer_definition


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per distinct document ``length``, measured in tokens.

    ``n_docs`` counts the documents of that length. The suffix sums ``docs_at_least`` and
    ``tokens_at_least`` cover documents of that length or more. ``truncated_tokens`` is the token
    count after truncating every document to that length, and ``quantile`` is the fraction of
    documents left untruncated. ``total_docs`` and ``total_tokens`` are the same in all rows.

    Only ``text`` is read. Every row is counted, including duplicates; null or empty text has
    length 0. Empty input produces an empty histogram.
    """
    definition = load_tokenizer_definition(tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(definition)
            lengths = [len(encoder.encode(text.as_py())) for text in batch["text"]]
            yield pa.record_batch({"length": pa.array(lengths, pa.int64())})

    texts = limit_arrow_batch_size(
        repartition_small_input(docs.select(text_or_empty().alias("text")))
    )
    lengths = texts.mapInArrow(count_tokens, "length long")
    longest_first = Window.orderBy(F.desc("length"))
    cumulative_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    global_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    token_count = F.col("length") * F.col("n_docs")
    sum_columns = {
        "docs_at_least": F.sum("n_docs").over(cumulative_window),
        "tokens_at_least": F.sum(token_count).over(cumulative_window),
        "total_docs": F.sum("n_docs").over(global_window),
        "total_tokens": F.sum(token_count).over(global_window),
    }
    derived_columns = {
        "truncated_tokens": _truncated_token_count(F.col("length")),
        "quantile": _cumulative_doc_count() / F.col("total_docs"),
    }
    counts = lengths.groupBy("length").agg(F.count("*").alias("n_docs"))
    return counts.withColumns(sum_columns).withColumns(derived_columns)


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the minimum ``length`` that covers each requested ``share`` (0 to 1) of documents."""
    quantile_col = F.explode(F.array(*[F.lit(Decimal(str(q))) for q in quantiles]))
    return (
        histogram.withColumn("share", quantile_col)
        .filter(_cumulative_doc_count() >= F.col("share") * F.col("total_docs"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation totals for each ``context_limit``.

    ``truncated_tokens`` counts the remaining tokens, and ``docs_cut`` the truncated documents.
    """
    limit = F.col("context_limit")
    is_truncated = F.col("length") > limit
    remaining_tokens = F.min(
        F.when(is_truncated, _truncated_token_count(limit)).otherwise(
            F.col("total_tokens")
        )
    )
    truncated_docs = F.max(F.when(is_truncated, F.col("docs_at_least")).otherwise(0))
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            remaining_tokens.alias("truncated_tokens"), truncated_docs.alias("docs_cut")
        )
    )


def _truncated_token_count(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )


def _cumulative_doc_count() -> Column:
    return F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
