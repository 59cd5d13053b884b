"""Extract the main text of web pages by removing their site's template.

The first pass hashes every block element's subtree and counts the hashes per host. The second
removes subtrees that recur on many of the host's pages. Ads, comments and other boilerplate that
varies between pages, or comes from a host with too few pages, is detected with markup heuristics.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askonce.llm.arrays import split_batches
from askonce.llm.corpus import limit_arrow_batch_size, repartition_small_input, stored
from askonce.llm.html_article import extract_article_text
from askonce.llm.html_tree import (
    BLOCKS,
    HEADINGS,
    Element,
    parse_html,
    iter_text_blocks,
)
from askonce.operators.skew import is_broadcast_guaranteed, join_with_skew_handling

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_BATCH_BYTES = 4 << 20

# Table and definition list elements count as labels or values up to this many characters.
_CELL_TAGS = frozenset("caption dd dt td th thead tr".split())
_MAX_LABEL_LENGTH = 40

# Template ranks for a subtree; 0 means it is not part of a template.
_RECURRING, _SITE_WIDE = 1, 2


class RecurrenceThreshold(NamedTuple):
    """The minimum number and fraction of a host's distinct pages that must contain a subtree.

    Once the page count reaches ``enough``, the fraction is ignored. This covers templates used by
    only one section of a large host.
    """

    pages: int
    share: float
    enough: int = 1000


RECURRING = RecurrenceThreshold(3, 0.25, 100)
SITE_WIDE = RecurrenceThreshold(5, 0.6, 1000)


def extract_main_text(
    pages: DataFrame,
    recurring: RecurrenceThreshold = RECURRING,
    site_wide: RecurrenceThreshold = SITE_WIDE,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each ``page_id, url, html`` row.

    ``recurring`` subtrees are removed outside the prose, and ``site_wide`` subtrees are removed
    everywhere. HTML entities are decoded, whitespace is collapsed within each block, and blocks are
    separated by blank lines. Null HTML or a page without an article produces an empty string. Pages
    whose URL is null or has no host get no template. Duplicate rows and null ids are preserved.
    """
    with_host = limit_arrow_batch_size(
        repartition_small_input(pages.select("page_id", "url", "html"))
    ).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    # Ids may be null or duplicated, so the join key hashes the columns that determine the template.
    with_host = with_host.withColumn("page", F.xxhash64("host", "html"))
    hashed = with_host.filter("host != ''").select("host", "page", "html")
    schema = "host string, page long, content long, digests array<long>"
    hashed = stored(hashed.mapInArrow(_hash_subtrees, schema), "page-subtrees")
    templates = stored(page_templates(hashed, recurring, site_wide), "page-templates")
    if not is_broadcast_guaranteed(templates):
        # Both sides grow with the input. A shuffle hash join avoids sorting the pages.
        templates = templates.hint("shuffle_hash")
    joined = join_with_skew_handling(
        with_host, templates, ["page"], spread_by="page_id", keys_like=hashed
    )
    return joined.drop("host", "page").mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def page_templates(
    hashed: DataFrame, recurring: RecurrenceThreshold, site_wide: RecurrenceThreshold
) -> DataFrame:
    """Collect the :func:`site_templates` found on each ``page`` into a ``template`` array.

    The array size is bounded by the page's subtree count, however many templates the host has.
    """
    templates = stored(site_templates(hashed, recurring, site_wide), "site-templates")
    page_digests = hashed.select("host", "page", F.explode("digests").alias("digest"))
    subtree = F.struct(*templates.drop("host").columns)
    return (
        join_with_skew_handling(
            page_digests, templates, ["host", "digest"], "page", "inner"
        )
        .groupBy("page")
        .agg(F.collect_set(subtree).alias("template"))
    )


def site_templates(
    hashed: DataFrame, recurring: RecurrenceThreshold, site_wide: RecurrenceThreshold
) -> DataFrame:
    """Return each recurring subtree's ``host``, ``digest``, and ``by_share``/``by_count`` ranks.

    Pages are deduplicated by text, so an article served at many URLs is not treated as a template.
    """
    distinct_pages = hashed.groupBy("host", "content").agg(
        F.min("digests").alias("digests")
    )
    # Append a null sentinel digest to each page so the same aggregation counts pages per host.
    digest = F.explode(F.array_append("digests", F.lit(None).cast("long"))).alias(
        "digest"
    )
    counts = distinct_pages.select("host", digest).groupBy("host", "digest").count()
    count, total = F.col("count"), F.col("pages")
    min_count = min(recurring.pages, recurring.enough, site_wide.enough)
    counts = stored(counts.filter(count >= min_count), "subtree-counts")
    totals = counts.filter("digest IS NULL").select("host", count.alias("pages"))

    def compute_rank(condition: Callable[[RecurrenceThreshold], Column]) -> Column:
        return (
            F.when(condition(site_wide), _SITE_WIDE)
            .when(condition(recurring), _RECURRING)
            .otherwise(0)
        )

    by_share = compute_rank(
        lambda rule: (count >= rule.pages) & (count >= rule.share * total)
    )
    by_count = compute_rank(lambda rule: count >= rule.enough)
    return (
        join_with_skew_handling(
            counts.filter("digest IS NOT NULL"), totals, ["host"], spread_by="digest"
        )
        .select(
            "host", "digest", by_share.alias("by_share"), by_count.alias("by_count")
        )
        .filter("by_share > 0 OR by_count > 0")
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        text_hashes, digests = [], []
        for html in batch["html"].to_pylist():
            elements = parse_html(html)
            text_hashes.append(
                xxhash.xxh3_64_intdigest(extract_article_text(elements).encode()) >> 1
            )
            digests.append(
                sorted({node.digest for node in elements if node.tag in BLOCKS})
            )
        digest_array = pa.array(digests, pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": batch["page"],
                "content": text_hashes,
                "digests": digest_array,
            }
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        texts = []
        for html, template in zip(batch["html"], batch["template"]):
            elements = parse_html(html.as_py())
            texts.append(
                extract_article_text(
                    elements, *_template_digests(elements, template.as_py() or [])
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _template_digests(
    elements: list[Element], template: list[dict]
) -> tuple[set[int], set[int]]:
    """Return a page's recurring and site-wide digests.

    Labels use only the ``by_share`` rank. On a large host, many articles have a heading such as
    "History", and treating it as a template would also remove the section below it.
    """
    subtrees = {subtree["digest"]: subtree for subtree in template}
    recurring, site_wide = set(), set()
    for element in elements:
        if subtree := subtrees.get(element.digest):
            rank = subtree["by_share"]
            if subtree["by_count"] > rank and not _is_label(element):
                rank = subtree["by_count"]
            if rank >= _RECURRING:
                recurring.add(element.digest)
            if rank >= _SITE_WIDE:
                site_wide.add(element.digest)
    return recurring, site_wide


def _is_label(element: Element) -> bool:
    """Return whether an element is a heading or short cell, which belongs with adjacent text."""
    if element.tag in _CELL_TAGS:
        return sum(map(len, iter_text_blocks(element, set()))) <= _MAX_LABEL_LENGTH
    return element.tag in HEADINGS
