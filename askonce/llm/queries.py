"""Predefined corpus jobs that run operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.llm.corpus import read_corpus, text_or_empty
from askonce.llm.exact_dedup import mark_exact_duplicates
from askonce.llm.html_extraction import extract_main_text
from askonce.llm.jaccard_join import jaccard_components
from askonce.llm.line_dedup import dedup_lines
from askonce.llm.mixing import Mixture, mix_sources, cyclic_weights
from askonce.llm.packing import chunk_documents, pack_chunks
from askonce.llm.substring_dedup import remove_duplicate_substrings
from askonce.llm.token_counts import length_histogram
from askonce.llm.toxicity import THRESHOLD, ClassifierChain, fit_chain, score_documents
from askonce.llm.vector_search import build_index, quantize_embeddings, search


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and boilerplate lines, keeping the first occurrence."""
    return dedup_lines(read_corpus(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and tokens retained at that limit."""
    return length_histogram(read_corpus(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    return pack_chunks(chunk_with_checksums(read_corpus(spark, data_dir)).drop("ids"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its canonical document and the SHA-256 of its text."""
    docs = read_corpus(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return (
        mark_exact_duplicates(docs, carry=["text_sha256"])
        .select("*", "row.*")
        .drop("row")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether it is flagged as toxic."""
    scored = score_documents(
        read_corpus(spark, data_dir), fit_toxicity_chain(spark, data_dir)
    )
    is_toxic = F.col("p_toxic") >= THRESHOLD
    return scored.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_junk")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments in the standard mixture."""
    mixture = build_standard_mixture(read_corpus(spark, data_dir))
    shards_by_doc = mixture.draws.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    return mixture.sizes.join(shards_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(array_size(shards), 0) AS taken",
        "source",
        "concat_ws(',', CAST(shards AS array<string>)) AS shards",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every 20th embedding, quantized to 1/64 steps."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"), scale=64)
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_components(read_corpus(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes; return removal counts and the cleaned text's SHA-256."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the junk and toxic labels, in that order."""
    labels = read_corpus(spark, data_dir, "labels")
    categories = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return fit_chain(read_corpus(spark, data_dir), categories, ["junk", "toxic"])


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Sample 150% of the corpus word count with cyclic weights 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 1,024 tokens and add a CRC-32 of the token ids."""
    return chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
