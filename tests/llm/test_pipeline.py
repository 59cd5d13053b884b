import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from askonce.llm import queries
from askonce.llm.corpus import read_corpus, stored
from askonce.llm.packing import assemble_sequences
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_unique_words,
    collect_sorted_rows,
    read_table_tuples,
)

JOBS = (
    "line_dedup token_counts html_extraction best_fit_packing exact_dedup toxicity source_mixing"
    " exact_top_k jaccard_join suffix_array_dedup"
).split()


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = stored(
            stage(spark, [docs, *results.values()][-1], data_dir), name
        )
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])
    return results


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_every_stage_applies_with_edge_case_rows(spark, medium_dir):
    toxic_ids = {
        n
        for n, toxic in read_table_tuples(medium_dir, "labels", "doc_id", "toxic")
        if toxic
    }
    texts = dict(read_table_tuples(medium_dir, "documents", "doc_id", "text"))
    toxic_text = " ".join(texts[doc_id] for doc_id in sorted(toxic_ids)[:9])
    multiline = "\n".join(make_unique_words(1, 30))
    single_line = " ".join(make_unique_words(2, 100))
    rows = [
        (1, toxic_text),
        (2, multiline),
        (3, multiline),
        (4, single_line),
        (5, f"{single_line} more"),
        (6, None),
    ]
    rows += [
        (7, ""),
        (None, "no id"),
        *[(8, " ".join(make_unique_words(3, 40_000)), None)] * 2,
    ]
    results = run_stages(spark, documents(spark, rows, clashing=True), medium_dir)
    ids_by_stage = {
        name: [n for (n,) in collect_sorted_rows(result, "doc_id")]
        for name, result in results.items()
    }
    assert ids_by_stage["toxicity"] == [None, 2, 3, 4, 5, 6, 7, 8, 8]
    assert ids_by_stage["line_dedup"] == [None, 2, 4, 5, 6, 7, 8]
    assert ids_by_stage["jaccard_join"] == [None, 2, 4, 6, 7, 8]
    assert Counter(ids_by_stage["source_mixing"]) >= Counter([2, 2, 4, 4, 8])
    first_chunks_df = results["best_fit_packing"].where("piece = 0")
    assert [
        n for (n,) in collect_sorted_rows(first_chunks_df, "doc_id")
    ] == ids_by_stage["source_mixing"]


def test_pipeline_retains_most_documents_and_packs_densely(spark, small_dir):
    packed_pdf = corpus_pipeline.run(spark, small_dir).toPandas()
    loads = packed_pdf.groupby("sequence_id").length.sum()
    assert loads.max() <= 1024 and loads.mean() > 950
    assert packed_pdf.doc_id.nunique() > 0.6 * read_corpus(spark, small_dir).count()


def test_pack_stage_outputs_training_token_ids(spark, small_dir):
    rows = [(1, "the longer of two texts"), (2, "a short one")]
    packed_df = corpus_pipeline.pack(spark, documents(spark, rows), small_dir)
    (sequence,) = assemble_sequences(packed_df).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    first_ids, second_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for _, text in rows
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *first_ids,
        2,
        *second_ids,
        2,
    ]


@pytest.mark.parametrize("name", ["run", *JOBS])
def test_empty_input_returns_no_rows(side_by_side, empty_corpus, name):
    def assert_empty_result(session, name):
        job = corpus_pipeline.run if name == "run" else getattr(queries, name)
        assert job(session, empty_corpus).collect() == []

    side_by_side(assert_empty_result)
