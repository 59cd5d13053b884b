import numpy as np

from askonce.llm.corpus import read_corpus
from askonce.llm.logistic import TermMatrix
from askonce.llm.queries import toxicity
from askonce.llm.toxicity import (
    drop_flagged,
    fit_chain,
    predict_out_of_fold,
    score_documents,
)
from tests.llm.support import (
    documents,
    make_unique_words,
    collect_sorted_rows,
    read_table_tuples,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = [f"{stem}rk" for stem in ("zzy", "qqu", "wwo", "vvi")]


def make_nine_word_text(seed, toxic_word=None):
    return " ".join(make_unique_words(seed, 8) + [toxic_word or f"{seed:05d}"[::-1]])


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, large_dir):
    docs = read_corpus(spark, large_dir)
    labels = read_corpus(spark, large_dir, "labels")
    train_labels = labels.where("doc_id % 4 != 0").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    scored_df = score_documents(docs, fit_chain(docs, train_labels, ["junk", "toxic"]))
    holdout_pdf = scored_df.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    is_flagged = holdout_pdf.p_toxic >= 0.5
    assert is_flagged[holdout_pdf.toxic == 1].mean() > 0.95
    assert is_flagged[holdout_pdf.toxic == 0].mean() < 0.005


def test_toxicity_classifies_every_document(spark, medium_dir):
    predictions = dict(
        collect_sorted_rows(toxicity(spark, medium_dir), "doc_id", "toxic")
    )
    assert sorted(predictions) == sorted(
        n for (n,) in read_table_tuples(medium_dir, "documents", "doc_id")
    )
    labels = read_table_tuples(medium_dir, "labels", "doc_id", "toxic")
    assert np.mean([predictions[doc_id] == toxic for doc_id, toxic in labels]) > 0.97


def test_out_of_fold_predictions_have_no_label_leakage():
    row_ids = np.arange(90)
    labels = (row_ids // 10 % 2).astype(float)
    empty_features = np.empty((90, 0))
    matrix = TermMatrix(row_ids // 10, row_ids, 90)
    cross_fold_term_probs = predict_out_of_fold(
        matrix, empty_features, labels, row_ids % 3
    )
    single_fold_term_probs = predict_out_of_fold(
        matrix, empty_features, labels, row_ids // 30
    )
    assert np.array_equal(cross_fold_term_probs > 0.5, labels)
    assert single_fold_term_probs.max() < 0.5


def test_classifier_chain_uses_earlier_probability_as_feature(spark):
    rows = [
        (n, make_nine_word_text(n, n < 80 and TOXIC_WORDS[n % 4])) for n in range(200)
    ]
    # Documents containing the last toxic word have no label for the second category.
    labels = [(n, int(n < 80), None if n % 4 == 3 else int(n < 80)) for n in range(200)]
    labels = spark.createDataFrame(labels, "doc_id long, insult int, toxic int")
    chain = fit_chain(documents(spark, rows), labels, ["insult", "toxic"])
    scored_df = score_documents(
        documents(spark, [(1, TOXIC_WORDS[3]), (2, "kind words")]), chain
    )
    assert [
        p > 0.5 for _, p in collect_sorted_rows(scored_df, "doc_id", "p_toxic")
    ] == [True, False]


def test_handles_edge_case_rows(spark):
    train_rows = [
        (n, make_nine_word_text(n, n < 30 and TOXIC_WORDS[0])) for n in range(90)
    ]
    labels = [(n, int(n < 30)) for n in range(92)] + [
        (0, 0),
        (None, 1),
        (40, None),
        (999, 1),
    ]
    chain = fit_chain(
        documents(
            spark, [*train_rows, train_rows[0], (90, None), (91, "")], clashing=True
        ),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        ["toxic"],
    )
    long_text = " ".join(make_unique_words(-1, 100_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "fine"),
        (3, "fine"),
        (4, long_text),
    ]
    rows += [(5, f"{long_text} «{TOXIC_WORDS[0].upper()}»!"), (None, TOXIC_WORDS[0])]
    docs = documents(spark, rows, clashing=True)
    filtered_df = drop_flagged(docs, chain, ["toxic"])
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
    ]


def test_scores_are_zero_without_training_labels(spark):
    docs = documents(spark, [(1, TOXIC_WORDS[0])])
    chain = fit_chain(
        docs, spark.createDataFrame([], "doc_id long, a int, b int"), ["a", "b"]
    )
    assert collect_sorted_rows(score_documents(docs, chain)) == [(1, 0.0, 0.0)]
