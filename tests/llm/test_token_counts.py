import math
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askonce.llm.encoding import (
    TIKTOKEN_SAFE_CHARACTERS,
    Encoder,
    load_tokenizer_definition,
)
from askonce.llm.queries import token_counts
from askonce.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import (
    documents,
    make_unique_words,
    collect_sorted_rows,
    read_table_tuples,
)

TOKENIZER = Tokenizer.from_str(load_tokenizer_definition())
ENCODER = Encoder(load_tokenizer_definition())


def ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "\n", "\xa0", "\x1c", "'s", "<|endoftext|>", "é"])
    )
)
def test_encoder_matches_reference_tokenizer(parts):
    assert ENCODER.encode("".join(parts)).tolist() == ids("".join(parts))


def test_tiktoken_matches_reference_tokenizer_on_all_safe_characters():
    safe_chars = re.findall(
        f"[{TIKTOKEN_SAFE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    text = "".join(f"a{char}s {char}{char}1{char}. " for char in safe_chars)
    assert ENCODER.encode(text).tolist() == ids(text)


@pytest.mark.parametrize("unit", ["a", " ", "x  \n ", "it's "])
def test_encodes_long_texts_without_truncation(unit):
    assert ENCODER.encode(unit * 40_000).tolist() == ids(unit * 40_000)


def test_encoder_supports_word_bpe_tokenizer():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    expected = (
        Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert (
        Encoder(load_tokenizer_definition(path)).encode("Some  Words").tolist()
        == expected
    )


def test_histogram_yields_exact_truncated_totals_and_quantiles(spark, small_dir):
    lengths = sorted(
        len(ids(text)) for (text,) in read_table_tuples(small_dir, "documents", "text")
    )
    result = token_counts(spark, small_dir)
    histogram_df = spark.createDataFrame(result.toArrow())

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    assert collect_sorted_rows(
        histogram_df, "length", "n_docs", "truncated_tokens", "total_tokens"
    ) == [
        (length, lengths.count(length), sum_truncated_lengths(length), sum(lengths))
        for length in sorted(set(lengths))
    ]
    limits = [0, 1, 512, lengths[50], 10**6]
    quantiles = [0.0, 0.07, 0.5, 1.0]
    assert collect_sorted_rows(truncated_totals(histogram_df, limits)) == sorted(
        (limit, sum_truncated_lengths(limit), sum(length > limit for length in lengths))
        for limit in limits
    )
    assert collect_sorted_rows(length_quantiles(histogram_df, quantiles)) == [
        (q, lengths[max(math.ceil(round(q * len(lengths), 6)) - 1, 0)])
        for q in quantiles
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(make_unique_words(0, 30_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "one two"),
        (3, "one two"),
        (3, "one two"),
        (4, long_text),
    ]
    histogram_df = length_histogram(documents(spark, rows, clashing=True))
    assert collect_sorted_rows(histogram_df, "length", "n_docs") == [
        (0, 2),
        (2, 3),
        (len(ids(long_text)), 1),
    ]
