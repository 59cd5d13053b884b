"""Tests for request ID extraction from valid and malformed URLs. All URLs are synthetic."""

import random

from pyspark.sql import functions as F

from askonce.functions.urls import has_request_id, request_id
from tests import model
from tests.support import make_dataframe

CASES = {
    "https://h/jobs/view/abc-123": "abc-123",
    "https://h/jobs/abc//": "abc",
    "https://h/jobs/abc?x=/1[]#f/g": "abc",
    "https://h/a%20b": "a b",
    "https://h/a+b": "a+b",
    "https://h/a%2Fb": "b",
    "https://h/%C3%A9%FF": "é\ufffd",
    "https://[::1]/é": "é",
    "ABCDEF": "ABCDEF",
    "https://h": "",
    "https://": "",
    "": "",
    "https://h/": None,
    "https://h/%2f/": None,
    "https://h/a b": None,
    "https://h/a\u00a0b": None,
    "https://h/a\n": None,
    "https://h/a%zz": None,
    "https://h/a#b#c": None,
    "https://h/[1]": None,
    "mailto:a@b.example": None,
    None: None,
}


def extract_request_ids(spark, urls):
    url_col = F.col("url")
    urls_df = make_dataframe(spark, "url string", [(url,) for url in urls])
    rows = urls_df.select(
        url_col, request_id(url_col), has_request_id(url_col)
    ).collect()
    assert all(has_id == (extracted_id is not None) for _, extracted_id, has_id in rows)
    return {url: extracted_id for url, extracted_id, _ in rows}


def test_known_cases(spark):
    assert extract_request_ids(spark, CASES) == CASES
    assert {url: model.request_id(url) for url in CASES} == CASES


def test_random_urls_match_reference_implementation(spark):
    tokens = [
        "http:",
        "a+b:",
        "1:",
        "//",
        "/",
        "/",
        "/",
        "h",
        "job",
        "é",
        "🚀",
        "+",
        ".",
        "?",
        "#",
    ]
    tokens += [
        "@",
        ":",
        ";",
        "%2F",
        "%41",
        "%C3",
        "%A9",
        "%ED%A0%80",
        "%F0%9F",
        "%25",
        "[::1]",
    ]
    tokens = 3 * tokens + list('%[] "<>\\^`{|}\0\x7f\x85\u2028\u200b\u180e\ufeff')
    rng = random.Random(0)
    urls = {"".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(30_000)}
    assert extract_request_ids(spark, urls) == {
        url: model.request_id(url) for url in urls
    }
