"""Tests for strict JSON decoding and encoding, and the jobs built on them."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from askonce.operators.json_records import decode_json
from askonce.plans.records.quality import feed_field_drift
from askonce.plans.records.repair import quarantine_repair
from askonce.plans.records.topic import (
    forward_within_limit,
    json_export,
    json_quarantine,
    validate_and_route_records,
)
from askonce.seniority import decode_postings
from askonce.streaming.intake import json_ingest
from tests import model
from tests.awkward import PAYLOADS
from tests.support import to_multiset, make_dataframe, posting, read_rows, write_tables

JSON_TYPES = {
    str: "string",
    model.JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def find_parser_mismatches(spark, payloads):
    payloads_df = make_dataframe(
        spark, "payload binary", [(payload,) for payload in payloads]
    )
    mismatches = {}
    for row in decode_postings(payloads_df).toArrow().to_pylist():
        payload, reason = row.pop("payload"), row.pop("reason")
        if (None if reason else row, reason) != model.decode(payload):
            mismatches[payload] = row, reason
    return mismatches


def test_edge_case_payloads_are_decoded_or_rejected_with_correct_reason(spark):
    assert find_parser_mismatches(spark, PAYLOADS) == {}


def test_decoding_fuzzed_payloads_matches_strict_parser(spark):
    # Synthetic corruption: splice a few JSON fragments into valid records at random offsets.
    fragments = [*'{}[]",:\\ \t\n\f0-.', "", "", "null", "true", "é", '"title":', "1.5"]
    originals = [
        model.encode(posting(1)),
        json.dumps({"seniority": 12, "title": "a\n"}),
        "{}",
    ]
    rng = random.Random(0)

    def make_fuzzed_payload():
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 1, 1, 9]) :]
            )
        return text.encode()

    assert (
        find_parser_mismatches(spark, {make_fuzzed_payload() for _ in range(20_000)})
        == {}
    )


def test_large_payloads_are_decoded_without_truncation(spark):
    titles = ["x" * 2_000_000, '"\\é\n' * 300_000]
    payloads = [model.encode(posting(1, title=title)).encode() for title in titles]
    payloads.append(b"{" + b'"title":"again",' * 50_000 + b'"title":"last"}')
    assert find_parser_mismatches(spark, payloads) == {}


def test_unsupported_field_types_raise_type_error(spark):
    with pytest.raises(TypeError):
        decode_json(
            make_dataframe(spark, "raw binary", [(b"{}",)]),
            "raw",
            StructType().add("x", "double"),
        )


def test_ingest_writes_valid_postings_exactly_once_across_restarts(spark, awkward_dir):
    postings = model.decode_feed_postings(read_rows(awkward_dir, "posting_feed"))
    expected = [
        (row["seq"], row["produced_at"], *model.get_field_values(row))
        for row in postings
    ]
    assert to_multiset(json_ingest(spark, awkward_dir, deliveries=3)) == to_multiset(
        expected
    )


def test_quarantine_reports_payload_size_and_reason(spark, awkward_dir):
    expected = [
        (
            record["seq"],
            None if record["payload"] is None else len(record["payload"]),
            reason,
        )
        for record in read_rows(awkward_dir, "posting_feed")
        if (reason := model.decode(record["payload"])[1])
    ]
    assert to_multiset(json_quarantine(spark, awkward_dir)) == to_multiset(expected)


def test_validation_routes_every_record_and_preserves_rejected_payloads(
    spark, tmp_path
):
    records = [(1, "good", b"{}"), (2, "bad", b"\xff{")]
    feed_df = make_dataframe(
        spark, "seq bigint, record_key string, payload binary", records
    )
    assert to_multiset(
        validate_and_route_records(feed_df, f"{tmp_path}/screened")
    ) == to_multiset(
        [
            (1, "good", None, None, "valid"),
            (2, "bad", b"\xff{", "malformed", "rejected"),
        ]
    )


def test_repair_fixes_format_errors_and_skips_other_records(spark, tmp_path):
    # Synthetic corruption that mimics how producer bugs show up in a feed.
    original = posting(1, location="Sjöbrück", uuid=None)
    text = model.encode(original)
    repairable = [
        text.replace('"', "'"),
        f"\ufeff{text}",
        f" [{text}]",
        text.replace('"title"', '"Title"'),
        text.replace("{", '{"salary":{"from":1},'),
        text.replace('"seniority":0', '"seniority":"senior"'),
        text.replace('"seniority":0', '"seniority":true'),
        text.replace('"seniority":0', '"seniority":3000000000'),
        text.replace('"uuid":null', '"uuid":[1]'),
        text.replace("1001", '"1001.9"'),
    ]
    payloads = [text.encode("latin-1"), *[variant.encode() for variant in repairable]]
    skipped = [
        text,
        text[:-9],
        f"[{text},{text}]",
        '{"title":"x","pay":1}',
        "<html>",
        "[null]",
        "7",
    ]
    records = [*payloads, *[variant.encode() for variant in skipped], None, b""]
    feed = [{"seq": seq, "payload": payload} for seq, payload in enumerate(records)]
    repaired_df = quarantine_repair(spark, write_tables(tmp_path, posting_feed=feed))
    assert to_multiset(repaired_df) == to_multiset(
        (seq, "A_CEO", text, model.decode(payload)[1])
        for seq, payload in enumerate(payloads)
    )


def test_size_limit_counts_bytes_and_is_inclusive(spark, tmp_path):
    records = [("é", b"ab"), ("é", b"abc"), (None, None)]
    feed_df = make_dataframe(spark, "record_key string, payload binary", records)
    assert to_multiset(
        forward_within_limit(feed_df, f"{tmp_path}/sink", max_bytes=4)
    ) == to_multiset(
        [
            ("é", b"ab", 4, "accepted"),
            ("é", b"abc", 5, "rejected"),
            (None, None, 0, "accepted"),
        ]
    )


def test_export_writes_compact_json_with_all_fields(spark, awkward_dir):
    postings = read_rows(awkward_dir, "postings")
    expected = [(row["seq"], model.key_of(row), model.encode(row)) for row in postings]
    assert to_multiset(json_export(spark, awkward_dir)) == to_multiset(expected)


def test_field_drift_counts_names_and_types(spark, awkward_dir):
    counts = Counter()
    for record in read_rows(awkward_dir, "posting_feed"):
        if model.decode(record["payload"])[1] in (None, "unknown_field", "bad_value"):
            for name, value in model.parse(record["payload"]).items():
                counts[record["produced_at"].date(), name, JSON_TYPES[type(value)]] += 1
    first_seen = {
        (name, json_type): date
        for date, name, json_type in sorted(counts, reverse=True)
    }
    expected = [
        (
            date,
            name,
            json_type,
            record_count,
            name in model.FIELDS,
            first_seen[name, json_type],
        )
        for (date, name, json_type), record_count in counts.items()
    ]
    assert to_multiset(feed_field_drift(spark, awkward_dir)) == to_multiset(expected)
