"""Tests for the streaming job's output, rejected records, call counts and crash recovery."""

import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from askonce.seniority import open_cache
from askonce.service.standins import KeyLengthStandIn
from askonce.settings import load_settings
from askonce.sources import journal, topics
from askonce.sources.replay import replay
from askonce.sources.topics import build_feed_options, from_kafka, to_kafka
from askonce.streaming.cache_feeds import cache_prewarm
from askonce.streaming.feed import (
    enrich_feed_stream,
    open_feed_enrichment,
    start_feed_enrichment,
)
from askonce.streaming.replicas import (
    ReplicaGroup,
    cache_topic_handover,
    enrich_concurrent_replicas,
)
from askonce.streaming.runner import await_all
from tests import model
from tests.support import (
    START,
    make_arrow_table,
    to_multiset,
    make_dataframe,
    read_cache_levels,
    posting,
    read_rows,
    write_tables,
)


class FeedJobHarness:
    """Harness that runs the feed job with two directories in place of Kafka topics."""

    def __init__(self, spark, folder, calls, **output):
        self.spark, self.folder = spark, folder
        for topic in ("postings", "cache_feed"):
            (folder / topic).mkdir()
        self.settings = load_settings(
            stores={"root": f"{folder}/stores", "rebuild_cache_on_start": True},
            postings={"options": {"path": f"{folder}/postings"}},
            cache_feed={
                "format": "parquet",
                "options": {"path": f"{folder}/cache_feed"},
            },
            output=output,
            service=calls.settings(),
            stream={"poll": ""},
        )

    def send(self, seq, payload, topic="postings", key=None):
        payload = (
            model.encode(payload).encode() if isinstance(payload, dict) else payload
        )
        record = {
            "seq": seq,
            "produced_at": START,
            "record_key": key,
            "payload": payload,
        }
        pq.write_table(
            make_arrow_table("posting_feed", [record]), self.folder / "upload"
        )
        (self.folder / "upload").rename(self.folder / topic / f"{seq}.parquet")

    def run(self):
        start_feed_enrichment(self.spark, self.settings).awaitTermination()
        return open_feed_enrichment(self.spark, self.settings)


class WaitsForAnother(KeyLengthStandIn):
    """Client that blocks until a second call has started, returning no responses on timeout."""

    def __init__(self, folder):
        self.folder = Path(folder)

    def call(self, requests):
        (self.folder / uuid.uuid4().hex).touch()
        deadline = time.monotonic() + 60
        while len(list(self.folder.iterdir())) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        return super().call(requests) if time.monotonic() < deadline else []


def run_reference_enrichment(data_dir):
    prewarmed = model.prewarm({}, read_rows(data_dir, "cache_feed"))
    cache = {key: level for key, (level, _) in prewarmed.items()}
    return model.enrich(
        model.decode_feed_postings(read_rows(data_dir, "posting_feed")), cache
    )


@pytest.mark.parametrize(
    ("folder", "deliveries"), [("awkward_dir", 3), ("medium_dir", 1)]
)
def test_output_matches_reference_enrichment(spark, request, folder, deliveries):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (row.posting["seq"], row.key, *row.fields())
        for row in run_reference_enrichment(data_dir)
        if row.level
        and len(
            (row.key + model.encode(dict(zip(model.FIELDS, row.fields())))).encode()
        )
        <= 2**20
    ]
    assert to_multiset(enrich_feed_stream(spark, data_dir, deliveries)) == to_multiset(
        expected
    )


def test_prewarm_applies_upserts_and_deletes_across_restarts(spark, awkward_dir):
    snapshot = read_rows(awkward_dir, "cache_snapshot")
    cache = {row["cache_key"]: (row["seniority"], None) for row in snapshot}
    model.prewarm(cache, read_rows(awkward_dir, "cache_feed"))
    expected = [(key, *entry) for key, entry in cache.items()]
    assert to_multiset(cache_prewarm(spark, awkward_dir, deliveries=3)) == to_multiset(
        expected
    )


def test_every_record_is_written_or_rejected(spark, tmp_path, calls):
    harness = FeedJobHarness(spark, tmp_path, calls, max_record_bytes=300)
    failing_posting = posting(3, title="x" * 11)
    invalid_posting = posting(4, "B", url=None)
    payloads = [
        posting(0, location="far" * 100),
        posting(1),
        b"{",
        failing_posting,
        invalid_posting,
    ]
    for seq, payload in enumerate(payloads):
        harness.send(seq, payload)
    harness.send(0, posting(0, seniority=3), "cache_feed", key=None)
    job = harness.run()
    hit_payload = model.encode(posting(1, seniority=6, scraped_on=None, uuid=None))
    assert to_multiset(job.output()) == to_multiset(
        [(1, "A_CEO", hit_payload.encode())]
    )
    rejects = {row.reason: row for row in job.rejects().collect()}
    assert {reason: row.seq for reason, row in rejects.items()} == {
        "too_large": 0,
        "malformed": 2,
        "lookup_failed": 3,
        "bad_request": 4,
    }
    assert rejects["lookup_failed"].payload == model.encode(failing_posting).encode()
    assert to_multiset(job.cache_rejects.read().select("reason")) == to_multiset(
        [("no_key",)]
    )


def test_processes_backlog_in_bounded_batches_with_cache_feed_first(
    spark, tmp_path, calls, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    harness = FeedJobHarness(spark, tmp_path, calls)
    for seq, key in enumerate(["other", "A_CEO"]):
        harness.send(seq, posting(0, seniority=2), "cache_feed", key)
        harness.send(seq, posting(seq))
    job = harness.run()
    assert to_multiset(
        job.enriched_postings().select("seq", "seniority")
    ) == to_multiset([(0, 2), (1, 2)])
    assert len(job.records.commits()) == 2 and not calls.batches()


def test_polling_job_applies_cache_feed_updates(spark, tmp_path, calls):
    harness = FeedJobHarness(spark, tmp_path, calls)
    harness.settings["stream"]["poll"] = "100 milliseconds"
    query = start_feed_enrichment(spark, harness.settings)
    try:
        harness.send(1, posting(0, seniority=2), "cache_feed", "A_CEO")
        harness.send(1, posting(1))
        query.processAllAvailable()
    finally:
        query.stop()
    output_df = open_feed_enrichment(spark, harness.settings).enriched_postings()
    assert to_multiset(output_df.select("seniority")) == to_multiset([(2,)])


def test_stale_cache_records_do_not_override_deletes_or_lookup_results(
    spark, tmp_path, calls
):
    harness = FeedJobHarness(spark, tmp_path, calls)
    harness.send(10, posting(0, seniority=5), "cache_feed", "set")
    harness.send(11, None, "cache_feed", "deleted")
    harness.send(12, None, "cache_feed", "A_CEO")
    harness.send(1, posting(1))
    harness.run()
    for seq, key in enumerate(["set", "deleted", "A_CEO"], start=3):
        harness.send(seq, posting(0, seniority=1), "cache_feed", key)
    assert read_cache_levels(harness.run().cache) == {"set": 5, "A_CEO": 6}


def test_applies_external_cache_updates_and_deletes_between_batches(
    spark, tmp_path, calls
):
    harness = FeedJobHarness(spark, tmp_path, calls, keep_scrape_details=True)
    harness.send(1, posting(1))
    harness.run()
    for seq, cache_record in [(2, posting(0, "unrelated", seniority=2)), (3, None)]:
        harness.send(seq, cache_record, "cache_feed", key="A_CEO")
        harness.send(seq, posting(seq))
        job = harness.run()
    output_df = job.enriched_postings().select("seq", "seniority", "uuid")
    assert to_multiset(output_df) == to_multiset(
        [(1, 6, "sender-1"), (2, 2, "sender-2"), (3, 6, "sender-3")]
    )
    assert calls.keys() == {"A_CEO": 2}


@pytest.mark.parametrize(
    ("store", "marked", "requests"),
    [
        ("cache", False, 2),
        ("cache", True, 1),
        ("records", False, 1),
        ("records", True, 1),
    ],
)
def test_crash_before_or_after_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, calls, monkeypatch, store, marked, requests
):
    original_create_marker = journal.create_marker

    def fail_on_commit(session, path):
        should_fail = f"/{store}/_commits/" in path
        if marked or not should_fail:
            original_create_marker(session, path)
        if should_fail:
            raise OSError("power cut")

    harness = FeedJobHarness(spark, tmp_path, calls)
    for seq, input_level in enumerate([2, 0, 0]):
        harness.send(seq, posting(seq, seniority=input_level))
    with monkeypatch.context() as patched:
        patched.setattr(journal, "create_marker", fail_on_commit)
        with pytest.raises(StreamingQueryException, match="power cut"):
            harness.run()
    job = harness.run()
    output_df = job.enriched_postings().select("seq", "seniority", "uuid")
    assert to_multiset(output_df) == to_multiset(
        [(0, 2, "sender-0"), (1, 6, "sender-1"), (2, 6, None)]
    )
    assert job.cache.log.history().count() == 1
    assert calls.keys() == {"A_CEO": requests}


def test_replicas_look_up_shared_key_once_across_restarts(
    spark, awkward_dir, tmp_path, calls
):
    settings = load_settings(service=calls.settings(), stream={"poll": ""})
    replicas = ReplicaGroup(
        open_cache(spark, f"{tmp_path}/cache"), str(tmp_path), settings, count=3
    )
    for (feed,) in replay(spark, awkward_dir, "posting_feed", deliveries=2):
        await_all(replicas.start(feed))
    assert all(count == 1 for key, count in calls.keys().items() if model.stand_in(key))
    processed_seqs = [
        row.seq
        for replica in replicas.members
        for row in replica.records.read().collect()
    ]
    assert sorted(processed_seqs) == [
        row["seq"] for row in read_rows(awkward_dir, "posting_feed")
    ]


def test_replica_output_matches_single_stream(spark, awkward_dir):
    rows = enrich_concurrent_replicas(spark, awkward_dir).collect()
    assert {row.replica for row in rows} == {0, 1, 2}
    expected = [
        (row.posting["seq"], row.level)
        for row in run_reference_enrichment(awkward_dir)
        if row.level
    ]
    assert to_multiset((row.seq, row.seniority) for row in rows) == to_multiset(
        expected
    )


def test_replicas_call_concurrently_and_read_only_assigned_records(
    spark, tmp_path, calls
):
    payloads = [model.encode(posting(seq, f"Co {seq}")).encode() for seq in range(20)]
    write_tables(
        tmp_path,
        posting_feed=[
            {"seq": seq, "payload": payload} for seq, payload in enumerate(payloads)
        ],
    )
    service = calls.settings() | {
        "client": "tests.test_feed:WaitsForAnother",
        "workers": 1,
    }
    settings = load_settings(service=service, stream={"poll": ""})
    replicas = ReplicaGroup(
        open_cache(spark, f"{tmp_path}/cache"), str(tmp_path), settings, count=2
    )
    ((feed,),) = replay(spark, str(tmp_path), "posting_feed")
    _, *queries = replicas.start(feed)
    await_all(queries)
    assert replicas.enriched_postings().count() == 20
    assert (
        sum(batch.numInputRows for query in queries for batch in query.recentProgress)
        == 20
    )


def test_later_deployment_reuses_published_lookup_results(spark, awkward_dir, calls):
    prewarmed = model.prewarm({}, read_rows(awkward_dir, "cache_feed"))
    cache = {key: level for key, (level, _) in prewarmed.items()}
    expected = {}
    feed = model.decode_feed_postings(read_rows(awkward_dir, "posting_feed"))
    for deployment, postings in [(1, feed), (2, read_rows(awkward_dir, "postings"))]:
        for row in model.enrich(postings, cache):
            if row.outcome in ("lookup", "unresolved"):
                expected.setdefault((deployment, row.key), row.fields())
    result_df = cache_topic_handover(
        spark, awkward_dir, 2, deliveries=2, service=calls.settings()
    )
    assert to_multiset(result_df) == to_multiset(
        (*key, *fields) for key, fields in expected.items()
    )
    assert all(count == 1 for key, count in calls.keys().items() if model.stand_in(key))


def test_feed_options_default_to_earliest_offsets_and_bounded_batches(spark):
    options = build_feed_options(spark, "kafka", {"subscribe": "postings"})
    assert (
        options["startingOffsets"] == "earliest"
        and int(options["maxOffsetsPerTrigger"]) > 0
    )
    assert "startingOffsets" not in build_feed_options(
        spark, "kafka", {"startingoffsets": "latest"}
    )
    assert "maxBytesPerTrigger" not in build_feed_options(
        spark, "json", {"maxFilesPerTrigger": "1"}
    )


def test_kafka_record_conversion_round_trip(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    sent_at = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    partition_offsets = [(1, 0), (0, 1), (1, 1)]
    records_df = from_kafka(
        make_dataframe(
            spark, schema, [(b"k", b"{}", *pair, sent_at) for pair in partition_offsets]
        )
    )
    rows = records_df.collect()
    assert rows[0].seq < rows[1].seq < rows[2].seq
    assert rows[0][1:] == (sent_at.replace(tzinfo=None), 1, "k", b"{}")
    key, value, headers = to_kafka(records_df).first()
    assert (key, value, dict(headers)) == ("k", b"{}", {"seq": b"1"})
