"""Test that jobs streaming postings and the cache log are unaffected by micro-batch boundaries."""

import os

import pyarrow.parquet as pq
import pytest

from askonce.schemas import TABLE_SCHEMAS
from askonce.seniority import STAND_IN_SERVICE, open_cache
from askonce.sources import topics
from askonce.sources.replay import replay_tables
from askonce.streaming.in_step import StreamAligner
from askonce.streaming.live_cache import LIVE_TABLES, LiveEnrichment
from askonce.streaming.parking import PendingPostingBuffer
from tests.support import (
    make_arrow_table,
    to_multiset,
    run_expected_sql,
    make_log_row,
    posting,
    read_rows,
)


def stream_parts_as_batches(spark, base_dir, table_name, batches):
    """Write each batch to a Parquet file and return a stream that reads one file per trigger."""
    (base_dir / table_name).mkdir(parents=True)
    for batch_no, rows in enumerate(batches, start=1):
        pq.write_table(
            make_arrow_table(table_name, rows),
            file := base_dir / table_name / f"{batch_no}.parquet",
        )
        os.utime(file, (batch_no, batch_no))
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", 1
    )
    return reader.parquet(str(base_dir / table_name))


@pytest.mark.parametrize("name", ["live 1 3", "live 3 1", "parking 1 3", "parking 3 2"])
def test_output_matches_sql_when_either_stream_lags(
    side_by_side, awkward_dir, tmp_path, name
):
    def check(spark, name):
        job_name, *file_counts = name.split()
        base_dir = tmp_path / name.replace(" ", "-")
        streams = []
        for table_name, file_count in zip(LIVE_TABLES, file_counts):
            rows = read_rows(awkward_dir, table_name)
            batch_size = len(rows) // int(file_count) + 1
            batches = [
                rows[start : start + batch_size]
                for start in range(0, len(rows), batch_size)
            ]
            streams.append(
                stream_parts_as_batches(spark, base_dir, table_name, batches)
            )
        if job_name == "live":
            live_job = LiveEnrichment(
                open_cache(spark, f"{base_dir}/cache"), STAND_IN_SERVICE, str(base_dir)
            )
            live_job.start(*streams)
            columns, expected = run_expected_sql("enrich_live_cache", awkward_dir)
            assert to_multiset(
                live_job.output.enriched().select(columns)
            ) == to_multiset(expected)
        else:
            buffer = PendingPostingBuffer(spark, str(base_dir))
            buffer.start(*streams)
            assert to_multiset(buffer.history()) == to_multiset(
                run_expected_sql("stream_park_and_release", awkward_dir)[1]
            )

    side_by_side(check)


def test_interrupted_flush_is_retried_with_same_label(spark, tmp_path):
    def process_batch(postings, log, label):
        seen_batches.append(
            (label, [row.seq for row in postings.collect() + log.collect()])
        )
        if len(seen_batches) == 2:
            raise OSError("power cut")

    seen_batches = []
    table_rows = [[posting(3)], [make_log_row(1, "a", 2), make_log_row(10, "a", 5)]]
    streams = [
        stream_parts_as_batches(spark, tmp_path, name, [rows])
        for name, rows in zip(LIVE_TABLES, table_rows)
    ]
    aligner = StreamAligner(
        spark,
        str(tmp_path),
        [TABLE_SCHEMAS[name] for name in LIVE_TABLES],
        process_batch,
    )
    with pytest.raises(OSError):
        aligner.start(streams)
    for _ in range(2):
        aligner.start(streams)
    assert [seqs for _, seqs in seen_batches] == [[3, 1], [10], [10]]
    assert seen_batches[1] == seen_batches[2]


def test_replays_large_archive_in_ordered_bounded_batches(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 4096)
    expected = [row["seq"] for row in read_rows(small_dir, "postings")]
    row_counts = []
    for (input_dir,) in replay_tables(spark, small_dir, "postings"):
        replayed_seqs = sorted(
            row.seq for row in spark.read.parquet(input_dir).select("seq").collect()
        )
        assert replayed_seqs == expected[: len(replayed_seqs)]
        row_counts.append(len(replayed_seqs))
    assert (
        len(row_counts) > 2
        and row_counts[0] < len(expected) / 2
        and row_counts[-1] == len(expected)
    )
