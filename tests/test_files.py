"""Tests for bucket files: line-by-line ingestion, enrichment on arrival, export and auditing.

All files, including their malformed lines, are synthetic test data.
"""

import gzip
import json
from datetime import timedelta

import pytest

from askonce.plans.records.files import DailyExport, build_daily_writer, file_manifest
from askonce.seniority import with_cache_key
from askonce.sources.bucket import Bucket
from askonce.streaming.bucket_files import (
    FileIngest,
    enrich_bucket_files,
    file_ingest,
    open_line_quarantine,
)
from tests import model
from tests.support import (
    START,
    to_multiset,
    posting,
    read_rows,
    settings_changed,
    table,
)


def numbered_lines(count):
    return "".join(f'{{"scraped_on":{line_no}}}\n' for line_no in range(1, count + 1))


def test_ingests_edge_case_files(spark, awkward_dir):
    postings = model.decode_file_postings(read_rows(awkward_dir, "bucket_files"))
    expected = [
        (row["file_path"], row["line_no"], *model.get_field_values(row))
        for row in postings
    ]
    assert to_multiset(file_ingest(spark, awkward_dir)) == to_multiset(expected)


def test_enriches_files_in_arrival_order_across_polls(spark, awkward_dir, calls):
    cache = {
        row["cache_key"]: row["seniority"]
        for row in read_rows(awkward_dir, "cache_snapshot")
    }
    expected = [
        (row.posting["file_path"], row.posting["line_no"], row.key, *row.fields())
        for row in model.enrich(
            model.decode_file_postings(read_rows(awkward_dir, "bucket_files")), cache
        )
        if row.level
    ]
    result_df = enrich_bucket_files(spark, awkward_dir, calls.service(), deliveries=3)
    assert to_multiset(result_df) == to_multiset(expected)
    assert all(count == 1 for key, count in calls.keys().items() if model.stand_in(key))


def test_restart_ingests_only_new_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    bucket_dir = tmp_path / "in box+"
    (bucket_dir / "day=1").mkdir(parents=True)
    bucket = Bucket(spark, str(bucket_dir))
    job_path = f"{tmp_path}/job"
    (bucket_dir / "day=1" / "a é+%.jsonl").write_text(
        '{"scraped_on":1}\nbroken\n{"scraped_on":3}'
    )
    FileIngest(spark, job_path).start(bucket, poll=None).awaitTermination()
    (bucket_dir / "b.jsonl.gz").write_bytes(gzip.compress(numbered_lines(1).encode()))
    job = FileIngest(spark, job_path)
    job.start(bucket, poll=None).awaitTermination()
    assert to_multiset(
        job.output.read().select("file_path", "line_no", "scraped_on")
    ) == to_multiset(
        [("day=1/a é+%.jsonl", 1, 1), ("day=1/a é+%.jsonl", 3, 3), ("b.jsonl.gz", 1, 1)]
    )
    quarantined_df = open_line_quarantine(spark, job_path).read()
    assert to_multiset(quarantined_df) == to_multiset(
        [("day=1/a é+%.jsonl", 2, b"broken", "malformed")]
    )


def test_running_job_ingests_file_split_across_partitions(spark, tmp_path):
    job = FileIngest(spark, f"{tmp_path}/job")
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        query = job.start(Bucket(spark, f"{tmp_path}/bucket"), poll="100 milliseconds")
        try:
            (tmp_path / "upload").write_text(numbered_lines(2000))
            (tmp_path / "upload").rename(tmp_path / "bucket" / "large.jsonl")
            query.processAllAvailable()
        finally:
            query.stop()
    lines_df = job.output.read().select("line_no", "scraped_on")
    assert to_multiset(lines_df) == to_multiset(
        (line_no, line_no) for line_no in range(1, 2001)
    )


def test_export_overwrites_only_date_partitions_in_input(spark, tmp_path):
    next_day = START + timedelta(days=1)
    export = DailyExport(spark, str(tmp_path))
    for postings in (
        [posting(1, location=None), posting(2, produced_at=next_day)],
        [posting(3, produced_at=next_day)],
    ):
        export.write(with_cache_key(table(spark, "postings", postings)))
    assert to_multiset(export.read().select("export_date", "seq")) == to_multiset(
        [(START.date(), 1), (next_day.date(), 3)]
    )
    assert sorted(row.seq for row in spark.read.json(str(tmp_path)).collect()) == [1, 3]
    (file,) = (tmp_path / f"export_date={START.date()}").glob("*.json")
    assert json.loads(file.read_text())["location"] is None


def test_replacing_partitions_from_earlier_run_requires_explicit_overwrite(
    spark, tmp_path
):
    def make_posting_df(seq, day_offset):
        return with_cache_key(
            table(
                spark,
                "postings",
                [posting(seq, produced_at=START + timedelta(day_offset))],
            )
        )

    DailyExport(spark, str(tmp_path)).write(make_posting_df(1, 0))
    later_run = DailyExport(spark, str(tmp_path))
    later_run.write(make_posting_df(2, 1))
    with pytest.raises(FileExistsError, match=str(START.date())):
        later_run.write(make_posting_df(3, 0))
    build_daily_writer(make_posting_df(4, 0)).mode("overwrite").save(str(tmp_path))
    assert to_multiset(later_run.read().select("seq")) == to_multiset([(2,), (4,)])


def test_hidden_files_skipped_by_spark_are_reported_once(spark, tmp_path):
    bucket_dir = tmp_path / "bucket"
    (bucket_dir / "day=1").mkdir(parents=True)
    for name in ("a.jsonl", "_b.jsonl", "day=1/.c.jsonl", "_SUCCESS"):
        (bucket_dir / name).write_text(numbered_lines(1))
    job = FileIngest(spark, f"{tmp_path}/job")
    job.start(Bucket(spark, str(bucket_dir)), poll=None).awaitTermination()
    assert to_multiset(job.output.read().select("file_path")) == to_multiset(
        [("a.jsonl",)]
    )
    assert to_multiset(
        open_line_quarantine(spark, f"{tmp_path}/job").read()
    ) == to_multiset(
        (name, None, None, "hidden_name") for name in ("_b.jsonl", "day=1/.c.jsonl")
    )


def test_manifest(spark, awkward_dir, no_broadcast):
    file_rows = read_rows(awkward_dir, "bucket_files")
    files = sorted(
        {(file["landed_at"], file["file_path"], file["body"]) for file in file_rows}
    )
    first_path_by_body, expected = {}, []
    for _, path, body in files:
        lines = [
            line for source, _, line in model.file_lines(file_rows) if source == path
        ]
        valid_count = sum(model.decode(line)[1] is None for line in lines)
        expected.append(
            (
                path,
                len(body.encode()),
                len(lines),
                valid_count,
                first_path_by_body.get(body),
            )
        )
        if body:
            first_path_by_body.setdefault(body, path)
    assert to_multiset(file_manifest(spark, awkward_dir)) == to_multiset(expected)
