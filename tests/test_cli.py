"""Tests for the CLI and settings file."""

import json
import logging

import pytest

from askonce.catalog import jobs
from askonce.cli import main
from askonce.seniority import open_cache
from askonce.settings import build_service_from_settings, load_settings
from askonce.streaming.feed import open_feed_enrichment
from tests import model
from tests.support import posting, settings_changed, write_tables


@pytest.fixture(autouse=True)
def usual_log_level():
    yield
    logging.getLogger("askonce").setLevel(logging.NOTSET)


@pytest.fixture
def command(spark, tmp_path, calls):
    (tmp_path / "job.toml").write_text(f"""
        stores.root = "{tmp_path}/stores"
        postings.options.path = "{tmp_path}/posting_feed*"
        service.client = "tests.support:RecordingClient"
        service.options.folder = "{calls.folder}"
        stream.poll = ""
    """)
    with settings_changed(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield lambda args: main(["--settings", f"{tmp_path}/job.toml", *args.split()])


def test_backfill_bucket_and_stream_share_one_cache(
    spark, command, tmp_path, calls, caplog
):
    record = {"seq": 1, "payload": model.encode(posting(1)).encode()}
    write_tables(tmp_path, postings=[posting(1)], posting_feed=[record])
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "new.jsonl").write_bytes(record["payload"])
    cache_arg = f"--cache {tmp_path}/stores/cache"
    command(
        f"backfill --input {tmp_path}/postings.parquet {cache_arg} --output {tmp_path}/a --name a"
    )
    command(f"watch --input {tmp_path}/bucket {cache_arg} --output {tmp_path}/files")
    command("stream")
    command(f"compact {cache_arg}")
    assert calls.keys() == {"A_CEO": 1}
    assert "Batch a asked for 1 keys, of which 0 failed" in caplog.messages
    output_json = "".join(
        file.read_text() for file in (tmp_path / "files").rglob("part-*.json")
    )
    assert json.loads(output_json)["seniority"] == 6
    feed = open_feed_enrichment(spark, load_settings(f"{tmp_path}/job.toml"))
    assert [row.seniority for row in feed.enriched_postings().collect()] == [6]
    assert len(open_cache(spark, f"{tmp_path}/stores/cache").log.pieces()) == 1


def test_run_writes_job_output(spark, command, tmp_path):
    write_tables(tmp_path, postings=[posting(7)])
    command(f"run url_request_id {tmp_path} --output {tmp_path}/ids")
    assert spark.read.parquet(f"{tmp_path}/ids").first() == (7, "7")


def test_catalog_describes_every_job(capsys):
    main(["catalog"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_missing_settings_use_defaults():
    service = build_service_from_settings(load_settings(service={"rate_limit": 50}))
    assert (service.rate_limit, service.batch_size, service.workers) == (50, 100, None)


def test_unsupported_client_options_fail_fast():
    with pytest.raises(TypeError, match="host"):
        build_service_from_settings(
            load_settings(service={"options": {"host": "seniority.example"}})
        )


@pytest.mark.parametrize(
    "text", ["[servise]", "service.rate = 1", 'service.workers = "8"', "["]
)
def test_invalid_settings_exit_with_error(tmp_path, capsys, text):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["--settings", f"{tmp_path}/job.toml", "stream"])
    assert "cannot use the settings" in capsys.readouterr().err
