"""Test helpers for building tables, comparing results and recording service calls."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from askonce.expected_sql import load_expected_sql
from askonce.schemas import TABLE_SCHEMAS
from askonce.service.client import Client, Service
from askonce.service.standins import KeyLengthStandIn
from tests.model import key_of

START = datetime(2025, 3, 8)


def posting(seq, company="A", title="CEO", seniority=0, **overrides):
    """Build a postings table row that is eligible for a service lookup by default."""
    return {
        "seq": seq,
        "produced_at": START + timedelta(seconds=seq),
        "company": company,
        "location": "Remote",
        "seniority": seniority,
        "scraped_on": 1_000 + seq,
        "title": title,
        "url": f"https://jobs.example/view/{seq}",
        "uuid": f"sender-{seq}",
        **overrides,
    }


def make_log_row(seq, key, level, **fields):
    """Build a cache log row. A level of None produces a tombstone (delete)."""
    value = None if level is None else {"seniority": level, **fields}
    return {"seq": seq, "written_at": START, "cache_key": key, "posting": value}


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named table's declared schema."""
    columns = (
        TABLE_SCHEMAS[name].replace("timestamp_ntz", "timestamp").replace(":", " ")
    )
    columns = columns.replace("array<struct<", "struct(").replace(">>", ")[]")
    columns = columns.replace("struct<", "struct(").replace(">", ")")
    with duckdb.connect() as conn:
        schema = pa.table(conn.sql(f"SELECT unnest(NULL::struct({columns}))")).schema
    return pa.Table.from_pylist(list(rows), schema)


def table(spark, name, rows):
    """Build a DataFrame from dicts using the named table's declared schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_dataframe(spark, schema, rows):
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    names = [column.split()[0] for column in schema.split(",")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, name):
    """Read a table as a list of dicts, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def run_expected_sql(job, data_dir):
    """Run the job's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(load_expected_sql()[job])
        return result.columns, result.fetchall()


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def read_cache_levels(cache):
    """Read a persisted cache into a key -> level dict."""
    return dict(cache.entries().select("cache_key", "seniority").collect())


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings_changed(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class RecordingClient(Client):
    """Client wrapper that logs each call to a file, since it runs in a separate process."""

    def __init__(self, folder, connect=KeyLengthStandIn):
        self._file = Path(folder, uuid.uuid4().hex).open("w", buffering=1)
        self._client = connect()

    def call(self, requests):
        print(json.dumps(requests), file=self._file)
        return self._client.call(requests)

    def close(self):
        self._file.close()


@dataclass(frozen=True)
class CallLog:
    """Service calls logged by all recording clients in a single test."""

    folder: Path

    def service(self, connect=KeyLengthStandIn, **service_options):
        return Service(
            partial(RecordingClient, self.folder, connect), **service_options
        )

    def settings(self):
        return {
            "client": "tests.support:RecordingClient",
            "options": {"folder": str(self.folder)},
        }

    def clients(self):
        return len(list(self.folder.iterdir()))

    def batches(self):
        files = sorted(self.folder.iterdir())
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    def keys(self):
        return Counter(key_of(request) for batch in self.batches() for request in batch)
