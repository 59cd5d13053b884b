"""Helpers for building small synthetic test corpora and comparing results."""

import random

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size hash bucket shard position epoch target before length piece start offset spans"
    " runs n_runs keep_id kept twins component_id scores count"
).split()


def documents(spark, rows, clashing=False):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    df = spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)
    extra_columns = (
        [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS] if clashing else []
    )
    return df.selectExpr("*", *extra_columns)


def make_unique_words(seed, count):
    """Generate a list of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def read_table_tuples(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[table[column].to_pylist() for column in columns]))


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows):
    """Return rows as tuples sorted field by field, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(df, query, data_dir, table_name):
    """Assert that ``df`` has the same columns and rows as DuckDB's result for ``query``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert collect_sorted_rows(df) == in_order(expected.fetchall())
