"""Tests that writes to durable tables are idempotent and atomic."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from askonce import Journal
from askonce.operators import narrow
from askonce.seniority import open_cache
from askonce.sources import journal
from askonce.sources.folders import list_names
from askonce.sources.pending import PendingTable
from askonce.sources.workspace import materialize, scratch, shared_folder
from tests.support import (
    make_dataframe,
    read_cache_levels,
    make_log_row,
    get_physical_plan,
    table,
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_journal_append_is_idempotent_per_label(spark, tmp_path):
    id_journal = Journal(spark, f"{tmp_path}/a b,c", "id bigint")
    assert ids(id_journal.read()) == []
    id_journal.append("2025/03.1 é", spark.range(2))
    assert ids(id_journal.append("2025/03.1 é", spark.range(50))) == [0, 1]
    id_journal.append("next", spark.range(2, 3))
    assert ids(Journal(spark, id_journal.path, "id bigint").read()) == [0, 1, 2]


def test_write_without_commit_marker_is_not_visible(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise OSError("stopped before the marker")

    id_journal = Journal(spark, str(tmp_path), "id bigint")
    id_journal.append("first", spark.range(1))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(journal, "create_marker", crash)
        id_journal.replace("second", spark.range(5, 9))
    assert ids(id_journal.read()) == [0]
    id_journal.replace("second", spark.range(5, 7))
    assert ids(id_journal.read()) == [5, 6]


def test_replace_preserves_existing_reader_snapshot(spark, tmp_path):
    id_journal = Journal(spark, str(tmp_path), "id bigint")
    id_journal.append("old", spark.range(2))
    snapshot_df = id_journal.read()
    id_journal.replace("new", spark.range(7, 8))
    assert (ids(snapshot_df), ids(id_journal.read()), ids(id_journal.history())) == (
        [0, 1],
        [7],
        [0, 1],
    )


def test_commits_are_found_across_marker_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "_PAGE", 2)
    writer, reader = (Journal(spark, str(tmp_path), "id bigint") for _ in range(2))
    for i in range(5):
        writer.append(str(i), spark.range(i, i + 1))
        assert [commit.position for commit in reader.commits()] == list(range(i + 1))
    assert reader.holds("0")
    assert ids(reader.read()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("compact_after", [1, 24])
def test_latest_cache_record_wins_with_or_without_compaction(
    spark, tmp_path, compact_after
):
    cache = open_cache(spark, str(tmp_path), compact_after)
    keys = ["updated", "failed", "deleted", "back", None]
    writes = [
        [make_log_row(9, key, 3) for key in keys],
        [make_log_row(1, key, level) for key, level in zip(keys, [5, 0, None, None])],
        [
            make_log_row(2, "back", 4),
            make_log_row(1, "back", 7),
            make_log_row(3, "Back", 1),
        ],
    ]
    for i, rows in enumerate(writes):
        cache.write(str(i), table(spark, "cache_log", rows), source="test")
    assert read_cache_levels(cache) == {"updated": 5, "failed": 0, "back": 4, "Back": 1}
    assert cache.entries(before="1").filter("seniority = 3").count() == 4
    assert cache.log.history().count() == 11


def test_concurrent_write_committed_during_compaction_is_preserved(
    spark, tmp_path, monkeypatch
):
    compactor, writer = (open_cache(spark, str(tmp_path)) for _ in range(2))
    compactor.write(
        "old",
        table(spark, "cache_log", [make_log_row(9, "a", 1), make_log_row(9, "b", 1)]),
    )
    original_create_marker = journal.create_marker

    def inject_concurrent_write(session, path):
        if "compaction" in path:
            writer.write("new", table(spark, "cache_log", [make_log_row(1, "a", 2)]))
        original_create_marker(session, path)

    monkeypatch.setattr(journal, "create_marker", inject_concurrent_write)
    compactor.compact()
    assert read_cache_levels(writer) == {"a": 2, "b": 1}


def test_late_commit_at_compacted_position_is_preserved(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (open_cache(spark, str(tmp_path)) for _ in range(2))
    original_create_marker = journal.create_marker

    def inject_write_and_compaction(session, path):
        if path.endswith(".slow"):
            fast_writer.write(
                "fast", table(spark, "cache_log", [make_log_row(1, "b", 2)])
            )
            fast_writer.compact()
        original_create_marker(session, path)

    monkeypatch.setattr(journal, "create_marker", inject_write_and_compaction)
    slow_writer.write("slow", table(spark, "cache_log", [make_log_row(1, "a", 1)]))
    assert [commit.position for commit in slow_writer.log.commits()] == [0, 0]
    assert read_cache_levels(fast_writer) == {"a": 1, "b": 2}
    fast_writer.compact()
    assert len(slow_writer.log.pieces()) == 1 and read_cache_levels(slow_writer) == {
        "a": 1,
        "b": 2,
    }


def test_cache_compacts_only_after_growth_and_deletes_superseded_snapshots(
    spark, tmp_path, monkeypatch
):
    def write_and_count_snapshots(label, keys):
        cache.write(
            label, table(spark, "cache_log", [make_log_row(1, key, 1) for key in keys])
        )
        return len(list(tmp_path.glob("_summaries/*")))

    monkeypatch.setattr(journal, "KEEP_SUPERSEDED_SECONDS", 0)
    cache = open_cache(spark, str(tmp_path), compact_after=1)
    assert [
        write_and_count_snapshots(*args)
        for args in [("1", "abcd"), ("2", ""), ("3", "e")]
    ] == [0, 0, 0]
    assert [write_and_count_snapshots(label, "abcdefgh") for label in "4567"] == [
        1,
        2,
        2,
        2,
    ]
    assert cache.entries(before="5").count() == len(read_cache_levels(cache)) == 8


def test_small_writes_are_merged_and_preserve_commit_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "_BUNDLE_PIECES", 2)
    cache = open_cache(spark, f"{tmp_path}/cache")
    output = Journal(spark, f"{tmp_path}/output", "id bigint, odd int", "json", ["odd"])
    for i in range(1, 7):
        cache.write(str(i), table(spark, "cache_log", [make_log_row(-i, "a", i)]))
        output.append(str(i), make_dataframe(spark, "id bigint, odd int", [(i, i % 2)]))
    assert [segment.writes for segment in output.pieces()] == [1, 4, 1]
    assert ids(output.read().filter("odd = 1")) == [1, 3, 5]
    assert ids(spark.read.json(output.path)) == [1, 2, 3, 4, 5, 6]
    assert [cache.entries(before=label).first().seniority for label in "467"] == [
        3,
        5,
        6,
    ]


def test_cache_read_prunes_columns_and_avoids_shuffle_after_compaction(spark, tmp_path):
    cache = open_cache(spark, str(tmp_path))
    cache.write("log", table(spark, "cache_log", [make_log_row(1, "a", 2)]))
    plan = get_physical_plan(cache.entries("seniority"))
    assert "seniority" in plan and "location" not in plan
    cache.compact()
    assert "Exchange" not in get_physical_plan(cache.entries("seniority"))


@pytest.mark.usefixtures("no_broadcast")
def test_keys_are_broadcast_only_up_to_the_limit(spark, monkeypatch):
    df = spark.range(1000)
    keys_df = spark.range(10, 13)
    assert ids(narrow.prefilter_by_keys(df, keys_df)) == [10, 11, 12]
    monkeypatch.setattr(narrow, "MAX_BROADCAST_HASHES", 2)
    assert "Broadcast" not in get_physical_plan(narrow.prefilter_by_keys(df, keys_df))


def test_pending_rows_are_retained_until_cleared(spark, tmp_path):
    pending = PendingTable(spark, str(tmp_path), "id bigint", key="id", spread_by="id")
    pending.update(
        "1", spark.range(4), cleared=make_dataframe(spark, "id bigint", [(1,)])
    )
    pending.update(
        "2",
        spark.range(4, 6),
        cleared=make_dataframe(spark, "id bigint", [(0,), (5,), (9,)]),
    )
    assert ids(pending.read()) == [2, 3, 4]
    assert ids(pending.read(before="2")) == [0, 2, 3]


def test_pending_rows_are_filtered_before_merge(spark, tmp_path, no_broadcast):
    pending = PendingTable(
        spark, str(tmp_path), "id bigint, kind bigint", key="id", spread_by="id"
    )
    df = spark.range(1000).withColumn("kind", F.expr("id % 250"))
    pending.change("1", staying=df, leaving=df.limit(0))
    pending.change("2", staying=df.limit(0), leaving=df.filter("id IN (7, 8)"))
    keys_df = make_dataframe(spark, "kind bigint", [(7,)])
    assert ids(pending.matching(keys_df)) == [257, 507, 757]
    assert ids(pending.matching(keys_df, before="2")) == [7, 257, 507, 757]
    plan = get_physical_plan(pending.matching(keys_df))
    assert plan.index("LeftAnti") < plan.index("LeftSemi")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        folder = temp_df.inputFiles()[0].rpartition("/")[0]
        assert ids(temp_df) == [0, 1, 2] and list_names(spark, folder)
    assert not list_names(spark, folder)


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).withColumn("twice", F.expr("2 * id")))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert "Range" not in get_physical_plan(materialized_df)


def test_cluster_without_checkpoint_dir_raises_value_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
