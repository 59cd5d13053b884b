"""Tests for the persisted state and idempotency of maintenance jobs."""

from datetime import timedelta

from askonce.plans.cache.maintenance import (
    CacheTable,
    evict_idle,
    merge_log,
    migrate_keys,
    refresh_stale,
    repair_overwrites,
)
from askonce.plans.enrichment.backfill import Backfill
from askonce.plans.enrichment.daily import run_daily
from askonce.plans.market.adverts import AdvertTable
from askonce.plans.records.repair import repair_rejects
from askonce.seniority import (
    create_cache_from_log,
    create_cache_from_snapshot,
    get_current_entries,
    open_cache,
)
from tests.support import (
    START,
    to_multiset,
    make_dataframe,
    read_cache_levels,
    make_log_row,
    posting,
    table,
)


def snapshot(spark, ages_in_days):
    rows = [
        {"cache_key": key, "seniority": 2, "written_at": START - timedelta(days=age)}
        for key, age in ages_in_days.items()
    ]
    return table(spark, "cache_snapshot", rows)


def test_rebuild_overwrites_table_and_records_log_position(spark, tmp_path):
    cache_table = CacheTable(spark, str(tmp_path))
    assert cache_table.covered_position() is None
    cache_table.rebuild(table(spark, "cache_log", [make_log_row(-3, "gone", 1)]))
    assert cache_table.covered_position() == -3
    cache_table.rebuild(
        table(
            spark,
            "cache_log",
            [make_log_row(4, "kept", 0), make_log_row(9, "other", None)],
        )
    )
    assert to_multiset(
        cache_table.read().select("cache_key", "seq", "seniority")
    ) == to_multiset([("kept", 4, 0)])
    assert cache_table.covered_position() == 9


def test_merge_log_is_idempotent(spark, tmp_path):
    cache = create_cache_from_snapshot(
        snapshot(spark, {"same": 1, "new": 1, "gone": 1}), str(tmp_path)
    )
    log_rows = [
        make_log_row(1, "new", 5),
        make_log_row(2, "gone", None),
        make_log_row(3, "added", 0),
    ]
    merge_results = [
        merge_log(cache, table(spark, "cache_log", log_rows)) for _ in range(2)
    ]
    first, second = (
        dict(df.select("cache_key", "action").collect()) for df in merge_results
    )
    assert first == {
        "same": "unchanged",
        "new": "update",
        "gone": "delete",
        "added": "insert",
    }
    assert set(second.values()) == {"unchanged"}
    assert read_cache_levels(cache) == {"same": 2, "new": 5, "added": 0}


def test_repair_overwrites_appends_to_log_without_restoring_deleted_entries(
    spark, tmp_path
):
    writes = [("hurt", 3), ("hurt", 0), ("reset", 4), ("reset", None), ("reset", 0)]
    log_df = table(
        spark,
        "cache_log",
        [make_log_row(seq, *write) for seq, write in enumerate(writes)],
    )
    cache = create_cache_from_log(log_df, str(tmp_path))
    for _ in range(2):
        repair_overwrites(log_df, cache)
    assert read_cache_levels(cache) == {"hurt": 3, "reset": 0}
    assert to_multiset(
        cache.log.history().filter("seq > 4").select("cache_key")
    ) == to_multiset([("hurt",)])


def test_refresh_requests_only_stale_active_keys_and_tolerates_failures(
    spark, tmp_path, calls
):
    failing_title = "x" * 11
    ages = {
        "A_new": 0,
        "A_CFO": 30,
        "A_CEO": 31,
        "A_unused": 31,
        f"A_{failing_title}": 31,
    }
    cache = create_cache_from_snapshot(snapshot(spark, ages), str(tmp_path))
    titles = ["new", "CFO", "CEO", "CEO", failing_title]
    postings_df = table(
        spark, "postings", [posting(n, title=title) for n, title in enumerate(titles)]
    )
    refresh_stale(cache, postings_df, calls.service())
    assert calls.keys() == {"A_CEO": 1, f"A_{failing_title}": 1}
    assert read_cache_levels(cache) == dict.fromkeys(ages, 2) | {"A_CEO": 6}


def test_eviction_retains_recent_or_active_entries(spark, tmp_path):
    ages = {"A_CEO": 50, "A_new": 1, "A_idle": 15}
    cache = create_cache_from_snapshot(snapshot(spark, ages), str(tmp_path))
    assert evict_idle(cache, table(spark, "postings", [])).isEmpty()
    evict_idle(cache, table(spark, "postings", [posting(1)]))
    assert read_cache_levels(cache) == {"A_CEO": 2, "A_new": 2}


def test_eviction_compacts_table_and_tolerates_clock_skew(spark, tmp_path):
    cache = create_cache_from_snapshot(
        snapshot(spark, {"A_CEO": 50, "A_idle": 15}), str(tmp_path)
    )
    future_posting = posting(3, title="CFO", produced_at=START + timedelta(days=365))
    postings_df = table(spark, "postings", [posting(1), posting(2), future_posting])
    evict_idle(cache, postings_df)
    assert to_multiset(cache.log.read().select("cache_key")) == to_multiset(
        [("A_CEO",)]
    )
    evict_idle(cache, postings_df, as_of=(START + timedelta(days=15)).date())
    assert cache.log.read().isEmpty()


def test_backfill_hits_rebuilt_and_migrated_caches(spark, tmp_path, calls):
    log_df = table(spark, "cache_log", [make_log_row(1, "A_CEO", 2)])
    CacheTable(spark, f"{tmp_path}/rebuilt").rebuild(log_df)
    migrate_keys(get_current_entries(log_df), open_cache(spark, f"{tmp_path}/migrated"))
    for name, title in [("rebuilt", "CEO"), ("migrated", "Ceo ")]:
        cache = open_cache(spark, f"{tmp_path}/{name}")
        backfill = Backfill(
            cache, calls.service(), f"{tmp_path}/output", name == "migrated"
        )
        backfill.run(table(spark, "postings", [posting(1, title=title)]), name)
    assert to_multiset(backfill.output.enriched().select("seniority", "outcome")) == {
        (2, "hit"): 2
    }


def test_repair_rejects_decodes_latin_1_and_skips_mixed_encodings(spark):
    # Both malformed payloads are synthetic.
    text = '{"company": "Müller", "title": "CEO", "location": "?"}'
    payloads = [text.encode("latin-1"), text.encode().replace(b"?", b"\xff")]
    rejects = [(seq, payload, "not_utf8") for seq, payload in enumerate(payloads)]
    repaired_df = repair_rejects(
        make_dataframe(spark, "seq bigint, payload binary, reason string", rejects)
    )
    assert to_multiset(repaired_df.select("seq", "record_key")) == to_multiset(
        [(0, "Müller_CEO")]
    )


def test_run_daily_reads_external_cache_writes_between_runs(spark, tmp_path, calls):
    def get_service_for_date(date):
        if date == START.date():
            cache.write("outside", table(spark, "cache_log", changes), source="log")
        return calls.service()

    changes = [make_log_row(1, "A_CFO", 3), make_log_row(2, "A_COO", None)]
    cache = create_cache_from_snapshot(snapshot(spark, {"A_COO": 1}), str(tmp_path))
    next_day_postings = [
        posting(90_000 + n, title=title)
        for n, title in enumerate(["CEO", "CFO", "COO"])
    ]
    run_daily(
        table(spark, "postings", [posting(1), *next_day_postings]),
        cache,
        get_service_for_date,
    )
    assert calls.keys() == {"A_CEO": 1, "A_COO": 1}


def test_advert_upsert_keeps_latest_values_after_late_or_replayed_batches(
    spark, tmp_path
):
    adverts = AdvertTable(spark, str(tmp_path))
    latest_posting = posting(5, seniority=3, url="u", location=None)
    late_arrival = posting(9, seniority=1, url="u", produced_at=START)
    for batch_name, row in [
        ("monday", latest_posting),
        ("tuesday", late_arrival),
        ("monday", latest_posting),
    ]:
        adverts.upsert(batch_name, table(spark, "postings", [row]))
    assert to_multiset(adverts.read()) == to_multiset(
        [("u", 5, "A", "CEO", None, 3, START, latest_posting["produced_at"], 2)]
    )
