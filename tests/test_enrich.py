"""Tests for batch enrichment: per-row results and, most importantly, service call counts."""

import os
import re
from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StringType

from askonce import Client, Service, enrich
from askonce.plans.enrichment.any_table import enrich_table
from askonce.plans.enrichment.backfill import Backfill
from askonce.seniority import (
    create_cache_from_log,
    with_cache_key,
    open_cache,
    build_seniority_enrichment,
)
from askonce.service.standins import CustomerTierStandIn
from askonce.sources.tables import read_tables
from tests import model
from tests.support import (
    to_multiset,
    make_dataframe,
    read_cache_levels,
    make_log_row,
    get_physical_plan,
    posting,
    read_rows,
    table,
)

LEVELS_BY_TITLE = {"Paralegal": 1, "Attorney": 3, "Lead Lawyer": 4, "CFO": 7, "CEO": 7}


class TitleLookupClient(Client):
    def call(self, requests):
        known_requests = [req for req in requests if req["title"] in LEVELS_BY_TITLE]
        return [
            {"uuid": req["uuid"], "seniority": LEVELS_BY_TITLE[req["title"]]}
            for req in known_requests
        ]


class MismatchedIdClient(Client):
    def call(self, requests):
        return [{"uuid": "another", "seniority": 1}]


class BuggyClient(Client):
    def call(self, requests):
        raise KeyError("not a service error")


class CrashOnceClient(TitleLookupClient):
    def __init__(self, crash_marker_path):
        self.grave = crash_marker_path

    def call(self, requests):
        if not self.grave.exists():
            self.grave.touch()
            os._exit(1)
        return super().call(requests)


def run(spark, postings, cache, service, label="run"):
    keyed_df = with_cache_key(table(spark, "postings", postings))
    enriched_df = enrich(keyed_df, build_seniority_enrichment(), cache, service, label)
    sorted_rows = sorted(
        enriched_df.select("seq", "outcome", "seniority", "matched").collect()
    )
    return [row[1:] for row in sorted_rows]


def test_enrichment_outcomes_and_cache_updates(spark, tmp_path, calls):
    log_rows = [make_log_row(1, "A_CEO", 6), make_log_row(2, "A_Paralegal", 0)]
    cache = create_cache_from_log(table(spark, "cache_log", log_rows), str(tmp_path))
    cases = [
        (("A", "CEO", 0), ("hit", 6, True)),
        (("A", "CEO", 2), ("hit", 6, True)),
        (("B", "Attorney", 0), ("lookup", 3, False)),
        (("B", "Attorney", 0), ("hit", 3, True)),
        (("C", "CFO", 4), ("passthrough", 4, False)),
        (("C", "CFO", 0), ("lookup", 7, False)),
        (("C", "CFO", 4), ("hit", 7, True)),
        (("A", "Paralegal", 5), ("lookup", 1, True)),
        (("D", "COO", 0), ("unresolved", 0, False)),
        (("D", "COO", 6), ("unresolved", 0, True)),
        ((None, "CEO", None), ("bad_request", 0, False)),
        ((None, "CEO", -1), ("passthrough", -1, False)),
    ]
    postings = [posting(seq, *fields) for seq, (fields, _) in enumerate(cases)]
    assert run(spark, postings, cache, calls.service(TitleLookupClient)) == [
        expected for _, expected in cases
    ]
    fetched_levels = {"A_Paralegal": 1, "B_Attorney": 3, "C_CFO": 7, "D_COO": 0}
    assert read_cache_levels(cache) == {"A_CEO": 6, **fetched_levels}
    assert calls.keys() == dict.fromkeys(fetched_levels, 1)
    errors_df = cache.log.history().select("cache_key", "error").dropna()
    assert to_multiset(errors_df) == to_multiset([("D_COO", "no response")])


def test_warm_cache_makes_no_service_calls(spark, tmp_path, calls):
    pairs = [(company, title) for company in "AB" for title in LEVELS_BY_TITLE]
    log_rows = [
        make_log_row(0, "_".join(pair), LEVELS_BY_TITLE[pair[1]], title="unrelated")
        for pair in pairs
    ]
    cache = create_cache_from_log(table(spark, "cache_log", log_rows), str(tmp_path))
    postings = [posting(seq, *pair) for seq, pair in enumerate(pairs)]
    results = run(spark, postings, cache, calls.service())
    assert results == [("hit", LEVELS_BY_TITLE[title], True) for _, title in pairs]
    assert not calls.batches()


def test_cold_cache_calls_service_on_first_run_only(spark, tmp_path, calls):
    cache = open_cache(spark, str(tmp_path))
    service = calls.service(MismatchedIdClient, batch_size=1)
    postings = [posting(seq, f"Company {seq}") for seq in range(10)]
    assert run(spark, postings, cache, service, "first") == [("lookup", 1, False)] * 10
    assert run(spark, postings, cache, service, "second") == [("hit", 1, True)] * 10
    assert len(calls.batches()) == 10


def test_request_uses_url_id_company_and_title_of_first_valid_posting(
    spark, tmp_path, calls
):
    postings = [
        posting(1, "a", "b_c", url="a b"),
        posting(2, "a_b", "c"),
        posting(3, "a", "b_c"),
    ]
    results = run(spark, postings, open_cache(spark, str(tmp_path)), calls.service())
    assert [outcome for outcome, _, _ in results] == ["bad_request", "lookup", "hit"]
    assert calls.batches() == [[{"uuid": "2", "company": "a_b", "title": "c"}]]


@pytest.mark.parametrize("workers", [2, 3])
def test_each_worker_uses_its_own_client(spark, tmp_path, calls, workers):
    postings = [posting(seq, f"Company {seq}") for seq in range(60)]
    run(
        spark,
        postings,
        open_cache(spark, str(tmp_path)),
        calls.service(workers=workers),
    )
    assert calls.clients() == workers


def test_rerun_with_same_label_is_idempotent_and_makes_no_calls(spark, tmp_path, calls):
    cache = open_cache(spark, str(tmp_path))
    service = calls.service(TitleLookupClient)
    postings = [posting(1, seniority=2), posting(2), posting(3, title="COO")]
    first_results = run(spark, postings, cache, service)
    cache.compact()
    assert run(spark, postings, cache, service) == first_results
    assert calls.keys() == {"A_CEO": 1, "A_COO": 1}
    run(spark, postings, cache, service, "next")
    assert calls.keys() == {"A_CEO": 1, "A_COO": 2}


def test_unexpected_client_error_fails_run_and_caches_nothing(spark, tmp_path):
    cache = open_cache(spark, str(tmp_path))
    with pytest.raises(PythonException, match="not a service error"):
        run(spark, [posting(1)], cache, Service(BuggyClient))
    assert read_cache_levels(cache) == {}


def test_worker_crash_causes_no_data_loss_or_duplicate_cache_records(spark, tmp_path):
    cache = open_cache(spark, f"{tmp_path}/cache")
    postings = [posting(seq, f"Company {seq}") for seq in range(20)]
    results = run(
        spark, postings, cache, Service(partial(CrashOnceClient, tmp_path / "grave"))
    )
    assert (tmp_path / "grave").exists()
    assert results == [("lookup", 7, False)] * 20
    assert cache.log.history().count() == 20


@pytest.mark.usefixtures("no_broadcast")
def test_batch_matches_reference_and_shuffles_input_once(
    spark, awkward_dir, tmp_path, calls
):
    levels = model.current_levels(read_rows(awkward_dir, "cache_log"))
    expected = model.enrich(read_rows(awkward_dir, "postings"), levels)
    postings_df, log_df = read_tables(spark, awkward_dir, "postings", "cache_log")
    cache = create_cache_from_log(log_df, str(tmp_path))
    enriched_df = enrich(
        with_cache_key(postings_df),
        build_seniority_enrichment(),
        cache,
        calls.service(),
        "run",
    )
    result_df = enriched_df.select(
        "seq", "cache_key", "seniority", "outcome", "matched"
    )
    plan = get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        (row.posting["seq"], *row[1:]) for row in expected
    )
    (shuffle,) = re.findall("Exchange.*", plan.partition("FileScan")[0])
    assert "_salt" in shuffle
    assert "InMemoryRelation" not in plan and "location#" not in plan
    assert {
        key: level or 0 for key, level in read_cache_levels(cache).items()
    } == levels
    assert set(calls.keys().values()) == {1}


def test_backfill_preserves_unresolved_postings_for_redrive(spark, tmp_path):
    postings = [
        posting(1),
        posting(2, title="COO"),
        posting(3, title="COO", seniority=4, url=None),
    ]
    cache = open_cache(spark, f"{tmp_path}/cache")
    backfill = Backfill(cache, Service(TitleLookupClient), f"{tmp_path}/output")
    for _ in range(2):
        backfill.run(table(spark, "postings", postings), "march")
    assert to_multiset(
        backfill.output.enriched().select("seq", "seniority")
    ) == to_multiset([(1, 7)])
    assert to_multiset(
        backfill.output.unresolved().select(*model.FIELDS, "reason")
    ) == to_multiset(
        (*model.get_field_values(row), reason)
        for row, reason in zip(postings[1:], ["lookup_failed", "bad_request"])
    )
    Backfill(cache, Service(MismatchedIdClient), f"{tmp_path}/output").redrive(
        "march", "april"
    )
    assert to_multiset(
        backfill.output.enriched().select("run", "seq", "seniority")
    ) == to_multiset([("march", 1, 7), ("april", 2, 1), ("april", 3, 1)])


def test_backfill_resumes_after_crash_without_repeating_lookups(
    spark, tmp_path, calls, monkeypatch
):
    cache = open_cache(spark, f"{tmp_path}/cache", compact_after=1)
    backfill = Backfill(cache, calls.service(TitleLookupClient), f"{tmp_path}/output")
    postings_df = table(
        spark, "postings", [posting(seq, f"Company {seq % 30}") for seq in range(60)]
    )
    original_write = cache.write

    def fail_on_last_write(label, records):
        if label.endswith("3-of-3"):
            raise OSError("power cut")
        return original_write(label, records)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(cache, "write", fail_on_last_write)
        backfill.run(postings_df, "long", installments=3)
    assert 0 < len(calls.keys()) < 30
    backfill.run(postings_df, "long", installments=3)
    assert list(calls.keys().values()) == [1] * 30
    assert to_multiset(backfill.output.enriched().select("outcome")) == {
        ("lookup",): 30,
        ("hit",): 30,
    }


def test_enrich_table_reuses_cache_across_runs(spark, tmp_path, calls):
    tier_service = calls.service(
        CustomerTierStandIn,
        id_field="customer",
        answer_field="tier",
        answer_type=StringType(),
    )
    sales_df = make_dataframe(
        spark, "code string, buyer bigint", [("b", 7), ("a", 7), ("c", 13), ("d", None)]
    )
    column_mapping = {"key": "buyer", "order": "code", "value": "tier"}
    first_results, second_results = (
        to_multiset(
            enrich_table(
                sales_df,
                **column_mapping,
                service=tier_service,
                path=str(tmp_path),
                run=name,
            )
        )
        for name in ("first", "second")
    )
    assert first_results - second_results == to_multiset([("a", 7, "tier-2", "lookup")])
    assert second_results - first_results == to_multiset([("a", 7, "tier-2", "hit")])
    assert sorted(req["customer"] for batch in calls.batches() for req in batch) == [
        7,
        13,
        13,
    ]
