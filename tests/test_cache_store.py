"""Test that the bucketed cache matches the unbucketed cache without shuffling its entries."""

import pytest

from fetchframe.cli import JOBS
from fetchframe.jobs.workspace import get_queued_requests
from fetchframe.operators import cache
from fetchframe.operators.cache_store import CacheStore
from fetchframe.protocol import READ_VERBS
from fetchframe.sources.inputs import read_input
from tests.checking import check_job


@pytest.fixture
def tables(spark, odd):
    requests_df = get_queued_requests(
        read_input(spark, odd.folder, "requests"), READ_VERBS, valid=True
    )
    return requests_df, read_input(spark, odd.folder, "response_cache")


@pytest.fixture
def store(spark, tables, tmp_path):
    """Populate a store in two commits, requesting a different bucket count when reopening it."""
    for remainder, n_buckets in enumerate((5, 9)):
        cache_store = CacheStore(spark, str(tmp_path / "the cache"), n_buckets)
        cache_store.add(tables[1].filter(f"entry_id % 2 = {remainder}"))
    return cache_store


@pytest.mark.parametrize("ttl_ms", [0, 1000, 45_000])
def test_hits_match_unbucketed_cache_without_shuffling_entries(store, tables, ttl_ms):
    hits_df = store.hits(tables[0], ttl_ms)
    actual = sorted((row.request_id, row.entry_id) for row in hits_df.collect())
    assert actual == sorted(cache.find_cache_hits(*tables, ttl_ms).collect()) != []

    plan = hits_df._jdf.queryExecution().executedPlan().toString()
    window_to_scan_plan = plan[plan.index("Window") : plan.index("Bucketed: true")]
    assert "Exchange" not in window_to_scan_plan and "5 out of 5" in plan


def test_compaction_matches_unbucketed_cache(store, tables):
    store.compact(1000)
    actual_df = store.table.read()
    expected_df = cache.compact(tables[1], 1000)
    assert sorted(actual_df.select("entry_id").collect()) == sorted(
        expected_df.select("entry_id").collect()
    )


def test_rerun_uses_cached_responses(spark, odd, servers, output):
    job_kwargs = {"output": output.path, "web": servers.web()}
    first_run = check_job(spark, "fetch_from_bucketed_cache", odd, **job_kwargs)
    assert len(servers.asked()) == sum(not row.cache_hit for row in first_run)
    second_run = JOBS["fetch_from_bucketed_cache"](
        spark, odd.folder, **job_kwargs
    ).collect()
    assert len(servers.asked()) == sum(row.outcome == "failed" for row in first_run)
    assert all(row.cache_hit == (row.outcome == "answered") for row in second_run)
