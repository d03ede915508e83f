"""Tests that the query plan helpers return complete results and avoid skew from hot keys."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fetchframe.plans import chains, lineage
from fetchframe.plans.chains import Chains, find_chain_ends
from fetchframe.plans.copies import deduplicate_within_batches
from fetchframe.plans.joins import lookup
from fetchframe.plans.ordered import (
    count_before,
    max_before,
    sum_before,
    with_running_aggregates,
)
from tests.conftest import settings


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where half the rows share one key and some keys are null."""
    df = spark.range(0, 4000, numPartitions=8)
    return df.selectExpr("id", "if(id % 2 = 0, 0, nullif(id % 999, 7)) AS key")


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    counts = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    ).values()
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, as_if_large, crowded, how):
    lookup_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS value")
    expected = crowded.join(lookup_df, "key", how).collect()
    assert Counter(lookup(crowded, lookup_df, "key", how).collect()) == Counter(
        expected
    )


def test_lookup_avoids_skew_with_aggregated_lookup_table(as_if_large, crowded):
    lookup_df = crowded.groupBy("key").count()
    assert max_partition_fraction(crowded.join(lookup_df, "key", "left")) > 0.5
    assert max_partition_fraction(lookup(crowded, lookup_df, "key")) < 0.25


def test_lookup_evaluates_input_once(spark, as_if_large, crowded):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    joined_df = lookup(
        crowded.mapInArrow(count_rows, crowded.schema),
        spark.range(9).toDF("key"),
        "key",
    )
    assert len(joined_df.collect()) == n_computed.value == 4000


def test_running_aggregates_match_window_functions_without_skew(as_if_large, crowded):
    value = F.hash("id")
    aggregates = {
        "n": count_before(),
        "sum": sum_before(value),
        "top": max_before(value),
    }
    actual_df = with_running_aggregates(crowded, ["key"], [F.desc("id")], aggregates)
    assert max_partition_fraction(actual_df) < 0.25

    window = Window.partitionBy("key").orderBy(F.desc("id"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    window_columns = [
        F.count("*").over(preceding),
        F.zeroifnull(F.sum(value).over(preceding)),
    ]
    expected_df = crowded.select("*", *window_columns, F.max(value).over(preceding))
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_batch_deduplication_keeps_all_keys_and_reduces_duplicates(crowded):
    counts = Counter(
        row.key
        for row in deduplicate_within_batches(crowded.coalesce(2), "key").collect()
    )
    assert (
        counts.keys() == {row.key for row in crowded.collect()}
        and max(counts.values()) <= 2
    )


@pytest.mark.parametrize("max_hops", [1, 7])
def test_paths_are_truncated_at_max_hops(spark, max_hops):
    links_df = spark.range(12).selectExpr(
        "string(id) AS url", "string(id + 1) AS next_url"
    )
    paths = dict(
        Chains(links_df).paths(max_hops).select("url", "hops.next_url").collect()
    )
    assert paths == {
        str(n): [*map(str, range(n + 1, 13))][:max_hops] for n in range(12)
    }


def test_converging_chains_do_not_cause_skew(spark, as_if_large):
    links_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "if(id = 0, 'login', string(id)) AS url",
        "if(id = 0, 'home', 'login') AS next_url",
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        paths_df = Chains(links_df).paths(2).filter("url != 'login'")
    assert paths_df.groupBy("hops.next_url").count().collect() == [
        (["login", "home"], 2999)
    ]
    assert max(Counter(paths_df.select(F.input_file_name()).collect()).values()) < 1000


def test_ranks_every_hop_in_long_converging_and_cyclic_chains(spark, monkeypatch):
    successors = {n: n + 1 for n in range(1500)} | {
        999: 5000,
        1499: 1200,
        2000: 990,
        2001: 2001,
    }
    links_df = spark.createDataFrame(successors.items()).selectExpr(
        "string(_1)", "string(_2)"
    )
    starts = [0, 657, 658, 993, 994, 1000, 1300, 2000, 2001, 7777]
    expected = []
    for start in starts:
        url, steps = start, {}
        while url is not None and url not in steps:
            steps[url] = len(steps)
            expected.append(
                (
                    start,
                    url,
                    steps[url],
                    successors.get(url),
                    successors.get(url) in steps,
                )
            )
            url = successors.get(url)

    lookup_calls = []
    monkeypatch.setattr(
        chains, "lookup", lambda *args: lookup_calls.append(1) or lookup(*args)
    )
    starts_df = spark.range(1).select(
        F.explode(F.lit(list(map(str, starts)))).alias("start")
    )
    ranks_df = Chains(links_df.toDF("url", "next_url")).ranks(starts_df, F.lit(True))
    actual = ranks_df.selectExpr(
        "int(start)", "int(url)", "step", "int(next_url)", "loops"
    ).collect()
    assert Counter(actual) == Counter(expected)
    assert len(lookup_calls) < 40


def test_find_chain_ends_handles_long_chains_and_cycles(spark):
    links_df = spark.range(600).selectExpr(
        "lpad(id, 3, '0') AS url",
        "lpad(CASE id WHEN 299 THEN 999 WHEN 599 THEN 450 ELSE id + 1 END, 3, '0') AS next_url",
    )
    ends = find_chain_ends(links_df).groupBy("end", "loops").count().collect()
    assert sorted(ends) == [("450", True, 300), ("999", False, 300)]


def test_materialize_uses_checkpoint_dir_and_release_ignores_other_dataframes(spark):
    materialized_df = lineage.materialize(spark.range(3))
    path = materialized_df.inputFiles()[0].removeprefix("file://")
    assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    lineage.release_materialized(spark.read.parquet(path))
    assert os.path.exists(path)
    lineage.release_materialized(materialized_df)
    assert not os.path.exists(path)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.scratch_path(spark, "stage")
