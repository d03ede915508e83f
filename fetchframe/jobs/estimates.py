"""Jobs that compute approximate results from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.jobs.workspace import Workspace, get_queued_requests
from fetchframe.operators import estimates
from fetchframe.operators.fetch import exchange
from fetchframe.operators.log import fetch_date, deduplicate_exchanges, with_origin
from fetchframe.plans.lineage import materialize
from fetchframe.protocol import READ_VERBS
from fetchframe.sources.inputs import read_input
from fetchframe.sources.web import BatchHttpClient


def approx_distinct_urls(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct URLs each caller fetched, per day and overall.

    Writes one bounded-size HLL sketch per caller and day to ``sketches``; overall rows merge these.
    """
    workspace = Workspace(spark, inputs, output)
    daily_sketches = workspace.table("sketches").replace(
        workspace.read("raw_responses")
        .filter("caller IS NOT NULL")
        .groupBy("caller", fetch_date())
        .agg(
            F.max("fetched_at").alias("last"),
            estimates.distinct_sketch("url").alias("sketch"),
        )
    )
    return (
        daily_sketches.groupingSets(
            [["caller", "fetch_day"], ["caller"]], "caller", "fetch_day"
        )
        .agg(
            F.when(F.grouping("fetch_day") == 1, "caller")
            .otherwise("day")
            .alias("level"),
            F.max("last").alias("last_fetched_at"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_urls"),
        )
        .select("level", "caller", "fetch_day", "last_fetched_at", "approx_urls")
    )


def approx_latency_percentiles(spark: SparkSession, inputs: str) -> DataFrame:
    """Estimate each origin's median and tail latency, to choose timeouts."""
    log = with_origin(
        read_input(spark, inputs, "raw_responses").filter("elapsed_ms IS NOT NULL")
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "elapsed_ms", [percentile / 100 for percentile in percentiles], 1_000
    )
    return (
        deduplicate_exchanges(log, "origin", "elapsed_ms")
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_exchanges"),
            F.max("elapsed_ms").alias("max_ms"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_hot_urls(
    spark: SparkSession, inputs: str, share: float = 0.001
) -> DataFrame:
    """Find the URLs with at least ``share`` of the log's rows: the best candidates for caching."""
    return estimates.find_frequent_values(
        read_input(spark, inputs, "raw_responses"), "url", share
    )


def approx_unseen_urls(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Find definitely new queued URLs using ``seen``, a Bloom filter of URLs with a response."""
    workspace = Workspace(spark, inputs, output)
    responses = workspace.read("raw_responses").filter("status IS NOT NULL")
    bloom_filter = workspace.table("seen").replace(
        estimates.build_bloom_filter(responses, "url")
    )
    requests = get_queued_requests(workspace.read("requests"), valid=True)
    queued_urls = requests.groupBy("full_url").agg(F.count("*").alias("n_requests"))
    return estimates.probe_bloom_filter(queued_urls, "full_url", bloom_filter)


def sampled_availability(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    sample_size: int = 200,
    **settings,
) -> DataFrame:
    """Estimate the fraction of each origin's known URLs that are still live by probing a sample.

    The probed URLs and their results are written to ``probes``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    read_exchanges = workspace.read("raw_responses").filter(
        F.col("method").isin(*READ_VERBS)
    )
    known_urls = materialize(with_origin(read_exchanges.select("url").distinct()))
    sample = estimates.sample_per_group(known_urls, ["origin"], "url", sample_size)
    responses = exchange(
        sample.withColumn("verb", F.lit("HEAD")), workspace.web(follow_redirects=False)
    )
    probes = workspace.table("probes").replace(
        responses.select("origin", "url", "status", "error")
    )

    n_probed = F.count("*")
    n_live = F.count_if(F.col("status").between(200, 399))
    availability = probes.groupBy("origin").agg(
        n_probed.cast("int").alias("n_probed"),
        n_live.cast("int").alias("n_live"),
        (n_live / n_probed).alias("live_share"),
    )
    return (
        known_urls.groupBy("origin")
        .agg(F.count("*").alias("n_urls"))
        .join(availability, "origin")
    )
