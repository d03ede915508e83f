"""Shared fixtures for the Spark session and input datasets."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from fetchframe.cli import JOBS
from fetchframe.sources.tables import Table
from tests.brute_force.basics import Tables
from tests.checking import check_job
from tests.fakes import FakeServers
from tests.odd_tables import write_edge_case_tables, write_table

# Force large-data query plans on small tables: shuffle joins, skew handling and many partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "4g")
        # Reduce codegen overhead, which adds up across thousands of small, similar test plans.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Generated input tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return Tables(data_dir)


@pytest.fixture(scope="session")
def sample():
    """Realistic tables, large enough to evaluate estimates and predictions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the realistic tables")
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def servers(odd, tmp_path):
    """Fake servers that respond from the edge-case tables and record every request."""
    return FakeServers(tmp_path / "asked.jsonl", odd)


@pytest.fixture
def output(spark, tmp_path):
    """Reader for a temporary output directory; call it with a table name to read that table."""
    return OutputReader(spark, str(tmp_path / "output"))


@pytest.fixture
def rerun(spark, tmp_path, output):
    """Overwrite the given input tables and run a job, checking by default that it matches a fresh run."""

    def run_job(name, check=True, options=None, **tables):
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        job_kwargs = {"output": output.path} | (options or {})
        if check:
            return check_job(spark, name, Tables(tmp_path), **job_kwargs)
        return JOBS[name](spark, str(tmp_path), **job_kwargs).collect()

    return run_job


class OutputReader:
    def __init__(self, spark, path):
        self.spark, self.path = spark, path

    def __call__(self, name):
        return Table(self.spark, f"{self.path}/{name}").read()
