"""The test corpora are tiny, so a few shuffle partitions give the same coverage as many."""

import pytest

from tests.conftest import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
