"""SparkSession defaults tuned for these jobs. Any other session works too."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    # Request rows are small but expensive to process, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Allows storing responses whose header maps have case-insensitive keys.
COLLATED_MAP_KEYS_CONF = {"spark.sql.collation.allowInMapKeys": "true"}


def get_or_create_session(builder: SparkSession.Builder) -> SparkSession:
    """Get or create a session, applying defaults for any options the user has not set."""
    spark = builder.getOrCreate()
    apply_default_conf(spark, _DEFAULT_CONF)
    return spark


def apply_default_conf(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply ``defaults`` without overriding options the user has already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
