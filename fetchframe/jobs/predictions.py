"""Jobs that train on exchanges before ``train_until`` and score the remaining exchanges.

Each job saves its fitted model to the ``model`` table and predicts from the saved table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.headers import media_type
from fetchframe.functions.statuses import is_failure
from fetchframe.functions.times import timestamp_literal
from fetchframe.functions.urls import is_valid_url
from fetchframe.jobs.workspace import Workspace
from fetchframe.operators import models
from fetchframe.operators.log import deduplicate_exchanges
from fetchframe.plans.lineage import materialize

_TRAIN_UNTIL = "2025-03-13 00:00:00"

# Failures are rare and bursty, so the failure model needs stronger priors than the latency model.
_FAILURE_PRIOR_ROWS = {"origin": 15, "method": 200, "hour": 200, "url": 50}
_LATENCY_PRIOR_ROWS = {"origin": 0.5, "method": 20, "hour": 50, "url": 20}


def predict_failures(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    train_until: str = _TRAIN_UNTIL,
) -> DataFrame:
    """Predict each request's failure probability, for retry planning and scheduling."""
    workspace = Workspace(spark, inputs, output)
    label = is_failure("status").cast("int").alias("label")
    train_df, test_df = _train_test_split(
        workspace.read("raw_responses").select("*", label), "label", train_until
    )
    model = workspace.table("model").replace(
        models.fit_effects(train_df, F.col("label"), _FAILURE_PRIOR_ROWS),
        partition_by="feature",
    )
    probability = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    scored = models.predict_with_effects(test_df, model)
    return scored.select("response_id", "label", probability.alias("probability"))


def predict_latency(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    train_until: str = _TRAIN_UNTIL,
) -> DataFrame:
    """Predict request latency, to estimate run times and balance load across origins."""
    workspace = Workspace(spark, inputs, output)
    timed_responses = workspace.read("raw_responses").filter(
        "status IS NOT NULL AND elapsed_ms >= 0"
    )
    train_df, test_df = _train_test_split(timed_responses, "elapsed_ms", train_until)
    model = workspace.table("model").replace(
        models.fit_effects(train_df, F.log1p("elapsed_ms"), _LATENCY_PRIOR_ROWS),
        partition_by="feature",
    )
    predicted_ms = F.expm1(F.greatest("prediction", F.lit(0.0)))
    scored = models.predict_with_effects(test_df, model)
    return scored.select(
        "response_id", "elapsed_ms", predicted_ms.alias("predicted_ms")
    )


def guess_media_types(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    train_until: str = _TRAIN_UNTIL,
) -> DataFrame:
    """Learn to tell a body's media type from its bytes, to fill in missing Content-Type headers."""
    workspace = Workspace(spark, inputs, output)
    responses = workspace.read("raw_responses").filter("status = 200")
    responses = responses.withColumn("body", models.payload_for_signatures("body"))
    features = materialize(
        deduplicate_exchanges(
            responses.filter(F.octet_length("body") > 0),
            "fetched_at",
            media_type("raw_headers").alias("media_type"),
            models.payload_signatures("body").alias("signatures"),
        )
    )
    is_training_row = (F.col("fetched_at") < timestamp_literal(train_until)) & F.col(
        "media_type"
    ).isNotNull()
    model = workspace.table("model").replace(
        models.fit_media_types(features.filter(is_training_row))
    )
    return models.predict_media_types(features.filter(~is_training_row), model).select(
        "response_id", F.col("media_type").alias("declared_type"), "guessed_type"
    )


def _train_test_split(log: DataFrame, target: str, train_until: str) -> list[DataFrame]:
    """Split exchanges with a valid URL into train (before the cutoff) and test (at or after it)."""
    is_before_cutoff = F.col("fetched_at") < timestamp_literal(train_until)
    return [
        deduplicate_exchanges(
            log.filter(is_valid_url("url") & split_filter),
            "url",
            "method",
            "fetched_at",
            target,
        )
        for split_filter in (is_before_cutoff, ~is_before_cutoff)
    ]
