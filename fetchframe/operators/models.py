"""Simple models that are fitted with aggregations, stored as tables and applied with joins.

They have one row per origin, URL or signature, so they grow with the data and are never collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.client.excerpts import only_markers
from fetchframe.functions.bodies import condensed_payload
from fetchframe.functions.urls import url_origin
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import materialize

_FEATURES = ("origin", "method", "hour", "url")

# Byte sequences that distinguish formats regardless of their position in the payload.
_MARKERS = (b"\x00", b"\n", b",", b";", b"{", b'":', b"</", b"<html")
_N_SIGNATURES = 4
# Minimum count of a (signature, media type) pair, for signatures longer than one byte.
_MIN_SUPPORT = 3


def fit_effects(
    examples: DataFrame, target: Column, prior_counts: Mapping[str, float]
) -> DataFrame:
    """Fit ``target`` as a mean plus additive effects, returning ``(feature, value, effect)`` rows.

    Origin, method, hour and url are fitted sequentially, each on the previous stage's residuals.
    An effect is a mean residual shrunk towards zero by ``prior_counts`` pseudo-observations, which
    prevents overfitting on rare values.
    """
    group_stats = materialize(
        _with_features(examples)
        .groupBy(*_FEATURES)
        .agg(F.count("*").alias("n"), F.sum(target).alias("residual"))
    )
    mean = group_stats.agg(F.try_divide(F.sum("residual"), F.sum("n")).alias("effect"))
    stages = [mean.dropna().select(F.lit("mean"), F.lit(""), "effect")]
    group_stats = group_stats.withColumn(
        "effect", F.lit(mean.first()[0]).cast("double")
    )
    for feature in _FEATURES:
        residual = F.col("residual") - F.col("n") * F.col("effect")
        group_stats = group_stats.withColumn("residual", residual).drop("effect")
        effect = F.sum("residual") / (F.sum("n") + prior_counts[feature])
        effects = materialize(group_stats.groupBy(feature).agg(effect.alias("effect")))
        stages.append(effects.select(F.lit(feature), feature, "effect"))
        group_stats = lookup(group_stats, effects, feature)
    return reduce(DataFrame.union, stages).toDF("feature", "value", "effect")


def predict_with_effects(exchanges: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. Unseen values have no effect; an empty model returns no rows."""
    mean = model.filter(F.col("feature") == "mean").select("effect").scalar()
    scored = (
        _with_features(exchanges)
        .withColumn("prediction", mean)
        .filter(mean.isNotNull())
    )
    for feature in _FEATURES:
        effects = model.filter(F.col("feature") == feature).select("value", "effect")
        scored = (
            lookup(scored, effects.toDF(feature, "effect"), feature)
            .withColumn("prediction", F.col("prediction") + F.zeroifnull("effect"))
            .drop("effect")
        )
    return scored


def payload_for_signatures(body: str) -> Column:
    """Return a raw body's payload, condensing large ones to an excerpt with the same signatures."""
    return condensed_payload(F.col(body), partial(only_markers, _MARKERS))


def payload_signatures(payload: str) -> Column:
    """Return an array of payload signatures, from least to most specific.

    The levels are: an empty string, the first byte, the first two bytes, and the first two bytes
    combined with flags for each marker's presence in the payload and for UTF-8 validity.
    """
    flags = [F.contains(payload, F.lit(marker)) for marker in _MARKERS]
    flags.append(F.is_valid_utf8(F.col(payload).cast("string")))
    prefixes = [F.hex(F.substring(payload, 1, size)) for size in (0, 1, 2)]
    return F.array(
        *prefixes, F.concat_ws("/", prefixes[-1], *(flag.cast("int") for flag in flags))
    )


def fit_media_types(examples: DataFrame) -> DataFrame:
    """Return the most frequent ``media_type`` per ``level`` and ``signature`` in the examples."""
    return (
        examples.select(
            "media_type", F.posexplode("signatures").alias("level", "signature")
        )
        .groupBy("level", "signature", "media_type")
        .count()
        .filter((F.col("level") <= 1) | (F.col("count") >= _MIN_SUPPORT))
        .groupBy("level", "signature")
        .agg(
            F.min_by("media_type", F.struct(-F.col("count"), "media_type")).alias(
                "media_type"
            )
        )
    )


def predict_media_types(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``guessed_type`` from the most specific of a row's ``signatures`` found in the model."""
    predictions = df.withColumn("guessed_type", F.lit(None).cast("string"))
    for level in range(_N_SIGNATURES):
        level_model = model.filter(F.col("level") == level).select(
            "signature", "media_type"
        )
        predictions = (
            predictions.withColumn("_signature", F.col("signatures")[level])
            .transform(lookup, level_model.toDF("_signature", "_guess"), "_signature")
            .withColumn("guessed_type", F.coalesce("_guess", "guessed_type"))
            .drop("_signature", "_guess")
        )
    return predictions.filter("guessed_type IS NOT NULL")


def _with_features(exchanges: DataFrame) -> DataFrame:
    hour = F.hour("fetched_at").cast("string")
    return exchanges.withColumns({"origin": url_origin("url"), "hour": hour})
