"""Poll JSON resources and detect changes to their top-level fields."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fetchframe.client.json import storable_text
from fetchframe.client.json_fields import JsonValue, parse_object_fields
from fetchframe.functions.bodies import payload
from fetchframe.functions.json import is_json_object, with_json
from fetchframe.functions.text import decode_utf8
from fetchframe.functions.urls import is_valid_url
from fetchframe.operators.fetch import exchange
from fetchframe.operators.log import stored_copies
from fetchframe.sources.web import BatchHttpClient

_CHANGE_FIELDS = ("field", "change", "old_value", "new_value", "identity")
_CHANGES = pa.list_(pa.struct(dict.fromkeys(_CHANGE_FIELDS, pa.string())))
_MISSING_VALUE = JsonValue(None, b"")


def get_latest_json_objects(log: DataFrame) -> DataFrame:
    """Return ``url`` and ``old_text`` for valid URLs whose latest download is a JSON object."""
    latest_downloads = stored_copies(log.where(is_valid_url("url")), "body")
    decoded = latest_downloads.select(
        "url", decode_utf8(payload("body")).alias("old_text")
    )
    candidates = decoded.where(is_json_object("old_text"))
    return with_json(candidates, "old_text").where("is_json").drop("is_json")


def poll_changes(objects: DataFrame, web: BatchHttpClient) -> DataFrame:
    """GET each ``url`` and return its ``changes``, or the ``reason`` it could not be compared.

    Each change holds the ``field``, the change type (added, removed or changed), and ``old_value``
    and ``new_value`` as JSON. Whitespace, escaping, key order and number formatting do not count as
    changes or affect a change's ``identity``. Only texts that differ are passed to the Python UDF.
    """
    status = F.col("status")
    content = payload(F.when(status == 200, F.col("body"))).alias("payload")
    responses = exchange(objects, web).select(
        "url", "old_text", "status", "error", content
    )
    validated = with_json(
        responses.withColumn("new_text", decode_utf8("payload")), "new_text"
    )
    reason = (
        F.when(status.isNull(), F.col("error"))
        .when(status != 200, F.concat(F.lit("status "), status))
        .when(F.col("payload").isNull(), "too large")
        .when(F.col("new_text").isNull(), "not UTF-8")
        .when(~F.col("is_json"), "not JSON")
        .when(~is_json_object("new_text"), "not an object")
    )
    needs_diff = F.col("reason").isNull() & (F.col("old_text") != F.col("new_text"))
    diff_udf = F.arrow_udf(_diff_json_batch, from_arrow_type(_CHANGES))
    changes = diff_udf(
        *(F.when(needs_diff, F.col(name)) for name in ("old_text", "new_text"))
    )
    return validated.withColumn("reason", reason).select(
        "url", "reason", changes.alias("changes")
    )


def build_change_notifications(poll_results: DataFrame, endpoint: str) -> DataFrame:
    """Build one JSON POST request per changed URL, keeping that URL in ``changed_url``.

    ``notice_id`` is deterministic for a given URL and set of changes.
    """
    reported_changes = F.transform(
        "changes", lambda change: change.dropFields("identity")
    ).alias("changes")
    hash_input = F.struct("url", "changes.field", "changes.identity")
    return poll_results.where(F.size("changes") > 0).select(
        F.sha2(F.to_json(hash_input), 256).alias("notice_id"),
        F.col("url").alias("changed_url"),
        F.to_json(F.struct("url", reported_changes)).alias("body"),
        F.lit("application/json").alias("content_type"),
        F.lit("POST").alias("verb"),
        F.lit(endpoint).alias("full_url"),
    )


def _diff_json_batch(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
    pairs = zip(old_texts.to_pylist(), new_texts.to_pylist())
    return pa.array(
        [list(_diff_json_objects(old, new)) if old else [] for old, new in pairs],
        _CHANGES,
    )


def _diff_json_objects(old_text: str, new_text: str) -> Iterator[tuple]:
    old_fields = parse_object_fields(old_text)
    new_fields = parse_object_fields(new_text)
    for name in sorted(old_fields.keys() | new_fields.keys()):
        old = old_fields.get(name, _MISSING_VALUE)
        new = new_fields.get(name, _MISSING_VALUE)
        if old.digest != new.digest:
            change_type = (
                "added"
                if old is _MISSING_VALUE
                else "removed" if new is _MISSING_VALUE else "changed"
            )
            identity = f"{old.digest.hex()}>{new.digest.hex()}"
            yield storable_text(name), change_type, old.text, new.text, identity
