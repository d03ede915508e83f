"""Decompress response bodies, detecting the codec from magic bytes rather than headers."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fetchframe.client.compression import (
    OversizedPayload,
    rechunk,
    decompress_body,
    unpacked_pieces,
)
from fetchframe.client.excerpts import only_digest
from fetchframe.functions.columns import ColumnOrName, as_column, built_once, let
from fetchframe.functions.text import bytes_or_empty
from fetchframe.options import FetchOptions
from fetchframe.plans.batches import each_value, batch_by_size
from fetchframe.plans.folds import expand_rows
from fetchframe.protocol import GZIP_MAGIC, ZSTD_MAGIC

_DIGEST_REDUCERS = {
    algorithm: partial(only_digest, algorithm) for algorithm in ("sha1", "sha256")
}
_DECOMPRESSED_TYPE = pa.struct(
    [("content", pa.binary()), ("n_bytes", pa.int64()), ("md5", pa.string())]
)

# Reduces a stream of payload chunks to a small result, such as a digest or an excerpt.
PayloadReducer = Callable[[Iterator[bytes]], bytes]


def body_codec(body: ColumnOrName) -> Column:
    """Detect the body's compression codec: ``gzip``, ``zstd`` or ``none``."""
    return (
        F.when(F.startswith(body, F.lit(GZIP_MAGIC)), "gzip")
        .when(F.startswith(body, F.lit(ZSTD_MAGIC)), "zstd")
        .otherwise("none")
    )


@built_once
def payload(body: ColumnOrName) -> Column:
    """Decompress one layer of gzip or zstd, falling back to the raw body on failure.

    Use this when the full payload is needed. A null body becomes empty bytes. The result is null
    only if the decompressed size exceeds ``max_value_bytes``.
    """
    return let(
        _unpacked(body, "max_value_bytes"),
        lambda result: _content_or_raw_body(result, body),
    )


@built_once
def condensed_payload(body: ColumnOrName, condense: PayloadReducer) -> Column:
    """Return the payload, reduced by ``condense`` if it exceeds ``max_body_bytes``. Never null."""
    return let(
        _unpacked(body, "max_body_bytes", condense),
        lambda result: _content_or_raw_body(result, body),
    )


@built_once
def payload_md5(body: ColumnOrName) -> Column:
    """Compute the MD5 of the payload, regardless of its size."""
    return let(_unpacked(body), lambda result: _md5(result, body))


def with_payload(
    rows: DataFrame,
    body: ColumnOrName = "body",
    limit: int | str = "max_body_bytes",
    digest: str | None = None,
) -> DataFrame:
    """Add ``payload``, ``payload_bytes`` and ``payload_md5`` columns and an ``unpacked`` flag.

    ``limit`` is a byte count or the name of a setting. If the decompressed size exceeds it,
    ``payload`` is null and the ``oversized`` struct holds ``n_bytes``, ``md5`` and the compressed
    body (``packed``), which ``payload_segments`` can decompress.

    Set ``digest`` to ``sha1`` or ``sha256`` to add ``payload_<digest>`` for payloads of any size.
    """
    decompressed = F.col("_unpacked")
    content = F.when(
        decompressed["md5"].isNull(), _content_or_raw_body(decompressed, body)
    )
    oversized = F.struct(
        "_unpacked.n_bytes", "_unpacked.md5", as_column(body).alias("packed")
    )
    columns = {
        "unpacked": decompressed.isNotNull(),
        "payload": content,
        "payload_bytes": F.coalesce(decompressed["n_bytes"], F.octet_length(content)),
        "payload_md5": _md5(decompressed, body),
        "oversized": F.when(decompressed["md5"].isNotNull(), oversized),
    }
    if digest:
        # The UDF also hashes oversized payloads; a second UDF call would need another Python worker.
        content_hash = {"sha1": F.sha1(content), "sha256": F.sha2(content, 256)}[digest]
        columns[f"payload_{digest}"] = F.coalesce(
            content_hash, decompressed["content"].cast("string")
        )
    rows = rows.withColumn(
        "_unpacked", _unpacked(body, limit, _DIGEST_REDUCERS.get(digest))
    )
    return rows.withColumns(columns).drop("_unpacked")


def payload_segments(rows: DataFrame, key: str, segment_bytes: int) -> DataFrame:
    """Split ``oversized`` payloads into rows of ``key``, zero-based ``segment_no`` and ``content``."""
    oversized_df = rows.where("oversized IS NOT NULL").select(key, "oversized.packed")

    def split_payload(row: dict) -> Iterator[tuple[int, bytes]]:
        return enumerate(rechunk(unpacked_pieces(row["packed"]), segment_bytes))

    return expand_rows(
        oversized_df, key, split_payload, "segment_no bigint, content binary"
    )


@built_once
def _unpacked(
    body: ColumnOrName,
    limit: int | str = "max_body_bytes",
    condense: PayloadReducer | None = None,
) -> Column:
    """Decompress bodies with an Arrow UDF, returning null for uncompressed or corrupt ones.

    Only compressed bodies are sent to the Python worker.
    """

    def decompress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        max_bytes = (
            getattr(FetchOptions.from_task(), limit)
            if isinstance(limit, str)
            else limit
        )
        for bodies in batches:
            results = (
                _decompress_value(value, max_bytes, condense)
                for value in each_value(bodies)
            )
            yield from (
                pa.array(batch, _DECOMPRESSED_TYPE) for batch in batch_by_size(results)
            )

    # Mark as nondeterministic so the optimizer does not duplicate the UDF call in downstream filters.
    decompress_udf = F.arrow_udf(
        decompress_batches, from_arrow_type(_DECOMPRESSED_TYPE)
    ).asNondeterministic()
    return decompress_udf(
        F.nvl2(F.nullif(body_codec(body), F.lit("none")), body, F.lit(None))
    )


def _content_or_raw_body(decompressed: Column, body: ColumnOrName) -> Column:
    return F.when(decompressed.isNull(), bytes_or_empty(body)).otherwise(
        decompressed["content"]
    )


def _md5(decompressed: Column, body: ColumnOrName) -> Column:
    return F.coalesce(
        decompressed["md5"], F.md5(_content_or_raw_body(decompressed, body))
    )


def _decompress_value(
    body: bytes | None, max_bytes: int, condense: PayloadReducer | None
) -> tuple | None:
    result = None if body is None else decompress_body(body, max_bytes)
    if isinstance(result, OversizedPayload):
        return condense and condense(unpacked_pieces(body)), *result
    return None if result is None else (result, None, None)
