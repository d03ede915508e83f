"""Column functions that send one HTTP request per row: ``df.withColumn("r", http_get("url"))``.

Each function returns a response struct of ``status``, ``content_type``, ``content_length``,
``headers``, ``cookies`` and ``body``; ``headers["..."]`` is case-insensitive. Requests are built and
responses are parsed with the same expressions as in ``fetch``; only the HTTP call runs in Python.

Arguments are columns or column names. Headers, params and fields can be structs, maps, arrays of
pairs, or dicts of literals and columns. Every function also accepts these keyword arguments:

- ``proxy_rules``: a DataFrame in the format of the ``proxy_rules`` input table. The proxy is chosen
  from the initial URL and reused for redirects. For more than ``MAX_PROXY_RULES`` rules, join them
  using ``assign_proxies`` and pass ``proxy`` instead.
- ``proxy``: a per-row struct of ``proxy_host``, ``proxy_port`` and ``credential_name``.
- ``recorded``: the column joined by ``with_recorded``. Responses are replayed from it and no
  requests are sent.
- ``partial_only``: read the body only if the status is 206, e.g. for range requests.
- ``of``: the source DataFrame, used to resolve argument types. Without it, timestamps and binary
  values in headers and params use JSON formatting, and file structs must have all four fields.
- ``connect``: the connection factory for each task; the default makes real network requests.

A null URL returns null without sending a request. Settings are read from the session at execution
time. Spark evaluates a call once per reference, even in a ``when`` branch that is not taken, so
assign the result with ``withColumn`` and filter beforehand. For per-origin limits, use ``fetch``.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fetchframe import protocol, schemas
from fetchframe.client.caller import Ask, Caller, ConnectionFactory
from fetchframe.client.messages import Proxy, Request
from fetchframe.client.routes import ProxyRules
from fetchframe.client.sockets import SocketConnection
from fetchframe.functions import headers as response_headers
from fetchframe.functions.columns import ColumnOrName, as_column, let
from fetchframe.functions.cookies import response_cookies
from fetchframe.functions.multipart import (
    FILE_STRUCT_FIELDS,
    multipart_body,
    multipart_boundary,
    build_parts,
)
from fetchframe.functions.pairs import (
    as_pairs,
    complete_pairs,
    pair,
    as_pairs_untyped,
    with_content_type,
)
from fetchframe.functions.text import bytes_or_empty
from fetchframe.functions.urls import form_encode, url_with_params

# Maximum number of proxy rules serialized to tasks in the UDF closure.
MAX_PROXY_RULES = 10_000

_FILES_SCHEMA = (
    "array<struct<name:string,content:binary,filename:string,content_type:string>>"
)


def http_get(url, headers=None, params=None, **how) -> Column:
    """Send a GET request with ``params`` appended to the query string."""
    return _build_call_column("GET", url, headers, params, **how)


def http_head(url, headers=None, params=None, **how) -> Column:
    """Send a HEAD request, returning the status and headers with an empty body."""
    return _build_call_column("HEAD", url, headers, params, **how)


def http_delete(url, headers=None, params=None, **how) -> Column:
    """Send a DELETE request."""
    return _build_call_column("DELETE", url, headers, params, **how)


def http_post(
    url, headers=None, params=None, body=None, content_type=None, **how
) -> Column:
    """Send a POST request with a binary or text body."""
    return _build_call_column("POST", url, headers, params, body, content_type, **how)


def http_put(
    url, headers=None, params=None, body=None, content_type=None, **how
) -> Column:
    """Send a PUT request with a binary or text body."""
    return _build_call_column("PUT", url, headers, params, body, content_type, **how)


def http_patch(
    url, headers=None, params=None, body=None, content_type=None, **how
) -> Column:
    """Send a PATCH request with a binary or text body."""
    return _build_call_column("PATCH", url, headers, params, body, content_type, **how)


def http_post_form(url, params=None, headers=None, *, of=None, **how) -> Column:
    """POST ``params`` as a URL-encoded form."""
    body_and_type = form_encode(_to_pairs(params, of, "params")), F.lit(
        protocol.FORM_TYPE
    )
    return _build_call_column("POST", url, headers, None, *body_and_type, of=of, **how)


def http_post_multipart(
    url, files=None, fields=None, headers=None, *, of=None, **how
) -> Column:
    """POST form fields and an array of ``(name, content, filename, content_type)`` file structs."""
    files = F.array().cast(_FILES_SCHEMA) if files is None else as_column(files)
    struct_fields = (
        FILE_STRUCT_FIELDS
        if of is None
        else of.select(files).schema[0].dataType.elementType.names
    )
    parts = build_parts(files, struct_fields, _to_pairs(fields, of, "fields"))
    boundary = multipart_boundary(parts)
    body_and_type = multipart_body(parts, boundary), F.concat(
        F.lit(protocol.MULTIPART_TYPE), boundary
    )
    return _build_call_column("POST", url, headers, None, *body_and_type, of=of, **how)


def storable(response: ColumnOrName) -> Column:
    """Cast a response's headers to a plain map, since Parquet cannot store a case-insensitive one."""
    return as_column(response).cast(StructType.fromDDL(schemas.STORED_RESPONSE_SCHEMA))


def collect_proxy_rules(rules_df: DataFrame | None) -> ProxyRules | None:
    """Collect proxy rules into a dict keyed by URL prefix, breaking ties by lowest ``rule_name``."""
    if rules_df is None:
        return None
    sorted_rules = rules_df.orderBy(F.desc("rule_name")).take(MAX_PROXY_RULES + 1)
    if len(sorted_rules) > MAX_PROXY_RULES:
        raise ValueError(
            "too many proxy rules; join them with route, and pass each call its proxy"
        )
    return {
        rule.url_prefix: (rule.proxy, rule.credential_name) for rule in sorted_rules
    }


def _build_call_column(
    verb: str,
    url,
    headers,
    params,
    body=None,
    content_type=None,
    *,
    proxy_rules: DataFrame | None = None,
    proxy: ColumnOrName | None = None,
    recorded: ColumnOrName | None = None,
    partial_only: bool = False,
    of: DataFrame | None = None,
    connect: ConnectionFactory = SocketConnection,
) -> Column:
    header_pairs = _to_pairs(headers, of, "headers")
    if verb in protocol.BODY_VERBS:
        header_pairs = with_content_type(
            header_pairs, F.lit("") if content_type is None else content_type
        )
    arguments = {
        "url": url_with_params(url, _to_pairs(params, of, "params")),
        "headers": header_pairs,
        "body": (
            F.lit(b"")
            if body is None
            else bytes_or_empty(as_column(body).cast("binary"))
        ),
        "proxy": proxy,
        "recorded": recorded,
    }

    def to_call_input(row: dict) -> Ask:
        request_headers = tuple(
            (line["name"], line["value"]) for line in row["headers"]
        )
        kwargs = {"proxy": Proxy.of(row.get("proxy")), "partial_only": partial_only}
        return Ask(
            Request(verb, row["url"], request_headers, row["body"], **kwargs),
            row.get("recorded"),
        )

    input_cols = (
        as_column(value).alias(name)
        for name, value in arguments.items()
        if value is not None
    )
    return _response(
        F.struct(*input_cols),
        to_call_input,
        Caller(connect, collect_proxy_rules(proxy_rules)),
    )


def _to_pairs(value: Any, of: DataFrame | None, label: str) -> Column:
    if value is None or isinstance(value, dict):
        items = (pair(name, F.lit(item)) for name, item in (value or {}).items())
        return complete_pairs(F.array(*items).cast(schemas.NAME_VALUE_PAIRS_TYPE))
    if of is None:
        return as_pairs_untyped(value)
    return as_pairs(as_column(value), of.select(value).schema[0].dataType, label)


def _response(
    arguments: Column, to_call_input: Callable[[dict], Ask], client: Caller
) -> Column:
    reply_type = StructType.fromDDL(
        f"status int, raw_headers {schemas.NAME_VALUE_PAIRS_TYPE}, body binary"
    )
    arrow_type = to_arrow_type(reply_type)

    def send(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Share one concurrency window across batches so a slow request does not stall the next batch.
        for replies in client.replies(
            to_call_input(row) for batch in batches for row in batch.to_pylist()
        ):
            yield pa.array(replies, arrow_type)

    def build_response(reply: Column) -> Column:
        raw_headers = reply["raw_headers"]
        response = F.struct(
            reply["status"],
            response_headers.content_type(raw_headers),
            response_headers.declared_length(raw_headers),
            response_headers.header_map(raw_headers),
            response_cookies(raw_headers),
            reply["body"],
        )
        return F.when(
            reply.isNotNull(),
            response.cast(StructType.fromDDL(schemas.RESPONSE_SCHEMA)),
        )

    reply_col = F.arrow_udf(send, reply_type).asNondeterministic()(arguments)
    return let(reply_col, build_response).alias("response")
