"""Making requests callable from Spark SQL."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from inspect import signature
from itertools import chain
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType, StructType
from pyspark.sql.udtf import AnalyzeResult

from fetchframe import schemas
from fetchframe.client.caller import Ask, Caller, ConnectionFactory
from fetchframe.client.calls import REQUEST_BUILDERS, as_dict, to_response_row
from fetchframe.client.messages import Proxy
from fetchframe.client.sockets import SocketConnection
from fetchframe.client.spelling import make_formatter
from fetchframe.functions.calls import collect_proxy_rules
from fetchframe.session import COLLATED_MAP_KEYS_CONF, apply_default_conf

# The arguments that every call takes by name, and that are no part of its request.
_JOINED_COLUMNS = ("proxy", "recorded")
_ARROW_BATCH_ROWS = 1000
_DEFAULT_CONF = COLLATED_MAP_KEYS_CONF | {
    # A function with named arguments must return the bodies of a whole batch at once.
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(_ARROW_BATCH_ROWS),
}
_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_HEADER_LOOKUP_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION http_header(headers MAP<STRING, STRING>, name STRING)
RETURNS STRING
RETURN get(map_values(headers), int(array_position(
    transform(map_keys(headers), key -> translate(key, {_LOWERCASE_TRANSLATE_ARGS})), translate(name, {_LOWERCASE_TRANSLATE_ARGS})
)) - 1)
"""


def register(
    spark: SparkSession,
    connect: ConnectionFactory = SocketConnection,
    proxy_rules: DataFrame | None = None,
) -> None:
    """Register the eight request functions, ``http_header`` and the two byte-range helpers.

    Each request function is both a value and a row source, with arguments by position or name::

        SELECT http_get(url, params => named_struct('page', 2)).status FROM pages
        SELECT r.* FROM hooks, LATERAL http_post(url, body => payload) r
        SELECT id, status FROM http_post(TABLE(SELECT id, url, payload AS body FROM hooks))

    A lateral call sends one request at a time in each task, the other two forms many. A table has
    the arguments as columns of their names; ``url`` and all other columns stay with the response.

    ``connect``, ``proxy_rules`` and the named arguments ``proxy`` and ``recorded`` are as for the
    column functions. Two session settings are filled in if the user has not chosen them: responses
    may be written as they are, and Arrow batches have 1,000 rows.
    """
    new_caller = partial(Caller, connect, collect_proxy_rules(proxy_rules))
    apply_default_conf(spark, _DEFAULT_CONF)
    response_type = StructType.fromDDL(schemas.RESPONSE_SCHEMA)
    for name in REQUEST_BUILDERS:
        spark.udf.register(name, _make_scalar_udf(name, new_caller, response_type))
        spark.udtf.register(name, _make_udtf(name, new_caller, response_type))
    spark.udf.register("byte_range", F.arrow_udf(_byte_range, "string"))
    spark.udf.register(
        "http_range_header", F.arrow_udf(_range_header, "struct<Range:string>")
    )
    spark.sql(_HEADER_LOOKUP_SQL)


def _make_request_builder(
    name: str, kinds: dict[int | str, DataType]
) -> Callable[[dict], Ask]:
    """Makes a request of arguments with these types, which are keyed by position or name."""
    build = REQUEST_BUILDERS[name]
    parameters = _bind_parameters(name, kinds)
    zone = TaskContext.get().getLocalProperty("spark.sql.session.timeZone")
    spellers = {
        key: spell for key in parameters if (spell := make_formatter(kinds[key], zone))
    }

    def ask(values: dict) -> Ask:
        for key, spell in spellers.items():
            values[key] = spell(values[key])
        request = build(
            **{parameter: values[key] for key, parameter in parameters.items()}
        )
        route, recorded = (as_dict(values.get(key)) for key in _JOINED_COLUMNS)
        return Ask(request._replace(proxy=Proxy.of(route)), recorded)

    return ask


def _bind_parameters(name: str, keys) -> dict[int | str, str]:
    """The parameter that each argument stands for; a ``TypeError`` if they do not fit the call."""
    positions = [key for key in keys if isinstance(key, int)]
    named = {
        key: key for key in keys if isinstance(key, str) and key not in _JOINED_COLUMNS
    }
    bound = signature(REQUEST_BUILDERS[name]).bind(*positions, **named)
    return {key: parameter for parameter, key in bound.arguments.items()}


def _make_scalar_udf(
    name: str, new_caller: Callable[[], Caller], response_type: StructType
) -> Any:
    """The function for a kind of request as a value. It sends each Arrow batch concurrently."""
    arrow_type = to_arrow_type(response_type)
    caller = new_caller()

    def call(*positional: pa.Array, **named: pa.Array) -> pa.Array:
        columns = dict(enumerate(positional)) | named
        kinds = {
            key: from_arrow_type(column.type, True) for key, column in columns.items()
        }
        rows = zip(*(column.to_pylist() for column in columns.values()))
        requests = map(
            _make_request_builder(name, kinds),
            (dict(zip(columns, row)) for row in rows),
        )
        replies = list(chain.from_iterable(caller.replies(requests)))
        distinct = {id(reply): reply for reply in replies if reply}
        responses = {key: to_response_row(reply) for key, reply in distinct.items()}
        return pa.array([responses.get(id(reply)) for reply in replies], arrow_type)

    call.__name__ = name
    return F.arrow_udf(call, response_type).asNondeterministic()


@dataclass
class _TypedCall(AnalyzeResult):
    """Carries the types of a row source's arguments to its tasks, where the values lack them.

    For a table as the argument, ``carried`` names its columns that stay with the responses.
    """

    kinds: dict[int | str, DataType] = field(default_factory=dict)
    carried: list[str] | None = None


def _make_udtf(
    name: str, new_caller: Callable[[], Caller], response_type: StructType
) -> Any:
    """The function for a kind of request as a row source: one row, or none without an answer.

    Spark calls it row by row, and only the rows of a table argument can wait to be sent together.
    Arrow is off because it would build a batch for every response.
    """

    class Call:
        @staticmethod
        def analyze(*positional, **named) -> AnalyzeResult:
            if len(positional) != 1 or named or not positional[0].isTable:
                arguments = dict(enumerate(positional)) | named
                kinds = {key: argument.dataType for key, argument in arguments.items()}
                return _TypedCall(response_type, kinds=kinds)
            table = positional[0].dataType
            known = {*signature(REQUEST_BUILDERS[name]).parameters, *_JOINED_COLUMNS}
            kinds = {one.name: one.dataType for one in table if one.name in known}
            carried = StructType(
                [one for one in table if one.name not in known - {"url"}]
            )
            schema = StructType([*carried, *response_type])
            return _TypedCall(schema, kinds=kinds, carried=carried.names)

        def __init__(self, analyzed: _TypedCall):
            self.build = _make_request_builder(name, analyzed.kinds)
            self.caller = new_caller()
            parameters = _bind_parameters(name, analyzed.kinds).items()
            self.ordered = [
                key for key, role in parameters if role in ("params", "fields")
            ]
            self.carried = analyzed.carried
            self.rows = []
            self.asks = []

        def eval(self, *positional, **named):
            values = (
                positional[0].asDict()
                if self.carried
                else dict(enumerate(positional)) | named
            )
            if any(
                isinstance(values[key], dict) and len(values[key]) > 1
                for key in self.ordered
            ):
                raise TypeError(
                    "a row source gets a map in no fixed order; pass map_entries(...)"
                )
            if self.carried:
                self.rows.append([values[column] for column in self.carried])
                self.asks.append(self.build(values))
                yield from (
                    self.terminate() if len(self.asks) == _ARROW_BATCH_ROWS else ()
                )
            elif reply := self.caller.reply(self.build(values)):
                yield to_response_row(reply)

        def terminate(self):
            rows, asks, self.rows, self.asks = self.rows, self.asks, [], []
            for row, reply in zip(rows, chain.from_iterable(self.caller.replies(asks))):
                if reply:
                    yield *row, *to_response_row(reply)

    return F.udtf(Call, useArrow=False)


# These two are Python because SQL-defined functions cannot be the arguments of a row source.
def _byte_range(offset: pa.Array, length: pa.Array) -> pa.Array:
    first, size = (
        column.cast(pa.int64()).cast(pa.decimal128(20)) for column in (offset, length)
    )
    last = pc.subtract(pc.add(first, size), 1)
    fits = pc.and_(pc.greater_equal(last, -(2**63)), pc.less_equal(last, 2**63 - 1))
    ends = first.cast(pa.string()), "-", last.cast(pa.string())
    return pc.if_else(fits, pc.binary_join_element_wise("bytes=", *ends, ""), None)


def _range_header(offset: pa.Array, length: pa.Array) -> pa.Array:
    values = _byte_range(offset, length)
    return pa.StructArray.from_arrays([values], ["Range"], mask=values.is_null())
