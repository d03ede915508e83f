"""Bulk HTTP requests on Spark: request tables in, typed response tables out."""

import sys

from pyspark import cloudpickle

from fetchframe.functions.calls import (
    http_delete,
    http_get,
    http_head,
    http_patch,
    http_post,
    http_post_form,
    http_post_multipart,
    http_put,
    storable,
)
from fetchframe.functions.headers import header
from fetchframe.functions.ranges import byte_range, range_header
from fetchframe.operators.fetch import exchange, fetch, fetch_shared, with_recorded
from fetchframe.operators.lines import read_lines
from fetchframe.operators.requests import as_form_requests, as_upload_requests
from fetchframe.options import FetchOptions
from fetchframe.plans.lineage import materialize
from fetchframe.sources.live import LiveWeb
from fetchframe.sources.recorded import RecordedWeb
from fetchframe.sources.recorded_archives import RecordedArchives
from fetchframe.sources.tables import Table
from fetchframe.sql import register

__all__ = [
    "FetchOptions",
    "LiveWeb",
    "RecordedArchives",
    "RecordedWeb",
    "Table",
    "as_form_requests",
    "as_upload_requests",
    "byte_range",
    "exchange",
    "fetch",
    "fetch_shared",
    "header",
    "http_delete",
    "http_get",
    "http_head",
    "http_patch",
    "http_post",
    "http_post_form",
    "http_post_multipart",
    "http_put",
    "materialize",
    "range_header",
    "read_lines",
    "register",
    "storable",
    "with_recorded",
]

# Pickle the small amount of task-side code by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
