"""Predicates on request methods and response statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, as_column, built_once
from fetchframe.functions.text import ascii_upper
from fetchframe.protocol import VERBS


@built_once
def verb_of(method: ColumnOrName) -> Column:
    """Normalize an HTTP method to upper case, defaulting to GET if it is not recognized."""
    upper_method = ascii_upper(method)
    return F.when(upper_method.isin(*VERBS), upper_method).otherwise("GET")


def is_success(status: ColumnOrName) -> Column:
    """Return whether the status is 2xx; false if there was no response."""
    return F.coalesce(as_column(status).between(200, 299), F.lit(False))


def is_failure(status: ColumnOrName) -> Column:
    """Return whether the status indicates server failure: no response, 429, or 500 and above."""
    status = as_column(status)
    return status.isNull() | (status == 429) | (status >= 500)
