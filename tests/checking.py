"""Assertion helpers that compare job output with expected results."""

import math
from pathlib import Path

from pyspark.sql.types import StructType

from fetchframe.cli import JOBS
from tests.brute_force import files, laws, log, sending, walks

_COLUMN_LINES = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
RESULT_COLUMNS = dict(line.split(": ", 1) for line in _COLUMN_LINES)


def assert_columns(name, result_df):
    """Assert that the job's result has the expected column names, types and order."""
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(RESULT_COLUMNS[name]).simpleString()
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_equal(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right) if both_floats else left == right

    normalized = (
        tuple(tuple(v) if isinstance(v, tuple) else v for v in row) for row in actual
    )
    actual, expected = sort_rows(normalized), sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def check_result(name, result_df, tables):
    """Validate a job's result against its reference implementation and invariants; return the rows."""
    assert_columns(name, result_df)
    rows = result_df.collect()
    references = [
        getattr(module, name)
        for module in (sending, files, log, walks)
        if name in vars(module)
    ]
    check_invariants = getattr(laws, name, None)
    assert references or check_invariants, f"nothing checks {name}"
    if references:
        compared_columns = result_df.drop(
            *laws.UNSPECIFIED_COLUMNS.get(name, ())
        ).columns
        assert_same_rows(
            [[row[column] for column in compared_columns] for row in rows],
            references[0](tables),
        )
    if check_invariants:
        check_invariants(tables, rows)
    return rows


def check_job(spark, name, tables, **job_kwargs):
    """Run a job and check its result."""
    return check_result(name, JOBS[name](spark, tables.folder, **job_kwargs), tables)
