"""What some of the jobs compute, as straightforward single-machine SQL in DuckDB's dialect.

The jobs take more steps, so that no hot key lands in one task. These statements are the short
form of the same results, and the tests hold the two equal.
"""

from importlib.resources import files


def plain_sql() -> dict[str, str]:
    """The statements by job name. They read the input tables as views of the same names."""
    statements = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text() for file in statements}
