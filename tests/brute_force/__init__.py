"""Plain Python reference implementations that compute each job's expected output row by row.

Nothing here imports the library. Each function is named after its job, takes the ``Tables`` and
yields the expected rows as tuples.
"""
