"""Column expressions for building requests and parsing responses."""
