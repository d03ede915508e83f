"""Task-side Python code for network I/O and decompression, which Spark SQL does not provide."""
