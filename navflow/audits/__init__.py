"""Data quality checks for the request log, dumps, job stages and releases."""
