"""Predefined reports and jobs with the signature ``(spark, data_dir) -> DataFrame``.

Each reads the input tables under ``data_dir`` with the default settings. Jobs that write output
use a new workspace in the session's checkpoint directory. Each constant ending in ``_SQL`` is the
DuckDB SQL equivalent of the function above it; the tests compare their results.
"""
