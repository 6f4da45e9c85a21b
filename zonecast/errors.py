"""Exceptions that distinguish invalid or missing input from internal job failures."""


class DataError(ValueError):
    """The input data is invalid or insufficient for the requested operation."""


class SchemaError(DataError):
    """A table's required columns are missing or have incompatible types."""


class NotStoredError(FileNotFoundError):
    """A table, log, snapshot or model that a job depends on has not been stored."""
