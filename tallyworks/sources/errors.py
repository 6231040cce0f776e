"""Exceptions and error helpers for invalid job input."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions Spark raises on query planning or task failures.
JOB_ERRORS = (PySparkException, Py4JJavaError)


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, omitting Spark's query plans and stack traces."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


class RequestError(ValueError):
    """Raised for an unknown report, report parameter or parameter value."""


class SourceError(ValueError):
    """Raised when a source is missing, is empty or doesn't match its declared schema."""


class MissingTable(SourceError, KeyError):
    """Raised when the requested table doesn't exist."""

    def __init__(self, name: str, folder: str):
        super().__init__(f"The table {name} is missing from {folder}")
