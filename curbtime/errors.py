"""Distinguish data errors from transient failures such as cancelled jobs or storage outages."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exception types raised by a failed Spark action.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Spark and Parquet message fragments for invalid values, schema mismatches and corrupt files.
_DATA_ERROR_MARKERS = (
    "SQLSTATE: 22",
    "USER_RAISED_EXCEPTION",
    "DATATYPE_MISMATCH",
    "DATA_TYPE_MISMATCH",
    "PARQUET_TYPE_",
    "COLUMN_ALREADY_EXISTS",
    "UNABLE_TO_INFER_SCHEMA",
    "is not a Parquet file",
    "corrupted file",
    "ParquetDecodingException",
    "TProtocolException",
    "FAILED_TO_UNCOMPRESS",
    "PARSING_ERROR",
    "ZipException",
    "ZstdException",
    "ZstdIOException",
)


def _iter_error_messages(error: Exception) -> Iterator[str]:
    """Yield the messages of an error and its JVM cause chain, outermost first."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    if not isinstance(error, Py4JJavaError):
        yield str(error)
    while cause is not None:
        yield cause.toString()
        cause = cause.getCause()


def describe_error(error: Exception) -> str:
    return next(_iter_error_messages(error)).strip().partition("\n")[0]


def is_data_error(error: Exception) -> bool:
    """Return whether the input data caused the error, so a retry would also fail.

    Unrecognized errors are treated as transient, like interruptions, cancellations or outages.
    Failing and retrying is safer than rejecting a valid file.
    """
    return any(
        marker in message
        for message in _iter_error_messages(error)
        for marker in _DATA_ERROR_MARKERS
    )
