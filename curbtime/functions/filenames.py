"""Naming convention for monthly trip files."""

from __future__ import annotations

import re

# Monthly files are named <prefix>yyyy-MM<suffix>.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"


def monthly_file_name(month: str) -> str:
    """Return the file name for `month` without validating it. A typo names a nonexistent file."""
    return f"{FILE_PREFIX}{month}{FILE_SUFFIX}"


def file_name_for_month(month: str) -> str:
    """Return the SQL equivalent of `monthly_file_name` for a string column."""
    return f"concat('{FILE_PREFIX}', {month}, '{FILE_SUFFIX}')"


def parse_file_month(file_name: str) -> str:
    """Parse a file name into the first day of its month, or null if the name is invalid."""
    pattern = (
        rf"\A{re.escape(FILE_PREFIX)}([0-9]{{4}}-[0-9]{{2}}){re.escape(FILE_SUFFIX)}\z"
    )
    return f"try_cast(regexp_extract({file_name}, r'{pattern}', 1) AS date)"
