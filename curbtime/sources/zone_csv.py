"""Read the zone lookup CSV: a header, then ID, borough, zone and service zone by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.schemas import ZONES
from curbtime.storage.folders import literal_path

# Tokens treated as null, whether quoted or not. Matches the default NA values in pandas.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(ZONES.columns) - 1}}}\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


class MalformedCsvError(ValueError):
    """Raised when a record has too many fields or an unclosed quote."""


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup file, preserving whitespace and filling missing trailing fields with null.

    An ID that is not a plain 16-bit integer becomes null, which the zone table then rejects.
    """
    path = literal_path(str(path))
    # The CSV reader tolerates extra fields and unclosed quotes, so validate the raw lines first.
    lines_df = spark.read.schema("line string").csv(
        path, header=True, sep="\x1f", quote=""
    )
    if malformed := lines_df.where(f"line NOT RLIKE r'{_RECORD_PATTERN}'").first():
        raise MalformedCsvError(
            f"Not a record of up to four fields: {malformed.line!r}"
        )
    string_schema = ", ".join(f"{name} string" for name in ZONES.names)
    id_column, *text_columns = ZONES.names
    return (
        spark.read.schema(string_schema)
        .csv(path, header=True, escape='"')
        .selectExpr(
            f"try_cast(regexp_substr({id_column}, r'{_INTEGER_PATTERN}') AS smallint) AS {id_column}",
            *(
                f"IF({name} IN {MISSING_VALUE_TOKENS}, NULL, {name}) AS {name}"
                for name in text_columns
            ),
        )
    )
