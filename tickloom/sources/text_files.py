"""JSON Lines and CSV readers and writers that round-trip data exactly.

Readers use an explicit schema and fail on any record that does not match it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.files import escape_glob

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so limit their size.
_CSV_ROWS_PER_FILE = 500_000


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.options(ignoreNullFields=False, **_JSON_OPTIONS).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(escape_glob(path))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV, with nulls as unquoted empty fields and empty strings as quoted ones."""
    df.write.options(maxRecordsPerFile=_CSV_ROWS_PER_FILE, **_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    # Spark's default nullValue (the empty string) would also turn quoted empty strings into nulls.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
        **_CSV_OPTIONS,
    }
    return spark.read.schema(schema).options(**options).csv(escape_glob(path))
