"""Header CSV stage files that survive a round trip unchanged.

Spark's CSV defaults trim on write and split quoted newlines on read. These
options keep text byte for byte: quoted fields may span lines, quotes are
doubled, no whitespace is trimmed, an empty string is written as "" and a
null as an empty field, and literal texts such as N/A or null stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

# Spark turns any field equal to nullValue into null, and a quoted empty field
# reads as emptyValue; reading the latter as a marker keeps "" apart from null.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header CSV folder. Nested columns must be turned to text first."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder with a declared schema (never inferred).

    Files written by other data-frame tools in the common quoted style read
    the same way; one caveat of that style is that it cannot tell an empty
    string from a null unless empty strings are quoted.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
