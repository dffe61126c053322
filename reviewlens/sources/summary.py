"""The theme summary as a CSV stage file: map and list columns as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.csv import read_csv, write_csv

TEXT_SCHEMA = "bank string, theme_distribution string, top_keywords string"
# Accepts JSON and the single-quoted dict and list literals other tools print.
PARSE_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def write_theme_summary_csv(summary: DataFrame, path: str) -> None:
    """Export with the map and list as JSON text."""
    write_csv(summary.select("bank", F.to_json("theme_distribution").alias("theme_distribution"),
                             F.to_json("top_keywords").alias("top_keywords")), path)


def read_theme_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the summary back; malformed map or list text gives null, not an error."""
    raw = read_csv(spark, path, spark.createDataFrame([], TEXT_SCHEMA).schema)
    return raw.select(
        "bank",
        F.from_json("theme_distribution", "map<string,double>", PARSE_OPTIONS).alias("theme_distribution"),
        F.from_json("top_keywords", "array<string>", PARSE_OPTIONS).alias("top_keywords"))
