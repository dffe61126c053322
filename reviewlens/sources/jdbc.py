"""Warehouse tables over JDBC: the bank dimension and the review fact table.

Credentials and the URL come from the caller (for example from a secret
store), never from this package. The fact table is read in parallel ranges
of ``review_id``; the dimension is small and read in one piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas


def read_banks(spark: SparkSession, url: str, properties: dict[str, str], table: str = "banks") -> DataFrame:
    df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.BANK_DIM.fields])


def read_reviews(spark: SparkSession, url: str, properties: dict[str, str], table: str = "reviews",
                 num_partitions: int = 64) -> DataFrame:
    """The fact table, split into ``num_partitions`` ranges of review_id."""
    bounds = spark.read.jdbc(url, f"(SELECT min(review_id) AS lo, max(review_id) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schemas.FACT_REVIEWS)
    df = spark.read.jdbc(url, table, column="review_id", lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FACT_REVIEWS.fields])


def append_reviews(df: DataFrame, url: str, properties: dict[str, str], table: str = "reviews",
                   batch_size: int = 10_000) -> None:
    """Append fact rows; each partition commits on its own, so keep loads idempotent upstream."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)
