"""The warehouse's typed tables in the session's catalog: ``banks`` and ``reviews``.

``reviews`` is bucketed and sorted by review id. Whatever comes to be compared with
it by id is dealt to the same buckets, so a load never shuffles the stored reviews.
A table's files are never changed or removed: loads add files, and a rewrite makes a
new folder to which the table is then switched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATABASE = "review_warehouse"
BUCKETS = 16
ROWS_PER_BUCKET = 5_000_000
REQUIRED = "required"
# (column, type, required) of each table.
TABLES = {
    "banks": [("bank_id", "int", True), ("bank_name", "varchar(100)", True), ("app_name", "varchar(255)", True)],
    "reviews": [
        ("review_id", "bigint", True), ("bank_id", "int", False), ("review_text", "string", True), ("rating", "int", True),
        ("review_date", "date", True), ("sentiment_label", "varchar(50)", False), ("sentiment_score", "decimal(5,4)", False),
        ("normalized_sentiment", "decimal(5,4)", False), ("final_sentiment", "varchar(50)", False),
        ("identified_theme", "string", False), ("source", "varchar(50)", True)],
}
REVIEW_COLUMNS = [column for column, _, _ in TABLES["reviews"]]


def buckets_for(rows: int) -> int:
    """Buckets for a table that will hold about ``rows`` reviews."""
    return max(BUCKETS, -(-rows // ROWS_PER_BUCKET))


def _create(spark: SparkSession, name: str, columns: list[tuple[str, str, bool]], folder: str, buckets: int = 0) -> None:
    # Spark's file tables don't keep NOT NULL, so a comment says which columns are required.
    listed = ", ".join(f"{column} {kind}{f" COMMENT '{REQUIRED}'" if required else ''}" for column, kind, required in columns)
    layout = f"CLUSTERED BY (review_id) SORTED BY (review_id) INTO {buckets} BUCKETS" if buckets else ""
    spark.sql(f"DROP TABLE IF EXISTS {DATABASE}.{name}")
    spark.sql(f"CREATE TABLE {DATABASE}.{name} ({listed}) USING parquet {layout} LOCATION '{folder}'")


def create_tables(spark: SparkSession, folder: str, banks: DataFrame, buckets: int = BUCKETS) -> None:
    """Create both tables anew with their files below ``folder``, a folder of this run, and fill ``banks``.

    Earlier tables leave the catalog; their files stay where they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{folder}/{DATABASE}'")
    _create(spark, "banks", TABLES["banks"], f"{folder}/banks")
    _create(spark, "reviews", TABLES["reviews"], f"{folder}/reviews", buckets)
    banks.select(*(column for column, _, _ in TABLES["banks"])).write.insertInto(f"{DATABASE}.banks")


def stored_reviews(spark: SparkSession) -> DataFrame:
    return spark.table(f"{DATABASE}.reviews")


def stored_banks(spark: SparkSession) -> DataFrame:
    return spark.table(f"{DATABASE}.banks")


def bucket_count(spark: SparkSession) -> int:
    """Buckets of the stored reviews, as the catalog has them."""
    described = spark.sql(f"DESCRIBE EXTENDED {DATABASE}.reviews")
    return int(described.where("col_name = 'Num Buckets'").first()["data_type"])


def to_buckets(rows: DataFrame) -> DataFrame:
    """``rows`` dealt like the stored reviews: one task per bucket, for joins by id and for appends."""
    return rows.repartition(bucket_count(rows.sparkSession), "review_id")


def append_reviews(placed: DataFrame) -> None:
    """Add rows, dealt by :func:`to_buckets`, to the stored reviews: one file per bucket."""
    placed.select(*REVIEW_COLUMNS).write.insertInto(f"{DATABASE}.reviews")


def replace_reviews(rows: DataFrame, folder: str) -> None:
    """Make ``rows`` the stored reviews. ``folder`` is a new one, of this run.

    The rows are written in full before the table is switched to them, in one step of
    the catalog. A run that stops earlier leaves the table as it was.
    """
    spark = rows.sparkSession
    _create(spark, "reviews_next", TABLES["reviews"], f"{folder}/reviews", bucket_count(spark))
    to_buckets(rows).select(*REVIEW_COLUMNS).write.insertInto(f"{DATABASE}.reviews_next")
    spark.sql(f"ALTER TABLE {DATABASE}.reviews SET LOCATION '{folder}/reviews'")
    spark.sql(f"DROP TABLE {DATABASE}.reviews_next")
    spark.catalog.refreshTable(f"{DATABASE}.reviews")


def repeated_ids(spark: SparkSession) -> int:
    """Review ids stored more than once; each bucket is counted on its own."""
    return stored_reviews(spark).groupBy("review_id").count().where("count > 1").count()


def describe_tables(spark: SparkSession) -> DataFrame:
    """One row per column of the two tables, as the catalog has them: type, longest text, whether it is required, and the table's rows."""
    out = []
    for name in TABLES:
        rows = spark.table(f"{DATABASE}.{name}").count()
        for position, (column, kind, comment) in enumerate(spark.sql(f"DESCRIBE {DATABASE}.{name}").collect(), 1):
            length = int(kind[8:-1]) if kind.startswith("varchar") else None
            out.append((name, position, column, "string" if length else kind, length, comment == REQUIRED, rows))
    return spark.createDataFrame(out, "table_name string, position int, column_name string, data_type string, max_length int, "
                                      "required boolean, rows long")
