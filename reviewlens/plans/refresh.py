"""The whole refresh in one run: feed to warehouse and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, keywords, quality, reports, themes, warehouse, warehouse_tables
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.plans import enrich, inputs
from reviewlens.session import work_dir


MAX_FAULTY = 0.05


def run(spark: SparkSession, tables_dir: str, min_rows: int = quality.MIN_ROWS, max_faulty: float = MAX_FAULTY) -> DataFrame:
    """Collect, clean, enrich, summarise, load and report; one row per written table.

    Each stage reads the previous stage's written table, so a lost executor costs at
    most one stage. A refresh that stopped starts again in a new folder.

    The run ends with ``DataQualityError`` if the cleaned reviews fail a data check:
    fewer than ``min_rows``, or a rating outside 1 to 5 or a null where there may be none
    in more than ``max_faulty`` of the rows.
    """
    out = work_dir(spark, "refresh")
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path))
        return spark.read.parquet(path)

    registry = inputs.table(spark, tables_dir, "app_registry")
    raw = save("raw_reviews", inputs.raw(spark, tables_dir))
    cleaned = save("cleaned_reviews", cleaning.clean_reviews(raw))
    checks = quality.check_min_rows(cleaned, min_rows).unionByName(quality.check_not_null(cleaned)).unionByName(
        quality.check_rating_range(cleaned))
    quality.enforce(quality.allow_faulty(save("data_checks", checks), int(max_faulty * cleaned.count())))
    save("cleaning_yield", cleaning.cleaning_yield(raw, registry))
    analyzed = save("analyzed_reviews", enrich.analyze(cleaned, inputs.weights(spark, tables_dir)))
    save("themes_summary", keywords.theme_summary(analyzed, inputs.stop_words(spark, tables_dir),
                                                  inputs.lemmas(spark, tables_dir), text_col="review"))
    banks = inputs.table(spark, tables_dir, "bank_dim")
    warehouse.open_warehouse(banks, inputs.table(spark, tables_dir, "stored_reviews"), f"{out}/warehouse")
    save("load_outcomes", warehouse.load_reviews(analyzed, banks, f"{out}/quarantine"))
    table = warehouse_tables.stored_reviews(spark)
    save("warehouse_summary", warehouse.warehouse_summary(warehouse.join_reviews_banks(table, banks)))
    dim = broadcast_if_small(banks.select("bank_id", F.col("bank_name").alias("bank")))
    banked = table.join(dim, "bank_id", "inner")
    save("rating_distribution", reports.rating_distribution(banked))
    save("sentiment_crosstab", reports.sentiment_crosstab(banked))
    save("sentiment_share", reports.sentiment_share(banked))
    save("sentiment_box_stats", reports.sentiment_box_stats(table))
    save("pain_points", themes.pain_points(banked))
    save("complaint_counts", reports.complaint_counts(banked))
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "table string, path string, rows long")
