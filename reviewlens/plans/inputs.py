"""The shared inputs of the queries: raw, cleaned and banked reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import dictionaries
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.operators.joins import broadcast_if_small, spread
from reviewlens.sources.feed import raw_reviews
from reviewlens.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R: feed rows of registered apps in their registry locale, as raw reviews."""
    return raw_reviews(table(spark, tables_dir, "feed_reviews"), table(spark, tables_dir, "app_registry"))


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C: the cleaned review table."""
    return clean_reviews(raw(spark, tables_dir))


def banked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S: stored reviews whose bank id is in the bank dimension, with its name as bank."""
    banks = broadcast_if_small(table(spark, tables_dir, "bank_dim").select(
        "bank_id", F.col("bank_name").alias("bank")))
    return spread(table(spark, tables_dir, "stored_reviews")).join(banks, "bank_id", "inner")


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored reviews, spread over the cores for row-heavy work."""
    return spread(table(spark, tables_dir, "stored_reviews"))


def stop_words(spark: SparkSession, tables_dir: str) -> dictionaries.StopWords:
    return dictionaries.stop_word_set(table(spark, tables_dir, "stop_terms"))


def lemmas(spark: SparkSession, tables_dir: str) -> dictionaries.Lemmas:
    return dictionaries.lemma_map(table(spark, tables_dir, "lemma_forms"))


def weights(spark: SparkSession, tables_dir: str) -> dictionaries.Weights:
    return dictionaries.weight_map(table(spark, tables_dir, "sentiment_lexicon"))
