"""Text normalisation steps, each shown over the stored review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.operators.dictionaries import with_kept_words, with_keyword_tokens
from reviewlens.plans import inputs


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.stored(spark, tables_dir).select("review_id", "review_text")


def strip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir).select("review_id", T.strip_links("review_text").alias("text"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir).select(
        "review_id", T.strip_punctuation(T.strip_links("review_text")).alias("text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir).select("review_id", T.lexicon_tokens("review_text").alias("tokens"))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    stop = inputs.stop_words(spark, tables_dir)
    return with_kept_words(_stored(spark, tables_dir), T.lexicon_tokens("review_text"), stop).select("review_id", "tokens")


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    stop, lem = inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir)
    return with_keyword_tokens(_stored(spark, tables_dir), "review_text", stop, lem).select("review_id", "tokens")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lemmatize(spark, tables_dir).select("review_id", F.array_join("tokens", " ").alias("normalized"))


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lemmatize(spark, tables_dir).select("review_id", T.ngrams(F.col("tokens")).alias("terms"))
