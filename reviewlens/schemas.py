"""Declared schemas for every table the jobs read or write.

Nothing is inferred: every scan passes one of these, so a malformed file fails
loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

APP_REGISTRY = T.StructType([
    T.StructField("app_id", T.StringType(), False),
    T.StructField("bank_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("store", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("target_count", T.IntegerType()),
])

BANK_DIM = T.StructType([
    T.StructField("bank_id", T.IntegerType(), False),
    T.StructField("bank_name", T.StringType(), False),
    T.StructField("app_name", T.StringType(), False),
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("app_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("sort_order", T.StringType()),
    T.StructField("requested_count", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_text", T.StringType()),
    T.StructField("next_token", T.StringType()),
])

FEED_REVIEWS = T.StructType([
    T.StructField("ingest_seq", T.LongType(), False),
    T.StructField("run_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("review_uid", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("thumbs_up", T.IntegerType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("reply_content", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("page_pos", T.IntegerType()),
])

STORED_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("bank_id", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DecimalType(5, 4)),
    T.StructField("normalized_sentiment", T.DecimalType(5, 4)),
    T.StructField("final_sentiment", T.StringType()),
    T.StructField("identified_theme", T.StringType()),
    T.StructField("source", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("weight", T.DoubleType(), False),
])

LEMMA_FORMS = T.StructType([
    T.StructField("form", T.StringType(), False),
    T.StructField("lemma", T.StringType(), False),
])

STOP_TERMS = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

TABLES = {
    "app_registry": APP_REGISTRY,
    "bank_dim": BANK_DIM,
    "fetch_runs": FETCH_RUNS,
    "feed_reviews": FEED_REVIEWS,
    "stored_reviews": STORED_REVIEWS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "lemma_forms": LEMMA_FORMS,
    "stop_terms": STOP_TERMS,
    "documents": DOCUMENTS,
}

# Stage tables produced by the jobs.
RAW_REVIEWS = T.StructType([
    T.StructField("ingest_seq", T.LongType(), False),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("bank", T.StringType()),
])

CLEANED_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("review", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("bank", T.StringType()),
])

ANALYZED_REVIEWS = T.StructType(CLEANED_REVIEWS.fields + [
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("normalized_sentiment", T.DoubleType()),
    T.StructField("final_sentiment", T.StringType()),
    T.StructField("identified_theme", T.StringType()),
])

FACT_REVIEWS = STORED_REVIEWS

THEME_SUMMARY = T.StructType([
    T.StructField("bank", T.StringType()),
    T.StructField("theme_distribution", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("top_keywords", T.ArrayType(T.StringType())),
])

CHECK_RESULT = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("column", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
