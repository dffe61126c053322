import pytest

from reviewlens.plans import cleaning, expected_sql
from tests.oracle import assert_same

QUERIES = [
    "clean_reviews", "dedup_reviews", "drop_missing_text", "drop_blank_text", "normalize_date",
    "assign_review_ids", "cleaning_yield", "collection_yield_by_bank", "check_not_null",
    "check_rating_range", "distinct_banks",
]


def test_min_rows_passes_at_sf001(spark, sf001):
    assert_same(cleaning.check_min_rows(spark, sf001), sf001, expected_sql("check_min_rows"))
