"""Loads into the typed warehouse tables: reruns, stops, and what is shuffled."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import warehouse as W
from reviewlens.operators import warehouse_tables as T
from reviewlens.plans import enrich, inputs, warehouse
from reviewlens.session import work_dir
from tests.oracle import rows_of


@pytest.fixture
def opened(spark, sf0001):
    """A warehouse that holds the stored reviews, and its banks."""
    banks = inputs.table(spark, sf0001, "bank_dim")
    W.open_warehouse(banks, inputs.table(spark, sf0001, "stored_reviews"), work_dir(spark, "warehouse"))
    return banks


def test_second_load_inserts_nothing(spark, sf0001, opened):
    batch = enrich.analyzed(spark, sf0001)
    first = dict(W.load_reviews(batch, opened, work_dir(spark, "q")).collect())
    second = dict(W.load_reviews(batch, opened, work_dir(spark, "q")).collect())
    assert sum(first.values()) == sum(second.values()) == batch.count()
    assert first["inserted"] > 0 and second["inserted"] == 0
    assert second["skipped"] == first["skipped"] + first["inserted"]
    assert T.repeated_ids(spark) == 0


def test_a_stopped_load_is_repaired_by_the_next(spark, sf0001, opened):
    batch = enrich.analyzed(spark, sf0001).where("review_id NOT IN (0, 1)")
    whole = dict(W.load_reviews(batch, opened, work_dir(spark, "q")).collect())
    want = sorted(rows_of(T.stored_reviews(spark))[1], key=str)
    W.open_warehouse(opened, inputs.table(spark, sf0001, "stored_reviews"), work_dir(spark, "warehouse"))
    W.load_reviews(batch.where("review_id % 3 = 0"), opened, work_dir(spark, "q"))  # as far as the first load came
    rest = dict(W.load_reviews(batch, opened, work_dir(spark, "q")).collect())
    assert 0 < rest["inserted"] < whole["inserted"]
    assert sorted(rows_of(T.stored_reviews(spark))[1], key=str) == want


def test_load_refuses_an_empty_bank_dimension(spark, sf0001, opened):
    before = T.stored_reviews(spark).count()
    with pytest.raises(ValueError):
        W.load_reviews(enrich.analyzed(spark, sf0001), opened.limit(0), work_dir(spark, "q"))
    assert T.stored_reviews(spark).count() == before


def test_stored_reviews_are_not_shuffled(spark, sf0001, opened):
    batch = inputs.table(spark, sf0001, "stored_reviews")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = W.new_reviews(batch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1 and f"Exchange hashpartitioning(review_id" in plan and "LeftAnti" in plan


def test_rows_are_scored_anew_and_survive_a_stop(spark, sf0001, opened, monkeypatch):
    def analyze(df):
        return enrich.analyze(df, inputs.weights(spark, sf0001))

    before = sorted(rows_of(T.stored_reviews(spark))[1])
    # The run stops when all rows are written but the table isn't switched yet.
    run_sql = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **b: 1 / 0 if text.startswith("ALTER") else run_sql(text, *a, **b))
    with pytest.raises(ZeroDivisionError):
        T.replace_reviews(W.reenrich(T.stored_reviews(spark), analyze), work_dir(spark, "new"))
    monkeypatch.undo()
    assert sorted(rows_of(T.stored_reviews(spark))[1]) == before

    T.replace_reviews(W.reenrich(T.stored_reviews(spark), analyze), work_dir(spark, "new"))
    table = T.stored_reviews(spark)
    after = sorted(rows_of(table)[1])
    kept = [0, 1, 2, 3, 4, 10]
    assert [[r[i] for i in kept] for r in after] == [[r[i] for i in kept] for r in before]
    assert table.where("sentiment_label IS NULL OR identified_theme IS NULL OR final_sentiment NOT IN ('Negative', 'Neutral', 'Positive')").count() == 0
    T.replace_reviews(W.reenrich(table, analyze), work_dir(spark, "new"))
    assert sorted(rows_of(T.stored_reviews(spark))[1]) == after


def test_rebuild_starts_afresh(spark, sf0001):
    found = warehouse.rebuild_warehouse(spark, sf0001)
    cleaned = inputs.cleaned(spark, sf0001)
    sound = cleaned.where("rating IS NOT NULL AND date IS NOT NULL")
    assert found.count() == sound.count() and found.where("bank_id IS NULL").count() == 0
    assert rows_of(warehouse.rebuild_warehouse(spark, sf0001).orderBy("review_id")) == rows_of(found.orderBy("review_id"))
    joined = found.join(T.stored_banks(spark), "bank_id").join(cleaned, "review_id").where(F.col("bank") != F.col("bank_name"))
    assert joined.count() == 0


def test_incremental_load_accounts_for_every_review(spark, sf0001):
    stored = inputs.table(spark, sf0001, "stored_reviews")
    report = sorted(warehouse.incremental_load(spark, sf0001, collections=2).collect(), key=lambda r: r[0])
    assert [r["collection"] for r in report] == [0, 1]
    assert report[0]["first_review_id"] == stored.agg({"review_id": "max"}).first()[0] + 1
    # Ids of unmatched or rejected rows are not stored, so the next start may leave room for them.
    assert report[1]["first_review_id"] >= report[0]["first_review_id"] + report[0]["inserted"]
    table = T.stored_reviews(spark)
    assert table.count() == stored.count() + sum(r["inserted"] for r in report)
    assert all(r["inserted"] > 0 and r["unmatched_bank"] > 0 for r in report)
    fresh = table.where(F.col("review_id") >= report[0]["first_review_id"])
    keys = ["bank_id", "review_text", "rating", "review_date"]
    assert fresh.join(stored.select(*keys).distinct(), keys, "left_semi").count() == 0
