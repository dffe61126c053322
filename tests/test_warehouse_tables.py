from reviewlens.operators import history
from reviewlens.operators.warehouse_tables import DATABASE
from reviewlens.plans import warehouse


def test_tables_are_created_anew(spark, sf0001):
    first = warehouse.create_warehouse(spark, sf0001).collect()
    assert warehouse.create_warehouse(spark, sf0001).collect() == first
    found = {(r["table_name"], r["column_name"]): r for r in first}
    banks = warehouse.seed_banks(spark, sf0001).count()
    assert len(first) == 14 and found["banks", "bank_name"]["max_length"] == 100
    assert found["banks", "bank_id"]["rows"] == banks and found["reviews", "review_id"]["rows"] == 0
    assert dict(spark.table(f"{DATABASE}.reviews").dtypes)["sentiment_score"] == "decimal(5,4)"


def test_history_does_not_depend_on_batches(spark):
    # Deliveries made up for the test: an edit, a repeated delivery, and one without a time.
    rows = spark.createDataFrame(
        [("a", "r", 3, 1, "new", 2), ("a", "r", 1, 2, "old", 5), ("a", "r", 3, 4, "new!", 1), ("a", "r", None, 3, None, None)],
        "app_id string, review_uid string, at int, ingest_seq long, content string, score int")
    late = history.latest_deliveries(rows.where("ingest_seq > 2"))
    merged = history.latest_deliveries(late.unionByName(rows.where("ingest_seq <= 2")))
    for versions in (merged, history.latest_deliveries(rows)):
        found = [tuple(r)[2:] for r in history.review_history(versions).orderBy("version").collect()]
        assert found == [(1, None, None, None, None, 1, False), (2, "old", 5, None, 1, 3, False), (3, "new!", 1, -4, 3, None, True)]
