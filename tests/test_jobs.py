"""Job properties: reruns, restarts, scorer agreement, and awkward tables."""

import datetime as dt
import math
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.functions.themes import tag_themes
from reviewlens.operators import ingest, sentiment
from reviewlens.operators.joins import even_tasks
from reviewlens.operators.quality import DataQualityError
from reviewlens.plans import cleaning, collect, enrich, expected_sql, inputs, insights, keywords, refresh, reports, warehouse
from reviewlens.session import work_dir
from reviewlens.sources import csv
from reviewlens.sources.tables import table_path
from tests.conftest import data_root
from tests.oracle import assert_same, duck, rows_of

# Every reply delay in hours per bank, repeated deliveries once.
REPLY_DELAYS_SQL = """
SELECT bank, list(hours) FROM (
    SELECT DISTINCT a.bank_name AS bank, f.app_id, f.review_uid, f."at", f.replied_at,
           (epoch_us(f.replied_at) - epoch_us(f."at")) / 3.6e9 AS hours
    FROM feed_reviews f JOIN app_registry a USING (app_id) WHERE f.replied_at >= f."at")
GROUP BY bank"""


def test_ingest_resumes_after_stops(spark, sf0001):
    base = work_dir(spark, "ingest")
    landed = inputs.table(spark, sf0001, "feed_reviews")
    registry = inputs.table(spark, sf0001, "app_registry")
    runs = inputs.table(spark, sf0001, "fetch_runs")
    args = (spark, landed, runs, registry, f"{base}/raw", f"{base}/ckpt")
    span = 3 * 86_400
    assert ingest.run_batches(runs, span).select("batch").distinct().count() > 3
    assert ingest.ingest_runs(*args, batch_span_seconds=span, max_batches=2) == 2
    assert ingest.ingest_runs(*args, batch_span_seconds=span, max_batches=1) == 1
    ingest.ingest_runs(*args, batch_span_seconds=span)
    assert ingest.ingest_runs(*args, batch_span_seconds=span) == 0
    assert_same(ingest.read_raw(spark, f"{base}/raw"), sf0001, expected_sql("collect_feed"))


def test_trained_sentiment_model_on_unseen_reviews(spark, sf001):
    stored = inputs.stored(spark, sf001).where("sentiment_label IS NOT NULL")
    model = sentiment.train_sentiment_model(stored.where("review_id % 4 <> 0"))
    unseen = stored.where("review_id % 4 = 0").select("review_id", F.col("sentiment_label").alias("truth"), "review_text")
    rows = sentiment.model_sentiment(unseen, model, "review_text").toPandas()
    assert (rows["sentiment_label"] == rows["truth"]).mean() > 0.8
    assert rows["sentiment_score"].between(0.5, 1).all()
    # Made up for the test: a text far longer than any review, and a missing one.
    odd = spark.createDataFrame([(1, "bad " * 100_000), (2, None)], "review_id long, review_text string")
    long, missing = sentiment.model_sentiment(odd, model, "review_text").orderBy("review_id").collect()
    assert long["sentiment_label"] is not None and missing["sentiment_label"] is missing["sentiment_score"] is None


def test_stored_content_is_skipped(spark):
    day = dt.datetime(2024, 5, 1, 23, 59)
    raw = spark.createDataFrame(
        [(1, "good", 5, day, "store", "A"), (2, "good", 4, day, "store", "A"), (3, None, None, None, "store", "A"),
         (4, "good", 5, day, "store", "New bank")], schemas.RAW_REVIEWS)
    stored = spark.createDataFrame([(1, "good", 5, day.date()), (1, None, None, None), (9, "good", 4, day.date())],
                                   "bank_id int, review_text string, rating int, review_date date")
    banks = spark.createDataFrame([(1, "A")], "bank_id int, bank_name string")
    fresh, repeated = warehouse.skip_stored_content(raw, stored, banks)
    assert {r["ingest_seq"] for r in fresh.collect()} == {2, 4}
    assert {r["ingest_seq"] for r in repeated.collect()} == {1, 3}


def test_reply_delays_lie_near_the_exact_ranks(spark, sf001):
    exact = {}
    _, rows = duck(sf001, REPLY_DELAYS_SQL)
    for bank, hours in rows:
        exact[bank] = sorted(hours)
    found = insights.reply_delay_percentiles(spark, sf001).collect()
    assert {r["bank"] for r in found} == set(exact)
    for r in found:
        delays, n = exact[r["bank"]], r["replies"]
        assert n == len(delays)
        for p, value in ((0.5, r["median_hours"]), (0.9, r["p90_hours"])):
            low, high = max(math.floor(p * (n - 1) - 0.01 * n), 0), min(math.ceil(p * (n - 1) + 0.01 * n), n - 1)
            assert delays[low] - 1e-9 <= value <= delays[high] + 1e-9


def test_csv_round_trip_keeps_awkward_text(spark):
    # Texts made up for the test: separators, quotes, line breaks, padding, literal null markers.
    texts = ['a,b', 'say "hi"', 'two\nlines', 'cr\r\nlf', '  padded  ', 'N/A', 'null', '', None, 'ጥሩ très']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    path = work_dir(spark, "csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    assert sorted(rows_of(back)[1], key=lambda r: r[0]) == [(i, t) for i, t in enumerate(texts)]


def test_summary_csv_reads_back_maps_and_bad_text(spark):
    from reviewlens.sources.summary import read_theme_summary_csv

    path = work_dir(spark, "summary")
    rows = [("A", "{'General/Other': 85.2, 'Customer Support': 1.2}", "['slow', 'transfer']"),
            ("B", '{"x": 1.0}', '["a"]'), ("C", "{broken", "[]")]
    csv.write_csv(spark.createDataFrame(rows, "bank string, theme_distribution string, top_keywords string"), path)
    got = {r["bank"]: (r["theme_distribution"], r["top_keywords"]) for r in read_theme_summary_csv(spark, path).collect()}
    assert got["A"] == ({"General/Other": 85.2, "Customer Support": 1.2}, ["slow", "transfer"])
    assert got["B"] == ({"x": 1.0}, ["a"])
    assert got["C"][0] is None and got["C"][1] == []


def test_min_rows_check_fails_the_run(spark, sf0001):
    from reviewlens.operators.quality import DataQualityError, check_min_rows, enforce

    small = inputs.cleaned(spark, sf0001).limit(10)
    with pytest.raises(DataQualityError):
        enforce(check_min_rows(small))


ODD = [
    (cleaning, "clean_reviews"), (cleaning, "cleaning_yield"), (collect, "newest_per_app"),
    (collect, "union_sources"), (reports, "complaint_counts"), (reports, "complaints_from_feed"),
    (reports, "theme_distribution"), (reports, "sentiment_box_stats"), (reports, "bank_scorecard"),
    (reports, "pain_points"), (reports, "sentiment_share"), (keywords, "top_keywords"),
    (keywords, "theme_summary"), (enrich, "analyze_reviews"), (warehouse, "sink_reviews"),
    (warehouse, "warehouse_summary"), (insights, "reply_stats_by_bank"), (insights, "rating_by_app_version"),
    (insights, "collection_lag_by_run"),
]


@pytest.mark.parametrize("query", [keywords.top_keywords, reports.complaints_from_feed, enrich.lexicon_sentiment])
def test_plans_use_no_python_worker_outside_inference(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_an_unreadable_source_gives_zeros(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.1")  # the smaller tables have no failed runs
    for name in ("app_registry", "fetch_runs"):
        os.symlink(table_path(tables, name), tmp_path / f"{name}.parquet")
    whole = {r["app_id"]: r for r in collect.scan_or_empty(spark, tables).collect()}
    damaged = bytearray(open(table_path(tables, "feed_reviews"), "rb").read())
    footer = 8 + int.from_bytes(damaged[-8:-4], "little")
    damaged[4:-footer] = bytes(len(damaged) - 4 - footer)  # the footer is sound, so only reading the rows fails
    for content in (bytes(damaged), b"no table", None):
        if content is None:
            os.remove(tmp_path / "feed_reviews.parquet")
        else:
            (tmp_path / "feed_reviews.parquet").write_bytes(content)
        found = {r["app_id"]: r for r in collect.scan_or_empty(spark, str(tmp_path)).collect()}
        assert set(found) == set(whole) and sum(r["failed_runs"] for r in found.values()) > 0
        assert all(r["rows"] == 0 and r["failed_runs"] == whole[app]["failed_runs"] for app, r in found.items())


def test_report_and_refresh_write_every_table(spark, sf0001):
    for job, least in ((reports.report_job, 6), (warehouse.end_to_end_refresh, 14)):
        rows = job(spark, sf0001).collect()
        assert len(rows) >= least
        assert all(spark.read.parquet(r["path"]).count() == r["rows"] > 0 for r in rows)
    with pytest.raises(DataQualityError):
        refresh.run(spark, sf0001, min_rows=10**6)
    with pytest.raises(DataQualityError):
        refresh.run(spark, sf0001, max_faulty=0)


def _planned(df, function):
    """How often the optimised plan calls a function."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(f"{function}(")


@pytest.mark.parametrize("query", [warehouse.insert_if_absent, warehouse.project_fact_rows, enrich.analyzed])
def test_checks_on_computed_columns_do_not_repeat_the_text_work(spark, sf0001, query):
    assert _planned(query(spark, sf0001), "regexp_extract_all") == 0


def test_many_reviews_are_scored_in_even_tasks(spark, monkeypatch):
    # Made-up reviews that a scan would hand to a single task.
    reviews = spark.range(0, 800, 1, 1).selectExpr(
        "id AS review_id", "concat('slow app ', id) AS review", "1 AS rating", "date'2024-01-01' AS date", "'Google Play' AS source", "'A' AS bank")
    whole = enrich.analyze(reviews, {"slow": -1.0})
    assert whole.rdd.getNumPartitions() == 1  # small tables aren't shuffled
    monkeypatch.setattr(enrich, "even_tasks", partial(even_tasks, rows_per_task=20))
    dealt = enrich.analyze(reviews, {"slow": -1.0})
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 800 and max(sizes) < 60
    assert sorted(dealt.collect()) == sorted(whole.collect())


def test_themes_lower_a_text_once(spark):
    df = spark.createDataFrame([("LOGIN is Slow",), (None,)], "review string").select(tag_themes("review").alias("themes"))
    assert _planned(df, "lower") == 1
    assert [r[0] for r in df.collect()] == ["Account Access Issues, Transaction Performance", "General/Other"]
