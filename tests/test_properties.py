"""Properties that must hold whatever the data or its partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators import cleaning, keywords
from reviewlens.operators.sequence import assign_gap_free_ids
from reviewlens.plans import inputs
from tests.oracle import rows_of

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def test_weights_have_unit_norm(spark, sf0001):
    banked = inputs.banked(spark, sf0001)
    _, _, weighted, _, _ = keywords.fit_and_rank(banked, inputs.stop_words(spark, sf0001),
                                                 inputs.lemmas(spark, sf0001), text_col="review_text")
    norms = weighted.groupBy("review_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("n"))
    bad = norms.where(F.abs(F.col("n") - 1.0) > 1e-9).count()
    assert norms.count() > 0 and bad == 0


def test_cleaning_ignores_partitioning(spark, sf0001):
    raw = inputs.raw(spark, sf0001)
    a = sorted(rows_of(cleaning.clean_reviews(raw))[1], key=lambda r: r[0])
    b = sorted(rows_of(cleaning.clean_reviews(raw.repartition(13, "bank")))[1], key=lambda r: r[0])
    assert a == b
    assert [r[0] for r in a] == list(range(len(a)))


@SETTINGS
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=50), st.integers(min_value=0, max_value=5))
def test_gap_free_ids_for_any_sequence(spark, seqs, partitions, start):
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(3)
    got = sorted((r["seq"], r["id"]) for r in assign_gap_free_ids(df, ["seq"], "id", start, partitions).collect())
    assert got == [(s, i + start) for i, s in enumerate(sorted(seqs))]


TEXTS = st.sampled_from(["same", "Same", "same ", "", " \t", None, "other"])


@SETTINGS
@given(st.lists(st.tuples(TEXTS, st.sampled_from([1, 5, None]), st.integers(0, 2)), min_size=1, max_size=25))
def test_dedup_keeps_one_row_per_key(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, t, r, base + dt.timedelta(seconds=s), "s", "A") for i, (t, r, s) in enumerate(rows)]
    out = cleaning.dedup_reviews(spark.createDataFrame(data, schemas.RAW_REVIEWS)).collect()
    keys = {}
    for i, t, r, d, _, _ in data:
        keys.setdefault((t, r, d), i)
    assert sorted(row["ingest_seq"] for row in out) == sorted(keys.values())


def test_approx_box_stats_within_rank_tolerance(spark, sf001):
    from reviewlens.plans import reports

    stored = inputs.table(spark, sf001, "stored_reviews")
    values = {}
    for r in stored.where(F.col("rating").isNotNull() & F.col("normalized_sentiment").isNotNull()).select(
            "rating", F.col("normalized_sentiment").cast("double").alias("v")).collect():
        values.setdefault(r["rating"], []).append(r["v"])
    got = {r["rating"]: r for r in reports.approx_box_stats(spark, sf001).collect()}
    assert set(got) == set(values)
    for rating, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[rating]
        assert row["n"] == n
        for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            ranks = [i for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n
        iqr = row["q3"] - row["q1"]
        inside = [v for v in vs if row["q1"] - 1.5 * iqr <= v <= row["q3"] + 1.5 * iqr]
        assert (row["lower_whisker"], row["upper_whisker"]) == (min(inside), max(inside))
        assert row["outliers"] == n - len(inside)
