"""Clusters of complaints, satisfaction drivers, and the cross-fitted sentiment model."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import clusters, sentiment
from reviewlens.operators.drivers import satisfaction_drivers
from reviewlens.plans import enrich, inputs, keywords

VECTORS = T.StructType([T.StructField("review_id", T.LongType()), T.StructField("identified_theme", T.StringType()),
                        T.StructField("vector", VectorUDT())])


def vector_rows(spark, values):
    return spark.createDataFrame([(i, "t", Vectors.sparse(len(v), {p: float(x) for p, x in enumerate(v) if x})) for i, v in enumerate(values)], VECTORS)


def check_clusters(rows, vectors, k):
    """Every number occurs, distances are exact, and hardly any vector is nearer to another centre."""
    number = np.array([rows[i]["cluster"] for i in vectors])
    points = np.array(list(vectors.values()))
    assert sorted(set(number)) == list(range(k))
    means = np.array([points[number == c].mean(axis=0) for c in range(k)])
    away = np.linalg.norm(points[:, None] - means[None], axis=2)
    own = away[np.arange(len(points)), number]
    assert np.allclose(own, [rows[i]["distance"] for i in vectors], atol=1e-6)
    assert (own > away.min(axis=1) + 1e-6).mean() <= 0.02
    seen = {}
    assert all(seen.setdefault(tuple(p), c) == c for p, c in zip(points, number))


def test_few_different_vectors_have_a_cluster_each(spark):
    values = [[1, 0, 0], [0, 1, 0], [1, 0, 0], [0, 0.6, 0.8]]
    found = {r["review_id"]: r for r in clusters.cluster_vectors(vector_rows(spark, values), k=20).collect()}
    check_clusters(found, dict(enumerate(values)), 3)
    assert clusters.cluster_vectors(vector_rows(spark, values).limit(0)).count() == 0


def test_empty_clusters_are_filled(spark):
    # Two tight groups that k-means would be content with, and three numbers never used.
    values = [[1, 0.01 * i, 0] for i in range(5)] + [[0, 0.01 * i, 1] for i in range(5)] + [[1, 0, 0]] * 3
    rows = vector_rows(spark, values).withColumn("key", F.sha2(F.unwrap_udt("vector")["values"].cast("string"), 256).cast("binary"))
    assigned = rows.withColumn("cluster", (F.unwrap_udt("vector")["indices"][0] > 0).cast("int"))
    filled = {r["review_id"]: r["cluster"] for r in clusters._fill(assigned, 5).collect()}
    assert set(filled.values()) == set(range(5)) and filled[0] == filled[10] == filled[12]


def test_complaints_are_clustered(spark, sf001):
    found = {r["review_id"]: r for r in keywords.complaint_clusters(spark, sf001).collect()}
    negative = inputs.banked(spark, sf001).where("final_sentiment = 'Negative'").select("review_id")
    weights = keywords.tfidf_weights(spark, sf001).join(negative, "review_id").toPandas()
    wide = weights.pivot(index="review_id", columns="term", values="weight").fillna(0.0).round(12)
    assert set(found) == set(wide.index)
    check_clusters(found, dict(zip(wide.index, wide.to_numpy())), 20)


def test_drivers_equal_means_over_reviews_without_the_term(spark):
    # Reviews made up for the test.
    docs = [("A", 5, ["fast", "nice"]), ("A", 1, ["slow"]), ("A", 3, ["fast"]), ("A", None, ["slow", "nice"]), ("A", 4, []), ("B", 2, ["all"]), ("B", 4, ["all"])]
    df = spark.createDataFrame([(b, r, [(t, 1) for t in terms]) for b, r, terms in docs], "bank string, rating int, counts array<struct<term:string,tf:int>>")
    found = {(r["bank"], r["role"], r["rank"]): (r["term"], r["mentions"], r["avg_rating"], round(r["impact"], 9)) for r in satisfaction_drivers(df).collect()}
    mean = 13 / 4
    assert found == {("A", "driver", 1): ("fast", 2, 4.0, round(mean - 5 / 2, 9)), ("A", "driver", 2): ("nice", 2, 5.0, round(mean - 8 / 3, 9)),
                     ("A", "pain_point", 1): ("slow", 2, 1.0, round(mean - 4, 9))}


def test_labels_of_unseen_reviews(spark, sf001):
    stored = inputs.table(spark, sf001, "stored_reviews")
    rows = enrich.train_sentiment_model(spark, sf001).join(
        stored.select("review_id", "review_text", F.col("sentiment_label").alias("truth")), "review_id").toPandas()
    assert len(rows) == stored.count()
    known = rows[rows["truth"].isin(["POSITIVE", "NEGATIVE"])]
    assert known["fold"].between(0, 4).all() and rows["fold"].isna().sum() == len(rows) - len(known)
    assert (known["sentiment_label"] == known["truth"]).mean() >= 0.75
    assert rows["sentiment_score"].between(0.5, 1).all()
    assert (known.groupby("review_text")["fold"].nunique() == 1).all()
    assert (rows.groupby(["review_text", "fold"], dropna=False)["sentiment_score"].nunique() == 1).all()


def test_a_missing_label_gives_no_scores(spark):
    # Reviews made up for the test, all with one label.
    df = sentiment.with_folds(spark.createDataFrame([(1, "good", "POSITIVE"), (2, "nice", "POSITIVE"), (3, "", None)],
                                                    "review_id long, review_text string, sentiment_label string"))
    assert sentiment.train_sentiment_model(df) is None
    rows = sentiment.cross_fitted_sentiment(df, None).collect()
    assert len(rows) == 3 and all(r["sentiment_label"] is r["sentiment_score"] is None for r in rows)


def test_measures_per_label(spark):
    rows = [("POSITIVE", "POSITIVE")] * 3 + [("POSITIVE", "NEGATIVE"), ("NEGATIVE", "NEGATIVE"), (None, "NEGATIVE")]
    found = {r["label"]: tuple(r)[1:] for r in sentiment.label_measures(spark.createDataFrame(rows, "truth string, sentiment_label string"), "truth").collect()}
    assert found == {"POSITIVE": (4, 1.0, 0.75, 0.8), "NEGATIVE": (1, 0.5, 1.0, pytest.approx(0.8))}
