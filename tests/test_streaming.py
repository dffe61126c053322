"""The streaming cleaner on small made-up reviews, landed file by file."""

import datetime as dt

from reviewlens import schemas
from reviewlens.session import work_dir
from reviewlens.streaming.jobs import ReviewStream

AT = dt.datetime(2024, 1, 1)
APPS = [("app", "A", 1, "store", "en", "us", 10)]


def land(spark, folder, *reviews):
    """One landed file of (ingest_seq, content) pairs."""
    empty = {f.name: None for f in schemas.FEED_REVIEWS.fields}
    rows = [empty | {"ingest_seq": seq, "run_id": 1, "app_id": "app", "lang": "en", "country": "us", "review_uid": str(seq),
                     "content": content, "score": 1, "thumbs_up": 0, "at": AT, "page_pos": 0} for seq, content in reviews]
    spark.createDataFrame([tuple(r.values()) for r in rows], schemas.FEED_REVIEWS).coalesce(1).write.mode("append").parquet(folder)


def test_copies_in_later_batches_are_dropped(spark):
    landing, root = work_dir(spark, "landing"), work_dir(spark, "stream")
    apps = spark.createDataFrame(APPS, schemas.TABLES["app_registry"])

    def texts():
        ReviewStream(spark, apps, root).run(landing)
        return [(r["review_id"], r["review"]) for r in ReviewStream(spark, apps, root).cleaned().orderBy("review_id").collect()]

    land(spark, landing, (3, "slow"), (2, "slow"), (1, "nice"), (4, None), (5, " "))
    assert texts() == [(0, "nice"), (1, "slow")]
    # Each run resumes from the state that the one before it left.
    land(spark, landing, (6, "slow"), (7, "nice"))
    assert texts() == [(0, "nice"), (1, "slow")]
    land(spark, landing, (9, "new"), (8, "slow"), (10, "new"), (11, "other"))
    assert texts() == [(0, "nice"), (1, "slow"), (2, "new"), (3, "other")]
    assert {tuple(r) for r in ReviewStream(spark, apps, root).complaint_counts().collect()} == {("A", False, 1), (None, True, 1)}
