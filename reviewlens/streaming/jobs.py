"""Streaming cleaning of the landed feed, with running complaint and theme counts.

One Structured Streaming query reads landed feed files in landing order. Spark's
keyed state remembers every review seen, so a micro-batch looks up its own keys
only, however long the stream has run; see :func:`first_seen`. The reviews that are
new go to :meth:`ReviewStream.process`. Everything a batch writes is keyed by
its batch id and overwritten when the batch is replayed, so a stop at any point
followed by a restart neither loses nor repeats rows:

* ``cleaned/`` — cleaned rows, ids continuing without gaps;
* ``sizes/`` — rows cleaned up to and including each batch (one tiny row), the
  next batch's first id, read without rescanning the cleaned history;
* ``complaint_totals/``, ``theme_totals/`` — running counts per bank (and
  theme combination) after each batch: the previous batch's totals plus this
  batch's counts, so a batch never rereads the whole history;
* ``complaint_counts/``, ``theme_distribution/`` — the complete tables,
  rewritten from the latest totals after every batch (complete output mode).

Spark's own checkpoint (offsets, commits and the keyed state) lives in ``checkpoint/``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.functions.complaints import is_complaint
from reviewlens.functions.text import has_text
from reviewlens.functions.themes import tag_themes
from reviewlens.operators.cleaning import content_key, utc_day
from reviewlens.operators.sequence import assign_gap_free_ids
from reviewlens.session import is_missing_path
from reviewlens.sources.feed import raw_reviews

CLEANED_COLUMNS = [f.name for f in schemas.CLEANED_REVIEWS.fields]


def first_seen(reviews: DataFrame) -> DataFrame:
    """The reviews of a stream that no earlier micro-batch held, the first landed of each group of copies.

    Copies collapse in each task before the shuffle. The state keeps each review's
    first row with the times of the first and the latest micro-batch that held it. A
    review is new just if both are the same, as all rows of a micro-batch
    share one time, which a replay after a stop repeats.
    """
    rest = [c for c in reviews.columns if c != "ingest_seq"]
    timed = reviews.withColumn("content_key", content_key()).withColumn("batch_time", F.current_timestamp())
    groups = timed.groupBy("content_key").agg(
        F.min(F.struct("ingest_seq", *rest)).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("latest"))
    return groups.where(F.col("since") == F.col("latest")).select("first.*")


class ReviewStream:
    """State folders and the micro-batch function of the streaming cleaner."""

    def __init__(self, spark: SparkSession, registry: DataFrame, root: str):
        self.spark = spark
        self.registry = registry
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{name}" + (f"/batch-{batch_id}" if batch_id is not None else "")

    def process(self, new: DataFrame, batch_id: int) -> None:
        """Number the new reviews of one micro-batch, append them and bring the counts up to date."""
        new = new.persist()
        prev_sizes = self._previous("sizes", "rows long, _batch long", batch_id)
        start = int(prev_sizes.agg(F.sum("rows")).first()[0] or 0)
        numbered = assign_gap_free_ids(new.withColumn("date", utc_day("date")).withColumnRenamed(
            "review_text", "review"), ["ingest_seq"], "review_id", start=start)
        numbered = numbered.withColumn("_batch", F.lit(batch_id).cast("long")).persist()
        numbered.select(*CLEANED_COLUMNS, "_batch").write.mode("overwrite").parquet(
            self.path("cleaned", batch_id))
        complaints = numbered.groupBy("bank").agg(
            F.count_if(is_complaint("review", "rating")).cast("long").alias("n"))
        combos = numbered.groupBy("bank", tag_themes("review").alias("identified_theme")).agg(
            F.count(F.lit(1)).cast("long").alias("n"))
        complaint_totals = self._running("complaint_totals", complaints, ["bank"], batch_id)
        theme_totals = self._running("theme_totals", combos, ["bank", "identified_theme"], batch_id)
        self.spark.createDataFrame([(start + numbered.count(), batch_id)], "rows long, _batch long").write.mode(
            "overwrite").parquet(self.path("sizes", batch_id))
        numbered.unpersist()
        new.unpersist()
        self._complete_tables(complaint_totals, theme_totals)

    def _previous(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """The state written by batch ``batch_id - 1`` (empty before the first batch)."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        try:
            return self.spark.read.schema(schema).parquet(self.path(name, batch_id - 1))
        except AnalysisException as exc:
            if is_missing_path(exc):
                raise RuntimeError(f"state {name} of batch {batch_id - 1} is missing; cannot continue") from exc
            raise

    def _running(self, name: str, counts: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
        """Totals after this batch = totals after the previous batch + this batch's counts."""
        schema = ", ".join(f"{k} string" for k in keys) + ", n long, _batch long"
        prev = self._previous(name, schema, batch_id).select(*keys, "n")
        totals = prev.unionByName(counts.select(*keys, "n")).groupBy(*keys).agg(F.sum("n").cast("long").alias("n"))
        path = self.path(name, batch_id)
        totals.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(*keys, "n")

    def _complete_tables(self, complaint_totals: DataFrame, theme_totals: DataFrame) -> None:
        counts = complaint_totals.rollup("bank").agg(F.sum("n").cast("long").alias("complaints"),
                                                     F.grouping("bank").alias("g"))
        counts.select(F.when(F.col("g") == 0, F.col("bank")).alias("bank"), (F.col("g") == 1).alias("is_total"),
                      "complaints").write.mode("overwrite").parquet(self.path("complaint_counts"))
        total = F.sum("n").over(Window.partitionBy("bank"))
        pct = F.rint(F.col("n").cast("double") / total.cast("double") * F.lit(100.0) * F.lit(10.0)) / 10.0
        theme_totals.select("bank", "identified_theme", F.col("n").alias("reviews"), pct.alias("pct")).write.mode(
            "overwrite").parquet(self.path("theme_distribution"))

    def run(self, landing_dir: str, files_per_trigger: int = 1, max_batches: int | None = None) -> None:
        """Process every landed file not yet processed (available-now trigger).

        ``max_batches`` stops the query after that many micro-batches, as a
        failure or a scheduler would; running again resumes from the checkpoint.
        """
        stream = (self.spark.readStream.schema(schemas.FEED_REVIEWS)
                  .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))
        done = {"n": 0}

        def handle(df: DataFrame, batch_id: int) -> None:
            self.process(df, batch_id)
            done["n"] += 1

        reviews = raw_reviews(stream, self.registry).where(has_text("review_text"))
        writer = (first_seen(reviews).writeStream.foreachBatch(handle).outputMode("update")
                  .option("checkpointLocation", self.path("checkpoint")))
        if max_batches is None:
            writer.trigger(availableNow=True).start().awaitTermination()
            return
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while done["n"] < max_batches and query.isActive:
                query.awaitTermination(0.2)
                if query.exception() is not None:
                    raise query.exception()
                if query.lastProgress and query.lastProgress.get("numInputRows", 1) == 0 and done["n"] > 0:
                    break
        finally:
            query.stop()

    def cleaned(self) -> DataFrame:
        schema = T.StructType(schemas.CLEANED_REVIEWS.fields + [T.StructField("_batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(
            self.path("cleaned") + "/*").select(*CLEANED_COLUMNS)

    def complaint_counts(self) -> DataFrame:
        return self.spark.read.parquet(self.path("complaint_counts"))

    def theme_distribution(self) -> DataFrame:
        return self.spark.read.parquet(self.path("theme_distribution")).select(
            "bank", "identified_theme", "reviews", "pct")
