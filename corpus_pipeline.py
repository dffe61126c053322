"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept; all but the last return
them in the columns of the documents table. :func:`run` writes every stage's
result to the shared folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import exact_dedup, mixing, packing, quality, queries, simhash
from reviewlens.session import work_dir
from reviewlens.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model, learned from the labels, rejects."""
    return quality.keep_good(docs, quality.train_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring toxic text down to its target share; clean documents stay."""
    labelled = queries.labelled_domains(read_table(spark, sf_dir, "labels"))
    return mixing.apply_mix(mixing.mix_documents(docs, labelled, queries.DOMAIN_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(), end_id=1)


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
