"""The corpus operators applied to whole tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame with one
row per document, page, piece, match or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    exact_dedup, extraction, licenses, line_dedup, mixing, neighbours, packing, quality, simhash, token_records, warc, whitening)
from reviewlens.session import work_dir
from reviewlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
DOMAIN_WEIGHTS = {"clean": 0.97, "toxic": 0.03}
GRID = 64  # steps of the whole-number grid that vectors are put on, by unit of length
GRID_ZERO = 1_000_000  # keeps all grid values positive

# What document_lines returns.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS nr, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), first AS (
    SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) > 1
), marked AS (
    SELECT doc_id, nr, line, first_id IS NOT NULL AND doc_id > first_id AS dropped FROM keyed LEFT JOIN first USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY nr) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id"""


def tokenizer_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_records_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, and list them as read back from the files."""
    docs = read_table(spark, tables_dir, "documents")
    stream = token_records.token_stream(spark, docs, work_dir(spark, "token-records"), tokenizer_file(), end_id=0)
    return stream.select("doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the captures read back."""
    return warc.archive_pages(spark, read_table(spark, tables_dir, "pages"), work_dir(spark, "archives"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document; the largest doc_id stays."""
    return exact_dedup.group_equal_texts(read_table(spark, tables_dir, "documents"), keep="largest")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.train_quality(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_notices(read_table(spark, tables_dir, "documents"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """doc_id, domain of the labelled documents: toxic or clean."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean").alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should appear for toxic text to fall to its target share."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    mixed = mixing.mix_documents(docs.select("doc_id", "text"), labelled_domains(labels), DOMAIN_WEIGHTS)
    return mixed.select("row.doc_id", "tokens", "domains", "rate", "copies")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, and its text without those that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all vectors along their 32 leading components.

    The vectors are put on a grid of whole numbers first, so that all sums are exact.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = read_table(spark, tables_dir, "embeddings").where(finite)
    return whitening.whiten(rows.select("vec_id", F.transform(vector, lambda c: F.floor(c * GRID) + GRID_ZERO).alias("vector")))
