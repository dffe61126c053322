"""The queries over whole tables, and the pipeline, against plain computations."""

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reviewlens.llm import extraction, licenses, queries
from tests.llm.test_duplicates import components_of, plain_fingerprint


@pytest.fixture(scope="module")
def tables(sf0001):
    con = duckdb.connect()
    return lambda columns, name: con.sql(f"SELECT {columns} FROM '{sf0001}/{name}.parquet' ORDER BY 1").fetchall()


@pytest.fixture(scope="module")
def encoded(tables):
    """Ids of each document, by the tokenizer itself."""
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in tables("doc_id, text", "documents")}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_records(spark, sf0001, encoded):
    start, want = 0, set()
    for doc_id, ids in encoded.items():
        want.add((doc_id, start, len(ids) + 1, crc([*ids, 0])))
        start += len(ids) + 1
    assert {tuple(r) for r in queries.token_records_of_documents(spark, sf0001).collect()} == want


def check_pieces(rows, encoded):
    """Every piece holds its document's ids, pieces cover documents, and sequences have no gaps."""
    held, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        held[r["doc_id"]].append((r["start"], r["length"]))
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        piece = [*encoded[r["doc_id"]], 1][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == crc(piece) and r["doc_tokens"] == len(encoded[r["doc_id"]]) + 1
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 2048
    return held


def test_packed_documents(spark, sf0001, encoded):
    held = check_pieces(queries.packed_documents(spark, sf0001).collect(), encoded)
    assert {i: sum(n for _, n in pieces) for i, pieces in held.items()} == {i: len(ids) + 1 for i, ids in encoded.items()}


def test_archived_pages(spark, sf0001, tables):
    first, want = {}, set()
    for page_id, html in tables("page_id, html", "pages"):
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id)
        want.add((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "response" if original == page_id else "revisit", None if original == page_id else original))
    assert {tuple(r)[:5] for r in queries.archived_pages(spark, sf0001).collect()} == want


def test_equal_and_near_equal_documents(spark, sf0001, tables):
    docs = tables("doc_id, coalesce(text, '')", "documents")
    size, last = Counter(t for _, t in docs), dict((t, i) for i, t in docs)
    assert {tuple(r) for r in queries.equal_documents(spark, sf0001).collect()} == {
        (i, last[t], size[t], last[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in docs}
    prints = {i: plain_fingerprint(t) for i, t in docs}
    group = components_of(sorted(set(prints.values())), 2)
    least = {}
    for i, value in prints.items():
        least.setdefault(group[value], i)
    assert {tuple(r) for r in queries.near_equal_documents(spark, sf0001).collect()} == {
        (i, f"{value:016x}", least[group[value]]) for i, value in prints.items()}


def test_page_texts(spark, sf0001, tables):
    hosts = defaultdict(list)
    for page_id, url, html in tables("page_id, url, html", "pages"):
        hosts[url.split("/")[2].lower()].append((page_id, url, html or ""))
    want = set()
    for pages in hosts.values():
        want |= {(i, url, text, len(text)) for (i, url, _), text in zip(pages, extraction.extract([p[2] for p in pages]))}
    assert {tuple(r) for r in queries.page_texts(spark, sf0001).collect()} == want


def test_nearest_vectors(spark, sf0001, tables):
    rows = tables("vec_id, embedding", "embeddings")
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    found = queries.nearest_vectors(spark, sf0001).toPandas()
    assert set(found["query_id"]) == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = vectors @ vectors[ids == query][0]
        order = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        hits += len(set(order) & set(part["vec_id"])) / 20
    assert hits >= 0.9 * found["query_id"].nunique()


def test_license_notices(spark, sf0001, tables):
    index = licenses.NoticeIndex(licenses.NOTICES)
    want = Counter((i, n[0]) for i, text in tables("doc_id, text", "documents") for n in index.find((text or "").encode()))
    assert Counter((r["doc_id"], r["license_id"]) for r in queries.license_notices(spark, sf0001).collect()) == want and want


def test_rates_meet_the_target_weights(spark, sf0001):
    rows = queries.document_rates(spark, sf0001).collect()
    tokens = Counter()
    for r in rows:
        for domain, p in r["domains"].items():
            tokens[domain] += r["tokens"] * r["rate"] * p
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        assert tokens[domain] / sum(tokens.values()) == pytest.approx(weight, abs=0.005)


def test_pipeline(spark, sf0001, encoded, tables):
    rows = corpus_pipeline.run(spark, sf0001).withColumn("ids_crc32", crc_of("token_ids")).collect()
    held = check_pieces(rows, encoded)
    texts = dict(tables("doc_id, coalesce(text, '')", "documents"))
    assert 0.3 * len(texts) < len(held) < len(texts)
    assert max(Counter(texts[i] for i in held).values()) == 1  # one document of each group of copies


def crc_of(column):
    from pyspark.sql import functions as F
    return F.crc32(column)
