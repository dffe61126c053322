import warnings
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import licenses, mixing, neighbours, quality, queries
from tests.llm.rows import ODD, no_docs, odd_docs


def test_quality_on_held_out_documents(spark, sf001):
    scored = queries.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert (rows["predicted"] == rows["quality"]).mean() >= 0.97


def test_quality_takes_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (5, 0), (7, 0), (None, 1), (2, None)], "doc_id long, quality int")
    model = quality.train_quality(odd_docs(spark), labels)
    scores = odd_docs(spark).select(quality.quality_score(F.col("text"), model).alias("s")).toPandas()["s"]
    assert len(scores) == len(ODD) and scores.between(0, 1).all()
    assert quality.keep_good(odd_docs(spark), model).columns == odd_docs(spark).columns
    unlabelled = quality.train_quality(odd_docs(spark), labels.limit(0))
    assert quality.keep_good(odd_docs(spark), unlabelled).count() == len(ODD)
    assert quality.keep_good(no_docs(spark), unlabelled).count() == 0


def test_every_labelled_document_shapes_the_model(spark):
    # More labelled documents than one group of pairs holds; only one in 3,000 is good.
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3000 == 0, "Plain words here.").otherwise("### 123 $$$").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3000 == 0).cast("int").alias("quality"))
    rows = docs.join(labels, "doc_id").select("doc_id", "quality", F.array(F.col("doc_id").cast("double")).alias("features"))
    groups = quality.pair_groups(rows, 8, 23_992).collect()
    assert len(groups) == 5 and all(r["good"] for r in groups)
    assert sorted(x for r in groups for x in r["poor"]) == [i for i in range(24_000) if i % 3000]
    assert quality.keep_good(docs, quality.train_quality(docs, labels)).count() == 8


def test_the_cut_lies_between_two_neighbours(spark):
    values = [3.0] * 50 + [float(x) for x in np.random.default_rng(3).normal(size=3000)] + [-7e9, 1e-300]
    df, ordered = spark.createDataFrame([(v,) for v in values], "value double"), sorted(values)
    for rank in (1, 1500, 3020, 3051):
        assert quality.middle_after(df, rank) == (ordered[rank - 1] + ordered[rank]) / 2


def test_rates_meet_the_targets(spark):
    draw = np.random.default_rng(1)
    p = draw.dirichlet([0.2, 0.2, 0.2], 500)
    rows = pd.DataFrame({"tokens": draw.integers(1, 900, 500), "p": list(p)})
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    scored = spark.createDataFrame(rows)
    rate = scored.select(mixing.fit_rates(scored, ("a", "b", "c"), weights).alias("r")).toPandas()["r"].to_numpy()
    tokens = (rows["tokens"].to_numpy() * rate) @ p
    assert rate.min() >= 0 and np.allclose(tokens / tokens.sum(), [0.6, 0.3, 0.1], atol=0.01)


def test_mixing_lowers_toxic_text_and_keeps_the_rest(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_rates(spark, sf001).join(labels, "doc_id").toPandas()
    assert (rows[rows["toxic"] == 0]["copies"] > 0).mean() >= 0.95
    assert (rows[rows["toxic"] == 1]["copies"] > 0).mean() <= 0.4


@pytest.mark.parametrize("every", [3, 20])
def test_copies_meet_the_targets(spark, every):
    # Texts made up for the test: one in ``every`` is toxic.
    rows = [(i, f"{'nasty insult' if i % every == 0 else 'friendly greeting'} number {i}", "toxic" if i % every == 0 else "clean") for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix_documents(docs, docs.where("doc_id < 2000").select("doc_id", "domain"), queries.DOMAIN_WEIGHTS)
    tokens = {r["domain"]: r["n"] for r in mixed.groupBy("row.domain").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()}
    assert tokens["toxic"] / sum(tokens.values()) == pytest.approx(0.03, abs=0.006)
    before = mixed.where("row.domain = 'clean'").agg(F.sum("tokens")).first()[0]
    assert before > 0 and tokens["clean"] == pytest.approx(before, rel=0.01)


def test_missed_targets_are_reported(spark):
    # Domain b has 50 tokens, 100 with two copies of each document, and its target is 400.
    scored = spark.createDataFrame([(100, [1.0, 0.0])] * 5 + [(10, [0.0, 1.0])] * 5, "tokens long, p array<double>")
    with pytest.warns(mixing.TargetsMissed, match="b: 100 tokens, target 400"):
        mixing.fit_rates(scored, ("a", "b"), {"a": 0.5, "b": 0.4}, highest=2.0)
    with warnings.catch_warnings():
        warnings.simplefilter("error", mixing.TargetsMissed)
        mixing.fit_rates(scored, ("a", "b"), {"a": 0.5, "b": 0.05}, highest=2.0)


def test_tokens_are_estimated_in_any_script(spark):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    texts = ["The bank's app has been very slow since the update.", "今天天气很好，我们去公园散步吧。", "Сегодня хорошая погода, и мы идём гулять в парк.",
             "今日は天気がいいので公園へ散歩に行きましょう。", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.estimated_tokens(F.col("text"))).toPandas().iloc[:, 0]
    for text, tokens in zip(texts, found):
        real = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert real / 2 <= tokens <= real * 2, text


def test_mixing_takes_odd_rows(spark):
    labelled = spark.createDataFrame([(1, "a"), (5, "b"), (None, "a"), (7, None)], "doc_id long, domain string")
    for labels in (labelled, labelled.limit(0)):
        mixed = mixing.mix_documents(odd_docs(spark), labels, {"a": 1.0, "b": 1.0})
        assert mixed.count() == len(ODD) and mixed.where("rate IS NULL OR copies IS NULL").count() == 0
        assert mixing.apply_mix(mixed).columns == odd_docs(spark).columns
    assert mixing.mix_documents(no_docs(spark), labelled, {"a": 1.0}).count() == 0


def nearest(vectors, ids, query, k):
    scores = vectors @ vectors[ids.index(query)]
    order = sorted((i for i in range(len(ids)) if ids[i] != query), key=lambda i: (-scores[i], ids[i]))
    return [ids[i] for i in order[:k]]


def test_neighbours_reach_high_recall(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 32))
    vectors[1000:1400] = vectors[7]  # many equal vectors
    ids = list(range(3000))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, found in rows.groupby("query_id"):
        assert found["rank"].tolist() == list(range(1, 11)) and found["score"].is_monotonic_decreasing
        hits += len(set(found["vec_id"]) & set(nearest(vectors, ids, query, 10)))
    assert hits >= 0.95 * 10 * 150
    assert rows[rows["query_id"] == 1000]["vec_id"].tolist() == nearest(vectors, ids, 1000, 10)


def test_exact_search_misses_nothing(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 48))
    vectors[100:160] = vectors[3]
    ids = list(range(1500))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=10, exact=True).toPandas().sort_values(["query_id", "rank"])
    assert all(found["vec_id"].tolist() == nearest(vectors, ids, query, 10) for query, found in rows.groupby("query_id"))


def test_larger_graphs_are_searched_wider():
    rows = np.random.default_rng(5).standard_normal((8000, 64)).astype(np.float32)
    queries = rows[:100] + 0.5 * np.random.default_rng(6).standard_normal((100, 64)).astype(np.float32)
    best = np.argsort(-(queries @ rows.T), axis=1)[:, :20]
    found = neighbours.Graph(rows).search(queries)
    assert np.mean([len(set(f) & set(b)) / 20 for f, b in zip(found, best)]) >= 0.9


def test_neighbours_leave_out_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [float("inf"), 1.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (10, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in neighbours.nearest_neighbours(df, df, k=2).collect()}
    assert found == {(1, 1, 2, 0.5), (1, 2, 10, 0.5), (2, 1, 1, 0.5), (2, 2, 10, 0.5), (10, 1, 1, 0.5), (10, 2, 2, 0.5)}
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("text, want", [
    ("x y. Released under the MIT License. z", [("MIT", "Released under the MIT License")]),
    ("LICENSED under  the Apache\nLicense, Version 2.0", [("Apache-2.0", "LICENSED under  the Apache\nLicense, Version 2.0")]),
    ("é Licensed under CC BY-NC 4.0.", [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]),
    ("licensed under the GNU General Public License, version 3", [("GPL-3.0", "licensed under the GNU General Public License, version 3")]),
    ("a license to sing", []), ("", []), (None, [])])
def test_license_notices(spark, text, want):
    rows = licenses.scan_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r["license_id"], r["passage"]) for r in rows] == want
    assert all(text[r["start"]:r["end"]] == r["passage"] for r in rows)


@pytest.mark.parametrize("text, want", [
    ("Licensed under the MIT License", ["MIT"]), ("distributed under the MIT License.", ["MIT"]), ("x under the MIT License", ["MIT"]),
    ("It is available under the ISC License, see below", ["ISC"]), ("Relicensed under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
    ("licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
    ("licensed under the GNU General Public License, version 3.0", ["GPL-3.0"]),
    ("licensed under the GNU General Public License, version 2.7", []),
    ("Licensed under CC BY 3.0", ["CC-BY-3.0"]), ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]), ("Licensed under CC BY 7.0", []),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 2 of the License", ["GPL-2.0-or-later"]),
    ("(c) A. All rights reserved.", ["All-rights-reserved"]), ("all of the rights are reserved", [])])
def test_notices_are_told_apart_by_name_and_version(text, want):
    assert [f[0] for f in licenses.NoticeIndex(licenses.NOTICES).find(text.encode())] == want


def test_each_notice_is_found_under_its_own_license():
    index = licenses.NoticeIndex(licenses.NOTICES)
    for name, text in licenses.NOTICES.items():
        assert [f[:2] for f in index.find(f"x. {text}. y".encode())] == [(name.partition("/")[0], 1.0)]


def test_alignment_equals_trying_every_one():
    draw = np.random.default_rng(5)
    for _ in range(300):
        template = [b"abc"[i:i + 1] for i in draw.integers(0, 3, draw.integers(1, 5))]
        words = [(b"abcd"[i:i + 1], 2 * at, 2 * at + 1) for at, i in enumerate(draw.integers(0, 4, draw.integers(0, 7)))]
        scores = {}
        for n in range(1, len(template) + 1):
            for chosen, places in product(combinations(template, n), combinations(words, n)):
                if all(c == p[0] for c, p in zip(chosen, places)):
                    added = (places[-1][1] - places[0][1]) // 2 + 1 - n
                    scores[n, places[0][1], places[-1][2]] = n - 0.01 * added
        found = licenses.align(template, words)
        assert found is None if not scores else scores[found] == pytest.approx(max(scores.values()))


def test_alignment_keeps_to_its_band():
    words = [(b"x", i, i + 1) for i in range(licenses.BAND + 5)] + [(b"a", 90, 91)]
    assert licenses.align([b"a"], words) is None
    assert licenses.align([b"a"], words, diagonal=5) == (1, 90, 91)


def test_neighbouring_notices_are_all_found_and_none_overlap():
    index = licenses.NoticeIndex(licenses.NOTICES)
    names = ["CC-BY-4.0", "CC-BY-4.0", "MIT", "GPL-3.0", "MIT", "CC-BY-SA-4.0", "CC-BY-4.0"]
    found = index.find("\n".join(licenses.NOTICES[n] for n in names).encode())
    assert [f[0] for f in found] == names
    assert all(a[3] <= b[2] for a, b in zip(found, found[1:]))


def test_every_notice_in_a_long_text_is_found(spark):
    text = ("filler words " * 500 + "Released under the MIT License. ") * 30
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_notices(docs).count() == 30
    assert licenses.scan_notices(odd_docs(spark)).count() == licenses.scan_notices(no_docs(spark)).count() == 0
