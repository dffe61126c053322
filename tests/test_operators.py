"""Operator edge cases on small rows built here, with brute-force or exact expectations."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.functions import sentiment as S
from reviewlens.functions import text as T
from reviewlens.functions.complaints import is_complaint
from reviewlens.functions.themes import tag_themes
from reviewlens.operators import cleaning, dictionaries, keywords, reports, themes
from reviewlens.operators.sequence import assign_gap_free_ids, partition_offsets, place_rows

UTC = dt.timezone.utc


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_REVIEWS)


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_dedup_keeps_earliest_and_full_timestamp(spark):
    rows = [
        (1, "same", 5, ts(2024, 1, 1, 10, 0, 0), "Google Play", "A"),
        (2, "same", 5, ts(2024, 1, 1, 10, 0, 0), "App Store", "A"),
        (3, "same", 5, ts(2024, 1, 1, 10, 0, 1), "Google Play", "A"),
        (4, None, None, None, "Google Play", "A"),
        (5, None, None, None, "Google Play", "A"),
    ]
    out = sorted(tuple(r) for r in cleaning.dedup_reviews(raw_rows(spark, rows)).collect())
    assert [r[0] for r in out] == [1, 3, 4]
    assert out[0][4] == "Google Play"


def test_blank_text_is_dropped_untrimmed(spark):
    texts = [None, "", "\t\n", " ", " \u0085", " ok "]
    rows = [(i, t, 3, ts(2024, 1, 1), "s", "A") for i, t in enumerate(texts)]
    kept = cleaning.drop_blank_text(raw_rows(spark, rows)).collect()
    assert [r["review_text"] for r in kept] == [" ok "]


def test_utc_day_of_offset_time(spark):
    df = spark.createDataFrame([("2024-03-01T01:30:00+03:00",)], "s string").select(
        cleaning.utc_day(F.to_timestamp("s")).alias("d"))
    assert df.first()["d"] == dt.date(2024, 2, 29)


def test_cleaning_yield_counts_losses_by_cause(spark):
    rows = [(i, f"text {i}", 3, ts(2024, 1, 1), "s", "A") for i in range(6)]
    rows += [(10, "text 0", 3, ts(2024, 1, 1), "s", "A"), (11, "text 1", 3, ts(2024, 1, 1), "s", "A"),
             (12, None, 3, ts(2024, 1, 1), "s", "A"), (13, " \t", 3, ts(2024, 1, 1), "s", "A")]
    registry = spark.createDataFrame([("app", "A", 1, "s", "en", "us", 400)], schemas.APP_REGISTRY)
    r = cleaning.cleaning_yield(raw_rows(spark, rows), registry).first()
    assert (r["raw"], r["duplicates"], r["null_text"], r["blank_text"], r["clean"]) == (10, 2, 1, 1, 6)
    assert r["loss_rate"] == pytest.approx(0.4)


def test_cleaning_yield_of_empty_input(spark):
    registry = spark.createDataFrame([], schemas.APP_REGISTRY)
    r = cleaning.cleaning_yield(raw_rows(spark, []), registry).first()
    assert (r["raw"], r["clean"], r["loss_rate"]) == (0, 0, 1.0)


@pytest.mark.parametrize("partitions", [1, 3, None])
def test_gap_free_ids_match_a_global_rank(spark, partitions):
    random.seed(partitions)
    seqs = random.sample(range(-500, 5000), 700)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(7)
    out = assign_gap_free_ids(df, ["seq"], "id", start=5, partitions=partitions).collect()
    got = sorted((r["seq"], r["id"]) for r in out)
    assert got == [(s, i + 5) for i, s in enumerate(sorted(seqs))]


def test_widely_spaced_numbers_give_few_offsets(spark):
    placed = place_rows(spark.range(3000).select((F.col("id") * 10**12).alias("seq")), ["seq"], partitions=6)
    offsets = [r["offset"] for r in partition_offsets(placed).orderBy("part").collect()]
    assert 1 < len(offsets) <= 6 and offsets[0] == 0 and offsets == sorted(offsets)


# Stop words and lemmas invented for these cases.
STOP = {"good", "app", "bank", "the"}
LEMMAS = {"banks": "bank", "crashes": "crash"}


@pytest.mark.parametrize("text,expected", [
    ("Doesn't work!! http://x.y @me #bad", "doesnt work"),
    ("Good banks, good app", "bank"),
    ("slow,very très", "slowvery très"),
    (None, ""), ("awwww", ""), ("\U0001F600\U0001F44D", ""),
    ("I cannot login, wanna GOTTA", "can not login wan got"),
    ("ΟΔΟΣ crashes", "οδος crash"),
])
def test_normalize_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.normalize_text("t", STOP, LEMMAS).alias("n")).first()["n"] == expected


@pytest.mark.parametrize("inline", [0, 100])
def test_word_lists_give_equal_rows_inlined_and_joined(spark, inline):
    # Word lists and texts made up for the test.
    stop = dictionaries.stop_word_set(spark.createDataFrame([(w,) for w in [*STOP, "good", None]], "term string"), inline)
    lemmas = dictionaries.lemma_map(spark.createDataFrame([*LEMMAS.items(), ("x", None)], "form string, lemma string"), inline)
    weights = dictionaries.weight_map(spark.createDataFrame([("Good", 1.5), ("slow", -1.0), (None, 1.0)], "term string, weight double"), inline)
    assert isinstance(stop, type(lemmas)) == (inline == 0)
    texts = ["Good banks, slow slow crashes", None, "", "the app", "the app", "cannot", "good " * 3000 + "banks"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = dictionaries.with_lexicon_z(dictionaries.with_keyword_tokens(df, "t", stop, lemmas), "t", weights).orderBy("i").collect()
    assert [r["t"] for r in rows] == texts
    assert [r["tokens"] for r in rows] == [["bank", "slow", "slow", "crash"], [], [], [], [], ["can", "not"], ["bank"]]
    assert [r["z"] for r in rows] == [-0.5, 0, 0, 0, 0, 0, 4500]


def test_term_counts_match_a_brute_force_count(spark):
    random.seed(7)
    arrays = [[random.choice("abcde") * random.randint(1, 2) for _ in range(random.randint(0, 30))]
              for _ in range(50)]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    runs = df.withColumn("a", F.array_sort("a")).withColumn("starts", T.run_starts("a"))
    for r in runs.select("i", T.run_counts("a", "starts").alias("c")).collect():
        assert {x["term"]: x["tf"] for x in r["c"]} == dict(collections.Counter(arrays[r["i"]]))


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(T.ngrams("t")).collect()]
    assert got == [["a", "b", "c", "a b", "b c"], ["a"], []]


@pytest.mark.parametrize("label,score,cls", [
    ("POSITIVE", 0.5, "Neutral"), ("NEGATIVE", 0.5, "Neutral"), ("NEGATIVE", 0.51, "Negative"),
    ("OTHER", 0.9, "Neutral"), ("positive", 0.9, "Neutral"), (None, None, "Neutral"),
])
def test_signed_score_and_class(spark, label, score, cls):
    df = spark.createDataFrame([(label, score)], "l string, s double")
    out = df.select(S.sentiment_class(S.signed_sentiment("l", "s")).alias("c")).first()["c"]
    assert out == cls


@pytest.mark.parametrize("text,theme", [
    ("Quick!", "User Interface & Experience"),
    ("crash at LOGIN", "Account Access Issues, Reliability & Bugs"),
    ("ok", "General/Other"), (None, "General/Other"),
    ("unstable footprint", "Account Access Issues, Reliability & Bugs"),
])
def test_tag_themes(spark, text, theme):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tag_themes("t")).first()[0] == theme


def test_complaint_predicate(spark):
    df = spark.createDataFrame([("SLOW", 3), ("slow", 4), ("fast transaction", 1), (None, 1), ("delay", None)],
                               "t string, r int")
    assert [r[0] for r in df.select(is_complaint("t", "r")).collect()] == [True, False, False, False, False]


def test_box_stats_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 4, 10)] + [(1, None), (None, 3.0)],
                               "rating int, normalized_sentiment double")
    r = reports.sentiment_box_stats(df).collect()
    assert len(r) == 1
    assert (r[0]["n"], r[0]["q1"], r[0]["median"], r[0]["q3"]) == (4, 1.75, 3.0, 5.5)
    assert (r[0]["lower_whisker"], r[0]["upper_whisker"], r[0]["outliers"]) == (1.0, 10.0, 0)


def test_box_stats_outliers(spark):
    vals = [0.0] * 10 + [1.0] * 10 + [100.0, -100.0]
    df = spark.createDataFrame([(2, v) for v in vals], "rating int, normalized_sentiment double")
    r = reports.sentiment_box_stats(df).first()
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (0.0, 1.0, 2)


def test_tfidf_worked_example(spark):
    df = spark.createDataFrame([(1, "A", "slow transfer"), (2, "A", "slow slow"), (3, "B", "nice")],
                               "review_id long, bank string, review string")
    docs, vocab, weighted, scores, top = keywords.fit_and_rank(df, set(), {})
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["slow"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["nice"] == pytest.approx(1.693147, abs=1e-6)
    w = {(r["review_id"], r["term"]): r["weight"] for r in weighted.collect()}
    assert w[(1, "slow")] == pytest.approx(0.473630, abs=1e-6)
    assert w[(1, "transfer")] == pytest.approx(0.622766, abs=1e-6)
    assert w[(2, "slow")] == pytest.approx(0.835592, abs=1e-6)
    assert w[(2, "slow slow")] == pytest.approx(0.549351, abs=1e-6)
    assert w[(3, "nice")] == pytest.approx(1.0)
    ranked = sorted((r["bank"], r["rank"], r["term"]) for r in top.collect())
    assert ranked == [("A", 1, "slow"), ("A", 2, "slow transfer"), ("A", 3, "transfer"), ("A", 4, "slow slow"),
                      ("B", 1, "nice")]


def test_theme_distribution_reproduces_published_shares(spark):
    # Counts per theme combination for three banks of 400 reviews each.
    counts = {
        "X": [341, 23, 10, 8, 6, 5, 3, 1, 1, 1, 1],
        "Y": [312, 28, 21, 9, 6, 5, 4, 3, 3, 2, 1, 1, 1, 1, 1, 1, 1],
        "Z": [292, 39, 23, 14, 5, 5, 3, 3, 3, 3, 3, 2, 1, 1, 1, 1, 1],
    }
    rows = [(bank, f"combo{i}") for bank, cs in counts.items() for i, c in enumerate(cs) for _ in range(c)]
    df = spark.createDataFrame(rows, "bank string, identified_theme string")
    got = {(r["bank"], r["identified_theme"]): r["pct"] for r in themes.theme_distribution(df).collect()}
    share = {1: 0.2, 3: 0.8, 5: 1.2, 9: 2.2, 21: 5.2, 23: 5.8, 39: 9.8, 341: 85.2}
    for bank, cs in counts.items():
        for i, c in enumerate(cs):
            assert got[(bank, f"combo{i}")] == share.get(c, c / 4)


def test_complaint_counts_zero_fill_and_total(spark):
    df = spark.createDataFrame([("A", "slow", 1), ("A", "fine", 1), ("B", "fine", 5)],
                               "bank string, review_text string, rating int")
    got = sorted((r["bank"] or "", r["is_total"], r["complaints"]) for r in reports.complaint_counts(df).collect())
    assert got == [("", True, 1), ("A", False, 1), ("B", False, 0)]
    empty = spark.createDataFrame([], "bank string, review_text string, rating int")
    assert reports.complaint_counts(empty).count() == 0


def test_sentiment_share_handles_zero_classes(spark):
    df = spark.createDataFrame([("A", "Positive")] * 3 + [("B", "Mixed")], "bank string, final_sentiment string")
    got = sorted((r["bank"], r["sentiment"], r["n"], r["pct"]) for r in reports.sentiment_share(df).collect())
    assert got == [("A", "Negative", 0, 0.0), ("A", "Neutral", 0, 0.0), ("A", "Positive", 3, 100.0)]


def test_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(s, n) for s, n in [(2925, 1000), (-2925, 1000), (1, 3), (2, 3), (0, 5)]],
                               "s long, n long")
    got = [str(r[0]) for r in df.select(reports.mean_half_away(F.col("s"), F.col("n"))).collect()]
    assert got == ["2.93", "-2.93", "0.33", "0.67", "0.00"]
