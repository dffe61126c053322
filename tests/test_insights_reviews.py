"""Incidents, edits after replies, suggested replies, theme terms and the neutral threshold, on small made-up reviews."""

import datetime as dt
import random

from pyspark.sql import functions as F

from reviewlens.operators import history, incidents, replies, theme_terms, thresholds
from reviewlens.operators.dictionaries import with_keyword_tokens
from reviewlens.plans import inputs, insights

START = dt.date(2024, 1, 1)
CHANGES = "app_id string, review_uid string, at timestamp, ingest_seq long, content string, score int"


def day(n):
    return START + dt.timedelta(days=n)


def moment(hour):
    return dt.datetime(2024, 1, 1, hour)


def test_incidents_span_unbroken_days_and_name_the_first_of_tied_themes(spark):
    rows = [("A", day(0), 5, "fine")]
    rows += [("A", day(15), 1, "too early to judge")] * 9
    rows += [("A", day(40), 1, "login fails")] * 6 + [("A", day(41), 2, "so slow")] * 6 + [("A", day(41), 5, "slow")] * 9
    rows += [("A", day(43), 3, None)] * 9 + [("A", None, 1, "undated")] * 50 + [("A", day(90), None, "unrated")] * 50
    found = incidents.detect_incidents(incidents.daily_low_ratings(
        spark.createDataFrame(rows, "bank string, date date, rating int, review_text string"))).collect()
    assert sorted(tuple(r) for r in found) == [
        ("A", day(40), day(41), 12, 9 / 28, "Account Access Issues"), ("A", day(43), day(43), 9, 21 / 28, None)]


def test_replies_count_from_the_version_before_until_the_edit(spark):
    versions = [("a", "u", None, 1, "x", 1), ("a", "u", moment(1), 2, "x", 2), ("a", "u", moment(3), 3, "x", 5),
                ("a", "u", moment(5), 4, "x", 4), ("a", "u", moment(7), 5, "x", None), ("a", "v", moment(1), 6, "x", 3), ("a", "v", moment(2), 7, "x", 3)]
    times = [("a", "u", moment(1)), ("a", "u", moment(1)), ("a", "u", moment(5)), ("a", "u", None), ("a", "w", moment(1))]
    rows = history.review_history(spark.createDataFrame(versions, CHANGES))
    edits = replies.edits_with_replies(rows, spark.createDataFrame(times, "app_id string, review_uid string, replied_at timestamp"))
    assert sorted((r["review_uid"], r["score_change"], r["replied"]) for r in edits.collect()) == [("u", -1, False), ("u", 3, True), ("v", 0, False)]
    found = replies.rating_after_reply(edits.withColumn("bank", F.lit("A")))
    assert sorted(tuple(r) for r in found.collect()) == [("A", False, 2, 0, 1, 1, -0.5), ("A", True, 1, 1, 0, 0, 3.0)]


def test_current_reviews_are_those_of_the_history(spark, sf0001):
    rows = insights._registered(spark, sf0001)
    found = {tuple(r) for r in history.current_reviews(rows).select(*history.REVIEW, "at", "content", "score").collect()}
    past = insights.review_history(spark, sf0001).where("is_current")
    assert found == {tuple(r) for r in past.select(*history.REVIEW, "valid_from", "content", "score").collect()}


def test_suggested_replies_are_the_nearest(spark, sf001):
    found = {r["ingest_seq"]: r for r in insights.suggest_replies(spark, sf001).collect()}
    current = history.current_reviews(insights._registered(spark, sf001), "bank", "reply_content")
    tokens = with_keyword_tokens(current, "content", inputs.stop_words(spark, sf001), inputs.lemmas(spark, sf001)).collect()
    answered, asked = {}, []
    for r in tokens:
        if (r["reply_content"] or "").strip():
            answered.setdefault(r["bank"], []).append((set(r["tokens"]), r))
        elif r["score"] is not None and r["score"] <= 3:
            asked.append((set(r["tokens"]), r))
    assert set(found) == {r["ingest_seq"] for _, r in asked} and len(asked) > 100
    by_seq = {r["ingest_seq"]: (words, r) for rows in answered.values() for words, r in rows}
    missed = 0
    for words, r in asked:
        best = max((len(words & w) / max(len(words | w), 1) for w, _ in answered.get(r["bank"], [])), default=0)
        got = found[r["ingest_seq"]]
        if got["similar_seq"] is None:
            assert got["similarity"] is None and got["suggested_reply"] is None
            missed += best >= 0.5
            continue
        others, example = by_seq[got["similar_seq"]]
        assert example["bank"] == r["bank"] == got["bank"] and got["suggested_reply"] == example["reply_content"]
        assert got["similarity"] == len(words & others) / len(words | others) >= 0.5
        missed += best > got["similarity"]
    assert missed <= 0.05 * len(asked)


def test_reviews_without_words_or_answers_get_no_reply(spark):
    rows = [(1, "A", None, ["slow", "app"]), (2, "A", None, []), (3, "B", None, ["slow", "app"]), (4, "A", "Sorry", ["app", "slow", "slow"]), (5, "A", "Hm", [])]
    sets = replies.with_word_sets(spark.createDataFrame(rows, "ingest_seq long, bank string, reply_content string, tokens array<string>"))
    found = replies.suggest_replies(sets.where("reply_content IS NULL"), sets.where("reply_content IS NOT NULL"))
    assert sorted(map(tuple, found.collect())) == [(1, "A", 4, 1.0, "Sorry"), (2, "A", None, None, None), (3, "B", None, None, None)]


def test_no_more_similar_set_is_missed_across_blocks(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice("AB"), "Hm" if i % 2 else None, draw.sample([f"w{w}" for w in range(12)], draw.randint(1, 8))) for i in range(600)]
    sets = replies.with_word_sets(spark.createDataFrame(rows, "ingest_seq long, bank string, reply_content string, tokens array<string>"))
    open_sets, answered = (sets.where(f"reply_content IS {kind}").select("bank", "set_id", "words").distinct() for kind in ("NULL", "NOT NULL"))
    found = {(r["bank"], bytes(r["set_id"])): r["similarity"] for r in replies.most_similar_sets(open_sets, answered, block_words=300).collect()}
    known, expected = answered.collect(), {}
    for r in open_sets.collect():
        words = set(r["words"])
        best = max(len(words & set(k["words"])) / len(words | set(k["words"])) for k in known if k["bank"] == r["bank"])
        if best >= 0.5:
            expected[r["bank"], bytes(r["set_id"])] = best
    assert found == expected


def test_theme_terms_need_a_review_without_theme(spark):
    support, access = ["Customer Support"], ["Account Access Issues"]
    docs = [(support, ["agent", "rude", "support"]), (support, ["agent"]), (access, ["pin", "rude"]), ([], ["agent", "support"]), ([], [])]
    df = spark.createDataFrame([(themes, [(t, 1) for t in terms]) for themes, terms in docs], "themes array<string>, counts array<struct<term:string,tf:int>>")
    found = [tuple(r)[:6] for r in theme_terms.suggest_theme_keywords(df).collect()]
    assert found == [("Customer Support", 1, "agent", 2, 2, 1)]
    assert theme_terms.suggest_theme_keywords(df.limit(0)).count() == 0


def test_a_score_at_the_threshold_is_neutral(spark):
    rows = [(3, "0.6000"), (5, "0.6001"), (1, "-0.6000"), (2, "-0.9000"), (0, "0.9"), (None, "0.9"), (4, None)]
    df = spark.createDataFrame(rows, "rating int, s string").select("rating", F.col("s").cast("decimal(5,4)").alias("normalized_sentiment"))
    found = {str(r["threshold"]): r for r in thresholds.tune_neutral_threshold(df).collect()}
    assert len(found) == 51 and [t for t, r in found.items() if r["is_best"]] == ["0.60"]
    assert tuple(found["0.60"])[1:5] == (1, 2, 1, 0.75) and tuple(found["0.59"])[1:5] == (2, 0, 2, 0.75)
    assert thresholds.tune_neutral_threshold(df.limit(0)).count() == 0
