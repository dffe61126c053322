import random

from reviewlens.llm import queries
from reviewlens.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import ODD, no_docs, odd_docs
from tests.oracle import assert_same


def plain(docs, min_chars=10):
    """What is left of each document, by comparing all lines at once."""
    def key(line):
        line = line.strip(" \t\n\r\x0b\x0c")
        return "".join(c.lower() if c.isascii() else c for c in line)
    holders = {}
    for doc_id, text in docs:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < min_chars or doc_id == min(holders[key(x)])]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_of_small_documents(spark):
    draw = random.Random(5)
    # Lines made up for the test: near misses in case and white space, short ones, accents at the length limit.
    pool = ["the same line", " The SAME line\t", "short", "", "éàüöéàüöéà", "éàüöéàüöé", "ÉÀüöéàüöéà", " the same line", *(f"line number {i}" for i in range(40))]
    docs = [(draw.randrange(1000) if i % 50 else None, "\n".join(draw.choices(pool, k=draw.randrange(1, 8)))) for i in range(400)]
    docs += [(2000, None), (2001, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted((tuple(r) for r in drop_repeated_lines(df).collect()), key=str) == plain(docs)


def test_a_full_filter_changes_nothing(spark):
    docs = [(i, f"only in number {i}\nshared by several {i // 3}") for i in range(3000)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted((tuple(r) for r in drop_repeated_lines(df, max_bits=1 << 6).collect()), key=str) == plain(docs)


def test_odd_and_absent_rows(spark):
    found = sorted((tuple(r) for r in drop_repeated_lines(odd_docs(spark)).collect()), key=str)
    assert found == plain([r[:2] for r in ODD])
    assert drop_repeated_lines(no_docs(spark)).count() == 0


def test_query_matches_sql(spark, sf001):
    assert assert_same(queries.document_lines(spark, sf001), sf001, queries.DOCUMENT_LINES_SQL) > 0
