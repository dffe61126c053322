import hashlib
import random
from collections import defaultdict

import xxhash

from reviewlens.llm import exact_dedup, simhash
from reviewlens.llm.components import connected_components
from tests.llm.rows import ODD, no_docs, odd_docs


def test_equal_texts_are_grouped(spark):
    docs = [(i, ["same", "other", None, ""][i % 4] if i < 4000 else f"text {i}") for i in range(4100)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for keep, best in (("largest", max), ("smallest", min)):
        groups = defaultdict(list)
        for i, text in docs:
            groups[text or ""].append(i)
        want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
        rows = exact_dedup.group_equal_texts(df, keep).collect()
        assert len(rows) == len(docs) and {tuple(r) for r in rows} == want


def test_one_row_of_equal_texts_stays(spark):
    kept = exact_dedup.drop_equal_texts(odd_docs(spark))
    assert kept.columns == odd_docs(spark).columns
    rows = [tuple(r) for r in kept.collect()]
    assert sorted(rows, key=str) == sorted([ODD[i] for i in (0, 2, 4, 5, 6, 8)], key=str)
    assert exact_dedup.drop_equal_texts(no_docs(spark)).count() == 0
    assert exact_dedup.group_equal_texts(no_docs(spark)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    for text in [None, "", " \n", "One", "one two", "One two  three", "a b c d a b c d é É ß", *(r[1] for r in ODD if r[0] != 6)]:
        assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def components_of(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if a < b and bin((a ^ b) % (1 << 64)).count("1") <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_links_find_every_near_pair(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) - (1 << 63) for _ in range(100)}
    for centre in list(values)[:20]:
        at = centre
        for _ in range(6):  # chains of near values
            at ^= 1 << draw.randrange(63) | 1 << draw.randrange(63)
            values.add(at)
    crowd = next(iter(values))  # many values that share most blocks
    values |= {crowd ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a, 12)}
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    found = {r["node"]: r["root"] for r in connected_components(simhash.links(df, 2)).collect()}
    assert {v: found.get(v, v) for v in values} == components_of(values, 2)


def test_near_duplicates(spark):
    rows = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(odd_docs(spark)).collect()}
    assert rows == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7), (None, None)}
    kept = simhash.drop_near_duplicates(odd_docs(spark))
    assert kept.columns == odd_docs(spark).columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 3, 5, 6, 7, None]
    assert simhash.near_duplicate_groups(no_docs(spark)).count() == 0
    assert simhash.drop_near_duplicates(no_docs(spark)).count() == 0
