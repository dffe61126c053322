import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlens.llm import packing, token_records
from reviewlens.llm.queries import tokenizer_file
from reviewlens.llm.tokens import WordEncoder
from reviewlens.session import work_dir
from tests.llm.rows import ODD, no_docs, odd_docs


@pytest.fixture(scope="module")
def whole():
    """Encodes whole texts at once."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


ENCODER = None


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"ab'sé漢1 \n\t.,!  \0", "<|endoftext|>"]), max_size=30).map("".join))
@example("a<|endoftext|>b")
def test_words_encode_like_whole_texts(whole, text):
    global ENCODER
    ENCODER = ENCODER or WordEncoder(tokenizer_file())
    assert ENCODER.encode(pa.array([text], pa.string()), 9)[0].tolist() == [*whole(text), 9]


def test_records_round_trip_in_id_order(spark, whole):
    rows = token_records.token_stream(spark, odd_docs(spark), work_dir(spark, "t"), tokenizer_file(), 0).collect()
    rows.sort(key=lambda r: r["start"])
    want = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in rows] == [w[0] for w in want]
    start = 0
    for row, doc in zip(rows, want):
        ids = [*whole(doc[1]), 0]
        assert row["start"] == start and np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        start += len(ids)


def test_index_reads_chosen_records(spark, whole):
    folder = work_dir(spark, "t")
    index = token_records.write_token_records(odd_docs(spark), folder, tokenizer_file(), 0)
    row, = token_records.read_token_records(index.where("doc_id = 5"), folder).collect()
    assert np.frombuffer(row["token_ids"], "<u4").tolist() == [*whole(ODD[4][1]), 0]


@pytest.mark.parametrize("at", [0, 9, 14, 19])
def test_damaged_records_are_refused(at):
    record = bytearray(token_records.frame(b"12345678"))
    assert token_records.unframe(bytes(record)) == b"12345678"
    record[at] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=80))
def test_packing_places_every_id_once(lengths):
    held = defaultdict(list)
    sequences = packing.pack(lengths, 64)
    for pieces in sequences:
        assert 0 < sum(p[2] for p in pieces) <= 64
        for doc, start, size in pieces:
            held[doc].append((start, size))
    for doc, n in enumerate(lengths):
        at = 0
        for start, size in sorted(held[doc]):
            assert start == at and size > 0
            at += size
        assert at == n
    loose = [s for s in sequences if 64 - sum(p[2] for p in s) >= packing.MIN_CUT]
    assert len(loose) <= 1


def test_tree_takes_the_first_bin_with_room():
    draw = random.Random(1)
    tree, room = packing.RoomTree(200, 100), [100] * 200
    for _ in range(200):
        size = draw.randint(1, 100)
        first = next(i for i, r in enumerate(room) if r >= size)
        room[first] -= size
        assert tree.take(size) == first


def test_packed_pieces_hold_the_documents(spark, whole):
    rows = packing.pack_documents(odd_docs(spark), tokenizer_file(), 1, capacity=128).collect()
    assert sum(r["length"] for r in rows) == sum(len(whole(d[1])) + 1 for d in ODD)
    pieces = sorted((r["start"], r["token_ids"]) for r in rows if r["doc_id"] == 6)
    assert zlib.crc32(b"".join(p[1] for p in pieces)) == zlib.crc32(np.array([*whole(ODD[5][1]), 1], "<u4").tobytes())
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]


def test_empty_tables(spark):
    assert packing.pack_documents(no_docs(spark), tokenizer_file(), 1).count() == 0
    assert token_records.token_stream(spark, no_docs(spark), work_dir(spark, "t"), tokenizer_file(), 0).count() == 0
    assert os.path.exists(tokenizer_file())
