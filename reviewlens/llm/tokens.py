"""Fast encoding with a public byte-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space inside a run of white space does not start a new pre-token, so a text
# that has one is encoded in one piece.
_SPACE = r"[\t-\r\x{85}\p{Z}]"
INNER_SPACE = f"{_SPACE} (?:{_SPACE}|\\z)"
# Where a word ends besides at a space: at a full stop or comma before white space, and at a line break between words.
WORD_END = re.compile(r"[.,\n](?:(?<=[^\W_][.,])(?=\s)|(?<=\S\n)(?=\S))")
PLAIN_WORD = re.compile(r" ?\S+")
LINES = 200
CACHE_WORDS = 500_000  # about 110 MB
LONGEST_WORD = 64  # characters of a word worth remembering


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Byte-level BPE never merges across the space that opens a word, so the ids
    of a text are those of its words put together. The ids are exactly those of
    encoding the whole text; only repeated words are not encoded again.
    ``tokenizer_file`` must be a byte-level BPE file without added prefix space.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # Added tokens such as <|endoftext|> are matched before a text is split, so a text that has one is encoded in one piece.
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_break = self._ids(["\n"])[0][0]
        self._known: dict[str, bytes] = {}

    @property
    def vocabulary(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uintc) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word. Plain words go in lines, as few long texts take less time than many short ones."""
        plain, found = [], {}
        for word in words:
            if PLAIN_WORD.fullmatch(word):
                plain.append(word)
            else:
                found[word] = self._ids([word])[0].tobytes()
        for at in range(0, len(plain), LINES):
            part = plain[at:at + LINES]
            ids = self._ids(["\n".join(part) + "\n"])[0]
            data, size, start = ids.tobytes(), ids.itemsize, 0
            # A line break between plain words is always a token of its own.
            for word, end in zip(part, (np.flatnonzero(ids == self._line_break) * size).tolist()):
                found[word] = data[start:end]
                start = end + size
        return found

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of different words, which are remembered."""
        known = self._known
        new = [w for w in words if w not in known]
        known.update(self._encode(new))
        out = [known[w] for w in words]
        # Once the cache is full it keeps the words it met first, which are the commonest.
        full = len(known) > CACHE_WORDS
        for word in new:
            if full or len(word) > LONGEST_WORD:
                del known[word]
        return out

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Ids of each text (null counts as empty) followed by ``end_id``."""
        texts, end = pc.fill_null(texts, ""), np.array([end_id], np.uintc)
        whole = pc.or_(pc.match_substring(texts, "\0"), pc.match_substring_regex(texts, INNER_SPACE))
        for token in self._added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        marked = [WORD_END.sub("\0\\g<0>\0", t) for t in texts.filter(pc.invert(whole)).to_pylist()]
        split = pc.split_pattern(pc.replace_substring(pa.array(marked, texts.type), " ", "\0 "), "\0")
        # Each different word is looked up once; its ids are then laid out wherever it occurs.
        coded = split.flatten().dictionary_encode()
        found, codes = self._words(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // end.itemsize
        starts, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(found), np.uintc)[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())]
        bounds = np.concatenate([[0], ends])[split.offsets.to_numpy()]
        plain = (ids[a:b] for a, b in zip(bounds, bounds[1:]))
        return [np.concatenate([self._ids([text.as_py()])[0] if alone else next(plain), end])
                for text, alone in zip(texts, whole.to_pylist())]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_file)
