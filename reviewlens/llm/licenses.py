"""License notices in documents.

Templates of known notices are winnowed: of every few neighbouring character
grams, the one with the least hash enters an inverted index. Each gram of a
document is looked up there; around a hit, the words of template and document
are aligned within a band, which gives the share of the template that is present
and the span of the passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, license_id string, coverage double, start long, end long, passage string"
GRAM = 12  # letters and digits in a gram
WINDOW = 6  # a shared run of GRAM + WINDOW - 1 letters and digits is always found
BAND = 8  # words that may be missing or added
MIN_COVERAGE = 0.8

# Notices as their licenses recommend or as is common practice: what opens a notice, and the name and
# version that tell it from others. What follows a slash in a key is another wording of the same license.
_NAMED = {
    "Apache-1.1": ("Licensed under the", "Apache License, Version 1.1"),
    "Apache-2.0": ("Licensed under the", "Apache License, Version 2.0"),
    "MIT": ("Released under the", "MIT License"),
    "ISC": ("Released under the", "ISC License"),
    "Zlib": ("Released under the", "zlib License"),
    "BSD-2-Clause": ("Released under the", "BSD 2-Clause License"),
    "BSD-3-Clause": ("Released under the", "BSD 3-Clause License"),
    "GPL-1.0": ("licensed under the", "GNU General Public License, version 1"),
    "GPL-2.0": ("licensed under the", "GNU General Public License, version 2"),
    "GPL-3.0": ("licensed under the", "GNU General Public License, version 3"),
    "LGPL-2.0": ("licensed under the", "GNU Library General Public License, version 2"),
    "LGPL-2.1": ("licensed under the", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("licensed under the", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("licensed under the", "GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("under the terms of the", "GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("under the terms of the", "GNU Free Documentation License, Version 1.3"),
    "MPL-1.1": ("subject to the", "Mozilla Public License Version 1.1"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the", "Mozilla Public License, v. 2.0"),
    "EPL-1.0": ("under the terms of the", "Eclipse Public License v1.0"),
    "EPL-2.0": ("under the terms of the", "Eclipse Public License 2.0"),
    "EUPL-1.2": ("Licensed under the", "EUPL, Version 1.2"),
    "BSL-1.0": ("Distributed under the", "Boost Software License, Version 1.0"),
    "Artistic-2.0": ("licensed under the", "Artistic License 2.0"),
    "CC0-1.0": ("Licensed under", "CC0 1.0"),
    "All-rights-reserved": ("", "All rights reserved"),
    "Some-rights-reserved": ("", "Some rights reserved"),
}
for _id, _gnu, _version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                            ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    _NAMED[f"{_id}-or-later"] = (
        "under the terms of the", f"GNU {_gnu} Public License as published by the Free Software Foundation, either version {_version}")
for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
    _last = "NoDerivatives" if _version == "4.0" else "NoDerivs"
    for _kind, _long in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", f"-{_last}"),
                         ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", f"-NonCommercial-{_last}")):
        _NAMED[f"CC-{_kind}-{_version}"] = ("Licensed under", f"CC {_kind} {_version}")
        _NAMED[f"CC-{_kind}-{_version}/long"] = ("licensed under a", f"Creative Commons Attribution{_long} {_version}")

NAMES = {k: name for k, (_, name) in _NAMED.items()}
NOTICES = {k: f"{opening} {name}".strip() for k, (opening, name) in _NAMED.items()} | {
    # The BSD licenses share this line, whatever the number of their clauses.
    "BSD-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

_FOLD = np.zeros(256, np.uint64)  # 0 for bytes that grams skip
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789":
    _FOLD[_c] = _c
    _FOLD[ord(chr(_c).upper())] = _c
_BASE = 0x9E3779B97F4A7C15
WORD = re.compile(rb"[A-Za-z0-9]+")


def grams(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each gram, and the position in ``data`` of each letter or digit."""
    folded = _FOLD[np.frombuffer(data, np.uint8)]
    places = np.flatnonzero(folded)
    values = folded[places]
    if len(values) < GRAM:
        return np.zeros(0, np.uint64), places
    # Doubling: the hash of 2n characters from those of n; GRAM is 8 + 4.
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    two = values[:-1] * power(1) + values[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    whole = eight[:-4] * power(4) + four[8:]
    return whole ^ (whole >> np.uint64(29)), places


def _whole_name(name: str) -> re.Pattern[bytes]:
    """Finds ``name`` with no word missing or added; a whole version number is not the start of another one."""
    words = rb"[^A-Za-z0-9]+".join(WORD.findall(name.encode()))
    return re.compile(rb"(?<![A-Za-z0-9])" + words + rb"(?![A-Za-z0-9]|\.[1-9])", re.I)


class NoticeIndex:
    """Winnowed grams of the templates, and alignment around a document's hits.

    Where ``NAMES`` has the name that a template ends with, a passage must hold it whole.
    """

    def __init__(self, notices: Mapping[str, str]):
        self.words = {k: [w.lower() for w in WORD.findall(v.encode())] for k, v in notices.items()}
        # Where each word begins, in letters and digits.
        self.starts = {k: list(accumulate(map(len, words), initial=0))[:-1] for k, words in self.words.items()}
        self.names = {k: _whole_name(NAMES[k]) for k, v in notices.items() if k in NAMES and v.endswith(NAMES[k])}
        self.index: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, text in notices.items():
            hashes, _ = grams(text.encode())
            windows = range(max(len(hashes) - WINDOW + 1, min(len(hashes), 1)))
            for at in {i + int(hashes[i:i + WINDOW].argmin()) for i in windows}:
                self.index[int(hashes[at])].append((name, at))
        # A small table of hash prefixes rejects nearly all grams in one step.
        self._prefixes = np.zeros(1 << 16, bool)
        for value in self.index:
            self._prefixes[value >> 48] = True

    def find(self, data: bytes) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of the notices in ``data``, in bytes; none overlap."""
        hashes, places = grams(data)
        tried: dict[str, int] = {}
        found = []
        for at in np.flatnonzero(self._prefixes[hashes >> np.uint64(48)]):
            for name, offset in self.index.get(int(hashes[at]), ()):
                begin = at - offset  # where the template would begin, in letters and digits
                if begin <= tried.get(name, -1 << 60) + BAND:
                    continue  # the same passage, from another gram
                tried[name] = begin
                letters, slack = sum(map(len, self.words[name])), 6 * BAND
                low, high = max(begin - slack, 0), min(begin + letters + slack, len(places)) - 1
                start, end = self._whole_words(data, int(places[low]), int(places[high]) + 1)
                if not self._named(name, data, start, end):
                    continue
                match = self._around(name, offset, data, start, end, int(places[at]), int(places[at + GRAM - 1]) + 1)
                if match and match[0] >= MIN_COVERAGE * len(self.words[name]) and self._named(name, data, *match[1:]):
                    found.append((match[0], match[0] / len(self.words[name]), -(match[2] - match[1]), name, match[1], match[2]))
        best: list[tuple[str, float, int, int]] = []
        # Of overlapping notices, the one with the most matching words in the tightest span stands.
        chosen: list[tuple[int, int]] = []
        for _, coverage, _, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], -f[2], f[3], f[4])):
            place = bisect_left(chosen, (start, end))
            if (not place or chosen[place - 1][1] <= start) and (place == len(chosen) or end <= chosen[place][0]):
                chosen.insert(place, (start, end))
                best.append((name.partition("/")[0], coverage, start, end))
        return sorted(best, key=lambda b: b[2])

    def _named(self, name: str, data: bytes, start: int, end: int) -> bool:
        """Whether the license's own name lies between ``start`` and ``end``."""
        if name not in self.names:
            return True
        found = self.names[name].search(data, start, end + 2)  # with what may go on a version number
        return found is not None and found.end() <= end

    def _around(self, name: str, offset: int, data: bytes, start: int, end: int, first: int, last: int) -> tuple[int, int, int] | None:
        """The best match between ``start`` and ``end`` that shares letters with the gram from ``first`` to ``last``.

        The gram begins ``offset`` letters into the template, which tells the two texts' words that lie side by side.
        Other copies of the notice may lie beside it. A gram may begin or end in a word that isn't part of the match.
        """
        words = [(m[0].lower(), m.start() + start, m.end() + start) for m in WORD.finditer(data[start:end])]
        beside = bisect_right(self.starts[name], offset) - 1
        while match := align(self.words[name], words, next(i for i, w in enumerate(words) if w[2] > first) - beside):
            if match[1] < last and first < match[2]:
                return match
            words = [w for w in words if (w[1] >= match[2] if match[2] <= first else w[2] <= match[1])]
        return None

    @staticmethod
    def _whole_words(data: bytes, start: int, end: int) -> tuple[int, int]:
        while start and data[start - 1:start].isalnum():
            start -= 1
        while end < len(data) and data[end:end + 1].isalnum():
            end += 1
        return start, end


def align(template: list[bytes], words: list[tuple[bytes, int, int]], diagonal: int = 0) -> tuple[int, int, int] | None:
    """(matching words, start, end) of the best alignment within a band.

    Word i of the template is only compared with words at most ``BAND`` places from i + ``diagonal``. Words
    before and after the match are free; each word added inside costs a hundredth of a match, so the
    tightest of equal matches wins.
    """
    # best[j]: (score, matched, start, end) of the template so far, ending at words[j - 1].
    best: list[tuple[float, int, int, int] | None] = [None] * (len(words) + 1)
    for i, want in enumerate(template, diagonal):
        # Backwards, so that what a word continues doesn't hold this template word yet.
        for j in range(min(i + BAND, len(words) - 1), max(i - BAND, 0) - 1, -1):
            word, start, end = words[j]
            if word != want:
                continue
            option = (1.0, 1, start, end)
            for back in range(max(0, j - BAND), j + 1):
                before = best[back]
                if before and before[0] + 1 - 0.01 * (j - back) > option[0]:
                    option = (before[0] + 1 - 0.01 * (j - back), before[1] + 1, before[2], end)
            if best[j + 1] is None or option[0] >= best[j + 1][0]:
                best[j + 1] = option
    found = max(filter(None, best), key=lambda option: option[0], default=None)
    return found and found[1:]


def scan_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per license notice in ``docs`` (doc_id, text).

    Returns doc_id, license_id, coverage (share of the template's words present),
    start and end in characters, and the passage. Null and empty texts have no
    notices; repeated rows report theirs each. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        schema = pa.schema([("doc_id", pa.int64()), ("license_id", pa.string()), ("coverage", pa.float64()),
                            ("start", pa.int64()), ("end", pa.int64()), ("passage", pa.string())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                for name, coverage, start, end in index.find(data):
                    before, passage = data[:start].decode("utf-8", "replace"), data[start:end].decode("utf-8", "replace")
                    rows.append({"doc_id": doc_id.as_py(), "license_id": name, "coverage": coverage, "start": len(before),
                                 "end": len(before) + len(passage), "passage": passage})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
