"""Find licence notices by conditional compression, and confirm them word by word.

A notice compresses to almost nothing once the right template serves as the
compressor's dictionary. So the text around words that speak of rights is compressed
with every template, and those that save the most are compared with it word by word,
whatever its line breaks. Of confirmed notices that overlap, the one that saves most
bytes stays.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import slices

# Licence notices as their publishers ask for them, titles of whole licences, and common one-line forms. A name says
# which version is meant, not whether later ones are allowed too.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        ' (the "Software"), to deal in the Software without restriction.',
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
        " by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU General Public License Version 2, June 1991",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
        " by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
        " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution."
        " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this"
        " software without specific prior written permission.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Creative Commons CC0 1.0 Universal",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "proprietary": ["All rights reserved."],
}
_TRIGGER = r"(?i)licen[cs]|copyright|rights\W+reserved|redistribut|hereby\W+granted|free\W+software|creative\W+commons"
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_LIST_MARK = re.compile(r"(?m)^[\s*#/;%-]*\(?[1-9a-d][.)]\s")
# Characters compressed at once for templates up to so many words; longer stretches are cut into blocks that overlap.
BLOCKS = {15: 600, 1000: 20_000}
# A template is compared word by word if it saves this share of its own size. Even short and edited notices save more.
ENOUGH = 0.1
LEVEL = 7  # lower ones of zstandard overlook short matches
FOUND = "doc_id long, begin int, end int, license string, saving double, missing array<string>, added array<string>"


class Notice(NamedTuple):
    """A confirmed notice: its place, licence, bytes and share saved by the template, and wording differences."""

    begin: int
    end: int
    name: str
    saved: int
    saving: float
    missing: list[str]
    added: list[str]


def blocks(text: str, around: int, longest: int) -> Iterator[tuple[int, int]]:
    """Begin and end of the text up to ``around`` characters from words that speak of rights."""
    low = high = -1
    for m in re.finditer(_TRIGGER, text):
        a, b = max(0, m.start() - around), min(len(text), m.end() + around)
        if low >= 0 and a <= high and b - low <= longest:
            high = b
            continue
        if low >= 0:
            yield low, high
        low, high = a, b
    if low >= 0:
        yield low, high


def words_at(text: str, low: int, high: int) -> list[tuple[int, int]]:
    """Places of the words of a block; numbers of list items are none."""
    marks = {i for m in _LIST_MARK.finditer(text, low, high) for i in range(m.start(), m.end())}
    return [m.span() for m in _WORD.finditer(text, low, high) if m.start() not in marks]


class Template:
    """A licence's notice: its words, and a compressor that has them as raw dictionary."""

    def __init__(self, name: str, text: str, plain: zstandard.ZstdCompressor) -> None:
        self.name, self.length = name, len(text)
        self.words = _WORD.findall(text.lower())
        data = " ".join(self.words).encode()
        self.press = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        self.size = len(plain.compress(data)) - len(plain.compress(b""))


class Templates:
    """All templates, by how long a block they need."""

    def __init__(self, templates: Mapping[str, list[str]]) -> None:
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        every = [Template(name, t, self.plain) for name, texts in templates.items() for t in texts]
        least = 0
        self.groups = []
        for most, longest in BLOCKS.items():
            if group := [t for t in every if least < len(t.words) <= most]:
                # Indents and comment signs make a notice longer than its template.
                self.groups.append((longest, min(4 * max(t.length for t in group), longest // 3), group))
            least = most

    def ranked(self, words: list[str], group: list[Template], enough: float = ENOUGH) -> list[Template]:
        """Templates that compress the words well, the one that saves most bytes first."""
        data = " ".join(words).encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        saved = [(alone - len(t.press.compress(data)), -i, t) for i, t in enumerate(group)]
        return [t for n, _, t in sorted(saved, reverse=True, key=lambda x: x[:2]) if n >= enough * t.size]

    def notices(self, text: str, enough: float = ENOUGH) -> list[Notice]:
        """All notices in a text, in order; of those that overlap, the one whose template saves most bytes."""
        every = {}
        for longest, around, group in self.groups:
            for low, high in blocks(text, around, longest):
                places = words_at(text, low, high)
                words = [text[a:b].lower() for a, b in places]
                matcher = difflib.SequenceMatcher(None, [], words, autojunk=False)
                for t in self.ranked(words, group, enough):
                    matcher.set_seq1(t.words)
                    for a, b, missing, added in _confirmed(matcher, t.words, words):
                        data = " ".join(words[a:b]).encode("utf-8", "replace")
                        alone = len(self.plain.compress(data))
                        saved = alone - len(t.press.compress(data))
                        every[places[a][0], places[b - 1][1], id(t)] = Notice(places[a][0], places[b - 1][1], t.name, saved, saved / alone, missing, added)
        kept: list[Notice] = []
        for n in sorted(every.values(), key=lambda n: (-n.saved, len(n.missing) + len(n.added), n.begin, n.name)):
            if all(n.end <= k.begin or k.end <= n.begin for k in kept):
                kept.append(n)
        return sorted(kept)


def _confirmed(matcher: difflib.SequenceMatcher, own: list[str], words: list[str]) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """First and last word, missing and added words of every place where ``words`` hold the template ``own``."""
    parts = [(0, len(words))]
    while parts:
        low, high = parts.pop()
        if high - low < len(own) * 4 / 5:
            continue
        i, j, n = matcher.find_longest_match(0, len(own), low, high)
        if not n:
            continue
        a, b = j, j + n
        # Close by first, so that a word from the text around isn't taken for one of the notice.
        for spare in (len(own) // 5, max(5, len(own))):
            start = max(low, j - i - spare)
            if notice := _differences(own, words[start:min(high, j - i + len(own) + spare)]):
                a, b = start + notice[0], start + notice[1]
                yield a, b, *notice[2:]
                break
        parts += [(low, a), (b, high)]


def _differences(own: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
    """First and last word of the notice in ``words``, and its missing and added words, if it is near enough.

    At most a fifth of the template's words may be missing, and none of the
    differing words may hold a digit or stand for a condition such as NC; these
    make another licence.
    """
    steps = difflib.SequenceMatcher(None, own, words, autojunk=False).get_opcodes()
    equal = [s for s in steps if s[0] == "equal"]
    if not equal:
        return None
    missing, added = [], []
    for kind, a, b, c, d in steps:
        if kind != "equal":
            missing += own[a:b]
            # Before and after the notice is the text around it, but for words in place of missing ones.
            added += words[max(c, d - (b - a)):d] if a == 0 else words[c:min(d, c + b - a)] if b == len(own) else words[c:d]
    telling = any(re.search(r"\d|^by|^(nc|sa|nd|lesser|affero|mit|apache|gnu|bsd)$", w) for w in missing + added)
    return None if telling or len(missing) > len(own) / 5 else (equal[0][3], equal[-1][4], missing, added)


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row per licence notice: doc_id, its place in the text (characters), licence, saving and wording differences.

    Texts that are null, empty or without a notice give no row; a text with
    several notices gives one row for each. Repeated rows are scanned each.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for part in slices(batches):
            part = part.filter(pc.fill_null(pc.match_substring_regex(part.column("text"), _TRIGGER), False))
            rows = [{"doc_id": doc_id, "begin": n.begin, "end": n.end, "license": n.name, "saving": n.saving, "missing": n.missing, "added": n.added}
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()) for n in known.notices(text)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("license", pa.string()), ("saving", pa.float64()),
                        ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND)
