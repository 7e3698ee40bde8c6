"""License notices in texts, found by their likeness to templates.

A text's lines, its paragraphs and the whole text are normalised and compared
with every template by the Dice coefficient of their sets of word pairs.  Two
sets can only be alike enough if their sizes are, so the size of a passage
leaves a few templates to compare, often none.

Notices also stand inside longer lines and paragraphs.  Wherever a text shares
enough word pairs with a template within the template's length, that window is
compared too.  Of passages and windows that overlap, the one that shares the
most word pairs with its template counts, so a notice "version 2 or later" isn't
taken for one of version 2 or 3.  A notice that is denied ("not released under")
doesn't count.

Defined cases: a null or empty text has no license; of templates equally alike
the first listed one counts; the same license in several passages is reported
once, with its best score; repeated rows give repeated results."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from railyard.session import ship_package

# GNU licenses: SPDX identifier, name and version.
GNU = (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
)
GNU_NOTICES = (
    ("", "This work is licensed under the GNU {} Public License, version {}."),
    ("-or-later", "This work is licensed under the GNU {} Public License, version {} or later."),
    ("", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; version {} of the License."),
    ("-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."),
)
# Creative Commons licenses: the parts of their identifiers and their names.
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
)
# Notices by SPDX identifier, in the wording their publishers ask for or that
# is common in texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", BSD[0]),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", " ".join(BSD[:2])),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", " ".join(BSD)),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    *((name + later, notice.format(kind, version)) for name, kind, version in GNU for later, notice in GNU_NOTICES),
    *((f"CC-{part}-{v}", f"Licensed under CC {part} {v}.") for v in ("4.0", "3.0") for part, _ in CREATIVE_COMMONS),
    *((f"CC-{part}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for part, name in CREATIVE_COMMONS),
    *((f"CC-{part}-3.0", f"This work is licensed under a Creative Commons {name} 3.0 Unported License.") for part, name in CREATIVE_COMMONS),
)
DENIALS = {"not", "never"}
MIN_DICE = 0.8
WORDS = re.compile(r"[a-z0-9]+")


def normalised(text: str) -> list[str]:
    """Lower-case words without punctuation; version 2.0 gives 2 and 0."""
    return WORDS.findall(text.lower())


def pairs(words: list[str]) -> set[tuple[str, str]]:
    """The set of neighbouring words."""
    return set(zip(words, words[1:]))


class Templates:
    """Templates ordered by size, and the sizes worth comparing."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_dice: float):
        self.min_dice = min_dice
        self.sets = [(name, pairs(normalised(text))) for name, text in templates]
        # 2 * shared / (a + b) >= d with shared <= min(a, b) bounds a by b.
        self.widest = (2 - min_dice) / min_dice + 1e-9  # rounding must not exclude the limit itself
        self.known: dict[tuple[str, str], list[int]] = {}  # the templates that hold a pair
        for number, (_, held) in enumerate(self.sets):
            for pair in held:
                self.known.setdefault(pair, []).append(number)

    def passages(self, text: str) -> tuple[list[str], list[tuple[int, int]]]:
        """The words of a text, and where its lines, its paragraphs of several
        lines and the whole text begin and end among them."""
        words: list[str] = []
        lines, paragraphs, begun = [], [], None
        for line in text.split("\n"):
            start = len(words)
            words += normalised(line)
            lines.append((start, len(words)))
            if not line.strip():
                begun = None
            elif begun is None:
                begun = start
                paragraphs.append((start, len(words)))
            else:
                paragraphs[-1] = (begun, len(words))
        return words, list(dict.fromkeys([*lines, *paragraphs, (0, len(words))]))

    def alike(self, text: str) -> Iterator[tuple[int, float, int, int, int, bool]]:
        """Passages and windows that are like a template: minus the number of
        shared pairs, minus the score, template, first and last pair, and
        whether the notice is denied."""
        words, passages = self.passages(text)
        own = list(zip(words, words[1:]))
        sized = [(start, end - 1, len(set(own[start : end - 1]))) for start, end in passages if end - start > 1]
        places: dict[int, list[int]] = {}
        for at, pair in enumerate(own):
            if pair in self.known:
                for number in self.known[pair]:
                    places.setdefault(number, []).append(at)
        for number, shared in places.items():
            held = self.sets[number][1]
            least = math.ceil(len(held) / self.widest)
            if len(shared) < least:
                continue
            spans = {(start, end) for start, end, size in sized if least <= size <= len(held) * self.widest}
            for n, start in enumerate(shared[: len(shared) - least + 1]):
                if shared[n + least - 1] < start + len(held):
                    spans.add((start, shared[bisect_left(shared, start + len(held), n) - 1] + 1))
            for start, end in spans:
                if bisect_left(shared, end) - bisect_left(shared, start) < least:
                    continue
                window = set(own[start:end])
                both = len(window & held)
                dice = 2 * both / (len(window) + len(held))
                if dice >= self.min_dice:
                    yield -both, -dice, number, start, end, not DENIALS.isdisjoint(words[max(start - 1, 0) : start + 1])

    def scan(self, text: str) -> dict[str, float]:
        """License names found in a text, with their best score."""
        found: dict[str, float] = {}
        taken: list[tuple[int, int]] = []
        for _, dice, number, start, end, denied in sorted(self.alike(text)):
            at = bisect_left(taken, (start + 1, 0))
            if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
                continue
            taken.insert(at, (start, end))
            if not denied:
                name = self.sets[number][0]
                found[name] = max(-dice, found.get(name, 0.0))
        return found


def scan_licenses(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's licenses, best score first: key and licenses as
    array<struct<license, dice>>."""
    known = Templates(templates, min_dice)
    found_type = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                rows = [
                    [{"license": n, "dice": d} for n, d in sorted(known.scan(t or "").items(), key=lambda x: (-x[1], x[0]))]
                    for t in part.column(1).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, found_type)], names=[key, "licenses"])

    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, licenses array<struct<license:string,dice:double>>")
