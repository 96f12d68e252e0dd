"""Find licence notices in texts and name their family.

Overlapping windows of each paragraph are scored by logistic regressions over word n-grams, one
for each family and one for other licences, trained on the notices below and on ordinary
paragraphs. How sure they must be is calibrated on training rows held back, among them notices of
licences not trained on. A family counts as confirmed if the words that tell it from all others
are there and the text resembles one of its notices.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creaseline.llm.common import a_few, documents, narrowed, ships_with_tasks

#: Usual notices of each licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software"],
    "BSD": [
        "Distributed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0."],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "all rights reserved": ["Copyright 2020. All rights reserved.", "All rights reserved. No part of this publication may be reproduced without written permission."],
}
#: Short names of each family, as they stand in file headers, headings and lists of licences.
NAMES = {
    "Apache": ["Apache-2.0", "Apache License 2.0"], "MIT": ["MIT", "MIT License"], "BSD": ["BSD-3-Clause", "BSD License"],
    "GPL": ["GPL-3.0-or-later", "GPLv2", "GNU GPL version 2", "GNU General Public License version 2"], "LGPL": ["LGPL-2.1-only", "LGPLv3", "GNU Lesser General Public License version 3"], "AGPL": ["AGPL-3.0-only", "AGPLv3", "GNU Affero General Public License version 3"],
    "MPL": ["MPL-2.0", "Mozilla Public License 2.0"], "CC BY": ["CC-BY-4.0", "Creative Commons Attribution License 4.0"],
    "CC BY-SA": ["CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike License 4.0"],
    "CC BY-NC": ["CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial License 4.0"], "CC0": ["CC0-1.0"]}
#: Wordings around such names. A name that says "license" itself also stands alone.
FORMS = ["SPDX-License-Identifier: {}", "Licensed under {}", "Dual licensed under {}", "It is available under the {}"]
for _family, _names in NAMES.items():
    NOTICES[_family] += [f.format(n) for n in _names for f in FORMS] + [n for n in _names if "License" in n]
#: A sentence that begins like this denies what it names.
DENIED = re.compile(r"\b(?:not|never|no longer|nor|neither|n't|isn't|cannot)(?: \S+){0,3} (?:under|by|to)\b", re.IGNORECASE)
#: Notices of licences outside these families. The last ones only calibrate, as licences never seen.
OTHER_NOTICES = [
    "Licensed under the European Union Public Licence, version 1.2.", "Licensed under the Academic Free License, version 3.0.",
    "This program is distributed under the terms of the Artistic License 2.0.", "This font software is licensed under the SIL Open Font License, Version 1.1.",
    "Released under the Common Development and Distribution License, version 1.0.", "Released under the ISC License.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.", "Licensed under the Microsoft Public License.",
    "This database is made available under the Open Database License.", "Distributed under the Boost Software License, Version 1.0.",
    "This is free and unencumbered software released into the public domain.", "Licensed under the Python Software Foundation License, version 2.",
    "Licensed under the IBM Public License, version 1.0.", "Released under the zlib License.", "Licensed under the Open Software License, version 3.0."]
UNSEEN = 3
#: What tells a family from all others, in lower-case words with single blanks and 0 for each number.
TELLING = {family: re.compile(rf"(?<!\S)(?:{words})(?!\S)") for family, words in {
    "Apache": r"apache (?:software )?licen[cs]e|apache 0 0",
    "MIT": r"mit licen[cs]ed?|any person obtaining a copy of this software|spdx-license-identifier mit|licen[cs]ed under(?: \S+){0,4} mit",
    "BSD": r"bsd(?:-style| 0 clause)?(?: licen[cs]e)?|redistribution and use in source and binary forms",
    "GPL": r"gnu general public licen[cs]e|gnu gpl|gplv?-? 0",
    "LGPL": r"(?:lesser|library) general public licen[cs]e|lgplv?",
    "AGPL": r"affero general public licen[cs]e|agplv?",
    "MPL": r"mozilla public licen[cs]e|mpl 0",
    "CC BY": r"(?:cc[ -]by|creative commons attribution)(?! (?:nc|nd|sa|non|no|share)\b)",
    "CC BY-SA": r"cc[ -]by[ -]sa|creative commons attribution[ -]share-?alike",
    "CC BY-NC": r"(?:cc[ -]by[ -]nc|creative commons attribution[ -]non-?commercial)(?! (?:nd|sa|no|share))",
    "CC0": r"cc 0|waived all copyright and related",
    "all rights reserved": r"all rights reserved"}.items()}
#: Sentences that speak of licences but grant none; written for the training of class "none".
NO_NOTICES = [
    "You need a driving license to rent a car.", "The license fee is due in May.", "Read the terms of the contract before you sign.",
    "The copyright case went to court.", "He lost his fishing license last year.", "The public may use the library free of charge.",
    "A copy of the report is available.", "The source of the river lies in the mountains.", "Version 2 of the plan was released.",
    "The software was released last week.", "Permission to build was granted.", "Students study at MIT.", "This work is hard.",
    "Copyright law is general and public.", "All members reserved a seat.", "The Apache helicopter landed."]
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*|\d+")
VERSION = re.compile(r"\d+(?:\.\d+)+|(?<=version )\d+", re.IGNORECASE)
PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n\s*")
LINE_END = re.compile(r"\n")
SENTENCE_END = re.compile(r"[.!?]\s++(?!\d)")
SIMILAR = 0.6
OTHER = "other"
#: Words of a window, and how far the next one starts after it.
WINDOW, STEP = 40, 20

ships_with_tasks(__name__)


def words(text: str) -> list[str]:
    return ["0" if w[0].isdigit() else w for w in WORD.findall(text.lower())]


def ngrams(tokens: list[str]) -> set[str]:
    """Words, and runs of two and three words."""
    return {" ".join(t) for n in (1, 2, 3) for t in zip(*(tokens[i:] for i in range(n)), strict=False)}


def pairs(tokens: list[str]) -> set[tuple[str, str]]:
    return set(zip(tokens, tokens[1:], strict=False))


def similarity(texts: list[str], family: str) -> float:
    """The largest share of word pairs that one of ``texts`` and a notice of the family have in common."""
    return max(len(own & p) / max(min(len(own), len(p)), 1) for own in (pairs(words(t)) for t in texts)
               for p in (pairs(words(n)) for n in (OTHER_NOTICES if family == OTHER else NOTICES[family])))


def part(bounds: list[int], at: int) -> tuple[int, int]:
    """The neighbours in ``bounds``, which are in order, between which place ``at`` lies."""
    i = bisect_right(bounds, at)
    return bounds[i - 1], bounds[i]


@dataclass
class NoticeModel:
    """Weights by n-gram, one for each class; the last class is ``other``."""

    classes: list[str]
    weights: dict[str, np.ndarray]
    bias: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, tokens: list[str]) -> np.ndarray:
        """How likely a window holds a notice of each class."""
        scores = self.bias + sum(self.weights[g] for g in ngrams(tokens) if g in self.weights)
        return 1 / (1 + np.exp(-self.slope * scores - self.shift))

    def notices(self, text: str) -> Iterator[dict]:
        """Line, family, version, probability, similarity and confirmation of each notice in a text."""
        start = line = 0
        for end in [*PARAGRAPH_END.finditer(text), None]:
            paragraph = text[start:end.start() if end else len(text)]
            if any(t in self.weights for t in words(paragraph)):  # every notice has a word of its own
                for at, found in sorted(self.found(paragraph), key=lambda f: (f[0], f[1]["family"])):
                    yield {"paragraph": line + at, **found}
            if end:
                line += text.count("\n", start, end.end())
                start = end.end()

    def found(self, text: str) -> Iterator[tuple[int, dict]]:
        """Notices in a paragraph, each with its line."""
        places = [m.start() for m in WORD.finditer(text)]
        tokens = words(text)
        spans = {}  # by class: first word, end and probability of windows that pass, joined where they overlap
        for first in range(0, max(len(tokens) - STEP, 1), STEP):
            window = tokens[first:first + WINDOW]
            if any(t in self.weights for t in window):
                p = self.probabilities(window)
                for k in np.flatnonzero(p >= 0.5):
                    runs = spans.setdefault(self.classes[k], [])
                    before = runs.pop() if runs and runs[-1][1] > first else (first, first, 0.0)
                    runs.append((before[0], first + len(window), max(before[2], float(p[k]))))
        if not spans:
            return
        joined, starts = " ".join(tokens), [0, *accumulate(len(t) + 1 for t in tokens)]
        named = sorted((bisect_right(starts, m.start()) - 1, family) for family, telling in TELLING.items() for m in telling.finditer(joined))
        sentences, lines = ([0, *(m.end() for m in end.finditer(text)), len(text) + 1] for end in (SENTENCE_END, LINE_END))
        for family, runs in spans.items():
            for first, end, probability in runs:
                inside = range(bisect_left(named, (first, "")), bisect_left(named, (end, "")))
                own = [i for i in inside if named[i][1] == family]
                if family == OTHER and any(named[i][1] in spans for i in inside):
                    continue
                for i in own:
                    word, at = named[i][0], places[named[i][0]]
                    sentence = part(sentences, at)
                    near = places[max(word - STEP, 0)], places[min(word + STEP, len(places) - 1)]
                    close = similarity([text[a:b] for a, b in (sentence, part(lines, at), near)], family)
                    # The version stands after the name, or before it in the first name of a sentence.
                    after = text[at:min(sentence[1], places[named[i + 1][0]] if i + 1 < len(named) else len(text))]
                    before = "" if i and places[named[i - 1][0]] >= sentence[0] else text[sentence[0]:at]
                    version = VERSION.search(after) or VERSION.search(before)
                    yield bisect_right(lines, at) - 1, {"family": family, "version": version and version[0], "probability": probability,
                                                        "similarity": close, "confirmed": close >= SIMILAR and not DENIED.search(text[sentence[0]:at])}
                if not own:
                    at = places[first]
                    close = similarity([text[at:places[end - 1]]], family)
                    yield bisect_right(lines, at) - 1, {"family": family, "version": None, "probability": probability, "similarity": close, "confirmed": False}


def fit_classes(inputs: np.ndarray, target: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """A logistic regression for each class by accelerated gradient descent; a column of ones gives the bias."""
    weights = ahead = np.zeros((inputs.shape[1], target.shape[1]), inputs.dtype)
    rate = inputs.dtype.type(4 / np.square(inputs).sum(axis=1).max())
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ ahead, -30, 30)))
        after = ahead - rate * (inputs.T @ (p - target) / len(inputs) * 10 + decay * ahead)
        weights, ahead = after, after + inputs.dtype.type(k / (k + 3)) * (after - weights)
    return weights


def train(paragraphs: list[str]) -> NoticeModel:
    """Train on the notices, whole and in altered forms, against ``paragraphs`` of ordinary text.

    A quarter of the rows is held back to calibrate the probabilities, and so are the unseen licences.
    """
    draw, classes = random.Random(7), [*NOTICES, OTHER]
    common = Counter(w for p in paragraphs for w in set(words(p)))
    filler = [w for p in paragraphs[:200] for w in words(p)] or ["text"]
    known = [(words(n), family) for family, notices in NOTICES.items() for n in notices]
    known += [(words(n), OTHER) for n in OTHER_NOTICES[:-UNSEEN]]

    def altered(notice: list[str], family: str) -> list[tuple[list[str], set[str]]]:
        """The notice with words left out, amid ordinary words, and at times followed by another notice."""
        rows = []
        for i in range(60 if len(notice) > 6 else 16):
            kept = [w for w in notice if i < 15 or draw.random() > 0.1]
            more, also = draw.choice(known) if i % 3 == 0 else ([], family)
            sides = [[draw.choice(filler) for _ in range(draw.choice([0, 0, 5, 30]))] for _ in range(2)]
            rows.append((sides[0] + kept + more + sides[1], {family, also}))
        return rows

    rows = [(words(p), set()) for p in [*paragraphs, *NO_NOTICES * 10]] + [r for k in known for r in altered(*k)]
    pairs_of = [draw.sample(list(NAMES), 2) for _ in range(300)]
    to_choose = [(words("Dual licensed under {} and {}".format(*(draw.choice(NAMES[f]) for f in families))), set(families)) for families in pairs_of]
    rows += to_choose
    draw.shuffle(rows)
    fitted = len(rows) * 3 // 4
    rows += [r for n in OTHER_NOTICES[-UNSEEN:] for r in altered(words(n), OTHER)]
    counts = Counter(g for tokens, _ in rows[:fitted] for g in ngrams(tokens))
    of_notices = {g for notice, _ in [*known, *to_choose] for g in ngrams(notice)}
    usual = {w for w, n in common.items() if n > 0.005 * len(paragraphs)}  # also in ordinary text: says nothing alone
    column = {g: i for i, g in enumerate(sorted(g for g in of_notices if counts[g] > 2 and g not in usual))}
    inputs = np.zeros((len(rows), len(column) + 1), np.float32)
    inputs[:, -1] = 1
    for i, (tokens, _) in enumerate(rows):
        inputs[i, [column[g] for g in ngrams(tokens) if g in column]] = 1
    target = np.array([[c in families for c in classes] for _, families in rows], np.float32)
    weights = fit_classes(inputs[:fitted], target[:fitted])
    model = NoticeModel(classes, {g: weights[i] for g, i in column.items()}, weights[-1])
    odds, notice = (inputs[fitted:] @ weights).ravel(), target[fitted:].ravel()
    curve = np.array([1.0, 0.0])
    points = np.column_stack([odds, np.ones(len(odds))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
        bend = (points * (p * (1 - p))[:, None]).T @ points + 1e-2 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, points.T @ (notice - p) - 1e-2 * curve), -1, 1)
    model.slope, model.shift = max(float(curve[0]), 1e-3), float(curve[1])
    return model


def licence_notices(docs: DataFrame, sample: int = 500) -> DataFrame:
    """One row for each licence notice; ``paragraph`` is the line, from 0, in which the family is named.

    Notices may run over several lines, and a paragraph may hold several. Licences outside the
    known families are reported as ``other`` and never confirmed.

    Ordinary paragraphs for training come from at most ``sample`` documents under 20,000
    characters, an arbitrary but fixed choice; lines that speak of licences or rights are left
    out of them. Documents without notices, and null and empty texts, give no rows.
    """
    some = sorted(a_few(narrowed(docs).where("length(text) < 20000"), sample).collect(), key=lambda r: (r.doc_id or 0, r.text))
    spoken = re.compile(r"licen[cs]e|copyright|rights|\bcc0?\b", re.IGNORECASE)
    model = train([line for row in some for line in row.text.split("\n") if line.strip() and not spoken.search(line)][:2000])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(*batch.columns, strict=True):
                rows += [{"doc_id": key.as_py(), **found} for found in model.notices(text.as_py() or "")]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("paragraph", pa.int64()), ("family", pa.string()), ("version", pa.string()),
                        ("probability", pa.float64()), ("similarity", pa.float64()), ("confirmed", pa.bool_())])
    return narrowed(docs).mapInArrow(scan, "doc_id long, paragraph long, family string, version string, "
                                           "probability double, similarity double, confirmed boolean")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole documents table."""
    return licence_notices(documents(spark, tables_dir))
