"""Licence notices in documents, by a trained classifier and template comparison.

A passage, one line of text or several that follow each other without a blank
one, is a bag of hashed words and word pairs. Logistic regression over the
licence families, ordinary text and a class for unknown licences gives each
passage a family. A prediction counts as confirmed if the passage shares enough
word pairs with a template of that family, one of them found in no other
family's templates. Of passages that overlap, the one closest to a template
counts, so a notice is found however its lines are wrapped. A line that is sure
of no family, or confirmed by none, is reported as unknown if it has wording
that licences use and ordinary text lacks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.columns import sampled
from groundtime.llm.words import Words, mix, split_words

#: Short notices and first sentences of public licences, by family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS.",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under Apache 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Licensed under MIT.",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU General Public License, version 3.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under GPL v3.",
        "Licensed under GPLv3.",
        "Licensed under GPLv2.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Distributed under the 3-Clause BSD License.",
        "Licensed under BSD.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Licensed under MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "creative-commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Text is available under CC BY-SA 3.0.",
        "To the extent possible under law, the author has waived all copyright with CC0 1.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}
#: Names of licences, which are notices where they stand alone, as headings do.
TITLES = {
    "apache": ["Apache License", "Apache License, Version 2.0"],
    "mit": ["MIT License", "The MIT License (MIT)"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 3", "GNU Lesser General Public License"],
    "bsd": ["BSD License", "BSD 3-Clause License", "The 3-Clause BSD License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, version 2.0"],
    "creative-commons": ["Creative Commons Attribution 4.0 International", "Creative Commons License"],
}
#: Wording that licences share, whatever their family.
UNKNOWN = [
    "Licensed under the terms of the license agreement.",
    "All rights reserved. No part of this work may be reproduced without written permission of the copyright holder.",
    "This software is proprietary and confidential; use is subject to license terms.",
    "Released under a custom license, see the license file for permission to copy and distribute.",
    "This work is licensed under the Example Community License, version 1.",
    "SPDX-License-Identifier: LicenseRef-Example",
]
NONE, OTHER = "none", "unknown"
CLASSES = [NONE, OTHER, *TEMPLATES]
#: Paragraphs of ordinary text that training reads at most.
BACKGROUND_PARAGRAPHS = 4_000
#: Least probability of a family, and least share of word pairs found in a template.
SURE, CONFIRMED = 0.6, 0.5
#: Word pairs typical of licences that a notice of an unknown licence needs.
LEAST_WORDING = 2
_FEATURES = 1 << 18
_VARIANTS = 120
_CHUNK_BYTES = 500_000


@dataclass
class LicenceModel:
    """Weights by feature and class, class biases, the temperature of the probabilities,
    and hashes of word pairs that licences have and ordinary text lacks."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    wording: np.ndarray


def _paragraphs(words) -> np.ndarray:
    """Number of the first word of each paragraph."""
    breaks = np.cumsum(words.data == 0x0A)[words.starts]
    return np.flatnonzero(np.diff(breaks, prepend=-1))


def _features(words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of pairs. A paragraph's last word pairs with the paragraph's end."""
    hashes = words.hashes()
    follower = hashes.copy()
    follower[:-1] = hashes[1:]
    follower[np.append(first[1:], len(hashes)) - 1] = 0
    return hashes, mix(hashes * np.uint64(7) ^ follower)


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in the weight table."""
    return (hashes & np.uint64(_FEATURES - 1)).astype(np.int64)


def _bags(texts: list[str]) -> list[np.ndarray]:
    """Hashes of each text's words, then of its pairs, the text taken as one paragraph."""
    out: list[np.ndarray] = []
    for words in split_words(pa.array([t.replace("\n", " ") for t in texts], pa.string()), True):
        single, pairs = _features(words, words.first[:-1][words.counts > 0])
        out += [np.concatenate([single[a:b], pairs[a:b]]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return out


def _variants(rng: random.Random, text: str, background: list[str]) -> str:
    """A template as it may occur: a word missing, or other text around it."""
    words = text.split()
    if len(words) > 6 and rng.random() < 0.5:
        del words[rng.randrange(len(words))]
    if background and rng.random() < 0.4:
        other = rng.choice(background).split()[: rng.randint(1, 12)]
        words = other + words if rng.random() < 0.5 else words + other
    return " ".join(words)


def _fit(bags: list[np.ndarray], labels: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression on sparse bags by AdaGrad steps over all rows."""
    used, flat = np.unique(np.concatenate(bags), return_inverse=True)
    sizes = np.array([max(1, len(b)) for b in bags])
    row = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    share = 1 / np.sqrt(sizes[row])
    weights, bias = np.zeros((len(used), len(CLASSES))), np.zeros(len(CLASSES))
    past, past_bias = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)
    target = np.eye(len(CLASSES))[labels]
    balance = 1 / np.bincount(labels, minlength=len(CLASSES)).clip(1)[labels][:, None]
    for _ in range(rounds):
        scores = np.tile(bias, (len(bags), 1))
        for k in range(len(CLASSES)):
            scores[:, k] += np.bincount(row, weights[flat, k] * share, len(bags))
        miss = (_softmax(scores) - target) * balance
        step = np.stack([np.bincount(flat, miss[row, k] * share, len(used)) for k in range(len(CLASSES))], axis=1) + 1e-6 * weights
        past += step**2
        past_bias += miss.sum(0) ** 2
        weights -= 0.5 * step / np.sqrt(past)
        bias -= 0.5 * miss.sum(0) / np.sqrt(past_bias)
    full = np.zeros((_FEATURES, len(CLASSES)), np.float32)
    full[used] = weights
    return full, bias


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def train(documents: DataFrame, paragraphs: int = BACKGROUND_PARAGRAPHS) -> LicenceModel:
    """Fit the classifier on the templates and on ordinary paragraphs of the corpus.

    At most `paragraphs` paragraphs are used, from about twice as many documents,
    both chosen by a hash; those that speak
    of licences or copyright are left out. A third of the examples is held back
    to set the temperature at which the probabilities fit best.
    """
    lines = sampled(documents.select("doc_id", "text"), "doc_id", paragraphs).select(F.explode(F.split("text", "\n")).alias("line")).where("length(line) between 20 and 2000")
    lines = lines.where(~F.lower("line").rlike("licen[sc]|copyright|permi|warrant|redistribut"))
    background = [r.line for r in lines.orderBy(F.xxhash64("line"), "line").limit(paragraphs).collect()]
    rng = random.Random(12)
    texts, labels = list(background), [0] * len(background)
    for number, family in enumerate(CLASSES[1:], 1):
        for template in [*TEMPLATES.get(family, UNKNOWN), *TITLES.get(family, [])]:
            texts += [template, *(_variants(rng, template, background) for _ in range(_VARIANTS))]
            labels += [number] * (1 + _VARIANTS)
    hashed, target = _bags(texts), np.array(labels)
    bags = [_slots(bag) for bag in hashed]
    held = np.arange(len(bags)) % 3 == 2
    weights, bias = _fit([b for b, h in zip(bags, held, strict=True) if not h], target[~held])
    scores = np.array([weights[b].sum(0) / np.sqrt(max(1, len(b))) + bias for b, h in zip(bags, held, strict=True) if h])
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(scores)), target[held]] + 1e-12).mean() for t in (0.25, 0.5, 1, 1.5, 2, 3, 5)}
    plain = [_pairs(bag) for bag in hashed[: len(background)]]
    known = np.concatenate([pairs for group in (*TEMPLATES.values(), *TITLES.values(), UNKNOWN) for pairs in map(_pairs, _bags(group))])
    return LicenceModel(weights, bias, min(loss, key=loss.get), np.setdiff1d(known, np.concatenate([*plain, known[:0]])))


def _pairs(bag: np.ndarray) -> np.ndarray:
    """The distinct word pairs of a bag, less the one with the paragraph's end."""
    return np.unique(bag[len(bag) // 2 : -1])


class _Templates:
    """Hashed word pairs of the templates and titles of each family."""

    def __init__(self) -> None:
        self.texts = {family: [_pairs(bag) for bag in _bags(texts)] for family, texts in TEMPLATES.items()}
        self.titles = {family: [_pairs(bag) for bag in _bags(texts)] for family, texts in TITLES.items()}
        every = {family: np.unique(np.concatenate([*self.texts[family], *self.titles[family]])) for family in TEMPLATES}
        pairs, families = np.unique(np.concatenate([*every.values(), np.unique(np.concatenate([_pairs(bag) for bag in _bags(UNKNOWN)]))]), return_counts=True)
        #: Pairs that only one family has.
        self.own = {family: np.intersect1d(found, pairs[families == 1]) for family, found in every.items()}
        #: Words of the longest template.
        self.longest = max(len(text.split()) for texts in TEMPLATES.values() for text in texts)

    def match(self, family: str, pairs: np.ndarray) -> float:
        """Largest share of a template's pairs that a passage holds. For a title, the share of the longer of the two."""
        shares = [float(np.isin(t, pairs).mean()) for t in self.texts.get(family, [])]
        shares += [float(np.isin(t, pairs).sum()) / max(len(t), len(np.unique(pairs))) for t in self.titles.get(family, [])]
        return max(shares, default=0.0)

    def confirms(self, family: str, pairs: np.ndarray, match: float) -> bool:
        return match >= CONFIRMED and bool(np.isin(pairs, self.own[family]).any())


def _passages(first: np.ndarray, ends: np.ndarray, lines: np.ndarray, likely: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """First and last line of each run of lines that a template of `longest` words can span.

    Runs begin and end with likely lines and have no blank ones.
    """
    for start in np.flatnonzero(likely).tolist():
        stop = start + 1
        while stop < len(first) and lines[stop] == lines[stop - 1] + 1 and first[stop] - ends[start] < longest:
            if likely[stop]:
                yield start, stop
            stop += 1


def _notices(words: Words, model: LicenceModel, templates: _Templates) -> list[tuple[int, int, str, float, float]]:
    """Text, line, family, probability and template match of each notice."""
    first = _paragraphs(words)
    single, pairs = _features(words, first)
    ends = np.append(first[1:], len(single))
    sums = np.add.reduceat(model.weights[_slots(single)] + model.weights[_slots(pairs)], first, axis=0)
    scores = sums / np.sqrt(2 * (ends - first))[:, None] + model.bias
    breaks = np.cumsum(words.data == 0x0A)
    lines, texts = breaks[words.starts[first]], words.text_of_word[first]
    # Pairs that run on over the ends of lines, and the lines where licence wording starts.
    through = mix(single * np.uint64(7) ^ np.append(single[1:], np.uint64(0)))
    known = np.zeros(_FEATURES, bool)
    known[_slots(model.wording)] = True
    typical = np.flatnonzero(known[_slots(through)])
    typical = typical[np.isin(through[typical], model.wording)]
    likely = np.zeros(len(first), bool)
    likely[np.searchsorted(first, typical, "right") - 1] = True

    passages = [(at, at) for at in np.flatnonzero(scores.argmax(1) != 0).tolist()]
    passages += [(a, b) for a, b in _passages(first, ends, lines, likely, templates.longest) if texts[a] == texts[b]]
    named, unnamed = [], []
    for start, stop in passages:
        own = np.append(through[first[start] : ends[stop] - 1], pairs[ends[stop] - 1])
        row = scores[start]
        if start < stop:
            bag = _slots(np.concatenate([single[first[start] : ends[stop]], own]))
            row = model.weights[bag].sum(0) / np.sqrt(len(bag)) + model.bias
        chance = _softmax(row[None] / model.temperature)[0]
        number = int(chance[1:].argmax()) + 1
        family, sure = CLASSES[number], float(chance[number])
        match = templates.match(family, own[:-1])
        if sure >= SURE and family != OTHER and templates.confirms(family, own[:-1], match):
            named.append((-match, stop - start, start, family, sure))
        elif start == stop and chance[1:].sum() >= SURE and np.isin(model.wording, own).sum() >= LEAST_WORDING:
            unnamed.append((start, OTHER, float(chance[1:].sum()), match))
    # Where passages overlap, the closest to a template counts, then the shortest.
    taken: set[int] = set()
    found = []
    for match, more, start, family, sure in sorted(named):
        if taken.isdisjoint(range(start, start + more + 1)):
            taken.update(range(start, start + more + 1))
            found.append((start, family, sure, -match))
    found += [notice for notice in unnamed if notice[0] not in taken]
    before = np.append(0, breaks[words.text_ends - 1])
    return [(words.rows + int(texts[at]), int(lines[at] - before[texts[at]]), *rest) for at, *rest in sorted(found)]


def _scan(model: LicenceModel):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Templates()
        for batch in batches:
            for words in split_words(batch.column(1), True, _CHUNK_BYTES):
                rows = _notices(words, model, templates) if len(words.starts) else []
                if rows:
                    text, line, family, sure, match = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text)), pa.array(line, pa.int64()), pa.array(family), pa.array(sure), pa.array(match)],
                        ["doc_id", "paragraph", "family", "probability", "template_match"],
                    )

    return scan


def licence_notices(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Passages of documents (doc_id, text) that state a licence.

    Returns doc_id, paragraph (0-based line of the text where the passage
    starts), family (`unknown` if no known family is sure and confirmed),
    probability and template_match (the share of a template's word pairs that
    the passage holds). Documents without a notice, null and empty texts have no
    row; repeated rows and rows without a doc_id are scanned like others.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scan(model), "doc_id long, paragraph long, family string, probability double, template_match double")
