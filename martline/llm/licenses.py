"""Licence statements in documents, found paragraph by paragraph.

A logistic regression over a paragraph's words and word pairs tells the licence
families apart, with one class for licences of no known family and one for all
other text. It is trained on variations of the statements below, mixed with
paragraphs of the corpus. A licence it predicts is compared with the statements:
the family is that of the statement most of whose word triples the paragraph
contains. Without one the paragraph counts as an unknown licence if it speaks of a
licence at all.

Every line is read as a paragraph first. Statements wrapped over several lines are
then looked for in the lines between blank ones, where words of a statement follow
each other.
"""

from __future__ import annotations

import random
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.tables import saved, text_of

NONE, UNKNOWN = "none", "unknown"

#: Usual statements by which a text declares its licence, by family.
STATEMENTS = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache",
    ],
    "MIT": [
        "Released under the MIT License.",
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "This software is distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Released under the LGPL.",
        "SPDX-License-Identifier: LGPL",
    ],
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Released under the AGPL.",
        "SPDX-License-Identifier: AGPL",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
    "reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    UNKNOWN: [
        "Licensed under the {} License.",
        "Released under the {} Public License, version 2.",
        "This work is distributed under the terms of the {} license agreement.",
    ],
    NONE: [
        "She lost her driving licence on the way home.",
        "His license to drive a bus expired under the old rules.",
        "They found the licence plate of the car under the bridge.",
        "The city reserved all seats on the right side for visitors.",
        "A fishing license costs ten dollars and can be renewed online.",
        "The general spoke in public about the terms of the peace.",
        "You need the permission of your parents to use this software at school.",
        "Version 2.0 of the engine was released under great pressure.",
        "He was free to use the work of the foundation for all.",
        "The new version was released under the terms of a public contract.",
    ],
}
LABELS = list(STATEMENTS)

WORDS = re.compile(r"[^\W_]+")

#: Paragraphs of the corpus that join the training samples, and variations of
#: each statement.
CORPUS_PARAGRAPHS = 4_000
VARIATIONS = 60
#: Part of a statement's word triples that a paragraph must have to confirm it.
CONFIRMED = 0.7


class Classifier(NamedTuple):
    """Weights of each feature for every label."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray


def features(text: str) -> set[str]:
    """The different words and word pairs of a paragraph."""
    words = WORDS.findall(text.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _triples(text: str) -> set[tuple[str, ...]]:
    words = WORDS.findall(text.lower())
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}


TRIPLES = {
    label: [_triples(s) for s in STATEMENTS[label]] for label in LABELS if label not in (NONE, UNKNOWN)
}


#: All word triples of the statements, and how many words may lie between two of
#: them in one wrapped statement.
STATED = frozenset().union(*[triples for own in TRIPLES.values() for triples in own])
GAP = 12


#: Words of which one has to be there for an unknown licence.
NAMING = frozenset(["license", "licence", "licensed", "licenced", "licenses", "licences"])


def closest(text: str) -> str | None:
    """The family with the statement that the paragraph has most of, if that is enough.

    Related licences share most of their words, so the whole statement decides;
    of statements that are there to the same part the longest does.
    """
    own = _triples(text)
    part, _, label = max((len(own & s) / len(s), len(s), label) for label, known in TRIPLES.items() for s in known)
    return label if part >= CONFIRMED else None


def samples(paragraphs: list[str], seed: int = 1) -> list[tuple[set[str], int]]:
    """Labelled features: statements with words missing, alone or within other text."""
    rng, made = random.Random(seed), []
    plain = [p for p in paragraphs if not closest(p)]
    for number, label in enumerate(LABELS):
        for statement in STATEMENTS[label]:
            for variation in range(VARIATIONS):
                name = "".join(rng.choices("abcdefghijklmnoprstuvw", k=6)).title()
                words = statement.format(name).split() if label == UNKNOWN else statement.split()
                if variation % 3:
                    words = [w for w in words if len(words) < 6 or rng.random() > 0.08]
                if variation % 2 and plain:
                    words = [*rng.choice(plain).split()[:40], *words, *rng.choice(plain).split()[:40]]
                made.append((features(" ".join(words)), number))
    return made + [(features(p), LABELS.index(NONE)) for p in plain]


def train(paragraphs: list[str]) -> Classifier:
    """Fit the regression; its scale is set on a fifth of the samples left out.

    Only features of the statements can have a weight, so a paragraph without
    any of their words is ordinary text.
    """
    known = sorted(set().union(*[features(s) for own in STATEMENTS.values() for s in own if "{" not in s]))
    number = {f: i for i, f in enumerate(known)}
    made = samples(paragraphs)
    x, y = np.zeros((len(made), len(known) + 1)), np.eye(len(LABELS))[[label for _, label in made]]
    x[:, -1] = 1
    for row, (found, _) in enumerate(made):
        x[row, [number[f] for f in found if f in number]] = 1
    test = np.arange(len(made)) % 5 == 0

    def chances(scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    weights = np.zeros((x.shape[1], len(LABELS)))
    own, labels = x[~test], y[~test]
    speed = np.zeros_like(weights)
    for _ in range(300):
        slope = own.T @ (chances(own @ weights) - labels) / len(own) + 1e-4 * weights
        speed = 0.9 * speed - slope
        weights += speed
    scales = np.linspace(0.5, 3, 11)
    loss = [-np.log((chances(x[test] @ weights * s) * y[test]).sum(axis=1) + 1e-12).mean() for s in scales]
    weights *= scales[int(np.argmin(loss))]
    return Classifier(dict(zip(known, weights[:-1])), weights[-1])


def classify(paragraph: str, model: Classifier) -> tuple[str, float]:
    """The label of a paragraph and its probability."""
    found = [model.weights[f] for f in features(paragraph) if f in model.weights]
    if not found:
        return NONE, 1.0
    scores = np.exp((total := model.bias + np.sum(found, axis=0)) - total.max())
    best = int(scores.argmax())
    label, chance = LABELS[best], float(scores[best] / scores.sum())
    if label != NONE:
        label = closest(paragraph) or UNKNOWN
    if label == UNKNOWN and NAMING.isdisjoint(WORDS.findall(paragraph.lower())):
        label = NONE
    return label, chance


def _wrapped(lines: list[tuple[int, str]], model: Classifier) -> list[tuple[int, int, str, float]]:
    """``(first, last, family, probability)`` of statements that run over several of these lines."""
    words = [(w, at) for at, (_, line) in enumerate(lines) for w in WORDS.findall(line.lower())]
    plain = [w for w, _ in words]
    hits = [i for i, triple in enumerate(zip(plain, plain[1:], plain[2:])) if triple in STATED]
    found, start = [], 0
    for end in range(1, len(hits) + 1):
        if end == len(hits) or hits[end] - hits[end - 1] > GAP:
            first, last = words[hits[start]][1], words[hits[end - 1] + 2][1]
            if first < last:
                family, chance = classify(" ".join(plain[hits[start] : hits[end - 1] + 3]), model)
                if family in TRIPLES:
                    found.append((lines[first][0], lines[last][0], family, chance))
            start = end
    return found


def statements(text: str, model: Classifier) -> list[tuple[int, str, float]]:
    """``(line, family, probability)`` of each statement; a wrapped one has its first line."""
    single, rows, runs = model.weights.keys(), {}, [[]]
    for number, line in enumerate(text.split("\n")):
        family, chance = NONE, 1.0
        if not single.isdisjoint(WORDS.findall(line.lower())):
            family, chance = classify(line, model)
        if family != NONE:
            rows[number] = (family, chance)
        if family in TRIPLES or not line.strip():
            runs.append([])
        else:
            runs[-1].append((number, line))
    for run in runs:
        for first, last, family, chance in _wrapped(run, model) if len(run) > 1 else []:
            for number in range(first, last + 1):
                rows.pop(number, None)
            rows[first] = (family, chance)
    return [(number, *rows[number]) for number in sorted(rows)]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, licenses`` for each row of ``docs``.

    ``licenses`` lists the lines (numbered from 0) in which a licence statement
    begins, as ``(paragraph, family, probability)``; it is empty for most
    texts, also for null ones. Other columns are ignored.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), text_of(docs[text_col]).alias("text"))
    draw = F.xxhash64(F.lit("licenses"), "text")
    drawn = saved(texts.select(draw.alias("draw")).distinct().orderBy("draw").limit(CORPUS_PARAGRAPHS), "drawn")
    paragraphs = (
        texts.withColumn("draw", draw).join(F.broadcast(drawn), "draw", "left_semi")
        .select("draw", F.get(F.filter(F.split("text", "\n"), lambda p: F.length(F.trim(p)) > 0), F.lit(0)).alias("p"))
        .where("p is not null").distinct().orderBy("draw", "p").limit(CORPUS_PARAGRAPHS)
    )
    model = train([r.p for r in paragraphs.collect()])

    @F.pandas_udf("array<struct<paragraph:int,family:string,probability:double>>")
    def of_texts(texts: pd.Series) -> pd.Series:
        def found(text: str) -> list[dict]:
            return [{"paragraph": n, "family": f, "probability": p} for n, f, p in statements(text, model)]

        return pd.Series([found(t) for t in texts], dtype=object)

    return texts.select("doc_id", of_texts("text").alias("licenses"))
