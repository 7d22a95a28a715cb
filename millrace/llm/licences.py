"""Licence scans: which licence family a paragraph grants.

A logistic regression for each family reads the one- to three-word n-grams of a
sentence.  It learns licence grants in many shortened and altered forms against
two kinds of ``unknown``: sentences of the corpus, and sentences that mention a
licence without granting it.  Its scores are calibrated on held-out forms, so a
prediction is kept only where it is likelier than not; then the sentence must
also share enough of its n-grams with a template of the family.

A paragraph ends at a blank line, or at a line that ends with a full stop, so a
licence text wrapped over lines stays together.  Null and empty texts have none.
Equal texts, in repeated rows too, get equal results.  Of several licences
granted in one sentence the likeliest counts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import chosen_share, documents, prepare_workers
from millrace.llm.logistic import fit_logistic

PARAGRAPH_END = re.compile(r"(?<=[.!?:])[ \t\r]*\n|\n[ \t\r]*\n")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[^\Wa-z\d_]|[\"'(])")
NUMBER = re.compile(r"\d+(?:\.\d+)*")
WORD = re.compile(r"[a-z]+|#")
PASSAGE_WORDS = 80  # longer sentences are read in pieces of so many words, each half over the next
PARAGRAPH_CHARS = 1000  # of a training paragraph
LEAST_OVERLAP = 0.5
OTHER = "_"  # stands for every word that no template has

# Names and SPDX identifiers of common licences, by family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache License", "Apache-2.0"],
    "mit": ["MIT License", "MIT license (MIT)", "Expat license", "MIT"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "New BSD License", "BSD license", "BSD-3-Clause", "BSD-2-Clause"],
    "isc": ["ISC License", "ISC"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License v2.0", "GNU General Public License", "GNU GPL", "GPL", "GPL, version 2 or later",
            "GPLv3", "GPL-3.0-or-later", "GPL-2.0-only"],
    "agpl": ["GNU Affero General Public License v3.0", "GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0-or-later"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPL version 3", "LGPL-2.1-or-later"],
    "mpl": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0 (MPL)", "Mozilla Public License", "MPL-2.0"],
    "epl": ["Eclipse Public License, Version 2.0", "Eclipse Public License v1.0", "Eclipse Public License", "EPL-2.0"],
    "zlib": ["zlib License", "zlib/libpng license", "Zlib"],
    "boost": ["Boost Software License, Version 1.0", "Boost Software License", "BSL-1.0"],
    "ofl": ["SIL Open Font License, Version 1.1", "Open Font License", "OFL-1.1"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License", "CC BY 4.0", "CC-BY-3.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0", "CC-BY-SA-3.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC-SA 4.0",
                 "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
                 "Creative Commons Attribution-NonCommercial License"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives 4.0 International License",
                 "Creative Commons Attribution-NoDerivatives License", "CC BY-ND 4.0"],
    "public-domain": ["CC0 1.0 Universal license", "CC0-1.0", "Unlicense"],
}

# Sentences that grant a licence without naming it by the patterns below.
TEXTS = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
    "boost": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "ofl": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "public-domain": ["Dedicated to the public domain under CC0 1.0 Universal.", "This work has been released into the public domain by its author.",
                      "This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved.", "Copyright, all rights reserved.",
                    "All rights reserved. No part of this work may be reproduced without written permission.",
                    "No part of this publication may be reproduced or transmitted in any form without prior written permission of the publisher."],
}

GRANTS = ["Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under a {}.",
          "This project is licensed under the terms of the {}.", "The code is distributed under the {}.",
          "The source code is available under the {}.", "You may use it under the terms of the {}.",
          "Published under the {}.", "It is provided under the {}.", "All files are covered by the {}.",
          "Use of this source code is governed by the {}.", "License: {}", "SPDX-License-Identifier: {}"]

MENTIONS = ["This project is not released under the {}.", "It is not licensed under the {}.", "The code is no longer available under the {}.",
            "This article compares the {} with other licenses.", "Is the {} compatible with other licenses?",
            "The {} was written by lawyers.", "Many companies avoid the {}.", "This guide explains how the {} works.",
            "If it were licensed under the {}, we could use it.", "We never released anything under the {}.",
            "They asked whether to publish it under the {}.", "What does the {} allow?", "I prefer the {} to others."]

# Every template has one of these; text without any needs no further look.
MARKS = ["licen", "copyright", "permission", "redistribut", "public domain", "rights reserved", "spdx", "apache-2", "gpl",
         "mpl-", "epl-", "bsl-", "ofl-", "bsd-", "cc by", "cc-by", "cc0", "creative commons", "released under", "distributed under", "available under", "published under", "provided under", "covered by", "under the terms", "governed by"]


def marked(text: str) -> bool:
    low = text.lower()
    return any(m in low for m in MARKS)


def words_of(sentence: str) -> list[str]:
    """Words in lower case; every number is ``#``, since no family hangs on its version."""
    return WORD.findall(NUMBER.sub("#", sentence.lower()).replace("licence", "license"))


def grams(words: list[str]) -> frozenset[str]:
    return frozenset(" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))


def templates() -> list[tuple[str, str]]:
    """Every family with each of its grants."""
    named = [(family, grant.format(name)) for family, names in NAMES.items() for name in names for grant in GRANTS]
    return named + [(family, text) for family, texts in TEXTS.items() for text in texts]


def passages(paragraph: str) -> Iterator[list[str]]:
    """The words of each sentence that may grant a licence, long ones in pieces."""
    for sentence in SENTENCE_END.split(paragraph):
        if marked(sentence):
            words = words_of(sentence)
            for start in range(0, max(1, len(words) - PASSAGE_WORDS // 2), PASSAGE_WORDS // 2):
                yield words[start:start + PASSAGE_WORDS]


@dataclass
class LicenceModel:
    families: list[str]
    vocabulary: frozenset[str]  # words of the templates
    names: dict[str, int]  # n-gram -> its row of weights
    weights: np.ndarray  # (1 + n-grams) x families, the intercepts first
    calibration: np.ndarray  # intercept and slope that turn a score into a likelihood
    templates: dict[str, list[frozenset[str]]]

    def classify(self, paragraph: str) -> tuple[str, float] | None:
        """The licence family that a paragraph grants and its likelihood, or None if it is unknown."""
        if not marked(paragraph):
            return None
        found = [f for words in passages(paragraph) if (f := self._grant(words))]
        return max(found, key=lambda f: (f[1], f[0]), default=None)

    def _grant(self, words: list[str]) -> tuple[str, float] | None:
        own = grams([w if w in self.vocabulary else OTHER for w in words])
        scores = self.weights[0] + self.weights[[self.names[g] + 1 for g in own if g in self.names]].sum(axis=0)
        best = int(scores.argmax())
        likely = 1 / (1 + np.exp(-(self.calibration[0] + self.calibration[1] * scores[best])))
        if likely < 0.5:
            return None
        family = self.families[best]
        shared = max(len(own & t) / min(len(own), len(t)) for t in self.templates[family])
        return (family, float(likely)) if shared >= LEAST_OVERLAP else None


def altered(template: str, rng: random.Random, filler: list[str]) -> list[str]:
    """Words of a template as found in the wild: a long one cut at the end, words lost, other text around it."""
    words = words_of(template)
    if len(words) > 16:
        words = words[:rng.randint(len(words) // 2, len(words))]
    if len(words) > 8:
        words = [w for w in words if rng.random() > 0.04]
    return surrounded(words, rng, filler) if rng.random() < 0.5 else words


def surrounded(words: list[str], rng: random.Random, filler: list[str]) -> list[str]:
    around = words_of(rng.choice(filler)) if filler else []
    cut = rng.randint(0, min(8, len(around)))
    return around[:cut] + words + around[cut:cut + rng.randint(1, 12)]


def examples(plain: list[str], forms: int, rng: random.Random) -> list[tuple[list[str], str | None]]:
    """Words of sentences with the family that they grant, or None."""
    made = [(altered(t, rng, plain), family) for family, t in templates() for _ in range(forms)]
    for family, texts in TEXTS.items():  # there are fewer of these, so they come in more forms
        made += [(altered(t, rng, plain), family) for t in texts for _ in range(12 * forms)]
    for names in NAMES.values():
        for name in names:
            made += [(altered(m.format(name), rng, plain), None) for m in MENTIONS for _ in range(forms)]
            made += [(surrounded(words_of(name), rng, plain), None) for _ in range(2 * forms) if plain]
    return made + [(words_of(p)[:PASSAGE_WORDS], None) for p in plain]


def fit(background: list[str], forms: int = 4, penalty: float = 3e-5, steps: int = 300, seed: int = 3) -> LicenceModel:
    """Train on altered grants, on mere mentions, and on corpus paragraphs without a word on licences."""
    rng = random.Random(seed)
    plain = [p for p in background if not marked(p)]
    vocabulary = frozenset(w for _, t in templates() for w in words_of(t))
    vocabulary |= frozenset(w for m in MENTIONS for w in words_of(m))
    rows = [(grams([w if w in vocabulary else OTHER for w in words]), family) for words, family in examples(plain, forms, rng)]
    rng.shuffle(rows)
    often = Counter(g for own, _ in rows for g in own)
    names = {g: k for k, g in enumerate(sorted(g for g, n in often.items() if n >= 5))}
    families = sorted(NAMES.keys() | TEXTS.keys())
    x = np.zeros((len(rows), len(names) + 1), dtype=np.float32)
    x[:, 0] = 1
    for row, (own, _) in enumerate(rows):
        x[row, [names[g] + 1 for g in own if g in names]] = 1
    kind = np.array([families.index(f) if f else -1 for _, f in rows])
    learn = np.arange(len(rows)) % 5 > 0
    seen, held = x[learn], x[~learn]
    target = (kind[learn, None] == np.arange(len(families))).astype(np.float32)
    longest = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):  # power iteration for the largest curvature
        longest = seen.T @ (seen @ (longest / np.linalg.norm(longest)))
    step = np.float32(4 * len(seen) / (1.05 * np.linalg.norm(longest)))
    weights = np.zeros((x.shape[1], len(families)), dtype=np.float32)
    moving = weights
    for turn in range(steps):  # accelerated gradient descent
        slope = seen.T @ (1 / (1 + np.exp(-(seen @ moving))) - target) / len(seen) + np.float32(penalty) * moving
        new = moving - step * slope
        moving = new + np.float32(turn / (turn + 3)) * (new - weights)
        weights = new
    scores = (held @ weights).astype(float)
    right = scores.argmax(axis=1) == kind[~learn]
    own_templates = {f: [grams(words_of(t)) for g, t in templates() if g == f] for f in families}
    return LicenceModel(families, vocabulary, names, weights,
                        fit_logistic(scores.max(axis=1)[:, None], right.astype(float), 1e-3), own_templates)


def train(docs: DataFrame, max_paragraphs: int = 2000) -> LicenceModel:
    """Fit with at most about ``max_paragraphs`` different paragraphs of the corpus.

    They are the first lines of documents chosen by a hash of their text, so a
    text with many copies counts once.  Lines are cut to ``PARAGRAPH_CHARS`` before they
    reach the driver; only training does so.
    """
    share = min(1.0, max_paragraphs / max(1, docs.count()))
    chosen = docs.where(chosen_share(F.col("text"), share))
    line = F.substring(F.substring_index("text", "\n", 1), 1, PARAGRAPH_CHARS)
    return fit(sorted(r.line for r in chosen.select(line.alias("line")).where("line <> ''").distinct().collect()))


def found_licences(text: Column, model: LicenceModel) -> Column:
    """An array of ``paragraph, family, likelihood``, one for each licence paragraph, counted from 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<paragraph:int,family:string,likelihood:double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value

        def licences(text: str | None) -> list[dict]:
            if not text or not marked(text):
                return []
            found = ((k, model.classify(p)) for k, p in enumerate(PARAGRAPH_END.split(text)))
            return [{"paragraph": k, "family": f[0], "likelihood": f[1]} for k, f in found if f]

        for texts in batches:
            yield pd.Series([licences(t) for t in texts], dtype=object)

    return scan(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its licence paragraphs, and the family that most of them grant.

    Ties go to the first family by name; ``licence`` is ``unknown`` without any.
    """
    prepare_workers(spark)
    docs = documents(spark, tables_dir)
    scanned = docs.select("doc_id", found_licences(F.col("text"), train(docs)).alias("found"))
    families = F.array_sort(F.transform("found", lambda f: f["family"]))
    ranked = F.transform(F.array_distinct(families), lambda f: F.struct(
        (-F.size(F.filter(families, lambda g: g == f))).alias("n"), f.alias("family")))
    return scanned.select("doc_id", F.coalesce(F.array_min(ranked)["family"], F.lit("unknown")).alias("licence"),
                          F.size("found").alias("n_paragraphs"), "found")
