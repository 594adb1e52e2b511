"""Licence statements in texts: a trained paragraph classifier, confirmed by templates.

Word n-grams of a paragraph, hashed into a sparse vector, go through a logistic
regression with one class for each licence family and one for everything else. It is
trained on variations of the template sentences below, on sentences that deny them, and
on paragraphs of the collection itself; a part held out from training calibrates the
class for everything else. A prediction counts only if the paragraph also shares enough
n-grams with a template of that family. Statements that are wrapped, or stand in comments
of source code, are put together from their lines. SPDX identifiers are read as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.words import WordHashes, shingles

UNKNOWN = "unknown"

#: How public licences are usually declared, by family.
TEMPLATES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.", "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC": [
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "EPL": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "ISC": [
        "Released under the ISC License.", "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Public domain": [
        "This work is dedicated to the public domain.", "Released into the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "Licensed under CC0 1.0 Universal.",
    ],
}
#: How the SPDX identifiers of a family begin.
SPDX_BEGINNINGS = {
    "agpl-": "AGPL", "apache-": "Apache", "bsd-": "BSD", "0bsd": "BSD", "cc-by": "CC", "epl-": "EPL", "gpl-": "GPL", "isc": "ISC",
    "lgpl-": "LGPL", "mit": "MIT", "mpl-": "MPL", "cc0-": "Public domain", "unlicense": "Public domain",
}
_SPDX = re.compile(rb"spdx-license-identifier:[ \t]*([a-z0-9.+() \t-]+)")
FAMILIES = [UNKNOWN, *TEMPLATES]

NGRAM_WORDS, FEATURES = 3, 1 << 14
#: Paragraphs without a licence that training sees at most, and variations of each template.
MAX_OTHER_PARAGRAPHS, VARIATIONS = 1500, 60
#: One in so many training rows is held out to calibrate the class for everything else.
HELD_OUT = 5
#: What turns a statement into its denial, put before these words.
DENIALS, DENIED = ["not", "never", "no longer", "neither"], {"licensed", "released", "dedicated", "subject", "free", "made"}
#: A prediction needs this probability, and this share of a template's n-grams.
MIN_PROBABILITY, MIN_TEMPLATE_SHARE = 0.5, 0.5
#: Lines are put together up to this many words, about three times the longest template.
MAX_JOINED_WORDS = 80
#: Punctuation and comment marks, which don't count at either end of a word.
_MARKS = b".,;:!?()[]{}\"'*<>#/%-=|"


class BareWordHashes(WordHashes):
    """Word hashes without marks at either end; 0 for what is nothing but marks."""

    def __missing__(self, word: bytes) -> int:
        value, bare = super().__missing__(word), word.strip(_MARKS)
        if bare != word:
            self[word] = value = self[bare] if bare else 0
        return value


def _words(paragraph: str) -> np.ndarray:
    words = BareWordHashes().of(paragraph)
    return words[words != 0]


class Judge:
    """Tells whether words declare a licence, by class weights and templates."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        # A template of fewer words than an n-gram is one n-gram of its own length.
        self.templates = [[self._grams(_words(t)) for t in TEMPLATES[f]] for f in TEMPLATES]
        every = [t for family in self.templates for t in family]
        self.known = {n: np.unique(np.concatenate([g for m, g in every if m == n])) for n in {n for n, _ in every}}

    @staticmethod
    def _grams(words: np.ndarray) -> tuple[int, np.ndarray]:
        n = min(NGRAM_WORDS, len(words))
        return n, np.unique(shingles(words, n))

    def touched(self, words: np.ndarray) -> np.ndarray:
        """Which words lie in an n-gram of any template; no statement is without one."""
        out = np.zeros(len(words), bool)
        for n, known in self.known.items():
            if len(words) >= n:
                grams = shingles(words, n)
                at = np.flatnonzero(known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams)
                for i in range(n):
                    out[at + i] = True
        return out

    def template_share(self, words: np.ndarray, family: int) -> float:
        """The largest share of a template's n-grams, of one family, that the words hold."""
        return max(
            float(np.isin(grams, shingles(words, n)).mean()) if len(words) >= n else 0.0 for n, grams in self.templates[family - 1]
        )

    def __call__(self, words: np.ndarray) -> tuple[float, float, int] | None:
        """Template share, probability and family of a statement; None if the words are none."""
        places = features(words)
        if not len(places):
            return None
        shares = _shares(self.weights[places].sum(axis=0) / np.sqrt(len(places)) + self.weights[-1])
        best = int(shares.argmax())
        if not best or shares[best] < MIN_PROBABILITY:
            return None
        share = self.template_share(words, best)
        return (share, float(shares[best]), best) if share >= MIN_TEMPLATE_SHARE else None


def _joined(lines: list[np.ndarray], touched: list[bool], start: int, end: int, judge: Judge) -> list[tuple]:
    """Statements over several of the lines from ``start`` to ``end``: first line, line after the last, verdict."""
    if sum(touched[start:end]) < 2:
        return []
    whole = np.concatenate(lines[start:end])
    if all(judge.template_share(whole, f) < MIN_TEMPLATE_SHARE for f in range(1, len(FAMILIES))):
        return []
    held = []
    for i in (i for i in range(start, end) if touched[i]):
        size = len(lines[i])
        for j in range(i + 1, end):
            size += len(lines[j])
            if size > MAX_JOINED_WORDS:
                break
            verdict = judge(np.concatenate(lines[i : j + 1])) if touched[j] else None
            if verdict:
                held.append((i, j + 1, verdict))
    # Those with the most of a template in the fewest lines come first; the others must not overlap them.
    free, found = np.ones(end - start, bool), []
    for i, j, verdict in sorted(held, key=lambda h: (-h[2][0], h[1] - h[0], h[0])):
        if free[i - start : j - start].all():
            free[i - start : j - start] = False
            found.append((i, j, verdict))
    return sorted(found)


def spdx_families(line: bytes) -> list[int]:
    """Families that an SPDX expression in a lower-case line names, each once; exceptions after WITH are none."""
    held = _SPDX.search(line)
    names = re.sub(rb"\bwith\s+\S+", b"", held[1]).decode() if held else ""
    names = [name.strip("()") for name in names.split()]
    return sorted({FAMILIES.index(f) for name in names for start, f in SPDX_BEGINNINGS.items() if name.startswith(start)})


def statements(text: str | None, hashes: WordHashes, judge: Judge) -> list[tuple]:
    """First line, line after the last, and verdict of every statement in a text, in order.

    A line that is a statement by itself is one, and a line with SPDX identifiers is one
    for each family. The lines between such lines and empty ones, which may hold comment
    marks, are put together.
    """
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    split = [line.split() for line in raw.split(b"\n")]
    named = {}
    if b"spdx-license-identifier:" in raw:
        named = {i: families for i, line in enumerate(raw.split(b"\n")) if (families := spdx_families(line))}
    sizes = [len(line) for line in split]
    words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(split)), np.uint64, sum(sizes))
    line = np.repeat(np.arange(len(split)), sizes)[words != 0]
    words = words[words != 0]
    hit = judge.touched(words)
    if not hit.any() and not named:
        return []
    lines = np.split(words, np.searchsorted(line, np.arange(1, len(split))))
    touched = (np.bincount(line[hit], minlength=len(split)) > 0).tolist()
    found, start = [], 0
    for i, held in enumerate([*lines, words[:0]]):
        if i in named:
            alone = [(1.0, 1.0, family) for family in named[i]]
        else:
            verdict = judge(held) if len(held) and touched[i] else None
            alone = [verdict] if verdict else []
        if alone or not len(held):
            found += _joined(lines, touched, start, i, judge)
            found += [(i, i + 1, verdict) for verdict in alone]
            start = i + 1
    return found


def features(words: np.ndarray) -> np.ndarray:
    """Places of all n-grams of one to NGRAM_WORDS words in the sparse vector."""
    grams = [shingles(words, n) for n in range(1, min(NGRAM_WORDS, len(words)) + 1)]
    return np.unique(np.concatenate([np.empty(0, np.uint64), *grams]) % np.uint64(FEATURES)).astype(np.int64)


def _variations(rng: np.random.Generator, template: str, others: list[str], own: set[str]) -> list[str]:
    """The template with words lost, but none of ``own``, and inside ordinary text."""
    out = [template]
    for _ in range(VARIATIONS):
        words = [w for w in template.split() if w in own or rng.random() > 0.08]
        if others and rng.random() < 0.5:
            around = others[rng.integers(len(others))].split()[: rng.integers(1, 12)]
            words = [*around, *words] if rng.random() < 0.5 else [*words, *around]
        out.append(" ".join(words))
    return out


def denials(template: str) -> list[str]:
    """Sentences that say the opposite of a template."""
    words = template.split()
    places = [i for i, w in enumerate(words) if w.lower() in DENIED]
    return [" ".join([*before, *words[:i], no, *words[i:]]) for i in places[:1] for no in DENIALS for before in ([], ["It", "is"], ["This", "code", "was"])]


def _examples(rng: np.random.Generator, others: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels to learn from; label 0 is for everything that declares no licence."""
    texts = [(0, text) for text in [*others, ""]]
    used = {family: {w for t in templates for w in t.split()} for family, templates in TEMPLATES.items()}
    for label, (family, templates) in enumerate(TEMPLATES.items(), 1):
        # Words that tell a family from the others, such as Lesser.
        own = used[family].difference(*(words for other, words in used.items() if other != family))
        for template in templates:
            texts += [(label, text) for text in _variations(rng, template, others, own)]
            texts += [(0, text) for text in denials(template)]
    # Mentions of the words alone are no statement.
    vocabulary = [w for family in TEMPLATES.values() for t in family for w in t.split()]
    texts += [(0, " ".join(rng.choice(vocabulary, rng.integers(1, 12)))) for _ in range(VARIATIONS * 10)]
    return [features(_words(text)) for _, text in texts], np.array([label for label, _ in texts])


def _scores(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return np.stack([weights[r].sum(axis=0) / np.sqrt(max(1, len(r))) for r in rows]) + weights[-1]


def calibrated(weights: np.ndarray, rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The weights with the sharpness, and the lead of label 0, that suit rows they weren't trained on best."""
    scores, best = _scores(rows, weights), (np.inf, 1.0, 0.0)
    for sharpness in np.geomspace(0.25, 4, 17):
        for lead in np.linspace(-3, 3, 25):
            shares = _shares(scores * sharpness + lead * (np.arange(len(FAMILIES)) == 0))
            loss = -np.log(np.maximum(shares[np.arange(len(labels)), labels], 1e-12)).mean()
            best = min(best, (loss, sharpness, lead))
    weights = weights * best[1]
    weights[-1, 0] += best[2]
    return weights


def train_licences(others: list[str], seed: int = 11, rounds: int = 300) -> np.ndarray:
    """Class weights (FEATURES + 1 rows, the last a constant) from templates and licence-free paragraphs."""
    rng = np.random.default_rng(seed)
    every, labels = _examples(rng, others)
    held_out = rng.integers(HELD_OUT, size=len(every)) == 0
    rows = [r for r, out in zip(every, held_out, strict=True) if not out]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    places, column = np.unique(np.concatenate(rows), return_inverse=True)
    truth = np.eye(len(FAMILIES))[labels[~held_out]]
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(row, minlength=len(rows))))
    # Only places that occur are trained; the others stay 0.
    weights = np.zeros((len(places) + 1, len(FAMILIES)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        total = np.stack([np.bincount(row, w[column], len(rows)) for w in weights.T], axis=1) * scale[:, None]
        error = truth - _shares(total + weights[-1])
        pull = error * scale[:, None] / len(rows)
        gradient = np.stack([np.bincount(column, e[row], len(places) + 1) for e in pull.T], axis=1) - 1e-5 * weights
        gradient[-1] += error.mean(axis=0)
        squares += gradient**2
        weights += 0.5 * gradient / np.sqrt(squares)
    whole = np.zeros((FEATURES + 1, len(FAMILIES)))
    whole[[*places, FEATURES]] = weights
    return calibrated(whole, [r for r, out in zip(every, held_out, strict=True) if out], labels[held_out])


def _shares(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def licence_statements(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every statement that declares a known licence.

    Returns doc_id, paragraph (the line at which it begins, from 0), family,
    probability, template_share and statement (its whole lines).

    A line with an SPDX expression is reported for each family that it names.
    A statement may be wrapped over lines, with comment marks, but not go on after
    an empty one. Null and empty texts declare nothing; repeated
    rows are reported each time; an empty table gives an empty one; other columns
    are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    lines = rows.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "statement"))
    # Sampled by a hash, from a share of the documents that is enough for the bounded number.
    wanted = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows.count() // MAX_OTHER_PARAGRAPHS))) == 0
    plain = ~F.lower("statement").rlike("licen[cs]e|copyright|spdx") & (F.length("statement") < 500)
    others = lines.where(wanted & plain).orderBy(F.xxhash64("doc_id", "paragraph"), "statement").select("statement").limit(MAX_OTHER_PARAGRAPHS)
    weights = train_licences(sorted(r["statement"] for r in others.collect())).astype(np.float32)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, judge = BareWordHashes(), Judge(model.value)
        for batch in batches:
            found = []
            for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                text = text.as_py()
                for first, end, (share, probability, family) in statements(text, hashes, judge):
                    statement = "\n".join(text.split("\n")[first:end])
                    found.append((doc.as_py(), first, FAMILIES[family], probability, share, statement))
            columns = list(zip(*found, strict=True)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "paragraph", "family", "probability", "template_share", "statement"],
            )

    return rows.mapInArrow(
        run, "doc_id long, paragraph int, family string, probability double, template_share double, statement string"
    )
