"""Licence detection with a positional index of rare words.

Licence phrases and notices are templates.  The index keeps, for each
template, its rarest words in this corpus (highest inverse document frequency)
with their positions.  A file's occurrences of those words each name a place
where the template would start; where the rare words agree on one, the place
is a candidate, and its words and mandatory key phrases are then compared.
Texts without any rare licence word are left after one look.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import texts_of
from spark_demand.llm.words import plain_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Template(NamedTuple):
    """A licence wording; ``keys`` must stand in it word for word.  A phrase without keys must match whole."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


#: Phrases whose every place is reported.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

#: Further wordings: short grants and the opening sentences of common notices.
NOTICES = (
    Template("cc-by", "creative commons attribution"),
    Template("cc-by", "licensed under cc by"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template("lgpl", "lesser general public license"),
    Template("agpl", "affero general public license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge",),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the "
        "gnu general public license as published by the free software foundation",
        ("free software", "gnu general public license"),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without "
        "fee is hereby granted",
        ("with or without fee is hereby granted",),
    ),
    Template(
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license you may obtain a copy of the license at",
        ("you may not use this file except in compliance with the license",),
    ),
    Template(
        "lgpl",
        "this library is free software you can redistribute it and or modify it under the terms of the "
        "gnu lesser general public license as published by the free software foundation",
        ("free software", "gnu lesser general public license"),
    ),
    Template(
        "agpl",
        "this program is free software you can redistribute it and or modify it under the terms of the "
        "gnu affero general public license as published by the free software foundation",
        ("free software", "gnu affero general public license"),
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of "
        "the mpl was not distributed with this file you can obtain one at",
        ("subject to the terms of the mozilla public license",),
    ),
    Template(
        "bsd",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission",
        ("endorse or promote products derived from this software",),
    ),
    Template(
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the "
        "authors be held liable for any damages arising from the use of this software",
        ("in no event will the authors be held liable",),
    ),
    Template(
        "boost",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
        ("any person or organization obtaining a copy",),
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
    Template(
        "epl",
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        ("eclipse public license",),
    ),
    Template(
        "cc0",
        "to the extent possible under law the author has waived all copyright and related or neighboring "
        "rights to this work",
        ("waived all copyright and related or neighboring rights",),
    ),
)

#: Rare words indexed for each template, and how many must agree on a place in a notice.
RARE_WORDS = 4
AGREEING = 2
#: Share of a notice's words that must stand at its place in order; single words may differ, be added or lack.
LEAST_COVERAGE = 0.8
#: Words by which added or missing words may shift the parts of a notice.
DRIFT = 4

FOUND = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, "
    "labels array<string>, score double"
)


def contains(words: Sequence[bytes], phrase: Sequence[bytes]) -> bool:
    return any(words[k : k + len(phrase)] == phrase for k in range(len(words) - len(phrase) + 1))


class RareWordIndex:
    """Postings of each template's rarest words."""

    def __init__(self, templates: Sequence[Template], rarity: dict[bytes, float]):
        self.templates = [(t.label, plain_words(t.text.encode()), [plain_words(k.encode()) for k in t.keys]) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, (_, words, keys) in enumerate(self.templates):
            rare = sorted(range(len(words)), key=lambda k: (-rarity.get(words[k], math.inf), k))[:RARE_WORDS]
            self.needed.append(min(AGREEING, len(rare)) if keys else len(rare))
            for k in rare:
                self.postings[words[k]].append((number, k))

    def places(self, words: list[bytes]) -> dict[int, list[tuple[int, float]]]:
        """Per template, the places where it stands and the share of its words found there."""
        if self.postings.keys().isdisjoint(words):
            return {}
        votes = Counter(
            (template, at - k)
            for at, word in enumerate(words)
            if word in self.postings
            for template, k in self.postings[word]
        )
        out: dict[int, list[tuple[int, float]]] = defaultdict(list)
        notices: dict[int, list[int]] = defaultdict(list)
        for (template, start), count in votes.items():
            _, wanted, keys = self.templates[template]
            if keys:
                notices[template].append(start)
            elif start >= 0 and count >= self.needed[template] and words[start : start + len(wanted)] == wanted:
                out[template].append((start, 1.0))
        for template, starts in notices.items():
            if found := self.notice_places(words, template, sorted(starts), votes):
                out[template] = found
        return out

    def notice_places(
        self, words: list[bytes], template: int, starts: list[int], votes: Counter[tuple[int, int]]
    ) -> list[tuple[int, float]]:
        """Places of a notice: its rare words agree on a start within ``DRIFT``, its keys and most words stand there."""
        _, wanted, keys = self.templates[template]
        found, free = [], -DRIFT
        for start in starts:
            near = sum(votes.get((template, k), 0) for k in range(start, start + DRIFT + 1))
            if start < free or near < self.needed[template]:
                continue
            # All rare words may stand behind an added or missing one, so the notice may begin a little off.
            first = max(0, start - DRIFT)
            there = words[first : start + len(wanted) + DRIFT]
            if all(contains(there, k) for k in keys):
                blocks = SequenceMatcher(None, wanted, there, False).get_matching_blocks()
                covered = sum(b.size for b in blocks) / len(wanted)
                if covered >= LEAST_COVERAGE:
                    found.append((max(0, first + blocks[0].b - blocks[0].a), covered))
                    free = start + DRIFT + 1
        return found


def word_rarity(docs: DataFrame, templates: Sequence[Template]) -> dict[bytes, float]:
    """Inverse document frequency of every template word, over all documents."""
    vocabulary = sorted({w for t in templates for w in plain_words(t.text.encode())})

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        number = {w: k for k, w in enumerate(vocabulary)}
        return pa.array([[number[w] for w in number.keys() & plain_words(t)] for t in texts_of(texts)], pa.list_(pa.int32()))

    counts = docs.select(F.explode(present("text")).alias("word")).groupBy("word").count().collect()
    total = max((r["count"] for r in counts), default=1)
    return {vocabulary[r["word"]]: math.log(1 + total / r["count"]) for r in counts}


def find_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES) -> Column:
    """A struct of the licences in ``docs.text``.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are the smallest and largest word position where one starts,
    null without any.  ``base_labels`` come from the phrases, ``labels`` from
    phrases and notices, both distinct and sorted.  ``score`` is the best
    share of a wording that was found, 0 without any.  Null and empty texts
    have no words.  Texts are searched whole, however long; repeated rows each
    get their own result.
    """
    templates = [*phrases, *notices]
    rarity = word_rarity(docs, templates)
    kind = pa.struct(
        {
            "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
            "base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64(),
        }
    )

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        index = RareWordIndex(templates, rarity)
        rows = []
        for text in texts_of(texts):
            words = plain_words(text)
            places = index.places(words)
            base = [start for t, found in places.items() if t < len(phrases) for start, _ in found]
            rows.append(
                {
                    "n_words": len(words),
                    "n_base": len(base),
                    "first_word": min(base, default=None),
                    "last_word": max(base, default=None),
                    "base_labels": sorted({templates[t].label for t in places if t < len(phrases)}),
                    "labels": sorted({templates[t].label for t in places}),
                    "score": max((covered for found in places.values() for _, covered in found), default=0.0),
                }
            )
        return pa.array(rows, kind)

    return find("text")
