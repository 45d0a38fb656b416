"""Licence names and licence texts inside documents, found by their rarest words.

Templates are licence texts, notices and names, each with key phrases that no
copy may lack. An index holds the rarest words of every key phrase, those that
the fewest documents contain, with their places in the phrase. Reading a
document, each of these words is looked up; its place less the place in the
phrase says where the phrase would start. Only where all of a phrase's rare
words agree on a start is it compared word by word. A template is found where
its key phrases stand about as far apart as in its text, and the share of its
words that are there is its score.

The document frequencies are counted over all documents first. Only the words
of the templates are counted, so the counts that reach Spark's driver are as
many as those words.

A null or empty text has no words and no licence. Every place counts, in texts
of any length. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.llm.tables import documents, map_texts

# Every byte that parts words (ASCII other than letters and digits) to a space, A to Z to lower case.
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Template(NamedTuple):
    """A wording that stands for a licence. Each of ``keys`` must be a part of ``text``, and of a document that has it."""

    label: str
    text: str
    keys: tuple[str, ...]


def name(label: str, text: str) -> Template:
    """A template that has to be there word by word."""
    return Template(label, text, (text,))


# Names of licences; a document that has one names the licence.
NAMES = [
    name("gpl", "gnu general public license"),
    name("apache", "apache license"),
    name("cc-by", "cc by"),
    name("mit", "mit license"),
]
# The licences' own texts and notices, and names of further licences.
TEXTS = [
    Template("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""", ("permission is hereby granted free of charge",)),
    Template("apache", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
             ("you may not use this file except in compliance",)),
    Template("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""", ("you can redistribute it and or modify it", "gnu general public license")),
    Template("lgpl", """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation.""",
             ("you can redistribute it and or modify it", "gnu lesser general public license")),
    Template("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""", ("redistribution and use in source and binary forms",)),
    Template("bsd-3-clause", """
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution. Neither the
        name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
             ("redistributions in binary form must reproduce", "neither the name of", "endorse or promote products")),
    Template("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
             ("permission to use copy modify and or distribute",)),
    Template("unlicense", "This is free and unencumbered software released into the public domain.",
             ("free and unencumbered software",)),
    name("lgpl", "gnu lesser general public license"),
    name("agpl", "gnu affero general public license"),
    name("bsd", "bsd license"),
    name("mpl", "mozilla public license"),
    name("cc-by-nc", "cc by nc"),
    name("cc-by-sa", "cc by sa"),
    name("cc0", "cc0 1 0 universal"),
]
ANCHORS = 3  # words of a key phrase that are indexed, its rarest ones
SLACK = 20  # words by which key phrases may be nearer or farther than in the template, where names are filled in


def words_of(text: str) -> list[bytes]:
    """The words of a text: runs of letters and digits, A to Z in lower case."""
    return text.encode(errors="replace").translate(_WORDS_ONLY).split()


def document_frequencies(docs: DataFrame, templates: Iterable[Template]) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs."""
    vocabulary = {w for t in templates for w in words_of(t.text)}

    def count(batches):
        n: Counter = Counter()
        for b in batches:
            for t in b.column(0).to_pylist():
                n.update(vocabulary.intersection(words_of(t or "")))
        yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64())],
                                         names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(w): n for w, n in counts.collect()}


class TemplateIndex:
    """Postings of the rarest words of every key phrase: the phrase and the word's place in it."""

    def __init__(self, templates: Iterable[Template], frequency: Mapping[bytes, int]):
        self.templates = []
        self.anchors: dict[tuple, list[tuple[bytes, int]]] = {}  # of each key phrase, the rarest word first
        for t in templates:
            words, keys = words_of(t.text), [tuple(words_of(k)) for k in t.keys]
            places = [next(i for i in range(len(words)) if tuple(words[i:i + len(k)]) == k) for k in keys]
            self.templates.append((t.label, Counter(words), len(words), list(zip(keys, places))))
            for k in keys:
                rarest = sorted(range(len(k)), key=lambda i: (frequency.get(k[i], 0), k[i], i))[:ANCHORS]
                self.anchors[k] = [(k[i], i) for i in rarest]
        self.indexed = {w for anchors in self.anchors.values() for w, _ in anchors}

    def phrases(self, words: list[bytes]) -> dict[tuple, list[int]]:
        """Where each key phrase stands.

        Every place of an indexed word implies a start of the phrase. Only
        starts that all of its indexed words imply are compared word by word.
        """
        where: dict[bytes, list[int]] = {}
        for i, w in enumerate(words):
            if w in self.indexed:
                where.setdefault(w, []).append(i)
        found = {}
        for phrase, anchors in self.anchors.items():
            if all(w in where for w, _ in anchors):
                (rarest, place), *others = anchors
                starts = {i - place for i in where[rarest]}
                for w, place in others:
                    starts.intersection_update([i - place for i in where[w]])
                found[phrase] = sorted(i for i in starts if i >= 0 and tuple(words[i:i + len(phrase)]) == phrase)
        return found

    def find(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """(start, label, share of the template's words that are there) of every template found."""
        phrases, found = self.phrases(words), []
        for label, wording, length, ((first, at), *others) in self.templates:
            for i in phrases.get(first, ()):
                start = i - at
                if all(self._near(phrases.get(k, ()), start + place) for k, place in others):
                    there = Counter(words[max(start, 0):max(start, 0) + length]) & wording
                    found.append((max(start, 0), label, there.total() / length))
        return sorted(found)

    @staticmethod
    def _near(places: Sequence[int], expected: int) -> bool:
        k = bisect_left(places, expected - SLACK)
        return k < len(places) and places[k] <= expected + SLACK


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences of every document.

    Returns doc_id; n_words; n_base, the number of places that name a licence;
    first_word and last_word, the smallest and largest of these places (words
    count from 0; null without any); base_labels, the licences named; labels,
    these and those found by their texts; score, the best share of a
    template's words that are there (0 without any).
    """
    frequency = document_frequencies(docs, [*NAMES, *TEXTS])

    def scan():
        names, texts = TemplateIndex(NAMES, frequency), TemplateIndex(TEXTS, frequency)

        def one(text):
            words = words_of(text)
            named, worded = names.find(words), texts.find(words)
            base = {label for _, label, _ in named}
            return (len(words), len(named), named[0][0] if named else None, named[-1][0] if named else None,
                    ",".join(sorted(base)), ",".join(sorted(base | {label for _, label, _ in worded})),
                    max((share for *_, share in named + worded), default=0.0))

        return one

    return map_texts(docs, scan, "n_words long, n_base long, first_word long, last_word long,"
                                 " base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all documents, for leaving out texts that may not be trained on."""
    return scan_licenses(documents(spark, root))
