"""Licence notices in text, found through a positional index of their rarest words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.llm.words import keyed_text, plain_words
from mediaflow.shipping import ship_package

# Names of licences: a mention is the whole phrase.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of licence notices, and the phrase without which one is not that licence.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
               "with the license", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", "with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", "free of charge"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "public domain"),
]


@dataclass
class Template:
    """A phrase to find: ``least`` is the share of its words that must stand in place, ``key`` must stand whole."""

    label: str
    words: list[bytes]
    key: list[bytes]
    least: float
    mention: bool


def templates() -> list[Template]:
    split = lambda s: plain_words(s.encode())
    return ([Template(label, split(p), split(p), 1.0, True) for p, label in MENTIONS.items()]
            + [Template(label, split(text), split(key), 0.7, False) for label, text, key in NOTICES])


class RareWordIndex:
    """Postings (template, position) of each template's rarest words: one of a mention, three of a notice."""

    def __init__(self, known: list[Template], idf: dict[bytes, float]):
        self.templates, self.postings = known, {}
        for k, t in enumerate(known):
            rarest = sorted(set(t.words), key=lambda w: (-idf[w], w))[:1 if t.mention else 3]
            for position, word in enumerate(t.words):
                if word in rarest:
                    self.postings.setdefault(word, []).append((k, position))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, start, share of its words in place) of every place where a template stands."""
        starts = {(k, at - position) for at, word in enumerate(words) if word in self.postings
                  for k, position in self.postings[word]}
        found = []
        for k, start in sorted(starts):
            t = self.templates[k]
            here = words[max(start, 0):start + len(t.words)]
            share = sum(a == b for a, b in zip(here, t.words[max(-start, 0):])) / len(t.words)
            if share >= t.least and any(here[i:i + len(t.key)] == t.key for i in range(len(here) - len(t.key) + 1)):
                found.append((k, start, share))
        return found


def word_idf(texts: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of ``words`` over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = Counter(), 0
        for batch in batches:
            n += batch.num_rows
            for text in batch["text"]:
                seen.update(words.intersection(plain_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": [b"", *seen.keys()], "n": [n, *seen.values()]})

    counts = {bytes(w): n for w, n in texts.select("text").mapInArrow(count, "word binary, n long")
              .groupBy("word").sum("n").collect()}
    return {w: math.log((1 + counts.get(b"", 0)) / (1 + counts.get(w, 0))) for w in words}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence mentions and notices of every document.

    Each template is looked up by the words that are rarest over all documents; every
    place of such a word fixes where the template would stand, and there its words are
    compared and its key phrase must be whole.  Null texts have no words; repeated rows and null
    ids are scanned like others; other columns are ignored.

    Returns ``id``, ``n_words`` and ``found``: label, start (in words from 0), share (of the template's
    words in place) and whether it is a mention of the licence's name, by start.
    """
    ship_package(docs.sparkSession)
    texts = keyed_text(docs, id_col, text_col)
    known = templates()
    index = RareWordIndex(known, word_idf(texts, {w for t in known for w in t.words}))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64()), ("mention", pa.bool_())])
        for batch in batches:
            n_words, found = [], []
            for text in batch["text"]:
                words = plain_words(text.as_py())
                n_words.append(len(words))
                found.append([{"label": known[k].label, "start": max(start, 0), "share": share, "mention": known[k].mention}
                              for k, start, share in sorted(index.find(words), key=lambda x: (x[1], x[0]))])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n_words, pa.int64()), pa.array(found, pa.list_(place))],
                                             ["id", "n_words", "found"])

    return texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, "
                                  "found array<struct<label:string,start:long,share:double,mention:boolean>>")
