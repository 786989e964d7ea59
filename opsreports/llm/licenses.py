"""Find licence notices in documents: fixed phrases, and known notices in other wordings.

Every stretch of text that is up to three times as long as a notice is compared with
it, so a notice is found wherever it stands, also with words put in between.  The
stretch matches when it holds at least nine tenths of the notice's words in their
order, and all of those that tell licences apart, such as a version.

Which stretches to look at follows from exact filters on the words as sets.  The words
of each notice are put in order of their frequency in the whole corpus, rarest first.
A stretch without any of the first few cannot match (prefix filter), nor can one that
holds too few different words of the notice (length filter); and a word of the notice
can only count when enough of the others stand near it (positional filter).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.tables import map_texts, read_documents
from opsreports.llm.words import ALPHANUMERIC_ANY_CASE, Texts, Words, find_words, slices, text_bytes

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Notices as licences ask for them, with their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License": "gpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
}
#: Share of a notice's words that a block must hold.
CONTAINMENT = 0.9
#: Words of a notice that a stretch must hold, as another licence has others in their place.
DECISIVE = "2 3 apache attribution bsd by gnu mit mozilla nc noncommercial".split()
#: A stretch has up to so many times the words of the notice.
STRETCH = 3


def _words(texts: Texts) -> Words:
    return find_words(texts, ALPHANUMERIC_ANY_CASE)


def _hashes(text: str) -> np.ndarray:
    return _words(text_bytes(pa.array([text]))).hashes


def word_frequencies(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (hashes in order) occurs in all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = _words(text_bytes(part.column("text"))).hashes
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(at[words[at] == found], minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(len(words))), "n": pa.array(total)})
    out = np.zeros(len(words), np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out


def _in_order(places: list[int]) -> int:
    """Length of the longest increasing selection of ``places``."""
    ends: list[int] = []
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


@dataclass
class _Notice:
    """A notice's words in order and as a sorted set, the rarest of them, and what a stretch must hold."""

    label: str
    order: np.ndarray
    words: np.ndarray
    rarest: np.ndarray
    needed: int
    decisive: set[int]

    def containment(self, hashes: np.ndarray) -> float:
        """The largest share of the notice's words that a stretch of the text holds, 0 if none matches."""
        rare = np.flatnonzero(np.isin(hashes, self.rarest))
        if not len(rare):
            return 0.0
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hits = np.flatnonzero(self.words[at] == hashes)
        width = STRETCH * len(self.order)
        # From each word of the notice on: enough others within reach, and a rare one among them.
        reach = np.searchsorted(hits, hits + width, "left")
        near = np.searchsorted(rare, hits, "left")
        possible = (reach - np.arange(len(hits)) >= self.needed) & (near < len(rare))
        possible &= rare[np.minimum(near, len(rare) - 1)] < hits + width
        best, first = 0, {w: i for i, w in reversed(list(enumerate(self.order.tolist())))}
        for i in np.flatnonzero(possible).tolist():
            found = hashes[hits[i]:hits[reach[i] - 1] + 1][hits[i:reach[i]] - hits[i]].tolist()
            different = set(found)
            if len(different) > max(best, self.needed - 1) and self.decisive <= different:
                best = max(best, _in_order([first[w] for w in found]))
                if best == len(self.words):
                    break
        return best / len(self.words) if best >= self.needed else 0.0


class NoticeFinder:
    """Notices with their words in corpus order, rarest first."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str], known: np.ndarray, frequency: np.ndarray,
                 containment: float = CONTAINMENT):
        self.phrases = [(_hashes(p), label) for p, label in phrases.items()]
        self.notices = []
        decisive = np.concatenate([_hashes(word) for word in DECISIVE])
        for text, label in notices.items():
            order = _hashes(text)
            words = np.unique(order)
            needed = math.ceil(containment * len(words) - 1e-9)
            rarest = words[np.lexsort((words, frequency[np.searchsorted(known, words)]))]
            self.notices.append(_Notice(label, order, words, rarest[:len(words) - needed + 1], needed,
                                        set(np.intersect1d(words, decisive).tolist())))

    def _matches(self, hashes: np.ndarray) -> tuple[set[str], float]:
        """Labels of the notices that this text matches, and the largest containment seen."""
        labels, best = set(), 0.0
        for notice in self.notices:
            share = notice.containment(hashes)
            if share:
                labels.add(notice.label)
                best = max(best, share)
        return labels, best

    def scan(self, texts: Texts) -> dict[str, list]:
        words = _words(texts)
        text, first, n = words.text, words.firsts, len(texts)
        places, base = [[] for _ in range(n)], [set() for _ in range(n)]
        for phrase, label in self.phrases:
            last = len(words.hashes) - len(phrase) + 1
            if last <= 0:
                continue
            at = np.flatnonzero(words.hashes[:last] == phrase[0])
            for j in range(1, len(phrase)):
                at = at[words.hashes[at + j] == phrase[j]]
            for place in at[text[at] == text[at + len(phrase) - 1]].tolist():
                places[text[place]].append(place - int(first[text[place]]))
                base[text[place]].add(label)
        rare = np.unique(np.concatenate([notice.rarest for notice in self.notices]))
        at = np.minimum(np.searchsorted(rare, words.hashes), len(rare) - 1)
        labels, score = [set(b) for b in base], [1.0 if b else 0.0 for b in base]
        for i in np.unique(text[rare[at] == words.hashes]).tolist():
            more, best = self._matches(words.hashes[first[i]:first[i + 1]])
            labels[i] |= more
            score[i] = max(score[i], best)
        return {"n_words": words.counts.tolist(), "n_base": [len(p) for p in places],
                "first_word": [min(p, default=None) for p in places], "last_word": [max(p, default=None) for p in places],
                "base_labels": [",".join(sorted(b)) for b in base], "labels": [",".join(sorted(x)) for x in labels],
                "score": score}


_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double")


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases and notices of every row of ``docs`` (``doc_id, text``).

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word at which one begins (null
    without any), ``base_labels`` their labels; ``labels`` adds those of matching
    notices.  Labels are distinct, sorted and joined by commas.  ``score`` is the
    share of the best notice's words that a stretch holds, 1 for a fixed phrase and 0 where
    nothing matches.  Null texts count as empty; other columns are not read.
    """
    notices, phrases = notices or NOTICES, phrases or PHRASES
    known = np.unique(np.concatenate([_hashes(text) for text in notices]))
    finder = NoticeFinder(notices, phrases, known, word_frequencies(docs, known))
    kind = docs.schema["doc_id"].dataType.simpleString()
    arrow = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = finder.scan(text_bytes(batch.column("text")))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{
            k: pa.array(v, arrow.get(k, pa.int64())) for k, v in found.items()}})

    return map_texts(docs.select("doc_id", "text"), scan, f"doc_id {kind}, {_SCHEMA}")


def find_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_documents(spark, data_dir))
