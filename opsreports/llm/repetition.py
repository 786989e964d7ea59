"""Reject documents that repeat themselves, by the repeated passages that a suffix array finds.

The suffixes of a text, sorted, bring equal beginnings side by side; the longest
common prefix of neighbours says how far a passage repeats.  Every maximal
repeated passage of five words or more is found this way, in one pass over the
text, whatever its length and wherever it recurs.  A document is rejected when
such passages cover too much of it or when one of them is too long.

Texts without repeats cost little: only the stretches of text whose five-word
windows occur twice take part in the sort.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from opsreports.llm.tables import map_texts, read_documents
from opsreports.llm.words import EXACT, NOT_BLANK, Texts, Words, find_words, text_bytes, window_hashes

WINDOW = 5
MIN_WORDS = 10
#: Percent of a document's words that repeated passages may cover.
MAX_COVERED = 20
#: Words of the longest passage that may occur twice in one document.
MAX_REPEAT = 50

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
_LINE = np.arange(256) != 0x0A


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the suffixes of ``tokens`` in order, and each one's common prefix with the one before.

    Ranks by the first 1, 2, 4, ... tokens are refined until all suffixes
    differ; the kept ranks then give the common prefixes without a scan.
    """
    n = len(tokens)
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    levels, step = [rank], 1
    while n and rank.max() < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[:max(n - step, 0)] = rank[step:] + 1
        rank = np.unique(rank * (n + 1) + ahead, return_inverse=True)[1].astype(np.int64)
        levels.append(rank)
        step *= 2
    order = np.argsort(rank)
    common = np.zeros(n, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        inside = np.flatnonzero((left < n) & (right < n))
        same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
        left[same] += 1 << k
        right[same] += 1 << k
        common[same + 1] += 1 << k
    return order, common


def repeated_spans(words: Words, least: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each word: does a passage of ``least`` or more words that its text holds twice cover it, and
    how long is the longest such passage that begins at it (0: none)."""
    covered, longest = np.zeros(len(words.hashes), bool), np.zeros(len(words.hashes), np.int64)
    windows, at = window_hashes(words, least)
    text = words.text
    windows = windows ^ (text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(order) + 1, bool)
    twice[1:-1] |= same
    twice[:-2] |= same
    found = at[order[twice[:-1]]]
    if not len(found):
        return covered, longest
    edges = np.zeros(len(covered) + 1, np.int64)
    edges[found] += 1
    np.subtract.at(edges, found + least, 1)
    covered = np.cumsum(edges[:-1]) > 0
    # The stretches that may repeat, each with an end mark of its own; no repeat reaches past its stretch.
    kept = np.flatnonzero(covered)
    new = np.ones(len(kept), bool)
    new[1:] = (np.diff(kept) > 1) | (text[kept][1:] != text[kept][:-1])
    stretch = np.cumsum(new) - 1
    place = np.arange(len(kept)) + stretch
    ids = np.unique(np.stack([words.hashes[kept], text[kept].astype(np.uint64)], 1), axis=0, return_inverse=True)[1].ravel()
    tokens = np.zeros(len(kept) + stretch[-1] + 1, np.int64)
    marks = np.ones(len(tokens), bool)
    marks[place] = False
    tokens[place] = ids
    tokens[marks] = ids.max() + 1 + np.arange(marks.sum())
    suffixes, common = suffix_array(tokens)
    repeat = np.zeros(len(tokens), np.int64)
    repeat[suffixes] = np.maximum(common, np.append(common[1:], 0))
    repeat[repeat < least] = 0
    longest[kept] = repeat[place]
    # The union of all repeated passages: each covers as many words from its first as it shares with another.
    reach = np.maximum.accumulate(np.arange(len(tokens)) + repeat)
    covered[:] = False
    covered[kept] = (reach > np.arange(len(tokens)))[place]
    return covered, longest


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


@dataclass
class Rules:
    """Limits of the repetition rules; see the module constants."""

    min_words: int = MIN_WORDS
    max_covered: int = MAX_COVERED
    max_repeat: int = MAX_REPEAT


def text_measures(texts: Texts, rules: Rules) -> dict[str, np.ndarray]:
    """The counts and verdicts of :func:`repetition_rules` for the texts of one batch."""
    data, n = texts.data, len(texts)
    words = find_words(texts, NOT_BLANK, EXACT)
    covered, longest = repeated_spans(words)
    first = words.firsts
    repeats = _per_text(covered, first)
    inside = NOT_BLANK[data] & _FIRST_BYTE[data]
    lines = find_words(texts, _LINE, EXACT)
    blanks = np.concatenate([[0], np.cumsum(NOT_BLANK[data])])
    filled = blanks[lines.ends] > blanks[lines.starts]
    of, line = lines.text[filled], lines.hashes[filled]
    pairs = np.unique(np.stack([of.astype(np.uint64), line], 1), axis=0)[:, 0].astype(np.int64)
    longest_repeat = np.zeros(n, np.int64)
    np.maximum.at(longest_repeat, words.text[longest > 0], longest[longest > 0])
    failed = (words.counts < rules.min_words) | (100 * repeats > 20 * words.counts)
    passed = (100 * repeats <= rules.max_covered * words.counts) & (longest_repeat <= rules.max_repeat)
    return {"n_words": words.counts, "word_chars": _per_text(inside, texts.offsets),
            "n_symbols": _per_text(_SYMBOL[data], texts.offsets),
            "n_dup_lines": np.bincount(of, minlength=n) - np.bincount(pairs, minlength=n),
            "n_repeat_words": repeats, "base_failed": failed, "kept": ~failed & passed, "longest_repeat": longest_repeat}


_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, longest_repeat long")


def repetition_rules(docs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id, text``); other columns are not read.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words covered by passages of five words or more that the text holds twice.
    ``base_failed`` marks texts of fewer than ten words, null and empty ones
    among them, and those with over a fifth of their words repeated; ``kept``
    is the verdict with all limits.
    """
    rules = rules or Rules()

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = text_measures(text_bytes(batch.column("text")), rules)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{k: pa.array(v) for k, v in found.items()}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), measure, f"doc_id {kind}, {_SCHEMA}")


def keep_unrepetitive(docs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns, in one pass without a shuffle."""
    rules = rules or Rules()

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pc.filter(batch, pa.array(text_measures(text_bytes(batch.column("text")), rules)["kept"]))

    return map_texts(docs, choose, docs.schema)


def repetition_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdicts of all documents."""
    return repetition_rules(read_documents(spark, data_dir))
