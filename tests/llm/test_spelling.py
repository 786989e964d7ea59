"""Near words and their forms against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from opsreports.llm import spelling
from opsreports.llm.fm_index import WordIndex


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


@pytest.mark.parametrize("letters,count", [("ab", 100), ("abcé", 300), ("abcdefghijklm", 300)])
def test_index_finds_all_words_with_one_error_in_a_half(letters, count):
    r = random.Random(count)
    words = sorted({"".join(r.choices(letters, k=r.randint(2, 9))) for _ in range(count)} | {"a" * 300, "a" * 299 + "b"})
    index, queries = WordIndex(words), words + ["zzzzzz", "abzab"]
    for half in (0, 1):
        same = (lambda q, v: v.endswith(q[len(q) // 2:])) if half else (lambda q, v: v.startswith(q[:len(q) // 2]))
        got = [(queries[q], index.words[v]) for q, v in zip(*(a.tolist() for a in index.neighbours(queries, half)))]
        assert sorted(got) == sorted((q, v) for q in queries for v in words if near(q, v) and same(q, v))


def grouped(counts: Counter) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, out = {}, {}
    for w, n in words.items():
        others = sorted((-words[v], v) for v in words if near(w, v))
        forms[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
        out[w] = [n, len(others)]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w], words.get(forms[w]))
    return out


@pytest.mark.parametrize("part_words", [10_000, 7])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)  # 7: common beginnings are dealt to several parts
    r = random.Random(5)
    counts = Counter(longword=1250, longwords=250, xlongwords=50)
    for stem in ("common", "comrade", "straße", "ältere", "banana", "command", "comma"):
        counts[stem + "ly"] += 700
        for _ in range(12):
            i, word = r.randrange(len(stem) + 2), stem + "ly"
            changed = r.choice([word[:i] + word[i + 1:], word[:i] + r.choice("xyé") + word[i:], word[:i] + "o" + word[i + 1:]])
            counts[changed] += r.choice([3, 5, 20, 140, 140])
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9)], "run string, times int").selectExpr(
        "run", "explode(sequence(1, times)) AS word")
    got = spelling.group_spellings(rows).collect()
    expected = grouped(counts)
    assert len(got) == len(expected) and any(e[1] != e[0] and e[0] for e in expected.values())
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected


def test_runs_are_maximal_and_lower_case(odd_docs, odd_rows, no_docs):
    for shortest in (1, 6):
        got = Counter(tuple(r) for r in spelling.runs(odd_docs, shortest).collect())
        assert got == Counter((i, re.sub("[A-Z]", lambda m: m[0].lower(), run)) for i, t in odd_rows
                              for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(run) >= shortest)
    assert spelling.group_spellings(spelling.runs(no_docs)).count() == 0
