"""Operators on text corpora against plain restatements, on small rows built here."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from opsreports.llm import (decontamination, lattice, licenses, likelihood, packing, repetition, resampling, sharding,
                            similarity, token_counts, toxicity)
from opsreports.llm.byte_tokens import byte_tokenizer
from opsreports.llm.words import find_words, text_bytes
from tests.llm.conftest import sentence


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_match_a_pattern_and_hash_alike(odd_rows):
    texts = [t for _, t in odd_rows]
    found = find_words(text_bytes(pa.array(texts)))
    plain = [words_of(folded(t)) for t in texts]
    assert found.counts.tolist() == [len(w) for w in plain]
    assert len(set(found.hashes.tolist())) == len({w for ws in plain for w in ws})


def test_packing_keeps_every_token_in_few_full_sequences(odd_docs, odd_rows, no_docs, tokenizers, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 20)
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    got = packing.pack_documents(odd_docs, path, with_ids=True).collect()
    plain = Tokenizer.from_file(path)
    expected = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in odd_rows)
    pieces = defaultdict(list)
    for r in got:
        assert len(r.ids) == r.length <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append(r)
    for doc_id, found in pieces.items():
        copies = sum(n for (i, _), n in expected.items() if i == doc_id)
        text = next(ids for i, ids in expected if i == doc_id)
        assert Counter((r.piece, r.start, tuple(r.ids)) for r in found) == Counter(
            {(r.piece, r.start, text[r.start:r.start + r.length]): copies for r in found})
        assert sum(r.length for r in found) == copies * len(text)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= math.ceil(sum(r.length for r in got) / 1024) + 2
    assert packing.pack_documents(no_docs, path).count() == 0


def test_fast_token_ids_equal_the_plain_tokenizer(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for text in ["", "a <|endoftext|> b", "  x\n\n y ", "é 日本語 𝔘", "it's 1234 !!", "x" * 3000]:
        assert byte_tokenizer(path).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_shards_are_even_and_numbered_without_gaps(spark, no_docs):
    rows = [(i, sentence(i % 400, 20 + i % 30)) for i in range(3000)] + [(i, "one large group of copies") for i in range(3000, 5000)]
    got = sharding.shard_slots(spark.createDataFrame(rows, "doc_id long, text string"), tolerance=0.01).collect()
    bytes_, slots = Counter(), defaultdict(list)
    for r in got:
        bytes_[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in got) == list(range(5000)) and set(bytes_) == set(range(16))
    assert max(bytes_.values()) - min(bytes_.values()) < 0.05 * sum(bytes_.values()) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_slots(no_docs).count() == 0


def test_equal_texts_share_a_shard_unless_they_outgrow_it(spark):
    rows = [(i, sentence(i // 7, 40)) for i in range(2800)] + [(i, sentence(999, 40)) for i in range(3000, 3600)]
    got = sharding.shard_slots(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shards, texts = defaultdict(set), dict(rows)
    for r in got:
        shards[texts[r.doc_id]].add(r.shard)
    assert [len(s) > 1 for s in shards.values()].count(True) == 1 and len(shards[sentence(999, 40)]) > 1


def test_shards_take_odd_rows(odd_docs, odd_rows):
    got = {r.doc_id: r for r in sharding.shard_slots(odd_docs).collect()}
    assert len(got) == len({i for i, _ in odd_rows}) and got[40].size == 1 and got[40].text_crc32 == 0


def test_repetition_matches_a_search_for_equal_windows(odd_docs, odd_rows, no_docs, spark):
    more = spark.createDataFrame([(100, "a b c d e f " * 8), (101, sentence(1, 60) + "\n" + sentence(1, 60)),
                                  (102, "x y\nx y\n\n\nx y \n" + sentence(3, 40))], "doc_id long, text string")
    got = repetition.repetition_rules(odd_docs.select("doc_id", "text").unionByName(more)).collect()
    texts = dict(odd_rows) | {r.doc_id: r.text for r in more.collect()}
    for r in got:
        words, lines = words_of(texts[r.doc_id]), [x for x in (texts[r.doc_id] or "").split("\n") if words_of(x)]
        where = defaultdict(list)
        for i in range(len(words) - 4):
            where[tuple(words[i:i + 5])].append(i)
        covered = {i + k for at in where.values() if len(at) > 1 for i in at for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert {r.doc_id: r.longest_repeat for r in got}[101] == 60
    assert repetition.keep_unrepetitive(no_docs).count() == 0


def components(rows, k, percent):
    sets = defaultdict(set)
    for i, text in rows:
        w = words_of(folded(text))
        sets[i] |= {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((name[a], name[b]), reverse=True)
                name = {i: new if c == old else c for i, c in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize("k,percent", [(3, 90), (5, 80)])
def test_similarity_components_equal_all_pairs(spark, odd_rows, no_docs, k, percent):
    rows = [(i, t) for i, t in odd_rows if i is not None]
    base = sentence(500, 90).split()
    for i in range(60):  # a chain: each text replaces one more word than the one before
        base[(7 * i) % 90] = f"new{i}"
        rows.append((200 + i, " ".join(base)))
    original = sentence(501, 90).split()
    for i in range(60):  # a family: each text replaces words of the same original
        copy = list(original)
        for j in range(i % 4):
            copy[(13 * i + 29 * j) % 90] = f"x{i}y{j}"
        rows.append((300 + i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similarity.similar_documents(docs, similarity.Measure(k, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows, k, percent)
    assert len(got) == len(rows)
    assert similarity.similar_documents(no_docs, similarity.Measure(k, percent)).count() == 0


def test_token_counts_equal_the_library(odd_docs, odd_rows, no_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = token_counts.PieceCounter(path).model
    small = token_counts.PieceCounter(path, chunk=60, overlap=8)
    texts = dict(odd_rows)
    for r in token_counts.count_tokens(odd_docs, path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (
            len(text.encode()), len(model.encode(text)), len(model.encode(text)) > 4096)
    for text in [sentence(2, 300), "日本語é " * 60, "a" * 700, " " * 300 + "b", "▁ x" * 90,
                 sentence(2, 300) + " " + "a" * 700]:
        assert small.count_long(text) == len(model.encode(text))
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_notices_are_found_in_other_wordings(spark, odd_docs, no_docs):
    rows = [(1, "Some text.\nAll rights reserved. all rights  RESERVED"), (2, "released, under the\nMIT license!"),
            (3, "Licensed under CC BY-NC 4.0."), (4, "all the rights were reserved"), (5, None)]
    got = {r.doc_id: r for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 2, 5, "reserved")
    assert (got[2].n_base, got[2].base_labels, got[2].labels, got[2].first_word) == (0, "", "mit", None)
    assert (got[3].base_labels, got[3].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert (got[4].labels, got[5].n_words, got[5].score) == ("", 0, 0.0)
    assert licenses.find_notices(odd_docs).count() == odd_docs.count() and licenses.find_notices(no_docs).count() == 0


def test_notices_are_found_wherever_they_stand_and_told_apart(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    spread = " ".join(f"{w} xx yy" for w in mit.split())
    rows = [(i, f"{'word ' * i} {spread} {'word ' * 40}") for i in range(70)]
    rows += [(100, "under the terms of the GNU General Public License, version 2"),
             (101, "This work is licensed under the GNU General Public License, version 3"),
             (102, "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
             (103, "A license to the MIT mascot, under glass, was released"), (104, " ".join(reversed(mit.split()))),
             (105, mit.replace("free of charge", "free charge"))]
    got = {r.doc_id: r.labels for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i] for i in range(70)} == {"mit"}
    assert [got[i] for i in range(100, 106)] == ["gpl", "gpl,gpl-3", "cc-by", "", "", "mit"]


def test_longest_overlaps_equal_trying_all_stretches():
    r = np.random.default_rng(2)
    rows = [r.random(n) < share for n in (0, 1, 2, 5, 13, 30) for share in (0, 0.5, 0.8, 0.9, 1)]
    at, length = decontamination.longest_overlaps(np.concatenate(rows), np.array([len(x) for x in rows]))
    for row, a, n in zip(rows, at, length):
        sizes = [j - i for i in range(len(row)) for j in range(i + 1, len(row) + 1) if 10 * row[i:j].sum() >= 8 * (j - i)]
        assert n == max(sizes, default=0) and 10 * row[a:a + n].sum() >= 8 * n


def test_a_phrase_that_many_items_share_is_one_passage(spark):
    phrase = sentence(77, 15)
    items = spark.createDataFrame([(i, f"{sentence(2000 + i, 12)} {phrase} {sentence(9000 + i, 12)}") for i in range(1000)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{sentence(i)} {phrase} {sentence(-i - 1)}") for i in range(20)], "doc_id long, text string")
    items_of, rows = Counter(), decontamination.contaminated(docs, items).collect()
    for r in rows:
        items_of[r.doc_id] += r.n_items
        assert r.first_word <= 80 and r.n_equal >= 15  # a short word beside the phrase may agree by chance
    assert items_of == {i: 1000 for i in range(20)} and len(rows) < 400
    assert {(r.first_word, r.n_words) for r in rows if r.n_items > 500} == {(80, 15)}


def test_replaced_words_do_not_hide_a_benchmark_passage(spark, odd_docs, no_docs):
    item = sentence(900, 40).split()
    changed = [("other" if i % 7 == 3 else w) for i, w in enumerate(item)]
    rows = [(1, sentence(1) + " " + " ".join(item) + " " + sentence(2)), (2, sentence(3) + "\n" + " ".join(changed)),
            (3, sentence(4)), (4, " ".join(item[:9]) + " " + sentence(5)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (7, " ".join(item))], "item_id long, text string")
    got = decontamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(1, 7, 80), (2, 7, 80)}
    assert {r.doc_id for r in decontamination.keep_uncontaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.contaminated(odd_docs, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.where("false")).count() == 0
    assert decontamination.contaminated(no_docs, benchmark).count() == 0


def test_language_model_base_equals_counting(odd_docs, odd_rows, no_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    got = likelihood.score_texts(odd_docs, path, common_words=50).collect()
    texts, held = dict(odd_rows), lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in odd_rows if not held(i) for w in [*words_of(folded(t)), None])
    total = sum(counts.values())
    for r in got:
        words = [*words_of(folded(texts[r.doc_id])), None]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held(r.doc_id), len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    assert len(got) == len(odd_rows) and likelihood.score_texts(no_docs, path).count() == 0


def test_text_scores_add_up_all_segmentations_of_lower_case_words(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = ["THE Government said", "the government said", "The GOVERNMENT the", "", None, "Zwölf ÄPFEL äpfel", "said THE said"]
    rows = [(i, t) for i, t in enumerate(texts)]
    vocab = lattice.vocabulary(path)
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = {}
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i).replace("▁", " ")
        usable = not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))
        if usable and piece.strip(" ") and " " not in piece[1:]:
            numbers.setdefault(piece.encode(), len(numbers))
    numbers.setdefault(b" ", len(numbers))

    def spellings(word: bytes, logs: np.ndarray) -> tuple[float, np.ndarray]:
        """The probability of a word and the expected uses of all pieces, one segmentation after the other."""
        def split(rest: bytes, used: tuple[int, ...]):
            if not rest:
                yield used
            if rest:
                yield from split(rest[1:], used + (vocab.n_pieces + rest[0],))
            for k in range(1, len(rest) + 1):
                if rest[:k] in numbers:
                    yield from split(rest[k:], used + (numbers[rest[:k]],))
        total, uses = 0.0, np.zeros(vocab.size)
        for used in split(b" " + word, ()):
            p = math.exp(sum(logs[i] for i in used))
            total += p
            np.add.at(uses, list(used), p)
        return total, uses / total

    training = [t for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    uses = np.zeros(vocab.size)
    uses[vocab.end] = len(training)
    for text in training:
        for word in words_of(folded(text)):
            uses += spellings(word.encode(), vocab.given)[1]
    logs = np.log((uses + likelihood.SMOOTHING) / (uses + likelihood.SMOOTHING).sum())
    expected = {i: (sum(math.log(spellings(w.encode(), logs)[0]) for w in words_of(folded(t))) + logs[vocab.end]) / math.log(10)
                for i, t in rows}
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        got = {r.doc_id: r.score for r in likelihood.score_texts(docs, path).collect()}
        assert got == pytest.approx(expected, rel=1e-9)


def test_long_words_count_all_segmentations(tokenizers, monkeypatch):
    vocab = lattice.vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    logs = vocab.given
    texts = ["short", "internationalization" * 9, "https://example.org/" + "some-path/of/words/" * 8, "a" * 400, "日本語のテキスト" * 12,
             "x" * 63, "x" * 64, "x" * 65]
    words = [t.encode() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    data, counts = np.frombuffer(b"".join(words), np.uint8), np.arange(1, len(words) + 1)

    def plain(word: bytes) -> tuple[float, np.ndarray]:
        word = b" " + word
        edges = [(i, i + 1, vocab.n_pieces + b) for i, b in enumerate(word)]
        for i in range(len(word)):
            for k, _, piece in vocab.matches(np.frombuffer(word, np.uint8), np.array([i]), np.array([len(word)])):
                edges.append((i, i + k, int(piece[0])))
        edges.sort()
        ahead, back = [0.0] + [-math.inf] * len(word), [-math.inf] * len(word) + [0.0]
        for i, j, piece in edges:
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + logs[piece])
        uses = np.zeros(vocab.size)
        for i, j, piece in reversed(edges):
            back[i] = np.logaddexp(back[i], back[j] + logs[piece])
            uses[piece] += math.exp(ahead[i] + logs[piece] + back[j] - ahead[-1])
        return ahead[-1], uses

    expected = [plain(w) for w in words]
    for block in (lattice.BLOCK, 100, 7):
        monkeypatch.setattr(lattice, "BLOCK", block)
        totals, uses = lattice.word_probabilities(vocab, logs, data, starts, ends, counts)
        assert np.allclose(totals, [e[0] for e in expected], rtol=1e-12)
        assert np.allclose(uses, sum(n * e[1] for n, e in zip(counts, expected)), rtol=1e-9, atol=1e-12)


def test_importance_resampling_prefers_text_like_the_target(spark, odd_docs, no_docs, labels):
    rows = [(i, sentence(i) if i % 4 else " | ".join(f"#{i}%{j}" for j in range(60))) for i in range(1, 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1, 500)], "doc_id long, quality int")
    drawn = {r.doc_id for r in resampling.draw_documents(docs, known)[0].collect()}
    good = {i for i, _ in rows if i % 4}
    assert len(drawn & good) > 0.98 * len(good) and len(drawn - good) < 0.1 * (len(rows) - len(good))
    assert {r.doc_id for r in resampling.keep_drawn(docs, known).collect()} == drawn
    assert resampling.keep_drawn(odd_docs, labels).columns == odd_docs.columns
    assert resampling.keep_drawn(odd_docs, labels.where("false")).count() == odd_docs.count()
    assert resampling.keep_drawn(no_docs, labels).count() == 0


def test_importance_equals_a_plain_count_of_features(spark):
    rows = [(f"d{i}", sentence(i) if i % 3 else f"#{i} % % {i % 7}") for i in range(1, 200)] + [("d5", sentence(5)), (None, ""), ("n", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    known = spark.createDataFrame([(f"d{i}", int(i % 3 > 0)) for i in range(1, 150)], "doc_id string, quality int")
    drawn, sampler = resampling.draw_documents(docs, known)
    fit = {r.doc_id for r in known.where("quality = 1 AND pmod(xxhash64(doc_id, 1), 5) != 0").collect()}
    features = [resampling._features(pa.RecordBatch.from_pydict({"text": pa.array([t], pa.string())}))[0].tolist() for _, t in rows]
    raw = Counter(f for found in features for f in found)
    target = Counter(f for (i, _), found in zip(rows, features) if i in fit for f in found)
    size, total = resampling.FEATURES, sum(raw.values()) + resampling.FEATURES / 2
    smooth = resampling.PRIOR * size

    def ratio(f):
        share = (raw[f] + 0.5) / total
        return math.log((target[f] + smooth * share) / (sum(target.values()) + smooth) / share)

    expected = defaultdict(set)
    for (i, _), found in zip(rows, features):
        expected[i].add(round(sum(map(ratio, found)), 6))
    got = drawn.collect()
    assert got and all(any(abs(r.log_weight - w) < 1e-5 for w in expected[r.doc_id]) for r in got)
    assert min(r.key for r in got) == sampler.least_key
    assert sorted(map(repr, (r.doc_id for r in resampling.keep_drawn(docs, known).collect()))) == sorted(map(repr, (r.doc_id for r in got)))


def test_the_kth_largest_key_is_exact(spark):
    values = [float(v) for v in np.random.default_rng(1).normal(size=3000).round(2)]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 2, 777, 3000):
        assert resampling.kth_largest(keys, "key", k) == sorted(values, reverse=True)[k - 1]


def test_toxicity_is_learned_from_labels(spark, odd_docs, no_docs, labels):
    rows, marks = [], []
    for i in range(1, 700):  # made-up words stand for insults
        words = sentence(i).split()
        if i % 5 == 1:
            words[10::20] = ["grumblefink", "snorvelating", "grumblefink", "blatherskite"]
        rows.append((i, " ".join(words)))
        marks.append((i, int(i % 5 == 1)))
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                                  spark.createDataFrame(marks, "doc_id long, toxic int")).collect()
    held = [r for r in got if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert sum(r.predicted == (r.doc_id % 5 == 1) for r in held) > 0.95 * len(held)
    assert toxicity.score_toxicity(odd_docs, labels).count() == odd_docs.count()
    assert {r.score for r in toxicity.score_toxicity(odd_docs, labels.where("false")).collect()} == {0.0}
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_toxicity_is_learned_from_texts_that_begin_alike(spark):
    header = "This page was printed from the archive of the town library and its friends. "
    rows = []
    for i in range(1, 300):  # made-up words stand for insults
        words = sentence(i, 40).split()
        if i % 3 == 1:
            words[5::10] = ["grumblefink", "snorvelating", "grumblefink", "blatherskite"]
        rows.append((i, header + " ".join(words), int(i % 3 == 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = [r for r in toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 == 1) for r in held) > 0.95 * len(held)


def test_pipeline_stages_keep_the_columns(spark, odd_docs, tmp_path, labels):
    folder = str(tmp_path / "tables")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(3))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == odd_docs.columns
    left = {r.doc_id for r in docs.collect()}
    assert 3 not in left and 43 not in left and 40 not in left and {5, 8} <= left
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left
