"""Groups of spellings of one word: every word of a corpus with the commoner word it is probably a variant of.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  Near words agree in one half, so they share their first or their last three
letters.  The vocabulary is dealt to parts twice, by its first and by its last
letters, and each part finds its near words with a
:class:`~opsreports.llm.fm_index.WordIndex`.  The parts stay small however large the
vocabulary gets: words that share their ends with very many others are dealt to
several parts and look for near words in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.fm_index import CHUNK, WordIndex
from opsreports.llm.tables import keep, read_documents

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words shorter than this are left out, as halves of fewer than three letters say little.
SHORTEST = 6
#: Rarer words are left out.
LEAST = 5
#: A variant's form is at least so many times as common.
TIMES = 5
#: Words that one part's index holds, about.
PART_WORDS = 10_000


def runs(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id, run``: every maximal run of at least ``shortest`` Latin letters in the texts, with A-Z in lower case."""
    run = F.col("run")
    # lower() is much faster than translate() but changes accented letters too.
    folded = F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(F.translate(run, UPPER, LOWER))
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))).alias("run"))
            .select("doc_id", folded.alias("run")))


def _parts(words: DataFrame) -> DataFrame:
    """``part, half, word, n, indexed``: words with the parts that they search, marked in the one whose index holds them."""
    count = words.count()
    parts = max(1, -(-count // PART_WORDS))
    ends = F.explode(F.array(F.struct(F.lit(0).alias("half"), F.substring("word", 1, SHORTEST // 2).alias("ends")),
                             F.struct(F.lit(1).alias("half"), F.substring("word", -(SHORTEST // 2), SHORTEST // 2).alias("ends"))))
    dealt = words.select("word", "n", ends.alias("e")).select("word", "n", "e.*")
    # Few ends can be shared by so many words: at most two for every PART_WORDS of them.
    common = (dealt.groupBy("half", "ends").agg(F.count("*").alias("shared")).where(F.col("shared") > PART_WORDS)
              .withColumn("pieces", F.ceil(F.col("shared") / PART_WORDS).cast("int")).drop("shared"))

    def part(piece):
        return F.pmod(F.xxhash64("half", "ends", piece), F.lit(parts)).cast("int") * 2 + F.col("half")

    return (dealt.join(F.broadcast(common), ["half", "ends"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
            .withColumn("own", part(F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int")))
            .withColumn("part", F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), part))))
            .select("part", "half", "word", "n", (F.col("part") == F.col("own")).alias("indexed"))
            .repartitionById(2 * parts, "part").sortWithinPartitions(F.desc("indexed")))


def _near_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of all words in one part; those in its index come first and are held, the others pass by."""
    index, waiting, counts = None, [], {}
    half = 0

    def search(rows: list[tuple[str, int]]) -> pa.RecordBatch:
        query, near = index.neighbours([w for w, _ in rows], half)
        pairs = [(rows[q], index.words[v]) for q, v in zip(query.tolist(), near.tolist())]
        # Neighbours that share the first half were found among the words with the same beginning.
        pairs = [(w, n, v) for (w, n), v in pairs if not (half and v.startswith(w[:len(w) // 2]))]
        return pa.RecordBatch.from_pydict({
            "word": pa.array([p[0] for p in pairs], pa.string()), "near": pa.array([p[2] for p in pairs], pa.string()),
            "near_n": pa.array([counts[p[2]] for p in pairs], pa.int64())})

    for batch in batches:
        rows = batch.to_pydict()
        for side, word, n, indexed in zip(rows["half"], rows["word"], rows["n"], rows["indexed"]):
            half = side
            if indexed:
                counts[word] = n
            elif index is None:
                index = WordIndex(list(counts)) if counts else None
            waiting.append((word, n))
        while index is not None and len(waiting) >= CHUNK:
            yield search(waiting[:CHUNK])
            waiting = waiting[CHUNK:]
    if counts:
        index = index or WordIndex(list(counts))
        for a in range(0, len(waiting), CHUNK):
            yield search(waiting[a:a + CHUNK])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of near words of ``words`` (``word, n``, each word once), in both directions."""
    return _parts(words).mapInArrow(_near_in_part, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where the chain of forms that begins at a word ends.

    Each round doubles the length of the chains followed.  Forms get commoner by a
    factor at each step, so chains are short and never closed.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_spellings(found: DataFrame) -> DataFrame:
    """Every word among the rows of ``found`` (``run``) with its form and root.

    Words are the different runs of at least :data:`SHORTEST` letters that occur at
    least :data:`LEAST` times.  A word's form is its commonest near word, ties going to
    the first in code-point order, if it is at least :data:`TIMES` times as common.
    Returns ``word``, ``form`` (or null), ``root`` (the last of the chain of forms, or
    the word itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.
    Null runs and empty tables give no rows.
    """
    words = keep(found.where(F.length("run") >= SHORTEST).groupBy(F.col("run").alias("word"))
                 .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= TIMES * F.col("n")
    linked = keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return linked.join(_roots(linked.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(runs(read_documents(spark, data_dir), SHORTEST))
