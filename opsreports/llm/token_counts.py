"""Count the tokens of whole texts, huge ones in overlapping chunks that are spliced exactly.

A sentencepiece BPE merges only neighbours that form a piece of its vocabulary.
Where no piece can span a place in the text, no merge ever crosses it, whatever
stands further away: the place is a token boundary of every encoding that sees
its surroundings, and both sides can be encoded apart.  A huge text is encoded in
chunks that overlap; two neighbours are joined at such a place inside their
overlap where both encodings do have a boundary.  If there is none, the overlap is
widened, in the end to the rest of the text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from opsreports.llm.tables import map_texts, read_documents
from opsreports.llm.words import text_bytes

MAX_TOKENS = 4096
#: Characters of a chunk and of its overlap with the next.
CHUNK = 50_000
OVERLAP = 200


class PieceCounter:
    """Token counts as the sentencepiece library gives them, without begin and end tokens."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        self._pieces = {self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                        if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self._longest = max(map(len, self._pieces))

    def count(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= self.chunk]
        counts = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(counts) if len(t) <= self.chunk else self.count_long(t) for t in texts]

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[begin:end]`` start, in characters of ``text``."""
        pieces = self.model.encode(text[begin:end], return_type="proto").pieces
        return begin + np.concatenate([[0], np.cumsum([len(p.surface) for p in pieces], dtype=np.int64)])[:-1]

    def _stable(self, text: str, place: int) -> bool:
        """No piece of the vocabulary can span ``place``."""
        around = text[max(place - self._longest, 0):place + self._longest].replace(" ", "▁")
        middle = min(place, self._longest)
        return not any(around[a:b] in self._pieces for a in range(max(middle - self._longest + 1, 0), middle)
                       for b in range(middle + 1, min(a + self._longest, len(around)) + 1))

    def count_long(self, text: str) -> int:
        """Tokens of one text, encoded chunk by chunk."""
        total, done, begin, overlap = 0, 0, 0, self.overlap
        end = min(begin + self.chunk, len(text))
        left = self._starts(text, begin, end)
        while end < len(text):
            begin = max(end - overlap, done)
            after = min(begin + max(self.chunk, 2 * overlap), len(text))
            right = self._starts(text, begin, after)
            # The first token of the right chunk and the last of the left one may be cut.
            both = np.intersect1d(left[left > max(begin, done)], right)
            splice = next((int(p) for p in both[::-1] if p < end and self._stable(text, int(p))
                           and p + self._longest <= end and p - self._longest >= begin), None)
            if splice is None:
                if begin > done:
                    overlap *= 2
                    continue
                # Nothing to splice at: one longer chunk.  It begins before ``done``, as the library puts a blank first.
                left, end = self._starts(text, max(done - self.overlap, 0), after), after
                continue
            total += int(((left >= done) & (left < splice)).sum())
            left, done, end, overlap = right, splice, after, self.overlap
        return total + int((left >= done).sum())


@functools.cache
def piece_counter(path: str) -> PieceCounter:
    """The counter of a model file, loaded once per Python worker."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    ``n_bytes`` is the UTF-8 size and ``over_limit`` says that the text has more
    than ``max_tokens`` tokens.  Null texts count as empty: no bytes, no tokens.
    Other columns are not read.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        tokens = np.array(piece_counter(model).count(texts), np.int64)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(text_bytes(batch.column("text")).offsets)),
            "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > max_tokens)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), count,
                     f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def count_tokens_job(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4096."""
    return count_tokens(read_documents(spark, data_dir),
                        model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
