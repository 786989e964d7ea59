"""Pack documents into training sequences of a fixed number of tokens, cutting only those that are longer.

Hierarchical residual packing.  Pieces are dealt over tasks and each task packs
its own by best fit, largest first.  Nearly full sequences are final.  What the
others hold moves up a tree: one task takes the rest of several and packs again,
until one task packs the last few.  A task hands up a bounded share of what it
got, so that none ever holds more than ``TASK_PIECES`` or so; what exceeds the
share stays in the sequence it has.

Two sequences over half full never fit together, so an underfull one is not
moved as a block: its pieces are the items of the next round.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.byte_tokens import byte_tokenizer
from opsreports.llm.tables import keep, map_texts, read_documents

CAPACITY = 1024
END_ID = 2
#: A task packs about so many pieces; one task of the next round takes the rest of FAN_IN tasks.
TASK_PIECES = 200_000
FAN_IN = 8
#: A sequence with at most this share of its room free is final at once.
SLACK = 0.005


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                  with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32``, and ``ids``
    on request.  All pieces of a cut document hold ``capacity`` tokens but the
    first, which takes the remainder.  A null text counts as empty and gives one
    piece that holds the end id.  ``ids_crc32`` is the CRC-32 of the ids as
    unsigned 32-bit little-endian integers.  Other columns are not read.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = byte_tokenizer(tokenizer).encode
        rows, piece, start, length, crc, ids = [], [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            tokens = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
            first = (len(tokens) - 1) % capacity + 1
            cuts = [0, *range(first, len(tokens) + 1, capacity)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append(row)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                crc.append(zlib.crc32(tokens[a:b].tobytes()))
                if with_ids:
                    ids.append(tokens[a:b].astype(np.int32))
        columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                   "ids_crc32": pa.array(crc, pa.int64())}
        if with_ids:
            columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_texts(docs.select("doc_id", "text"), cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, longest first: the bin and the offset of each item, and the room left in each bin.

    Open bins are kept by the room they have left, and a bit mask says which
    amounts occur, so that an item finds its bin in constant time.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fits = mask >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            b = by_room[free].pop()
            if not by_room[free]:
                mask ^= 1 << free
        else:
            free, b = capacity, len(room)
            room.append(capacity)
        bins[item], offsets[item] = b, capacity - free
        room[b] = free - length
        by_room[free - length].append(b)
        mask |= 1 << (free - length)
    return bins, offsets, np.array(room, np.int64)


def _pack_partition(level: int, capacity: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts).select(["row", "length"])
        bins, offsets, room = best_fit(rows["length"].to_numpy(), capacity)
        final = np.ones(len(room), bool)
        if not last:
            emptiest = np.argsort(-room, kind="stable")
            pieces = np.cumsum(np.bincount(bins, minlength=len(room))[emptiest])
            up = emptiest[(pieces <= max(len(bins) // FAN_IN, 1)) & (room[emptiest] > capacity * SLACK)]
            final[up] = False
        first = (level << 58) + (TaskContext.get().partitionId() << 34)
        out = (rows.append_column("sequence_id", pa.array(first + bins, pa.int64()))
               .append_column("offset", pa.array(offsets, pa.int64())).append_column("final", pa.array(final[bins])))
        yield from out.combine_chunks().to_batches(max_chunksize=50_000)
    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and its place there: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` between 1 and ``capacity``; its other columns
    are carried along, except that its own ``sequence_id`` and ``offset`` are
    replaced.  The pieces of a sequence lie without gaps from 0.
    An empty table gives an empty table.
    """
    pieces = keep(pieces.drop("sequence_id", "offset").withColumn("piece_row", F.monotonically_increasing_id()), "pieces")
    rows = pieces.select(F.col("piece_row").alias("row"), "length")  # what the tasks hold in memory
    tasks = max(1, -(-rows.count() // TASK_PIECES))
    packed, level = None, 0
    while True:
        dealt = rows.repartition(tasks) if tasks > 1 else rows.coalesce(1)
        done = keep(dealt.mapInArrow(_pack_partition(level, capacity, tasks == 1),
                                     "row long, length long, sequence_id long, offset long, final boolean"), f"packed-{level}")
        final = done.where("final").select(F.col("row").alias("piece_row"), "sequence_id", "offset")
        packed = final if packed is None else packed.unionByName(final)
        if tasks == 1:
            return pieces.join(packed, "piece_row").drop("piece_row")
        rows, tasks, level = done.where(~F.col("final")).select("row", "length"), -(-tasks // FAN_IN), level + 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (``doc_id, text``); with ``with_ids`` each piece carries its tokens.

    Null ids, repeated rows and empty texts are packed like any others.
    """
    return pack_pieces(cut_documents(docs, tokenizer, capacity, end_id, with_ids), capacity)


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Sequences of 1024 tokens from all documents: a row per piece with its place and a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_documents(spark, data_dir), tokenizer).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
