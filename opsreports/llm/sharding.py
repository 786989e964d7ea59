"""Deal documents into shards of near-equal bytes by a histogram sort.

Documents are ordered by a hash of their text and, within equal texts, by a hash
of their id.  The boundaries between shards are found by counting: each round
sums the exact bytes in a few thousand ranges of the order, keeps the ranges that
hold a wanted boundary and divides those again, until a range is so small that
its edge will do.  Then every document's shard follows from its own hashes, and
one exchange moves the rows.

Equal texts share a shard: a boundary that falls into a group of copies moves to its
nearer end.  Only a group larger than a shard's fair share is divided, by document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.llm.tables import keep, read_documents

SHARDS = 16
#: A boundary may miss its exact place by this share of a shard's bytes.
TOLERANCE = 0.001
_DIGIT = 12
_DIGITS = 5  # a key is two hashes of 60 bits, five digits each


@dataclass
class _Range:
    """Keys that begin with ``digits``: bytes before them and the boundaries that lie in them."""

    digits: tuple[int, ...]
    before: int
    wanted: list[int] = field(default_factory=list)


def _hash60(column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 4)


def _order_keys(text: str = "text", doc_id: str = "doc_id") -> tuple[Column, Column]:
    return _hash60(F.coalesce(F.col(text), F.lit(""))), _hash60(F.col(doc_id))


def byte_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one; a null text has none."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")


def _digit(i: int) -> Column:
    """Digit ``i`` of the key (text_key, id_key), the most significant first."""
    key = F.col("text_key" if i < _DIGITS else "id_key")
    return F.shiftright(key, _DIGIT * (_DIGITS - 1 - i % _DIGITS)).bitwiseAND((1 << _DIGIT) - 1).cast("int")


def _value(digits: tuple[int, ...]) -> tuple[int, int]:
    """The smallest key that begins with ``digits``."""
    digits = (*digits, *[0] * (2 * _DIGITS - len(digits)))
    number = [0, 0]
    for i, d in enumerate(digits):
        number[i // _DIGITS] = (number[i // _DIGITS] << _DIGIT) | d
    return number[0], number[1]


def _digits(key: int) -> tuple[int, ...]:
    return tuple(key >> (_DIGIT * i) & ((1 << _DIGIT) - 1) for i in reversed(range(_DIGITS)))


def _begins_with(digits: tuple[int, ...]) -> Column:
    low, high = _value(digits), _value((*digits, *[(1 << _DIGIT) - 1] * (2 * _DIGITS - len(digits))))
    if len(digits) <= _DIGITS:
        return F.col("text_key").between(low[0], high[0])
    return (F.col("text_key") == low[0]) & F.col("id_key").between(low[1], high[1])


def find_splitters(keys: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The keys at which shards 1, 2, ... begin, from rows of ``text_key, id_key, size``.

    Every round collects at most 4096 sums for each of the open boundaries, and
    there are ten rounds at most, whatever the number of rows.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    splitters: dict[int, tuple[int, int]] = {}
    open_ranges = [_Range((), 0, list(range(1, shards)))]
    while open_ranges:
        which, digit = F.lit(None).cast("int"), F.lit(None).cast("int")
        for i, r in enumerate(open_ranges):
            inside = _begins_with(r.digits)
            which, digit = F.when(inside, i).otherwise(which), F.when(inside, _digit(len(r.digits))).otherwise(digit)
        sums: dict[int, list] = {}
        counted = (keys.select(which.alias("which"), digit.alias("digit"), "size", "text_key", "id_key")
                   .where(F.col("which").isNotNull()).groupBy("which", "digit")
                   .agg(F.sum("size").alias("bytes"), F.min("text_key").alias("low"), F.max("text_key").alias("high"),
                        F.min("id_key").alias("low_id"), F.max("id_key").alias("high_id")))
        for row in counted.collect():
            sums.setdefault(row.which, []).append(row)
        deeper = []
        for i, r in enumerate(open_ranges):
            before, wanted = r.before, list(r.wanted)
            for row in sorted(sums.get(i, []), key=lambda row: row.digit):
                inner = _Range((*r.digits, row.digit), before)
                if row.low == row.high:  # equal texts: go on with the hashes of their ids
                    inner.digits = max(inner.digits, _digits(row.low), key=len)
                while wanted and wanted[0] * total <= (before + row.bytes) * shards:
                    b = wanted.pop(0)
                    left = b * total / shards - before
                    right = row.bytes - left
                    copies = row.low == row.high and len(r.digits) < _DIGITS  # all documents with one text
                    together = copies and row.bytes * shards <= total
                    if together or min(left, right) <= slack or (row.low, row.low_id) == (row.high, row.high_id):
                        splitters[b] = _after(inner.digits) if right < left else _value(inner.digits)
                    else:
                        inner.wanted.append(b)
                if inner.wanted:
                    deeper.append(inner)
                before += row.bytes
            for b in wanted:
                splitters[b] = _value(r.digits)
        open_ranges = deeper
    return [splitters[b] for b in sorted(splitters)]


def _after(digits: tuple[int, ...]) -> tuple[int, int]:
    """The smallest key after all those that begin with ``digits``."""
    text, key = _value((*digits, *[(1 << _DIGIT) - 1] * (2 * _DIGITS - len(digits))))
    return (text + 1, 0) if len(digits) <= _DIGITS else (text, key + 1)


def shard_of(splitters: list[tuple[int, int]], text_key: Column, id_key: Column) -> Column:
    """The shard of a key: how many splitters it has reached."""
    out = F.lit(0)
    for text, key in splitters:
        out = out + F.when((text_key > text) | ((text_key == text) & (id_key >= key)), 1).otherwise(0)
    return out.cast("int")


def shard_slots(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs``.

    Slots number the rows of a shard from 0 without gaps, in the order of the
    sort.  A null text has size 1 and the checksum of an empty one.  Null ids and
    repeated rows are placed like others; copies of one row fall into one shard.
    With no rows the result is empty.  Other columns of ``docs`` are not read.
    """
    text_key, id_key = _order_keys()
    keys = keep(docs.select("doc_id", byte_size().alias("size"),
                            F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                            text_key.alias("text_key"), id_key.alias("id_key")), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    placed = keys.withColumn("shard", shard_of(splitters, F.col("text_key"), F.col("id_key")))
    order = ["shard", "text_key", "id_key"]
    stored = keep(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("doc_id", "size", "text_crc32", "shard", F.spark_partition_id().alias("part"),
                          F.monotonically_increasing_id().alias("place")), "shard-order")
    runs = stored.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # A run is the part of a shard that one partition holds: shards + partitions of them at most.
    return (stored.join(F.broadcast(runs), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))


def write_shards(docs: DataFrame, target: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> None:
    """Store whole documents under ``target``, one folder ``shard=N`` each, in the order of the sort.

    A column named ``shard`` in ``docs`` is replaced.
    """
    text_key, id_key = _order_keys()
    keys = keep(docs.select(byte_size().alias("size"), text_key.alias("text_key"), id_key.alias("id_key")), "shard-keys")
    shard = shard_of(find_splitters(keys, shards, tolerance), text_key, id_key)
    (docs.withColumn("shard", shard).repartitionByRange("shard", *_order_keys())
     .sortWithinPartitions("shard", *_order_keys()).write.partitionBy("shard").parquet(target))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts side by side."""
    placed = shard_slots(read_documents(spark, data_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
