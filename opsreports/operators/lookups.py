"""Left lookups that keep NULL join keys from piling up in one task.

A NULL key never matches, yet in a shuffle join every NULL-key row hashes to
the same reducer.  When a large share of facts has no order, stock code or
agent, that one task would carry them all.  :func:`lookup` joins on a
*spread* key instead: the key itself when present, otherwise a salt derived
from a hash of the row, so NULL-key rows scatter over all reducers.  The join
condition also requires the original key to be non-NULL, so a salted row can
never match and keeps NULL lookup columns.  One scan, one exchange per side;
with a small dimension the join is broadcast and the salt costs nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT_BUCKETS = 4096


def _spread_key(facts: DataFrame, key: str):
    dtype = facts.schema[key].dataType
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(SALT_BUCKETS))
    if isinstance(dtype, T.StringType):
        filler = F.concat(F.lit("\u0000"), salt.cast("string"))
    else:
        filler = (F.lit(-1) - salt).cast(dtype)
    return F.coalesce(F.col(key), filler)


def lookup(facts: DataFrame, dim: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``facts`` left-joined to ``dim`` on all ``keys``; a NULL in any of them gets NULL lookup columns.

    ``dim`` must be unique on ``keys`` for the result to keep one row per fact.
    ``tasks`` deals the facts to that many tasks instead of a number that Spark picks.
    """
    f = facts.withColumns({f"__lookup_{k}": _spread_key(facts, k) for k in keys})
    f = (f if tasks is None else f.repartition(tasks, *[f"__lookup_{k}" for k in keys])).alias("f")
    d = dim.withColumnsRenamed({k: f"__dim_{k}" for k in keys}).alias("d")
    cond = reduce(and_, [(F.col(f"f.__lookup_{k}") == F.col(f"d.__dim_{k}")) & F.col(f"f.{k}").isNotNull() for k in keys])
    extra = [c for c in dim.columns if c not in keys]
    return f.join(d, cond, "left").select(*[F.col(f"f.{c}") for c in facts.columns],
                                          *[F.col(f"d.{c}") for c in extra])
