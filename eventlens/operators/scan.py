"""Running aggregates in arrival order that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task; with a key holding a third of all rows that task sorts a third of
the data.  The helpers here run the scan in two levels instead:

1. rows are cut into ordered buckets ``(key, floor(order / width))`` and each
   bucket is scanned on its own (one shuffle, spread over all buckets);
2. a per-bucket summary (one row per key and bucket) is scanned across
   buckets and joined back as an offset.

The join reuses the first level's partitioning on ``(key, bucket)``, so the
large side is shuffled once.  Keys are wrapped in a struct so that a null key
is an ordinary group and joins on it stay equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width on the ``seq`` axis; ``seq`` grows with arrival time,
# so this is a fixed slice of arrival order.  Only speed depends on it.
SEQ_BUCKET = 1 << 40

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}
_UNBOUNDED = Window.unboundedPreceding


def _keyed(df: DataFrame, keys: Sequence[str], order0: str, width: int) -> DataFrame:
    key = F.struct(*[F.col(c) for c in keys]) if keys else F.lit(0)
    return df.withColumn("__k", key).withColumn(
        "__b", F.floor(F.col(order0) / F.lit(width)).cast("long")
    )


def running(
    df: DataFrame,
    out: str,
    value: Column | str,
    keys: Sequence[str],
    order: Sequence[str],
    how: str = "sum",
    width: int = SEQ_BUCKET,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``out`` = running ``how`` (sum, max, min) of ``value`` over rows
    of the same ``keys`` in ``order``, up to and including the row (or only
    the rows before it when ``exclusive``); ``order`` must be unique within a
    key and its first column numeric."""
    return running_many(df, {out: (value, how)}, keys, order, width, exclusive)


def running_many(
    df: DataFrame,
    specs: dict[str, tuple[Column | str, str]],
    keys: Sequence[str],
    order: Sequence[str],
    width: int = SEQ_BUCKET,
    exclusive: bool = False,
) -> DataFrame:
    """Several running aggregates ``{out: (value, how)}`` in one scan."""
    d = _keyed(df, keys, order[0], width)
    names = list(specs)
    for i, name in enumerate(names):
        value = specs[name][0]
        d = d.withColumn(f"__v{i}", F.col(value) if isinstance(value, str) else value)
    w1 = Window.partitionBy("__k", "__b").orderBy(*order).rowsBetween(
        _UNBOUNDED, -1 if exclusive else 0
    )
    w2 = Window.partitionBy("__k").orderBy("__b").rowsBetween(_UNBOUNDED, -1)
    local = [_AGG[specs[n][1]](f"__v{i}").over(w1).alias(f"__l{i}") for i, n in enumerate(names)]
    d = d.select("*", *local)
    summary = d.groupBy("__k", "__b").agg(
        *[_AGG[specs[n][1]](f"__v{i}").alias(f"__t{i}") for i, n in enumerate(names)]
    )
    summary = summary.select(
        "__k", "__b",
        *[_AGG[specs[n][1]](f"__t{i}").over(w2).alias(f"__o{i}") for i, n in enumerate(names)],
    )
    j = d.join(summary, ["__k", "__b"], "left")
    drop = ["__k", "__b"]
    for i, name in enumerate(names):
        how = specs[name][1]
        loc, off = F.col(f"__l{i}"), F.col(f"__o{i}")
        if how == "sum":
            res = F.when(off.isNull(), loc).otherwise(F.coalesce(loc, F.lit(0)) + off)
        elif how == "max":
            res = F.greatest(loc, off)
        else:
            res = F.least(loc, off)
        j = j.withColumn(name, res)
        drop += [f"__v{i}", f"__l{i}", f"__o{i}"]
    return j.drop(*drop)


#: Rows that one task takes for one key, and parts in which keys are counted.
WHOLE_ROWS = 500_000
_COUNTED_PARTS = 1 << 18


def is_busy(df: DataFrame, keys: Sequence[Column | str], rows: int = WHOLE_ROWS) -> Column | None:
    """Which rows of ``df`` belong to keys with more than ``rows`` rows; None
    if there are no such keys.  Some keys with fewer rows may be among them."""
    part = F.pmod(F.xxhash64(*keys), F.lit(_COUNTED_PARTS))
    busy = df.groupBy(part.alias("part")).count().where(F.col("count") > rows).select("part").collect()
    return part.isin([r["part"] for r in busy]) if busy else None


def largest_from_here(df: DataFrame, out: str, value: str, keys: Sequence[str], order: str, width: int) -> DataFrame:
    """Add ``out`` = largest ``value`` over the rows of the same ``keys`` whose
    numeric ``order`` is that of the row or later."""
    at = [*keys, order]
    peers = df.groupBy(*at).agg(F.max(value).alias("__most")).withColumn("__back", -F.col(order))
    peers = running(peers, out, "__most", keys, ["__back"], "max", width)
    return df.withColumn("__at", F.struct(*at)).join(peers.select(F.struct(*at).alias("__at"), out), "__at").drop("__at")


def row_number(
    df: DataFrame, out: str, keys: Sequence[str], order: Sequence[str], width: int = SEQ_BUCKET
) -> DataFrame:
    """1-based position of each row among rows of its key in ``order``."""
    return running(df, out, F.lit(1).cast("long"), keys, order, "sum", width)


def previous(
    df: DataFrame,
    out: str,
    value: str,
    keys: Sequence[str],
    order: Sequence[str],
    width: int = SEQ_BUCKET,
) -> DataFrame:
    """Add ``out`` = ``value`` of the key's previous row in ``order`` (null
    for the first row)."""
    d = _keyed(df, keys, order[0], width)
    w1 = Window.partitionBy("__k", "__b").orderBy(*order)
    d = d.withColumn("__lag", F.lag(value).over(w1)).withColumn(
        "__rn", F.row_number().over(w1)
    )
    summary = d.groupBy("__k", "__b").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("__last")
    )
    w2 = Window.partitionBy("__k").orderBy("__b")
    summary = summary.select("__k", "__b", F.lag("__last").over(w2).alias("__prev"))
    j = d.join(summary, ["__k", "__b"], "left")
    res = F.when(F.col("__rn") == 1, F.col("__prev")).otherwise(F.col("__lag"))
    return j.withColumn(out, res).drop("__k", "__b", "__lag", "__rn", "__prev")
