"""Dividing documents into shards of equal bytes by a k-d tree.

Each document is a point in a space of metadata: length, source and language,
each measured by its own range in the table.  The space is cut again and again
along the dimension in which a part is widest, at the weighted median of its
bytes, until every part has the target size.  Documents with equal metadata
are told apart by a hash of their text.  Medians are found by sums over ever finer slices, so only a
few numbers per part reach the driver, and a source or group of copies of any
size can be cut.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.materialize import reuse
from eventlens.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16
#: Metadata dimensions, each scaled from its range to 0 .. 2**20 - 1.
DIMENSIONS = ("length", "source", "language")
_SPREAD = 1 << 20
_SLICES = 1024
#: Bits below a dimension's value that order documents with equal values.
_TIE_BITS = 40
_SLOT_RANGES = 64


@dataclass
class Part:
    """A part of the space that becomes ``shards`` shards from ``first`` on."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int | None = None  # the left half has keys up to this one


def sized(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the size in bytes and the checksum of each text (null: none)."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.withColumns({"size": F.length(data).cast("long") + ROW_BYTES, "text_crc32": F.crc32(data)})


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with length, source and language as numbers on a common scale.

    Names become the number that their first bytes spell, after those that all
    names begin with, so their order stays.
    """
    names = docs.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("source", "language") for f in (F.min, F.max)]).first()
    numbers = {"length": F.log2("size")}
    for c in ("source", "language"):
        shared = len(os.path.commonprefix([(names[f"{f}_{c}"] or "").encode() for f in ("min", "max")]))
        spelt = F.rpad(F.hex(F.substring(F.col(c).cast("binary"), shared + 1, 6)), 12, "0")
        numbers[c] = F.coalesce(F.conv(spelt, 16, 10).cast("double") + 1, F.lit(0.0))
    numbered = docs.withColumns(numbers)
    ends = numbered.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.min, F.max)]).first()
    scale = {}
    for c in numbers:
        low, width = ends[f"min_{c}"] or 0.0, (ends[f"max_{c}"] or 0.0) - (ends[f"min_{c}"] or 0.0)
        scale[c] = F.floor((F.col(c) - low) * ((_SPREAD - 1) / width if width else 0)).cast("long")
    return numbered.withColumns(scale)


def _key(dimension: str) -> F.Column:
    return F.shiftleft(F.col(dimension), _TIE_BITS) + F.col("tie")


def _part_of(parts: list[Part]) -> F.Column:
    """The first shard of the part that a row lies in, as one nested choice."""

    def below(first: int, level: list[Part]) -> F.Column:
        split = next((p for p in level if p.first == first), None)
        if split is None:
            return F.lit(first)
        rest = [p for p in level if p is not split]
        return F.when(_key(split.dimension) <= split.cut, below(first, rest)).otherwise(below(first + split.shards // 2, rest))

    return below(0, parts)


def _by_part(values: dict[int, object], kind: str) -> F.Column:
    """The value given for a row's part; null for parts without one.

    A lookup by position, so that ``part`` stands in an expression once and
    not once for every part.
    """
    return F.get(F.array(*[F.lit(values.get(i)).cast(kind) for i in range(max(values) + 1)]), F.col("part"))


def _medians(points: DataFrame, part: F.Column, open_parts: list[Part]) -> None:
    """Set each part's cut where its left shards' share of the bytes is reached."""
    wanted = {p.first: p for p in open_parts}
    widest = _by_part({p.first: DIMENSIONS.index(p.dimension) for p in open_parts}, "int")
    key = F.shiftleft(F.get(F.array(*DIMENSIONS), widest), _TIE_BITS) + F.col("tie")
    rows = points.withColumn("part", part).select("part", "size", key.alias("key"))
    bounds = rows.where(F.col("key").isNotNull()).groupBy("part").agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    search = {r[0]: (r[1], r[2], 0, r[3] * (wanted[r[0]].shards // 2) / wanted[r[0]].shards) for r in bounds}
    while search:
        low, high = (_by_part({first: s[i] for first, s in search.items()}, "long") for i in (0, 1))
        step = _by_part({first: (s[1] - s[0]) // _SLICES + 1 for first, s in search.items()}, "long")
        goal = _by_part({first: s[3] - s[2] for first, s in search.items()}, "double")
        slices = rows.where(F.col("key").between(low, high)).groupBy("part", F.floor((F.col("key") - low) / step).alias("slice"))
        slices = slices.agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        running = slices.withColumn("upto", F.sum("size").over(Window.partitionBy("part").orderBy("slice")))
        holding = running.where((F.col("upto") >= goal) & (F.col("upto") - F.col("size") < goal)).collect()
        for r in holding:
            _, _, before, target = search.pop(r["part"])
            before_slice = before + r["upto"] - r["size"]
            if r["low"] == r["high"]:  # one document: it goes to the side that comes nearer
                wanted[r["part"]].cut = r["high"] if before + r["upto"] - target <= target - before_slice else r["low"] - 1
            else:
                search[r["part"]] = (r["low"], r["high"], before_slice, target)


def shard(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text", source: str = "source", language: str = "lang") -> DataFrame:
    """``docs`` with size, text_crc32, shard and slot instead of any columns of
    these names.

    ``slot`` numbers the rows of a shard from 0.  Null metadata comes before
    all names.  Repeated rows (same id and text) stay together.  A null text
    has no bytes of its own; very long ones count whole.  Fewer documents than
    shards leave some shards empty, and an empty table gives an empty one.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot")
    # The given columns ride along in one, so that their names cannot clash.
    measured = sized(docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"), F.col(language).cast("string").alias("language")))
    measured = _placed(measured).drop("text").withColumn(
        "tie", F.shiftleft(F.pmod("text_crc32", F.lit(1 << 12)), 28) + F.pmod(F.xxhash64("id", "text_crc32"), F.lit(1 << 28))
    )
    points = reuse(measured.select(*DIMENSIONS, "tie", "size"))

    parts, level = [], [Part(0, shards)] if shards > 1 else []
    while level:
        part = _part_of(parts)
        widths = points.withColumn("part", part).groupBy("part").agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
        widths = {r["part"]: r for r in widths}
        level = [p for p in level if p.first in widths]
        if not level:  # only empty parts are left
            break
        for p in level:
            p.dimension = max(DIMENSIONS, key=lambda d: widths[p.first][d])
        _medians(points, part, level)
        parts += level
        halves = [half for p in level for half in (Part(p.first, p.shards // 2), Part(p.first + p.shards // 2, p.shards - p.shards // 2))]
        level = [p for p in halves if p.shards > 1]

    placed = measured.withColumn("shard", _part_of(parts).cast("int"))
    return _numbered(placed).select("row.*", "size", "text_crc32", "shard", "slot")


def _numbered(placed: DataFrame) -> DataFrame:
    """Slots within each shard, counted over ranges so that no task numbers a whole shard."""
    placed = placed.withColumn("range", F.pmod(F.xxhash64("id", "tie"), F.lit(_SLOT_RANGES)))
    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - F.col("rows")
    counts = counts.select("shard", "range", before.alias("before"))  # at most shards x ranges rows
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id", "tie")) - 1
    return placed.withColumn("within", within).join(F.broadcast(counts), ["shard", "range"]).withColumn("slot", F.col("before") + F.col("within"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard of nearly equal bytes, and a place in it, for every document."""
    docs = shard(read_table(spark, root, "documents"))
    return docs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
