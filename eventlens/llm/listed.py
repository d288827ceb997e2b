"""Telling apart the few documents that a list names from all others, so that
only their texts move between tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for documents; more documents than bits only make it less useful.
_FILTER_BITS = 1 << 26


def with_listed(docs: DataFrame, doc_id: Column, content: Column, listed: DataFrame) -> DataFrame:
    """``docs`` with ``maybe``: false only where ``listed`` (doc_id, content)
    surely lacks the document.  Texts of the others need not move to be joined.
    """
    def place(*key: Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(_FILTER_BITS))

    at = listed.select(place(F.col("doc_id"), F.col("content")).alias("at"))
    bits = at.groupBy(F.bitmap_bucket_number("at").alias("__part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("__bits"))
    bit = F.bitmap_bit_position(place(doc_id, content))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = docs.withColumn("__at", F.bitmap_bucket_number(place(doc_id, content)))
    return marked.join(F.broadcast(bits), F.col("__at") == F.col("__part"), "left").select(*[F.col(f"`{c}`") for c in docs.columns], found.alias("maybe"))
