"""Comma-separated event lines to typed rows.

Formats: ``carId,speed,distance,ts`` readings, ``key,ms`` timed keys and
``word,frequency,ms`` timed word counts.  A line parses only with exactly
the expected number of fields, each an exact number (no padding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .parsing import DECIMAL_TEXT, parse_int, parse_long

CAR_FIELDS = [("carId", "int"), ("speed", "int"), ("distance", "double"), ("ts", "long")]
TIMED_KEY_FIELDS = [("key", "string"), ("ms", "long")]
TIMED_WORD_FIELDS = [("word", "string"), ("frequency", "int"), ("ms", "long")]


def _parse(text: Column, kind: str) -> Column:
    if kind == "int":
        return parse_int(text)
    if kind == "long":
        return parse_long(text)
    if kind == "double":
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return text


def parse_fields(line: Column, fields: list[tuple[str, str]]) -> Column:
    """Struct ``(ok, field...)``; every field null when the line fails."""
    parts = F.split(line, ",", -1)
    values = [_parse(F.get(parts, i), kind) for i, (_, kind) in enumerate(fields)]
    ok = F.size(parts) == len(fields)
    for v in values:
        ok = ok & v.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(ok.alias("ok"), *[F.when(ok, v).alias(name) for v, (name, _) in zip(values, fields)])


def parse_car_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(seq, line)`` -> ``(seq, ok, carId, speed, distance, ts)``."""
    return lines.select("seq", parse_fields(F.col(line), CAR_FIELDS).alias("p")).select("seq", "p.*")


def car_line(df: DataFrame) -> Column:
    """The reading rendered as ``carId,speed,distance,ts``."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c, _ in CAR_FIELDS])
