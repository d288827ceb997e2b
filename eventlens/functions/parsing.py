"""Column-level parsers for raw messages.

Each parser is a set of built-in expressions (``from_json``, ``split``,
``try_cast``), so parsing runs inside whole-stage code generation and
never leaves the JVM.  Numbers are validated with patterns before casting
because Spark's casts trim whitespace, while the message formats treat a
padded number as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_long(text: Column) -> Column:
    """Exact integer text to BIGINT; null for anything else or overflow."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_decimal(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def bad(text: Column, parsed: Column) -> Column:
    """True when a present value failed to parse."""
    return text.isNotNull() & parsed.isNull()


def json_fields(line: Column, names: list[str], arrays: tuple[str, ...] = ()) -> Column:
    """Parse a JSON object reading every field as text (quoted or not).

    The struct carries ``_corrupt`` holding the line when it is not valid
    JSON, or holds more than one object; unknown keys are ignored.
    """
    fields = [
        T.StructField(n, T.ArrayType(T.StringType()) if n in arrays else T.StringType())
        for n in names
    ]
    return one_object(line, T.StructType(fields))


def one_object(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as exactly one JSON object, else its fields are null and
    ``_corrupt`` holds the text.  Reading it as the only element of an array
    also rejects anything behind the closing brace."""
    rows = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    corrupt = F.when(F.coalesce(F.size(rows), F.lit(0)) == 1, F.when(rows[0].isNull(), text)).otherwise(text)
    return F.struct(*(F.get(rows, 0)[f.name].alias(f.name) for f in schema.fields), corrupt.alias("_corrupt"))
