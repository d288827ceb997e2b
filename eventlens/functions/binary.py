"""Binary machine events: 8-byte messages, two little-endian int32 values.

Bytes are read with ``substring`` and ``hex`` on the binary column, so
decoding stays a projection in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event type letters by ordinal.
EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]


def _byte(msg: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(msg, pos, 1)), 16, 10).cast("long")


def _le_uint32(msg: Column, offset: int) -> Column:
    return (
        _byte(msg, offset + 1)
        + _byte(msg, offset + 2) * 256
        + _byte(msg, offset + 3) * 65536
        + _byte(msg, offset + 4) * 16777216
    )


def decode_event(msg: Column) -> Column:
    """Struct ``(valid, sourceAddress, eventType)``; invalid messages (null,
    not 8 bytes, ordinal outside 0..6) give nulls."""
    addr_u = _le_uint32(msg, 0)
    ordinal = _le_uint32(msg, 4)
    valid = F.coalesce((F.length(msg) == 8) & (ordinal <= len(EVENT_TYPES) - 1), F.lit(False))
    signed = F.when(addr_u >= 2**31, addr_u - 2**32).otherwise(addr_u).cast("int")
    letter = F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), (ordinal + 1).cast("int"))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, signed).alias("sourceAddress"),
        F.when(valid, letter).alias("eventType"),
    )


def encode_event(address: Column, event_type: Column) -> Column:
    """Inverse of :func:`decode_event` for valid rows."""
    ordinal = F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), event_type) - 1

    def le_hex(v: Column) -> Column:
        u = v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
        return F.concat(*[
            F.lpad(F.hex(F.shiftrightunsigned(u, 8 * i).bitwiseAND(F.lit(255))), 2, "0")
            for i in range(4)
        ])

    return F.unhex(F.concat(le_hex(address), le_hex(ordinal)))


def decode_machine_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct ``msgOffset`` with the decoded fields."""
    d = messages.dropDuplicates(["msgOffset"])
    return d.select("msgOffset", "receivedAt", decode_event(F.col("message")).alias("e")).select(
        "msgOffset", "receivedAt", "e.*"
    )


def dotted_address(address: Column) -> Column:
    """Four bytes of an int32 address, most significant first: ``a.b.c.d``."""
    u = address.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    parts = [F.shiftrightunsigned(u, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]
    return F.concat_ws(".", *[p.cast("string") for p in parts])


def alert_line(address: Column, state: Column, event_type: Column) -> Column:
    return F.format_string("ALERT %s : %s -> %s", dotted_address(address), state, event_type)
