"""Byte-level helpers shared by the text operators.

Words are runs of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``.  Everything here works on one text or one Arrow batch
inside a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, U64), _INVERSE: np.ones(1, U64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and doubled as needed."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * U64(pow(base, len(have), 1 << 64))])
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)


class RollingHash:
    """Hash of any range of a text's codes in constant time (prefix sums of a
    polynomial modulo 2**64, then mixed)."""

    def __init__(self, codes: np.ndarray):
        self.prefix = np.zeros(len(codes) + 1, U64)
        np.cumsum((codes.astype(U64) + U64(1)) * _power(_BASE, len(codes)), out=self.prefix[1:])
        self.inverse = _power(_INVERSE, len(codes) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start] + (end - start).astype(U64))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    if not data:
        return np.zeros(0, U64)
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return RollingHash(codes)(edges[::2], edges[1::2])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words; none if there are fewer words."""
    if len(words) < n:
        return np.zeros(0, U64)
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total = total * U64(0x100000001B3) + words[k : len(words) - n + 1 + k]
    return mix(total)


#: Bytes of rows handed to Python at once.
BATCH_BYTES = 4 << 20


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand texts to Python a few megabytes at
    a time.  By default thousands of long texts lie twice in memory, once in
    the executor's buffers and once in the worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def map_batches(df: DataFrame, f: Callable[[dict[str, list | pa.Array]], dict], schema: str) -> DataFrame:
    """Apply ``f`` to each Arrow batch of ``df``: it gets the batch and
    returns one array or list per column of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield record_batch(f(batch), out)

    return in_small_batches(df).mapInArrow(run, schema)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=t.type) for c, t in ((columns[t.name], t) for t in schema)],
        schema=schema,
    )


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole texts with about ``size`` bytes each."""
    for batch in batches:
        ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal ``keys`` in a partition sorted by them; one
    run is in memory at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
