"""Packing tokenised documents into training sequences of equal cost.

Attention over a document of n tokens costs a linear and a quadratic part.
Documents are laid out in descending length, each into the sequence that is
cheapest so far and still has room, so that sequences hold nearly equal
numbers of tokens and need nearly equal time to train on.

Each task packs its documents in windows of several million tokens.  A window
gets as few sequences as its tokens need, so at most one sequence's worth of
padding is left per window, nothing is shuffled, and memory is bounded by the
window and one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import in_small_batches
from eventlens.llm.tokens import encoder, tokenizer_file
from eventlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1 << 22
END_ID = 1
#: Tokens at which the quadratic part of the cost equals the linear part.
EVEN_LENGTH = 4096
#: Pieces handed over at once, at most a sequence each.
BATCH_PIECES = 512

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
DDL = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cost(length: np.ndarray | int) -> np.ndarray | float:
    return length + length * length / EVEN_LENGTH


def lay_out(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) for documents of the
    given token counts.

    Documents longer than a sequence first fill sequences of their own.  What
    is left goes, longest first, to the cheapest sequence with room; when none
    has room, it is cut and fills up the emptiest ones.
    """
    out, rest, full = [], [], 0
    for doc, n in enumerate(lengths):
        whole = n // size
        out += [(doc, k * size, size, full + k, 0) for k in range(whole)]
        full += whole
        if n % size:
            rest.append((n % size, doc, whole * size))
    rest.sort(key=lambda r: (-r[0], r[1]))
    n_open = -(-sum(r[0] for r in rest) // size)
    room, spent = np.full(n_open, size), np.zeros(n_open)
    for length, doc, start in rest:
        while length:
            at = int(np.where(room >= length, spent, np.inf).argmin())
            if room[at] < length:
                at = int(room.argmax())
            n = min(length, int(room[at]))
            out.append((doc, start, n, full + at, size - int(room[at])))
            room[at] -= n
            spent[at] += cost(n)
            start, length = start + n, length - n
    return out


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the tokens of every row of ``docs``; one row per piece.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers,
    ``start`` its place in the document, ``sequence_id`` and ``offset`` its
    place in the packed data.  A null or empty text is a document of the end
    id alone.  Repeated rows are packed each for itself.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_sequence = encoder(tokenizer, END_ID).encode, TaskContext.get().partitionId() << 36

        def packed(names: list, ids: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            pieces = sorted(lay_out([len(i) // 4 for i in ids], size), key=lambda p: p[3:])
            for k in range(0, len(pieces), BATCH_PIECES):
                doc, start, length, sequence, offset = map(list, zip(*pieces[k : k + BATCH_PIECES]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t.type) for x, t in zip((
                        [names[d] for d in doc], start, length, [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)],
                        [len(ids[d]) // 4 for d in doc], [next_sequence + s for s in sequence], offset), SCHEMA)],
                    schema=SCHEMA,
                )
            next_sequence += pieces[-1][3] + 1

        names, ids, held = [], [], 0
        for batch in batches:
            for name, words in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                names.append(name)
                ids.append(encode(words.as_py()))
                held += len(ids[-1]) // 4
                if held >= WINDOW_TOKENS:
                    yield from packed(names, ids)
                    names, ids, held = [], [], 0
        if names:
            yield from packed(names, ids)

    return in_small_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, DDL)


def _summary(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048."""
    return _summary(pack(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json")))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The packed pieces of ``docs``, with their token ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))
