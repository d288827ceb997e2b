"""Token ids of a corpus as ORC files, in document order.

ORC stores the ids with integer run-length encoding and keeps row indexes and
Bloom filters on the document id, so readers can take stripes in parallel and
skip those without the wanted documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import map_batches
from eventlens.llm.tokens import encoder, tokenizer_file
from eventlens.sinks.files import run_folder
from eventlens.sources.tables import read_table

END_ID = 1

SCHEMA = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("ids", pa.list_(pa.int32()))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every row of ``docs`` and write the ids under ``path``.

    Files and rows ascend by document id, nulls first.  A null or empty text
    becomes the end id alone; repeated rows are all written.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer, END_ID).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                some = batch.slice(k, 512)
                encoded = [encode(t.as_py()) for t in some.column("text")]
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array([part] * len(encoded), pa.int32()), pa.array(start + ends[:-1]), ids], schema=SCHEMA)
                start += int(ends[-1])

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"))
    (
        ordered.mapInArrow(run, "doc_id long, part int, start_in_part long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ids and ``start``, the number of ids in all documents before."""
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("start_in_part") + F.size("ids")).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, token count and crc32 of the ids as 32-bit integers."""

    def run(batch: pa.RecordBatch) -> dict:
        ids = batch.column("ids")
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
        return {"doc_id": batch.column("doc_id"), "start": batch.column("start"), "n_tokens": np.diff(ends), "ids_crc32": sums}

    return map_batches(tokens, run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files under the shared folder and return
    what they hold for each document."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_checksums(read_token_files(spark, path))
