"""Exact search for the highest inner products, by adding up postings.

Vectors are quantised to integers and treated as sparse rows.  The candidates
of a block become one posting list per component; each query row scatters its
weights over the lists of its own non-zero components into an array of scores,
one per candidate.  The best of each block are selected and merged.

Queries and candidates meet in blocks of bounded size, so the work is queries
times candidates, in equal parts, and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.materialize import reuse
from eventlens.sources.tables import read_table

BLOCK_ROWS = 8192
SCALE = 64.0
TOP = 20

_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantised(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and floor(64 x) of each component; rows whose id or vector is
    null, or with a null or non-finite component, are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(finite)
    return rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows of one width; missing components are zero."""
    out = np.zeros((len(table), width), np.int64)
    vectors = table.column("vector").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(queries: pa.Table, candidates: pa.Table, top: int) -> pa.Table:
    """The ``top`` best candidates of one block for each query of another."""
    width = max(max(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()), default=0) for t in (queries, candidates))
    q, c = _matrix(queries, width), _matrix(candidates, width)
    order = np.argsort(candidates.column("vec_id").to_numpy(), kind="stable")  # so that ties go to smaller ids
    ids, c = candidates.column("vec_id").to_numpy()[order], c[order]
    small = np.abs(q).max(initial=0) * float(np.abs(c).max(initial=0)) * width < 2**31
    kind = np.int32 if small else np.int64
    postings = []
    for values in c.T.astype(kind):
        at = np.flatnonzero(values)
        dense = 2 * len(at) > len(values)  # a list of nearly all rows is kept as a plain column
        postings.append((slice(None), np.ascontiguousarray(values)) if dense else (at, values[at]))
    scores, part = np.empty(len(c), kind), np.empty(len(c), kind)
    found = []
    for name, row in zip(queries.column("vec_id").to_pylist(), q.astype(kind)):
        scores[:] = 0
        for term in np.flatnonzero(row):
            at, values = postings[term]
            weighted = np.multiply(values, row[term], out=part[: len(values)])
            scores[at] += weighted
        others = np.flatnonzero(ids != name)
        if len(others) > top:
            least = np.partition(scores[others], -top)[-top]
            above, equal = others[scores[others] > least], others[scores[others] == least]
            others = np.concatenate([above, equal[: top - len(above)]])
        found.append((np.full(len(others), name), ids[others], scores[others].astype(np.int64)))
    columns = map(np.concatenate, zip(*found)) if found else [[]] * 3
    return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in columns], schema=_RESULT)


def search(queries: DataFrame, candidates: DataFrame, top: int = TOP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``top`` candidates for each row
    of ``queries``, both as ``quantised`` returns them.

    Equal scores go to the smaller id.  Vectors of other lengths are compared
    over the components they share.  A candidate with the query's own id is no
    answer; of repeated ids one row counts.
    """
    queries, candidates = (df.dropDuplicates(["vec_id"]) for df in (queries, candidates))
    counts = [max(1, -(-df.count() // block_rows)) for df in (queries, candidates)]
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.withColumn("query_block", block(counts[0])).withColumn("block", every(counts[1]))
    candidates = candidates.withColumn("block", block(counts[1])).withColumn("query_block", every(counts[0]))
    pairs = queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block"))
    best = pairs.applyInArrow(lambda q, c: _best(q, c, top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    vectors = reuse(quantised(read_table(spark, root, "embeddings")))
    return search(vectors.where(F.col("vec_id") % 20 == 0), vectors)
