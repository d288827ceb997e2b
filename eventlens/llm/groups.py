"""Connected groups from pairwise links, and comparing all members of a
group in blocks.  Both treat groups of any size alike."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import sorted_groups
from eventlens.operators.materialize import stored


#: Links handled by one task, and links that are joined at once within it.
_TASK_LINKS = 20_000
_CHUNK_LINKS = 1 << 20


def _joined_within(links: DataFrame) -> DataFrame:
    """Links of each node to the smallest one that it is linked to within its partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in [*batches, None]:
            if batch is not None:
                held.append(np.column_stack([c.to_numpy() for c in batch.columns]))
            if held and (batch is None or sum(map(len, held)) >= _CHUNK_LINKS):
                nodes, at = np.unique(np.concatenate(held), return_inverse=True)
                root = np.arange(len(nodes))
                at = at.reshape(-1, 2)
                while True:
                    # Both ends take the smaller root, and roots follow their own.
                    low = np.minimum(root[at[:, 0]], root[at[:, 1]])
                    new = root.copy()
                    for side in (0, 1):
                        np.minimum.at(new, root[at[:, side]], low)
                        np.minimum.at(new, at[:, side], low)
                    new = new[new]
                    if (new == root).all():
                        break
                    root = new
                moved = np.flatnonzero(root != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])
                held = []

    return links.mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); root is the smallest
    node that it is linked to, directly or through others.

    Links are first joined within each partition.  Then, in turns, each link is
    moved on to what its lower end is linked to, and a node with several lower
    neighbours links these among themselves.  Only minima are kept per node, so
    a node with very many links costs no memory.  Tables of links are small
    beside the documents and get as many tasks as their rows need.
    """
    kept = stored(_joined_within(links.where("a <> b")))
    state = None
    while True:
        count, *now = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if (count, now) == state:
            break
        state = count, now
        tasks = 1 + count // _TASK_LINKS
        upper = kept.groupBy("a").agg(F.min("b").alias("up"))
        moved = kept.join(upper.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("up", "b").alias("b")).coalesce(tasks)
        least = moved.groupBy("a").agg(F.min("b").alias("up"))
        others = moved.join(least, "a").where("b <> up").select(F.col("b").alias("a"), F.col("up").alias("b"))
        kept = stored(least.withColumnRenamed("up", "b").unionByName(others).coalesce(tasks).distinct().coalesce(tasks))
    roots = kept.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select("root", "root").distinct().toDF("node", "root"))


def forest(n: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """At most n - 1 of the links a[i]-b[i] that join the same of n members."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[rx] = ry
            kept.append((x, y))
    return kept


def compare_in_blocks(members: DataFrame, rows_per_block: int, compare: Callable[[Iterator[tuple[pa.Table, pa.Table | None]]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring all pairs of members of each group together.

    ``members`` has ``root`` (the group), ``node`` and what ``compare`` needs.
    A group is dealt into blocks of about ``rows_per_block`` members, and each
    pair of blocks, or block with itself, meets in one place.  ``compare`` gets
    these as (block, other block or None), one after the other.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / rows_per_block).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "root").withColumn("block", block)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    keys = ["root", "low", "high"]
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple[pa.Table, pa.Table | None]]:
            for rows in sorted_groups(batches, keys):
                low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
                if low == high:
                    yield rows, None
                else:
                    left = pa.compute.equal(rows["block"], low)
                    yield rows.filter(left), rows.filter(pa.compute.invert(left))

        yield from compare(pairs())

    return meeting.repartition(parts, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
