"""Near-duplicate documents: a Jaccard join on word n-grams.

MinHash signatures are cut into bands, and only documents that share a band
are candidates.  Numbers of bands and rows follow from the wanted recall at
the similarity threshold.  Documents with equal n-gram sets count as one text
with several copies, so large groups of copies cost one row.  Candidates are
then compared on their full n-gram sets, in blocks of bounded size, which
yields each text's number of links and just enough links to join the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.groups import compare_in_blocks, connected, forest
from eventlens.llm.listed import with_listed
from eventlens.llm.texts import U64, map_batches, mix, ngram_hashes, record_batch, utf8, word_hashes
from eventlens.operators.materialize import reuse, stored
from eventlens.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
BLOCK_ROWS = 512


def bands_for(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective choice that finds pairs at
    ``similarity`` with at least the probability ``recall``."""
    for rows in range(16, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def ngram_set(text: bytes | None, n: int = WORDS) -> np.ndarray:
    """Hashes of the distinct n-grams of the lower-cased text; a text of
    fewer words is one n-gram, one without words has none."""
    words = word_hashes((text or b"").decode("utf-8", "replace").lower().encode("utf-8", "replace"))
    return np.unique(ngram_hashes(words, min(n, len(words))) if len(words) else words)


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, the set's fingerprint and its band hashes."""
    r = np.random.default_rng(20)
    factors, shifts = (r.integers(1, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1) for _ in range(2))
    place = mix(np.arange(1, bands + 1, dtype=U64))

    def run(batch: pa.RecordBatch) -> dict:
        prints, found = [], []
        for text in utf8(batch, "text"):
            grams = ngram_set(text, n)
            prints.append(int(mix(mix(grams).sum(keepdims=True) + U64(len(grams)))[0].astype(np.int64)))
            if not len(grams):
                found.append([])
                continue
            short = (grams >> U64(32)).astype(np.uint32)
            least = np.full(bands * rows, 2**32 - 1, np.uint32)
            for k in range(0, len(short), 2048):
                some = short[None, k : k + 2048] * factors[:, None] + shifts[:, None]
                np.minimum(least, (some ^ (some >> np.uint32(15))).min(1), out=least)
            found.append(ngram_hashes_of_rows(least.reshape(bands, rows).astype(U64), place).view(np.int64))
        return {"doc_id": batch.column("doc_id"), "content": batch.column("content"), "node": prints, "bands": found}

    return map_batches(docs, run, "doc_id long, content long, node long, bands array<long>")


def ngram_hashes_of_rows(values: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One hash for each row of ``values`` and its place."""
    total = place.copy()
    for column in values.T:
        total = mix(total + column)
    return total


_LINKS = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


def _shared(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of x shares with each of y."""
    grams, at = np.unique(np.concatenate([*x, *y]), return_inverse=True)
    owner = np.repeat(np.arange(len(x) + len(y)), [len(s) for s in (*x, *y)])
    common = np.bincount(at) > 1
    at, owner = (np.cumsum(common) - 1)[at[common[at]]], owner[common[at]]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    shared = np.zeros((len(x), len(y)), np.float32)
    for k in range(0, int(common.sum()), 4096):
        lo, hi = np.searchsorted(at, (k, k + 4096))
        present = np.zeros((len(x) + len(y), min(4096, int(common.sum()) - k)), np.float32)
        present[owner[lo:hi], at[lo:hi] - k] = 1
        shared += present[: len(x)] @ present[len(x) :].T
    return shared


def _verify(blocks: Iterator[tuple[pa.Table, pa.Table | None]], similarity: float, n: int) -> Iterator[pa.RecordBatch]:
    """For each block pair: how many documents each text is linked to there
    (a and b null), and the links that join them (links null)."""
    for left, right in blocks:
        sides = [left, left if right is None else right]
        nodes, copies = [s["node"].to_pylist() for s in sides], [s["copies"].to_numpy() for s in sides]
        sets = [[ngram_set(t, n) for t in s["text"].cast(pa.binary()).to_pylist()] for s in ([left] if right is None else sides)]
        sets = sets * 2 if right is None else sets
        shared = _shared(*sets)
        lengths = [np.array([len(s) for s in x], np.float32) for x in sets]
        linked = shared >= similarity * (lengths[0][:, None] + lengths[1][None, :] - shared) - 1e-3
        if right is None:
            np.fill_diagonal(linked, False)
        counted = list(zip(nodes[0], (linked @ copies[1]).tolist()))
        if right is not None:
            counted += zip(nodes[1], (linked.T @ copies[0]).tolist())
        a, b = np.nonzero(np.triu(linked) if right is None else linked)
        every = nodes[0] if right is None else nodes[0] + nodes[1]
        joins = forest(len(every), a, b if right is None else b + len(nodes[0]))
        rows = [(x, c, None, None) for x, c in counted if c] + [(None, None, every[x], every[y]) for x, y in joins]
        if rows:
            yield record_batch(dict(zip(_LINKS.names, map(list, zip(*rows)))), _LINKS)


def _linked(docs: DataFrame, similarity: float, words: int, recall: float, doc_id: str, text: str) -> DataFrame:
    """(doc_id, content, node, head, n_links) for each row of ``docs``; head is
    the first row of its class, rows without an id last, and null if the text
    has no n-grams."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    signed = reuse(_signatures(docs, words, *bands_for(similarity, recall)))
    texts = signed.where(F.size("bands") > 0).groupBy("node")
    texts = texts.agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "content")).alias("shown"), F.count("*").alias("copies"))

    shown = signed.select("node", F.explode("bands").alias("band"))
    shared = shown.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    candidates = connected(shown.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))

    chosen = stored(candidates.join(texts, "node").select("root", "node", "copies", "shown.doc_id", "shown.content"))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.content") == F.col("c.content"))
    listed = with_listed(docs, F.col("doc_id"), F.col("content"), chosen).where("maybe")
    found = listed.alias("d").join(chosen.alias("c"), same).select("c.root", "c.node", "c.copies", "d.text")
    found = found.dropDuplicates(["root", "node"])
    checked = reuse(compare_in_blocks(found, BLOCK_ROWS, lambda blocks: _verify(blocks, similarity, words), "node long, links long, a long, b long"))
    links = checked.where("node is not null").groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected(checked.where("a is not null").select("a", "b"))

    named = texts.join(classes, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = named.groupBy("root").agg(F.min("shown").alias("head"))
    named = named.join(heads, "root").select("node", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "content", "node").join(named, "node", "left")


def link_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, ``text_id`` (equal for equal n-gram sets), ``class_id`` and
    ``n_links`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their word n-gram
    sets is at least ``similarity``; ``n_links`` counts the other rows that a
    row is linked to.  A class is what links join; its id is its smallest
    doc_id.  Null, empty and blank texts have no n-grams and stay alone.
    """
    rows = _linked(docs, similarity, words, recall, doc_id, text)
    return rows.select("doc_id", F.col("node").alias("text_id"), F.coalesce("head.doc_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return link_near_duplicates(read_table(spark, root, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest
    id, and of texts that share it the one with the smallest hash.  Documents
    without an id stay only if no other in their class has one.  Of rows
    repeated as a whole, one stays."""
    first = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("content") == F.col("head.content"))
    rows = _linked(docs, SIMILARITY, WORDS, RECALL, "doc_id", "text").groupBy("doc_id", "content")
    listed = rows.agg(F.max(F.col("head").isNotNull() & ~first).alias("goes"), F.count("*").alias("n")).where("goes or n > 1")
    listed = stored(listed.select("doc_id", "content", "goes"))

    marked = with_listed(docs, F.col("doc_id").cast("long"), F.xxhash64("text"), listed)
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.content"))
    kept = marked.where("maybe").alias("d").join(listed.where("goes").alias("c"), same, "left_anti").dropDuplicates(["doc_id", "text"])
    return marked.where("not maybe").unionByName(kept).select(docs.columns)
