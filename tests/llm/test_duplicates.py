"""Near duplicates and repeated lines against comparing everything with everything."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import near_duplicates
from eventlens.llm.groups import connected


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


def _ngrams(text: str | None) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_links_equal_comparing_all_pairs(docs, rows):
    sets = [_ngrams(r[1]) for r in rows]
    want = Counter()
    for i, s in enumerate(sets):
        n = sum(1 for j, t in enumerate(sets) if i != j and s and t and len(s & t) >= 0.8 * len(s | t))
        want[rows[i][0], n] += 1
    found = near_duplicates.link_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == want
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert {classes[i] for i in range(60, 78)} == {60}
    assert classes[5] == 5


def test_one_document_of_each_class_stays(spark, docs, rows):
    kept = near_duplicates.without_near_duplicates(spark, docs, "")
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns
    assert ids[60] == 1 and not any(ids[i] for i in range(61, 78))
    assert ids[3] == 1 and ids[5] == 1 and ids[None] == 1


def test_copies_are_told_apart_by_id_and_text(spark, none):
    first, other, lone = (" ".join(f"{w}{k}" for k in range(12)) for w in "abc")
    rows = [(1, first), (2, first), (2, other), (None, first), (None, lone), (None, lone + " end"), (None, None)]
    table = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], none.schema)
    kept = [(r.doc_id, r.text) for r in near_duplicates.without_near_duplicates(spark, table, "").collect()]
    assert len(kept) == 4 and {(1, first), (2, other), (None, None)} < set(kept)


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, size = near_duplicates.bands_for(similarity, 0.999)
        assert 1 - (1 - similarity**size) ** bands >= 0.999


def test_connected_groups(spark):
    r = random.Random(2)
    links = [(k, k + 1) for k in range(50)] + [(100, 100 + r.randint(1, 60)) for _ in range(80)] + [(7, 7), (500, 499)]
    found = dict(connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[k] for k in range(51)} == {0}
    assert {v for k, v in found.items() if 100 <= k <= 160} == {100}
    assert found[500] == found[499] == 499


def test_documents_without_copies_are_not_moved(spark, none):
    texts = [" ".join(f"w{k}x{i}" for i in range(9)) for k in range(90)]
    table = spark.createDataFrame([(k, t, None, None, 0) for k, t in enumerate([*texts, texts[0]])], none.schema)
    table = table.repartitionByRange(3, "doc_id").withColumn("part", F.spark_partition_id())
    table = spark.createDataFrame(table.rdd, table.schema)
    kept = near_duplicates.without_near_duplicates(spark, table, "").withColumn("now", F.spark_partition_id()).collect()
    assert {r.doc_id for r in kept} == set(range(90))
    assert len({(r.part, r.now) for r in kept if r.doc_id}) == 3
