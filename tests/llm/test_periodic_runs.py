"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm.periodic_runs import collapse, find_runs, periodic_runs, run_digests


def _all_periods(words: list, least: int) -> list[tuple]:
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_search_over_all_periods():
    r = random.Random(1)
    for _ in range(1500):
        least = r.choice([2, 4, 7, 12])
        texts = []
        for _ in range(r.randint(0, 4)):
            text = [r.randint(0, r.choice([1, 2, 3])) for _ in range(r.randint(0, 60))]
            if text and r.random() < 0.5:
                start, period = r.randrange(len(text)), r.randint(1, 9)
                text = [text[i] if i < start else text[(start + (i - start) % period) % len(text)] for i in range(len(text))]
            texts.append(text)
        found = find_runs([np.array(t, np.uint64) for t in texts], least)
        assert [list(map(tuple, f.tolist())) for f in found] == [_all_periods(t, least) for t in texts]


def test_a_run_keeps_its_first_period():
    words = b"x a b c a b c a b c a b c a y".split()
    runs = find_runs([np.array([ord(w) for w in words], np.uint64)])[0]
    assert runs.tolist() == [[1, 13, 3]]
    assert collapse(words, runs) == b"x a b c y"


def test_tables_with_odd_rows(spark, docs, rows, none):
    song = "la\tli lu\n" * 5 + "end"
    more = spark.createDataFrame([(900, song, "en", "s", 1), (901, song, None, None, 1)], docs.schema)
    named = docs.unionByName(more).withColumns({"runs": F.lit(1), "collapsed": F.lit("x"), "length": F.lit(2)})
    found = {r.doc_id: r for r in periodic_runs(named).collect() if r.doc_id is not None}
    assert periodic_runs(named).count() == len(rows) + 2
    for i in (900, 901):
        assert [tuple(x) for x in found[i].runs] == [(0, 15, 3)] and found[i].collapsed == "la li lu end"
    for doc_id, text, *_ in rows:
        if doc_id is not None and not found[doc_id].runs:
            assert found[doc_id].collapsed == " ".join((text or "").split())
    digest = run_digests(named).where("doc_id = 900").first()
    assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (1, 0, 15, 3, 5000)
    assert run_digests(named).where("n_runs = 0 and (start is not null or exponent_milli is not null)").count() == 0
    assert run_digests(none).count() == 0
