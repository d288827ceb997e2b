"""Secret scans.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from eventlens.llm import secret_scan as scan


def _plain_spans(text: str) -> list[tuple]:
    patterns = {
        "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
    }
    fits = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(*m.span(), kind) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if fits[kind](m)]
    return sorted(found, key=lambda s: (s[0], scan.KINDS.index(s[2])))


def test_exact_spans_equal_plain_patterns():
    r = random.Random(5)
    parts = ["token", "Api_Key", "apikey", "PASSWD", "password", "ſecret", "toKen", ":", "=", " ", '"', "'", "abc12", "deadbeef", "AKIA", "ABCD1234", "é", "0123456789ab", "\n", "-"]
    for _ in range(20_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 9)))
        assert scan.exact_secrets(text) == _plain_spans(text), text


@pytest.mark.parametrize("name", scan.ALPHABETS)
def test_random_strings_fail_each_test_as_often_as_set(name):
    r = random.Random(name)
    for n in (20, 64):
        p = [scan.randomness("".join(r.choices(scan.ALPHABETS[name], k=n)), name) for _ in range(2000)]
        for test in zip(*p):
            assert sum(x < 0.05 for x in test) / 2000 < 0.08
            assert sum(x < scan.MISSED for x in test) / 2000 < 0.01


def test_ordinary_names_and_numbers_are_no_secrets(spark, docs, none):
    r = random.Random(8)
    secrets = ["".join(r.choices(scan.ALPHABETS["base62"], k=40)) for _ in range(30)]
    names = ["getUserAccountByEmailAddress2", "550e8400-e29b-41d4-a716-446655440000", "iPhone12ProMaxCase2023", "worthlessThings2", "4111111111111111", "Unwahrscheinlichkeitsrechnung", "src/main/java/Foo2Bar/Baz"]
    rows = [(1000 + i, f"é {s} end", None, None, 1) for i, s in enumerate(secrets + names)]
    table = docs.unionByName(spark.createDataFrame(rows, docs.schema)).withColumns({"exact": F.lit(1), "chance": F.lit(2), "spans": F.lit(3)})
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan.find_secrets(table).collect()}
    assert sum(found[1000 + i] == [(2, 42, "random", "base62")] for i in range(30)) >= 27
    assert not any(spans for i, spans in found.items() if i is None or i < 1000 or i >= 1030)
    assert scan.find_secrets(table).count() == table.count() and scan.find_secrets(none).count() == 0


def test_levels_keep_the_share_of_ordinary_names(spark):
    least = lambda values: scan.least_level(spark.createDataFrame([(float(v),) for v in values], "chance double"))
    assert least([1.0, 0.5, 0.2]) == least([]) == 301
    # Among 1000 names, 10 finds may hold a tenth of an ordinary one: a chance of 1 in 10,000 each.
    assert least([2e-5] * 10 + [0.7] * 990) == 46
    assert least([2e-4] * 10 + [0.7] * 990) == 301


def test_spans_that_start_together_keep_their_order(spark):
    text = "AKIA" + "A1" * 10 + " token=" + "0a" * 15
    found = scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s)[:3] for s in found.spans] == [(0, 24, "access"), (25, 61, "assign"), (31, 61, "hex")]
