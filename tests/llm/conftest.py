"""Small document tables, all made up for the tests."""

from __future__ import annotations

import random

import pytest

from tests.session import scratch, sf001, spark, tiny

__all__ = ["scratch", "sf001", "spark", "tiny"]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(r: random.Random, n: int, vocabulary: str = "abcdefgh") -> list[str]:
    return ["".join(r.choice(vocabulary) for _ in range(r.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Copies, near copies, shared lines, a very long text, and null, empty and blank ones."""
    r = random.Random(11)
    shared = " ".join(words(r, 40))
    base = words(r, 120)
    texts = [" ".join(words(r, r.randint(1, 200))) for _ in range(60)]
    texts += [" ".join(base)] * 6
    for k in range(12):
        near = base.copy()
        near[10 + 7 * k] = "changed" * (k + 1)
        texts.append(" ".join(near))
    texts += [" ".join(words(r, 30)) + "\n" + shared + s for s in ("", "", "x", ".!", "xyz")]
    texts += [None, "", " \n\t", "word", "\n".join([shared] * 3), " ".join(words(r, 20_000))]
    out = [(i, t, ("de", "en")[i % 2], None if i % 9 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[4], None, None, 1), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
