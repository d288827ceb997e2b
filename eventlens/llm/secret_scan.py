"""Finding secrets: credentials by their patterns, and strings that look random.

Known patterns always count.  Any other long string is tested for randomness
in the encoding that its characters suggest: are all symbols equally frequent
(chi-squared), do high and low symbols change places as often as they would by
chance (runs), and does a symbol say anything about the next (serial
correlation)?  Strings that fail no test could still be ordinary names.  So the
chance that a name of that length switches as often between words, capitals
and numbers is controlled over the whole table, such that at most a set share
of the strings reported are ordinary ones.  Short strings hardly ever pass.
"""

from __future__ import annotations

import re
import string
from math import comb, erfc, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.groups import stored
from eventlens.llm.texts import map_batches
from eventlens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
#: Shortest string that is tested for randomness.
MIN_CHARS = 16
#: A random string is missed with about this probability for each test.
MISSED = 0.001
#: How often ordinary names change between letters and digits or start a new capitalised word.
ORDINARY_CHANGES = 0.15
#: Largest share of ordinary names among the strings reported as random.
FALSE_SHARE = 0.01
_STEPS = 10  # steps of the table-wide threshold for each power of ten

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % MIN_CHARS)
_CHANGE = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])")

#: Encodings by size; a string has the first one that holds all its characters.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "url base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
_PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}

Span = tuple[int, int, str]  # start, end, kind


def exact_secrets(text: str) -> list[Span]:
    """Credentials by their patterns, by start and then kind."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6] if ":" in text or "=" in text else []
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def encoding(value: str) -> str | None:
    letters = set(value)
    return next((name for name, places in _PLACES.items() if letters <= places.keys()), None)


def randomness(value: str, name: str) -> tuple[float, float, float]:
    """Probabilities that a random string of this length and encoding shows
    symbols as uneven, runs as odd and neighbours as dependent as ``value``."""
    places = [_PLACES[name][c] for c in value]
    n, k = len(places), len(ALPHABETS[name])
    uneven = sum(value.count(c) ** 2 for c in set(value)) * k / n - n
    # The cube root of a chi-squared value is nearly normal; few symbols per letter narrow its spread.
    spread = 2 / (9 * (k - 1)) * (n - 1) / n
    uniform = erfc(((uneven / (k - 1)) ** (1 / 3) - (1 - spread)) / sqrt(2 * spread)) / 2

    high = [p >= k // 2 for p in places]
    above = sum(high)
    mean = 2 * above * (n - above) / n + 1
    changes = 1 + sum(a != b for a, b in zip(high, high[1:]))
    runs = erfc(abs(changes - mean) / sqrt(2 * (mean - 1) * (mean - 2) / (n - 1))) if mean > 2 else 0.0

    middle = sum(places) / n
    off = [p - middle for p in places]
    square = sum(x * x for x in off)
    serial = (sum(x * y for x, y in zip(off, off[1:])) / square + 1 / n) * sqrt(n) if square else sqrt(n)
    return uniform, runs, erfc(abs(serial) / sqrt(2))


def ordinary_chance(value: str) -> float:
    """The chance that an ordinary name of this length changes as often."""
    places, changes = len(value) - 1, len(_CHANGE.findall(value))
    p = ORDINARY_CHANGES
    return 1 - sum(comb(places, i) * p**i * (1 - p) ** (places - i) for i in range(changes)) if places < 200 else 0.5 * erfc((changes - places * p) / sqrt(2 * places * p * (1 - p)))


def random_strings(text: str, taken: list[Span]) -> list[tuple[int, int, str, float]]:
    """(start, end, encoding, chance of an ordinary name) of long strings with
    digits or inner capitals outside ``taken``; the chance is 1 if a test for
    randomness fails."""
    found = []
    for m in _STRING.finditer(text):
        if not _CHANGE.search(m[0]) or any(a < m.end() and m.start() < b for a, b, _ in taken):
            continue
        if name := encoding(m[0]):
            passed = min(randomness(m[0], name)) >= MISSED
            found.append((*m.span(), name, max(ordinary_chance(m[0]), 1e-30) if passed else 1.0))
    return found


def _level(chance: F.Column) -> F.Column:
    return F.floor(-F.log10(chance) * _STEPS).cast("int")


def least_level(candidates: DataFrame, false_share: float = FALSE_SHARE) -> int:
    """The least level (how unlikely an ordinary name is, in _STEPS to a power
    of ten) from which on the expected ordinary names among all ``candidates``
    (chance) are at most ``false_share`` of those taken."""
    counts = dict(candidates.groupBy(_level(F.col("chance")).alias("level")).count().collect())  # at most 30 powers of ten
    tested, taken, least = sum(counts.values()), 0, 30 * _STEPS + 1
    for level in sorted(counts, reverse=True):
        taken += counts[level]
        if tested * 10 ** (-level / _STEPS) <= false_share * taken:
            least = level
    return least


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ``exact`` and ``spans`` as arrays of (start, end, kind,
    encoding) in code points for each row of ``docs``.

    ``exact`` has the known patterns; ``spans`` also has the strings that look
    random and overlap none of them.  Which of these are taken depends on all
    strings in ``docs``.  A null text counts as empty; very long texts are
    searched whole; repeated rows are searched each for itself; an empty table
    gives an empty one.  Other columns are ignored.
    """
    span = "struct<start: long, end: long, kind: string, encoding: string, chance: double>"

    def run(batch: pa.RecordBatch) -> dict:
        exact, more = [], []
        for value in batch.column("text").to_pylist():
            spans = exact_secrets(value or "")
            exact.append([dict(zip(("start", "end", "kind"), s)) for s in spans])
            more.append([{"start": a, "end": b, "kind": "random", "encoding": e, "chance": p} for a, b, e, p in random_strings(value or "", spans)])
        return {"doc_id": batch.column("doc_id"), "exact": exact, "more": more}

    found = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # The spans are few beside the texts, which are read only once.
    found = stored(map_batches(found, run, f"doc_id long, exact array<{span}>, more array<{span}>"))
    least = least_level(found.select(F.explode("more.chance").alias("chance")), false_share)
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["encoding"].alias("encoding")))
    spans = F.concat("exact", F.filter("more", lambda s: _level(s["chance"]) >= least))
    # Spans that start together are of different known kinds, which are already in order.
    order = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(F.array_position(kinds, a["kind"]).cast("int") - F.array_position(kinds, b["kind"]).cast("int"))
    kinds = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", plain("exact").alias("exact"), plain(F.array_sort(spans, order)).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets lie in every document."""
    found = find_secrets(read_table(spark, root, "documents"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined("exact"), 256).alias("base_sha256"), joined("spans").alias("spans"))
