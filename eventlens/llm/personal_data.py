"""Finding personal data: mail and network addresses, card and phone numbers.

Exact patterns always count.  Beyond them, broad generators propose further,
overlapping spans (numbers in unusual groupings, spelt-out mail addresses),
and gradient-boosted trees judge each from its format and the words before
it.  A kind's threshold is calibrated so that hardly any harmless number
passes.  The trees are fitted on examples that this module writes itself, so
no text is needed to train.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import map_batches
from eventlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Generators of further spans.
_SPELT_MAIL = re.compile(r"(?<!\S)[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]|\bat\b) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]|\bdot\b) ?[\w-]{1,24}){1,4}(?!\w)")
_NUMBER = re.compile(r"(?<![\w.,/+-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![\w/-])(?![.,][0-9])")

_CUES = {
    "phone": "phone tel telephone call mobile fax cell telefon anrufen téléphone appeler teléfono llamar whatsapp sms",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "email": "mail email e-mail contact write courriel correo kontakt",
    "other": "order invoice version isbn id no number nr date page total ref account article rechnung commande pedido",
}
_CUES = {k: frozenset(v.split()) for k, v in _CUES.items()}

Span = tuple[int, int, str]  # start, end, kind


def luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """Each @ whose left run is not empty and that a domain follows."""
    done = 0
    at = text.find("@")
    while at >= 0:
        if found := _DOMAIN.match(text, at):
            start = at - _LOCAL.match(text[max(done, at - 256) : at][::-1]).end()
            while start > done and _LOCAL.fullmatch(text[start - 1]):  # longer than the stretch looked at
                start -= 1
            if start < at:
                yield start, found.end(), "email"
                done = found.end()
        at = text.find("@", max(at + 1, done))


def exact_spans(text: str) -> list[Span]:
    """The spans of the exact patterns, by start and then kind."""
    spans = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            spans.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def proposals(text: str) -> Iterator[Span]:
    """Spans that may be personal data; a number is proposed as card and as phone."""
    for m in _NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if 12 <= n <= 19:
            yield *m.span(), "card"
        if 7 <= n <= 15:
            yield *m.span(), "phone"
    lowered = text.lower()
    if "@" in text or "at" in lowered and "dot" in lowered:
        for m in _SPELT_MAIL.finditer(text):
            yield *m.span(), "email"


def features(text: str, span: Span) -> list[int]:
    """Format and context of a span as small whole numbers."""
    start, end, kind = span
    body = text[start:end]
    groups = re.findall("[0-9]+", body)
    digits = "".join(groups)
    before = re.findall(r"[\w-]+", text[max(0, start - 60) : start].lower())[-3:]
    cues = [len(_CUES[c].intersection(before)) for c in ("phone", "card", "email", "other")]
    return [
        KINDS.index(kind), min(len(digits), 20), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        len(groups[-1]) if groups else 0, body.count("."), body.count("-"), body.count(" "), body.count("("), body.count("/"), body.count("@"),
        len(re.findall(r"[(\[](?:at|dot)[)\]]", body)), int(bool(digits) and luhn(digits)), int(digits[:1] or 0), int(digits[:2] in ("19", "20")), *cues,
    ]


class BoostedTrees:
    """Gradient boosting of depth-two trees for yes-or-no labels."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 0.3):
        self.trees: list[tuple] = []
        score = np.zeros(len(rows))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(rows, labels - p, p * (1 - p), 2, rate)
            self.trees.append(tree)
            score += self._walk(tree, rows)

    def _grow(self, rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> tuple:
        value = gradient.sum() / (weight.sum() + 1)
        best = (gradient.sum() ** 2 / (weight.sum() + 1) + 1e-6, None, None)
        for f in range(rows.shape[1]) if depth else ():
            g = np.bincount(rows[:, f], gradient).cumsum()
            w = np.bincount(rows[:, f], weight).cumsum()
            gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1)
            if gain.max() > best[0]:
                best = (gain.max(), f, int(gain.argmax()))
        _, f, cut = best
        if f is None:
            return (rate * value,)
        left = rows[:, f] <= cut
        return f, cut, *(self._grow(rows[s], gradient[s], weight[s], depth - 1, rate) for s in (left, ~left))

    def _walk(self, tree: tuple, rows: np.ndarray) -> np.ndarray:
        if len(tree) == 1:
            return np.full(len(rows), tree[0])
        f, cut, low, high = tree
        return np.where(rows[:, f] <= cut, self._walk(low, rows), self._walk(high, rows))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(self._walk(t, rows) for t in self.trees)))


def _with_luhn(digits: str) -> str:
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def written_examples(n: int, seed: int) -> Iterator[tuple[str, str | None]]:
    """Invented snippets with the kind of personal data they show, or None."""
    r = random.Random(seed)
    number = lambda k: "".join(str(r.randint(0, 9)) for _ in range(k))
    word = lambda: "".join(r.choice("abcdefghilmnoprstuv") for _ in range(r.randint(2, 9)))
    cue = lambda kind: r.choice(sorted(_CUES[kind])) + r.choice([" ", ": ", " is "])
    grouped = lambda d, sizes, sep: sep.join(d[sum(sizes[:k]) : sum(sizes[: k + 1])] for k in range(len(sizes)))
    for _ in range(n):
        lead = " ".join(word() for _ in range(3)) + " "
        sep = r.choice(" -.")
        kind, body = r.choice([
            ("phone", lambda: f"({number(3)}) {number(3)}-{number(4)}"),
            ("phone", lambda: cue("phone") + grouped("0" + number(9), r.choice([[3, 3, 4], [4, 6], [2, 2, 2, 2, 2], [10]]), sep)),
            ("phone", lambda: grouped(number(10), [3, 3, 4], r.choice("-."))),
            ("card", lambda: cue("card") + grouped(_with_luhn(number(15)), [4, 4, 4, 4], r.choice("./"))),
            ("card", lambda: cue("card") + grouped(number(16), [4, 4, 4, 4], r.choice(" -"))),
            ("email", lambda: f"{word()}.{word()}{r.choice([' (at) ', '(at)', ' [at] '])}{word()}{r.choice([' (dot) ', '[dot]', '.'])}com"),
            ("email", lambda: f"{cue('email')}{word()} at {word()} dot {r.choice(['com', 'org', 'net'])}"),
            (None, lambda: cue("other") + number(r.randint(7, 19))),
            (None, lambda: number(r.randint(7, 19))),
            (None, lambda: cue("other") + grouped(number(r.choice([9, 12, 13])), [3, 3, 3, 4], sep)),
            (None, lambda: f"{r.randint(1900, 2030)}{(s := r.choice('-./'))}{r.randint(10, 12)}{s}{r.randint(10, 28)}"),
            (None, lambda: f"{r.randint(10, 28)}.{r.randint(10, 12)}.{r.randint(1900, 2030)} {r.randint(10, 23)}"),
            (None, lambda: " ".join(number(r.randint(1, 3)) for _ in range(r.randint(4, 8)))),
            (None, lambda: f"{word()} at {word()}{r.choice([' dot ', '.', '. '])}{word()}"),
            (None, lambda: f"{cue('other')}{word()} at {word()}{r.choice(['.', '. '])}{word()}"),
        ])
        yield lead + body() + " " + word(), kind


def _table(examples: Iterator[tuple[str, str | None]]) -> tuple[np.ndarray, np.ndarray]:
    found = [(features(text, s), s[2] == kind) for text, kind in examples for s in proposals(text)]
    return np.array([f for f, _ in found]), np.array([y for _, y in found], float)


@functools.cache
def judge(examples: int = 6000, false_alarms: float = 0.002) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees and, for each kind, the threshold that at most
    ``false_alarms`` of the harmless held-out proposals pass."""
    trees = BoostedTrees(*_table(written_examples(examples, seed=1)))
    rows, labels = _table(written_examples(examples, seed=2))
    p = trees.probability(rows)
    of = {k: p[(rows[:, 0] == KINDS.index(k)) & (labels == 0)] for k in KINDS}
    return trees, {k: max(0.5, float(np.quantile(v, 1 - false_alarms)) + 1e-9) if len(v) else 0.5 for k, v in of.items()}


def personal_spans(text: str, trees: BoostedTrees, thresholds: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """The exact spans, and all spans with those that the trees add where no
    other lies."""
    exact = exact_spans(text)
    # Spans by start and the furthest end up to each, to see overlaps without trying all pairs.
    starts, ends = [s[0] for s in exact], list(accumulate((s[1] for s in exact), max))
    more = [s for s in proposals(text) if not (before := bisect_left(starts, s[1])) or ends[before - 1] <= s[0]]
    if not more:
        return exact, exact
    p = trees.probability(np.array([features(text, s) for s in more]))
    chosen: list[Span] = []  # in order, none overlapping
    for i in np.argsort(-p, kind="stable"):
        start, end, kind = more[i]
        if p[i] >= thresholds[kind]:
            place = bisect_left(chosen, (end,))
            if not place or chosen[place - 1][1] <= start:
                chosen.insert(place, more[i])
    return exact, sorted(exact + chosen, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or overlapping spans together, replaced by the kind."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ``exact`` and ``spans`` as arrays of (start, end, kind) in code
    points, and the ``redacted`` text, for each row of ``docs``.

    A null text counts as empty; very long texts are searched whole; repeated
    rows are searched each for itself; an empty table gives an empty one.  Other
    columns are ignored.
    """
    trees, thresholds = judge()

    def run(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        found = [personal_spans(t, trees, thresholds) for t in texts]
        named = lambda spans: [dict(zip(("start", "end", "kind"), s)) for s in spans]
        return {
            "doc_id": batch.column("doc_id"), "exact": [named(e) for e, _ in found], "spans": [named(s) for _, s in found],
            "redacted": [redact(t, s) for t, (_, s) in zip(texts, found)],
        }

    spans = "array<struct<start: long, end: long, kind: string>>"
    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), run, f"doc_id long, exact {spans}, spans {spans}, redacted string")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data lies in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("exact"), 256).alias("base_sha256"), joined("spans").alias("spans"))
