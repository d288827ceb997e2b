"""Finding passages that go round in circles: maximal runs of words that
repeat with a fixed period.

An enhanced suffix array (suffixes, their ranks and common prefixes) shows
every square, a passage that stands twice in a row.  Two suffixes ``depth``
words apart that share exactly ``depth`` words are the last square of a run,
and they lie in different children of an LCP interval of that depth.  So for
each interval only the suffixes of the smaller child look up the rank of the
position ``depth`` words before and after them.  Turning a square back word by
word then gives the start of its run.  Intervals are only pairs of bounds in
arrays; no tree is built.

Long runs repeat some stretch of words, so texts and passages without any
such stretch never reach the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import ngram_hashes, record_batch, text_chunks, utf8, word_hashes

MIN_WORDS = 12
_LOOKUPS = 1 << 21

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixArray:
    """Order of all suffixes of ``codes``, ranks, and common prefixes of neighbours."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
        self.windows = []  # ranks of the windows of 1, 2, 4, ... codes while some are equal
        while rank.max(initial=-1) < n - 1:
            step = 1 << len(self.windows)
            self.windows.append(rank)
            key = rank * (n + 1)
            key[: max(0, n - step)] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[order[1:]] != key[order[:-1]]]))
        self.rank, self.order = rank, np.argsort(rank)
        self.common = self._agreement(self.order[:-1], self.order[1:])

    def _agreement(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many codes from a[i] and b[i] on are equal, or before them with ``back``."""
        done = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.windows))):
            size, ranks = 1 << level, self.windows[level]
            shift = -done - size if back else done
            x, y = a + shift, b + shift
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(ranks))
            done += size * (inside & (ranks[x * inside] == ranks[y * inside]))
        return done

    def _splits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(at, low, high): each place where neighbours share something splits
        the ranks low..high of an interval after ``at`` into two children."""
        depths = self.common.tolist()
        low, high = [0] * len(depths), [len(depths)] * len(depths)
        waiting: list[int] = []
        for k, depth in enumerate(depths):
            while waiting and depths[waiting[-1]] > depth:
                high[waiting.pop()] = k
            low[k] = waiting[-1] + 1 if waiting else 0
            waiting.append(k)
        at = np.flatnonzero(self.common)
        return at, np.array(low, np.int64)[at], np.array(high, np.int64)[at]

    def last_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """(start, period) of each square that its next word does not continue."""
        at, low, high = self._splits()
        left = at - low < high - at
        size = np.where(left, at - low + 1, high - at)
        first = np.where(left, low, at + 1)
        other = np.where(left, at + 1, low), np.where(left, high, at)
        ends = np.cumsum(size)
        found = []
        begin = 0
        while begin < len(at):
            upto = max(begin + 1, int(np.searchsorted(ends, ends[begin] - size[begin] + _LOOKUPS, "right")))
            some = np.repeat(np.arange(begin, upto), size[begin:upto])
            place = np.arange(len(some)) - (ends - size)[some] + (ends[begin] - size[begin])
            start, depth = self.order[first[some] + place], self.common[at[some]]
            for partner, square in ((start + depth, start), (start - depth, start - depth)):
                inside = (partner >= 0) & (partner < len(self.rank))
                rank = self.rank[partner * inside]
                hit = inside & (rank >= other[0][some]) & (rank <= other[1][some])
                found.append((square[hit], depth[hit]))
            begin = upto
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def runs(self, min_length: int) -> np.ndarray:
        """(start, length, period) of each maximal run, with its smallest period."""
        start, period = self.last_squares()
        end = start + 2 * period
        start = start - self._agreement(start, start + period, back=True)
        rows = np.column_stack([start, end - start, period])[end - start >= min_length]
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        again = np.concatenate([[False], (rows[1:, :2] == rows[:-1, :2]).all(1)]) if len(rows) else np.zeros(0, bool)
        return rows[~again]


def _repeated(words: np.ndarray, n: int) -> np.ndarray:
    """Whether each word lies in a stretch of n words that occurs again."""
    grams = ngram_hashes(words, n)
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    steps[starts] += 1
    steps[starts + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """Rows (start, length, period), by start and period, for each text given as word hashes.

    A run is at least ``min_words`` and two periods long.  Its words beyond
    the first period repeat a stretch of half its length, so only words in
    repeated stretches are looked at, those of all texts together.
    """
    codes, owner, word = [], [], []
    for i, words in enumerate(texts):
        covered = np.flatnonzero(_repeated(words, (min_words + 1) // 2)) if len(words) >= min_words else ()
        if len(covered):
            # A gap keeps stretches apart, and so does the end of each text.
            gaps = np.concatenate([np.flatnonzero(np.diff(covered) > 1) + 1, [len(covered)]])
            ids = np.unique(words[covered], return_inverse=True)[1] + sum(map(len, codes))
            codes.append(np.insert(ids, gaps, -1))
            word.append(np.insert(covered, gaps, -1))
            owner.append(np.full(len(codes[-1]), i))
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    if not codes:
        return out
    codes, owner, word = np.concatenate(codes), np.concatenate(owner), np.concatenate(word)
    gaps = np.flatnonzero(codes < 0)
    codes[gaps] = len(codes) + np.arange(len(gaps))
    rows = SuffixArray(codes).runs(min_words)
    of = owner[rows[:, 0]]
    rows[:, 0] = word[rows[:, 0]]
    order = np.lexsort((rows[:, 2], rows[:, 0], of))
    rows, of = rows[order], of[order]
    for i in np.unique(of).tolist():
        out[i] = rows[slice(*np.searchsorted(of, (i, i + 1)))]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ``runs`` and the ``collapsed`` text for each row of ``docs``.

    A run is a stretch of at least ``min_words`` words in which words
    ``period`` apart are equal, at least two periods long and as long as it can
    be; ``start`` counts words from 0.  In ``collapsed``, words are joined by
    one space and every run keeps only its first period.  A null, empty or
    blank text has no runs and collapses to an empty one.  Very long texts are
    handled whole, each in one piece.  Repeated rows are searched each for
    itself; an empty table gives an empty one; other columns are ignored.
    """
    out = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in text_chunks(batches):
            texts = [t or b"" for t in utf8(some, "text")]
            found = find_runs([word_hashes(t) for t in texts], min_words)
            yield record_batch({
                "doc_id": some.column("doc_id"),
                "runs": [[dict(zip(("start", "length", "period"), r)) for r in rows.tolist()] for rows in found],
                "collapsed": [collapse(t.split(), rows).decode("utf-8", "replace") for t, rows in zip(texts, found)],
            }, out)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs in each document, its longest run, and checksums of
    all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("top", longest).select("*", F.col("top.length").alias("length"), (-F.col("top.col2")).alias("start"), (-F.col("top.col3")).alias("period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period", F.expr("length * 1000 div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
