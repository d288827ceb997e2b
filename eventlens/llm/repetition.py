"""Quality rules on repetition.

Word runs of several lengths are hashed and the characters that lie in runs
seen more than once, and in lines seen before, are measured.  A document
whose repeated share is above any threshold is marked for removal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import map_batches, ngram_hashes, utf8, word_hashes
from eventlens.sources.tables import read_table

#: Largest share of a text's word characters that may lie in repeated runs of
#: so many words (first occurrence not counted), and in repeated lines.  Among
#: ordinary texts with few repeated five-word runs, about 2 in 1000 lie above.
RUN_LIMITS = {3: 0.10, 5: 0.08, 10: 0.05}
LINE_LIMIT = 0.08

MIN_WORDS = 10
#: Percent of words in repeated five-word runs, the first ones included.
REPEATED_WORDS_PERCENT = 20

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " line_share double, run_share array<double>"
)


def _covered(hashes: np.ndarray, n: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in runs that occur twice or more: all of them, and those in
    other than the first occurrence."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = same
    every = later.copy()
    every[order[:-1]] |= same
    out = []
    for starts in (every, later):
        steps = np.zeros(n_words + 1, np.int32)
        steps[: len(hashes)] += starts
        steps[n : n + len(hashes)] -= starts
        out.append(np.cumsum(steps[:-1]) > 0)
    return out[0], out[1]


def measure(text: bytes) -> tuple:
    """The counts and repeated shares of one text, in the order of SCHEMA."""
    codes = np.frombuffer(text, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    letter = (codes & 0xC0) != 0x80
    letter &= ~space
    word_chars = int(letter.sum())
    words = word_hashes(text)
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))

    seen: set[bytes] = set()
    dup_lines = dup_bytes = 0
    for line in text.split(b"\n"):
        if line.strip(b" \t\r\x0b\x0c"):
            if line in seen:
                dup_lines += 1
                dup_bytes += len(line)
            seen.add(line)

    repeat_words, shares = 0, [0.0] * len(RUN_LIMITS)
    if len(words):
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        lengths = np.add.reduceat(letter, starts, dtype=np.int64)
        for k, n in enumerate(RUN_LIMITS):
            hashes = ngram_hashes(words, n)
            if len(hashes) > 1:
                every, later = _covered(hashes, n, len(words))
                shares[k] = float(lengths[later].sum() / word_chars)
                if n == 5:
                    repeat_words = int(every.sum())
    return len(words), word_chars, symbols, dup_lines, repeat_words, dup_bytes / max(1, len(text)), shares


def repetition_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition measures and the verdict for each row of ``docs``.

    Returns doc_id, the counts, ``line_share`` and ``run_share`` (by run length
    of RUN_LIMITS), ``base_failed`` (too few words, or too many in repeated
    five-word runs) and ``kept``.  A null or empty text has no words, so it
    fails.  Very long texts are measured whole, and repeated rows each for
    itself.  An empty table gives an empty one.  Other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> dict:
        rows = [measure(t or b"") for t in utf8(batch, "text")]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_share", "run_share"]
        return {"doc_id": batch.column("doc_id")} | dict(zip(names, map(list, zip(*rows))))

    measured = map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), run, SCHEMA)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_WORDS_PERCENT * F.col("n_words"))
    too_much = F.col("line_share") > LINE_LIMIT
    for k, limit in enumerate(RUN_LIMITS.values()):
        too_much |= F.col("run_share")[k] > limit
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~too_much)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat themselves too much to train on."""
    return repetition_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "line_share", "run_share"
    )
