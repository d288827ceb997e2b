"""Word counting over text lines: batch, running and side-output forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import whitespace_tokens, word_tokens
from . import scan


def tokens(lines: DataFrame, kind: str = "words", line: str = "line") -> DataFrame:
    """One row per token with its 1-based position: ``(seq, pos, word)``."""
    arr = word_tokens(F.col(line)) if kind == "words" else whitespace_tokens(F.col(line))
    keep = [c for c in lines.columns if c != line]
    return lines.select(*keep, F.posexplode(arr).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_count(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines for the word-count output."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))


def running_word_count(words: DataFrame, width: int = scan.SEQ_BUCKET) -> DataFrame:
    """At each occurrence, the count of its word so far (arrival order,
    then position).  A two-level scan, so a very common word is split."""
    return scan.row_number(words, "count", ["word"], ["seq", "pos"], width)


def split_short_words(words: DataFrame, max_len: int = 5) -> tuple[DataFrame, DataFrame]:
    """Main output: counts of tokens up to ``max_len`` characters; side
    output: ``rejected: <token>`` once per longer token.  One tag column and
    one filter per output."""
    tagged = words.withColumn("__long", F.length("word") > max_len)
    main = word_count(tagged.where(~F.col("__long")))
    side = tagged.where(F.col("__long")).select(F.concat(F.lit("rejected: "), F.col("word")).alias("value"))
    return main, side
