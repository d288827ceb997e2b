"""Jobs over the text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import words
from ..operators.windows import tumble_start
from ..sinks import files
from ..sources.tables import distinct_messages, read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    return distinct_messages(read_table(spark, root, "text_lines"))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    return words.tokens(lines(spark, root).select("seq", "line"), "words")


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return words.tokens(lines(spark, root).select("seq", "line"), "whitespace")


def batch_word_count(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Count lower-case words and write ``(word,count)`` lines, replacing
    earlier output; returns the counts."""
    path = path or files.run_folder(spark, "batch_word_count")
    counts = words.word_count(tokenize_words(spark, root))
    files.write_text(words.count_lines(counts), path)
    return counts


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    return words.running_word_count(tokenize_words(spark, root)).select("seq", "pos", "word", "count")


def side_output(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Count words of at most five characters; write the longer ones to a
    rejected side output.  Both outputs come from one pass over a reused
    token table."""
    path = path or files.run_folder(spark, "side_output")
    main, side = words.split_short_words(tokenize_words(spark, root))
    files.write_text(side, path)
    return main


def socket_window_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens counted per 5-second window of arrival time (the
    batch form of the streaming job in :mod:`eventlens.streaming.words`)."""
    t = words.tokens(lines(spark, root).select("seq", "arrivedMs", "line"), "whitespace")
    g = t.groupBy("word", tumble_start("arrivedMs", 5000).alias("ws")).agg(F.count(F.lit(1)).alias("count"))
    return g.select("word", F.timestamp_millis("ws").alias("windowStart"), "count")
