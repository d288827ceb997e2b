"""File sinks: text lines, pipe-delimited tables, bucketed folders, debug.

Output folders are passed in by the caller.  ``run_folder`` gives a fresh
folder for one run under the session's shared checkpoint folder, for jobs
that write and read back within one call.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import checkpoint_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``.

    Under ``spark.checkpoint.dir`` when the session names one; in local mode
    without it, a fresh temporary folder (local disk is then the cluster's
    only disk).
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/eventlens-runs/{name}/{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"eventlens-{name}-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")


def write_text(lines: DataFrame, path: str, column: str = "value") -> None:
    """One text line per row; replaces earlier output."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


# Values are written exactly, spaces included.
_PIPE_OPTIONS = "sep '|', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'"


def insert_pipe_table(spark: SparkSession, query: DataFrame, path: str, view: str = "insert_source") -> None:
    """``INSERT OVERWRITE`` a query into a '|'-delimited table folder."""
    query.createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE DIRECTORY '{path}' USING csv OPTIONS ({_PIPE_OPTIONS}) SELECT * FROM {view}"
    )


def read_pipe_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("sep", "|").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def debug_sink(df: DataFrame, mode: str = "discard") -> DataFrame:
    """Consume every row (``discard``) or print each row from its task
    (``print``), counting rows in the same pass with an observation.
    Returns one row ``rows``."""
    obs = Observation("debug_sink")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if mode == "discard":
        observed.write.format("noop").mode("overwrite").save()
    elif mode == "print":
        observed.foreachPartition(lambda rows: [print(r) for r in rows])
    else:
        raise ValueError(f"unknown debug sink mode {mode!r}")
    return df.sparkSession.createDataFrame([(int(obs.get["rows"]),)], "rows bigint")


def observed_metrics(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` while gathering row count and mean amount in
    the same pass; returns the metrics as one row."""
    obs = Observation("payments")
    observed = df.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.avg("paymentAmount").cast("double").alias("avgAmount")
    )
    observed.write.mode("overwrite").parquet(path)
    m = obs.get
    return df.sparkSession.createDataFrame([(int(m["rows"]), m["avgAmount"])], "rows bigint, avgAmount double")
