"""Sequential per-key work on many keys per pandas call.

``applyInPandas`` on a high-cardinality key pays a fixed cost per group.
Here rows are grouped by a hash bucket of the key instead; each pandas call
sorts its bucket once and walks the groups inside it through numpy slices.
A key is never split (the work is sequential within a key), and keys are
spread evenly over the buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_slices(pdf: pd.DataFrame, keys: Sequence[str], order: Sequence[str]) -> Iterator[pd.DataFrame]:
    """The groups of ``keys`` in ``pdf``, each sorted by ``order``."""
    if pdf.empty:
        return
    pdf = pdf.sort_values(list(keys) + list(order), kind="stable").reset_index(drop=True)
    codes = pdf.groupby(list(keys), sort=False, dropna=False).ngroup().to_numpy()
    starts = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1, [len(pdf)]])
    for a, b in zip(starts[:-1], starts[1:]):
        yield pdf.iloc[a:b]


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], list[tuple]],
    schema,
    buckets: int | None = None,
) -> DataFrame:
    """Run ``fn`` on every key group (sorted by ``order``); ``fn`` returns
    output rows as tuples in ``schema`` order."""
    spark = df.sparkSession
    if buckets is None:
        buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        for group in group_slices(pdf.drop(columns="__bucket"), keys, order):
            out.extend(fn(group))
        return pd.DataFrame(out, columns=names)

    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    return df.withColumn("__bucket", bucket).groupBy("__bucket").applyInPandas(run, schema)
