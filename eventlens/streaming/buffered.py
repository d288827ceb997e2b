"""Delivering a stream in full groups, with the remainder kept between batches.

Rows are dealt to lanes by hash and sent in groups.  What is left in a lane
after a batch is saved with the batch and comes first in the next one; the end
of input sends it.  A batch tried again sends the same groups under the same
numbers.  A batch whose remainder is saved is done and not sent again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ..sinks.storage import numbered_folders

_ATTEMPTS = 1000


@dataclass
class GroupedDelivery:
    """A ``foreachBatch`` function that delivers ``column`` in groups of ``size``.

    ``client_factory`` takes the number of the step and returns a client with
    ``deliver(group, rows)`` and ``close()``.  At most ``size - 1`` rows a lane
    wait under ``folder``.
    """

    folder: str
    client_factory: Callable[[int], object]
    size: int = 1000
    column: str = "transactionId"
    lanes: int = 8

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._step(batch.sparkSession, 2 * batch_id, batch.select(self.column), last=False)

    def flush(self, spark: SparkSession) -> None:
        """Send what is left, at the end of input.  The stream may go on later."""
        steps = [n // _ATTEMPTS for n, done in numbered_folders(spark, self.folder, "left-").items() if done]
        if steps and max(steps) % 2 == 0:
            self._step(spark, max(steps) + 1, None, last=True)

    def _step(self, spark: SparkSession, step: int, rows: DataFrame | None, last: bool) -> None:
        tried = numbered_folders(spark, self.folder, "left-")
        if any(done and n // _ATTEMPTS == step for n, done in tried.items()):
            return
        before = max((n for n, done in tried.items() if done and n // _ATTEMPTS < step), default=None)
        if before is not None:
            left = spark.read.parquet(f"{self.folder}/left-{before}")
            rows = left if rows is None else left.unionByName(rows)
        number = max((n for n in tried if n // _ATTEMPTS == step), default=step * _ATTEMPTS - 1) + 1
        size, column, connect = self.size, self.column, self.client_factory

        def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lane, client, held, group = TaskContext.get().partitionId(), connect(step), [], 0
            try:
                for part in batches:
                    held += part[column].tolist()
                    while len(held) >= size:
                        client.deliver((step << 40) + (lane << 20) + group, held[:size])
                        held, group = held[size:], group + 1
                if last and held:
                    client.deliver((step << 40) + (lane << 20) + group, held)
                    held = []
            finally:
                client.close()
            yield pd.DataFrame({column: held}, dtype="int64")

        lanes = rows.repartition(self.lanes, column).sortWithinPartitions(column)
        lanes.mapInPandas(deliver, f"{column} long").write.parquet(f"{self.folder}/left-{number}")
