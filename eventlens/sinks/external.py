"""Sinks to external systems through injected clients.

Each sink takes a *client factory*: a picklable callable that each task
calls once to open its own connection.  Tasks write their own partition;
nothing is gathered on the driver.  Deliveries are keyed (list key,
document id, window, group number) so a retried task rewrites the same
keys instead of adding new ones.

The ``Folder*`` clients are file-backed stand-ins with the same calls as
a key-value store, a document index, a message feed and a batch endpoint;
each task appends JSON records to its own file in a shared folder, which
can then be read back with Spark.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rejected(Exception):
    """A request the remote side refused; the sink may retry it."""


def local_path(folder: str) -> str:
    """A ``file:`` URI as a POSIX path; the folder clients write with plain
    file I/O, so their folder must be mounted on every executor."""
    if folder.startswith("file://"):
        return folder[len("file://"):]
    if folder.startswith("file:"):
        return folder[len("file:"):]
    return folder


class _FolderClient:
    def __init__(self, folder: str):
        self.folder = local_path(folder)
        self._file = None

    def _write(self, record: dict) -> None:
        if self._file is None:
            os.makedirs(self.folder, exist_ok=True)
            ctx = TaskContext.get()
            part = ctx.partitionId() if ctx else 0
            # One file per partition: a retried task overwrites its own file.
            name = f"part-{part:05d}.json"
            self._file = open(os.path.join(self.folder, name), "w", encoding="utf-8")
        self._file.write(json.dumps(record, ensure_ascii=False) + "\n")

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


class FolderListStore(_FolderClient):
    """``lpush(key, value)``: one list per key, newest first."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self._n = 0

    def lpush(self, key, value) -> None:
        self._n += 1
        self._write({"key": key, "pos": self._n, "value": value})


class FolderDocumentIndex(_FolderClient):
    """``index(doc_id, document)`` upserts a document by id."""

    def __init__(self, folder: str, reject: Callable[[str, dict], bool] | None = None):
        super().__init__(folder)
        self._n = 0
        self.reject = reject

    def index(self, doc_id: str, document: dict) -> None:
        if self.reject is not None and self.reject(doc_id, document):
            raise Rejected(doc_id)
        self._n += 1
        self._write({"id": doc_id, "version": self._n, "doc": json.dumps(document)})


class FolderFeed(_FolderClient):
    """``send(message)`` publishes one text message."""

    def send(self, key, message: str) -> None:
        self._write({"key": key, "message": message})


class FolderBatchEndpoint(_FolderClient):
    """``deliver(group_no, rows)`` accepts one group of rows."""

    def deliver(self, group_no: int, rows: list) -> None:
        for r in rows:
            self._write({"groupNo": group_no, "row": r})


def list_store_sink(df: DataFrame, key: str, value: str, order: str,
                    client_factory: Callable[[], FolderListStore]) -> None:
    """Push ``value`` onto the list of ``key`` in ``order``, so each list ends
    newest first.  Rows of one key go to one task and are pushed in order."""

    def push(rows: Iterable) -> None:
        client = client_factory()
        try:
            for r in rows:
                client.lpush(r[key], r[value])
        finally:
            client.close()

    df.select(key, value, order).repartition(key).sortWithinPartitions(key, order).foreachPartition(push)


def read_list_store(spark: SparkSession, folder: str, key_type: str = "bigint") -> DataFrame:
    """Lists as stored: per key, values from the last push to the first."""
    raw = spark.read.schema(f"key {key_type}, pos long, value string").json(folder)
    return raw.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("pos", "value")), asc=False).alias("l")
    ).select("key", F.transform("l", lambda x: x["value"]).alias("values"))


def document_upsert_sink(df: DataFrame, id_col: str, client_factory: Callable[[], FolderDocumentIndex],
                         retries: int = 3) -> None:
    """Upsert every row as a document under its id; a rejected request is
    sent again under the same id with the document nested in ``data``, at
    most ``retries`` times."""
    fields = [c for c in df.columns if c != id_col]

    def upsert(rows: Iterable) -> None:
        client = client_factory()
        try:
            for r in rows:
                doc = {c: r[c] for c in fields}
                doc_id = str(r[id_col])
                body = doc
                for attempt in range(retries + 1):
                    try:
                        client.index(doc_id, body)
                        break
                    except Rejected:
                        if attempt == retries:
                            raise
                        body = {"data": doc}
        finally:
            client.close()

    df.foreachPartition(upsert)


def read_document_index(spark: SparkSession, folder: str, doc_schema: str) -> DataFrame:
    """Final index content: the last version per id, unwrapping ``data``."""
    raw = spark.read.schema("id string, version long, doc string").json(folder)
    latest = raw.groupBy("id").agg(F.max_by("doc", "version").alias("doc"))
    nested = F.from_json(F.get_json_object("doc", "$.data"), doc_schema)
    flat = F.from_json("doc", doc_schema)
    return latest.select(F.col("id").alias("docId"),
                         F.when(F.get_json_object("doc", "$.data").isNotNull(), nested).otherwise(flat).alias("d"))


def json_feed_sink(messages: DataFrame, key: str, client_factory: Callable[[], FolderFeed]) -> None:
    """Send each row's ``message`` to the feed from the task holding it."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            for r in rows:
                client.send(r[key], r["message"])
        finally:
            client.close()

    messages.select(key, "message").foreachPartition(send)
