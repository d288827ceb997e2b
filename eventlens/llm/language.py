"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed byte trigrams.  Each
language has several centroids, clustered from labelled texts, and a text
gets the language of the centroid with the highest cosine.  Texts further
from every centroid than nearly all labelled ones are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import map_batches
from eventlens.sources.tables import read_table

UNKNOWN = "und"
#: Labelled texts that a model is fitted on, for each language.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 3
SLOTS = 4096
#: A text is rejected below this part of the cosine that 99 of 100 labelled texts reach.
#: Texts of fewer trigrams than LONG_ENOUGH cannot come as near, so less is asked of them.
REJECT_BELOW = 0.5
LONG_ENOUGH = 300

#: Letters keep their bytes, in lower case; all other ASCII characters separate words.
_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def counts(text: str) -> np.ndarray:
    """How often each slot's trigrams occur in the whole text."""
    codes = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_BYTES) + b" ", np.uint8).astype(np.uint32)
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    grams = grams[(codes[1:-1] != 32)]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=SLOTS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from spread-out starting rows."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(8):
        nearest = (rows @ centres.T).argmax(1)
        centres = _unit(np.vstack([rows[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray
    least: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and rejection of each text."""
        names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        for k in range(0, len(known) if len(self.centroids) else 0, 256):
            some = known[k : k + 256]
            raw = np.stack([counts(texts[i]) for i in some])
            cosines = _unit(raw * self.weights) @ self.centroids.T
            scores[some] = np.clip(cosines.max(1), 0, 1)
            rejected[some] = scores[some] < self.least * np.sqrt(np.minimum(1, raw.sum(1) / LONG_ENOUGH))
            for i, c in zip(some, cosines.argmax(1)):
                names[i] = self.languages[c]
        return names, scores.tolist(), rejected.tolist()


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on up to ``per_language`` labelled texts of each language, chosen by
    the hash of text and language.  Rows without text or language are passed over; a
    model fitted on nothing answers ``und``."""
    chance = (F.xxhash64(text, lang).cast("double") / 2.0**64) + 0.5
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), chance.alias("chance")).where("text is not null and lang is not null")
    # One count per language tells how many rows to let through, so that hardly more than the sample is shuffled.
    share = {name: 2.0 * per_language / n for name, n in rows.groupBy("lang").count().collect()}
    if share:
        shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
        rows = rows.where(F.col("chance") < shares[F.col("lang")])
    pick = Window.partitionBy("lang").orderBy("chance", "text")
    rows = rows.withColumn("rank", F.row_number().over(pick)).where(F.col("rank") <= per_language).select("text", "lang")

    def count(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        return {"lang": batch.column("lang"), "counts": [counts(t).astype("<u4").tobytes() if has_letter(t) else None for t in texts]}

    sample = map_batches(rows, count, "lang string, counts binary").where("counts is not null").toPandas().sort_values(["lang", "counts"])
    if sample.empty:
        return LanguageModel([], np.zeros((0, SLOTS)), np.ones(SLOTS), 0.0)
    raw = np.stack([np.frombuffer(c, "<u4") for c in sample["counts"]]).astype(float)
    weights = np.log((1 + len(raw)) / (1 + (raw > 0).sum(0))) + 1
    rows, labels = _unit(raw * weights), sample["lang"].to_numpy()
    groups = {name: _clusters(rows[labels == name], CENTROIDS) for name in sorted(set(labels))}
    own = np.concatenate([(rows[labels == n] @ c.T).max(1) for n, c in groups.items()])
    return LanguageModel([n for n, c in groups.items() for _ in c], np.vstack(list(groups.values())), weights, float(np.quantile(own, 0.01)) * REJECT_BELOW)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and rejected instead of any columns of
    these names.

    A null text, or one without a letter, is ``und``, has score 0 and is
    rejected.  Very long texts are read whole, and repeated rows get equal
    answers.  An empty table gives an empty one.
    """
    added = "lang_pred string, score double, rejected boolean"
    docs = docs.drop("lang_pred", "score", "rejected")
    schema = f"{docs.schema.toDDL()}, {added}"

    def run(batch: pa.RecordBatch) -> dict:
        found = dict(zip(("lang_pred", "score", "rejected"), model.predict(batch.column(text).to_pylist())))
        return dict(zip(batch.schema.names, batch.columns)) | found

    return map_batches(docs, run, schema)


def _held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, by id, is kept from fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen those
    marked as held out."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~_held_out()))
    return identify(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones show."""
    return identify(docs, fit_languages(docs)).where("not rejected").select(docs.columns)
