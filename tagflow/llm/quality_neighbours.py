"""Text quality by a vote of the nearest labelled texts in latent semantic space.

A text is described by counts of its words, of runs of three character
classes (capitals, digits, symbols and so on) and of repeated words. Weighted
as usual for text search and reduced by a truncated singular value
decomposition, these counts give a short vector. Vectors of a bounded sample
of labelled texts are broadcast; every document is compared with all of them
by exact blocked cosine products, and its nearest neighbours vote, weighted by
similarity.

Texts without any feature, and all texts when there are no labels, get the
mean label of the sample, or 0.5 without one. Null texts count as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables
from tagflow.llm.shingles import word_hashes

#: The fit uses at most so many labelled texts, those with the smallest hashed ids.
MOST_LABELLED = 4096
DIMENSIONS = 48
NEIGHBOURS = 9
SHARPNESS = 8
THRESHOLD = 0.3
_BLOCK = 512

_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\r\x0b\x0c", "\n", ".,;:", "!?", "#*$%&|<>")
_CLASS = np.where(np.arange(256) > 127, len(_CLASSES) + 1, len(_CLASSES)).astype(np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _i
_KINDS = len(_CLASSES) + 2
_WORD_BITS = 9
FEATURES = _KINDS ** 3 + (1 << _WORD_BITS) + 2


def features(text: str | None) -> np.ndarray:
    """Counts of character class runs, hashed words, and words equal to the one before or to any earlier one."""
    kinds = _CLASS[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    runs = np.bincount((kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:], minlength=_KINDS ** 3) if len(kinds) > 2 else np.zeros(_KINDS ** 3)
    words = word_hashes(text)
    hashed = np.bincount((words >> np.uint64(64 - _WORD_BITS)).astype(np.int64), minlength=1 << _WORD_BITS)
    repeats = [np.count_nonzero(words[1:] == words[:-1]), len(words) - len(np.unique(words))]
    share = np.concatenate([runs, hashed, repeats]).astype(np.float32)
    return np.sqrt(share / max(1, len(words)))


@dataclass(frozen=True)
class NeighbourModel:
    """A projection of features and the projected, labelled sample."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        mean = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(texts), mean)
        if not len(self.labels):
            return out
        for start in range(0, len(texts), _BLOCK):
            x = unit(np.stack([features(t) for t in texts[start:start + _BLOCK]]) @ self.projection)
            near = x @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(near, best, axis=1), 0, 1) ** SHARPNESS
            total = weight.sum(axis=1)
            votes = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
            out[start:start + _BLOCK] = np.where(total > 1e-12, votes, mean)
        return np.clip(out, 0, 1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Fit on documents (doc_id, text) with labels (doc_id, quality) outside the held-out fifth."""
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))

    def describe(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "f": [features(t).astype(np.float16).tobytes() for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "quality", "text").mapInPandas(describe, "doc_id long, quality int, f binary").collect())
    rows = sorted(rows, key=lambda r: r["doc_id"])
    if not rows:
        return NeighbourModel(np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    x = np.frombuffer(b"".join(bytes(r["f"]) for r in rows), dtype=np.float16).reshape(len(rows), FEATURES).astype(np.float32)
    rare = np.log((1 + len(x)) / (1 + np.count_nonzero(x, axis=0))).astype(np.float32) + 1
    k = min(DIMENSIONS, *x.shape)
    random = np.random.default_rng(0).standard_normal((FEATURES, min(2 * k, FEATURES))).astype(np.float32)
    weighted = x * rare
    basis = np.linalg.qr(weighted @ random)[0]
    for _ in range(4):
        basis = np.linalg.qr(weighted @ (weighted.T @ basis))[0]
    axes = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:k]
    projection = (rare[:, None] * axes.T).astype(np.float32)
    return NeighbourModel(projection, unit(x @ projection), np.array([r["quality"] for r in rows], dtype=np.float32))


def with_scores(docs: DataFrame, model: NeighbourModel, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with a score column, computed for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn(column, score(F.col(text)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; documents in the held-out fifth took no part in the fit."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return with_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
