"""Quality by the votes of the nearest labelled documents.

Texts are weighted counts of hashed character grams, and a mark for words said twice in a row. A
truncated singular value decomposition of the labelled sample gives the latent space. The sample's
vectors are broadcast, every document is compared with all of them by exact cosines, block by
block, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labelled import char_grams, class_sample, fold
from starmart.llm.textbytes import Block, RangeHash, blocks, read_documents, words

GRAM, BITS = 3, 12
DIMENSIONS = 48
NEIGHBOURS = 15
SAMPLE_PER_CLASS = 2000    # labelled documents of each class that vote at most
GOOD_FROM = 0.3
FOLDS, HELD_OUT = 5, 0


def term_counts(block: Block) -> np.ndarray:
    """Damped counts of each row's terms, the last one being repetition."""
    size = (1 << BITS) + 1
    term, row = char_grams(block, GRAM, BITS, lower=False)
    counts = np.bincount(row * np.int64(size) + term, minlength=block.rows * size).reshape(block.rows, size).astype(np.float32)
    found = words(block)
    value = RangeHash(block.data).of(found.start, found.end)
    again = (value[1:] == value[:-1]) & (found.row[1:] == found.row[:-1])
    counts[:, -1] = 4 * np.bincount(found.row[1:][again], minlength=block.rows)
    return np.sqrt(counts)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class LatentVotes:
    rarity: np.ndarray       # weight of each term
    axes: np.ndarray         # terms x dimensions
    vectors: np.ndarray      # labelled documents x dimensions, unit length
    labels: np.ndarray
    plain: float             # score of a text without terms

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(counts * self.rarity) @ self.axes)

    def scores(self, block: Block) -> np.ndarray:
        counts = term_counts(block)
        near = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6)
        score = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.where(counts.any(axis=1), score, self.plain).astype(np.float64)


def fit(sample: pa.Table) -> LatentVotes | None:
    """The latent space of the sample; None without labelled texts."""
    if not sample.num_rows:
        return None
    sample = sample.sort_by("doc_id").combine_chunks()
    labels = sample["label"].to_numpy().astype(np.float32)
    counts = np.concatenate([term_counts(b) for b in blocks(sample["text"].combine_chunks())])
    rarity = np.log1p(len(counts) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
    x = unit(counts * rarity)
    basis = np.random.default_rng(5).normal(size=(x.shape[1], min(DIMENSIONS + 8, len(x)))).astype(np.float32)
    for _ in range(4):  # subspace iteration towards the leading axes
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    turn = np.linalg.svd(x @ basis, full_matrices=False)[2].T[:, :DIMENSIONS]
    model = LatentVotes(rarity, basis @ turn, np.zeros(0), labels, 0.0)
    model.vectors = model.project(counts)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """How much the nearest labelled documents speak for each document, from 0 to 1.

    ``docs`` needs doc_id and text, ``labels`` doc_id and label (1 good). NULL and empty texts, and
    those too short for a term, score 0. Repeated rows get equal scores. Without labels every
    score is 0. An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(class_sample(docs, labels, per_class).toArrow()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = model.value.scores(block) if model.value else np.zeros(block.rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").where(fold(FOLDS) != HELD_OUT)
    scores = score_quality(read_documents(spark, source_dir), labels.select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
