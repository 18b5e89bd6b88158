"""Toxicity by a factorization machine over hashed terms.

A text is the set of its five-letter grams. Each gram of the labelled texts has a weight, and each
pair of them an interaction, learnt as the product of short vectors. So an insult next to the mention
of a group counts for more than the two apart, also if neither tells toxic from clean texts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labelled import char_grams, class_sample, fold
from starmart.llm.textbytes import Block, blocks, read_documents

GRAM, BITS = 5, 20
FACTORS = 8
EPOCHS, RATE = 6, 0.2
SAMPLE_PER_CLASS = 3000     # labelled documents of each class that training reads at most
TOXIC_FROM = 0.7
FOLDS, HELD_OUT = 3, 1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def row_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of each row, one row after the other, and how many each row has."""
    term, row = char_grams(block, GRAM, BITS, lower=True)
    edges = np.searchsorted(row, np.arange(block.rows + 1))
    last, place, keep = np.empty(1 << BITS, np.int32), np.arange(len(term), dtype=np.int32), np.empty(len(term), bool)
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        last[term[start:end]] = place[start:end]
        keep[start:end] = last[term[start:end]] == place[start:end]
    return term[keep].astype(np.int32), np.bincount(row[keep], minlength=block.rows)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the first ``counts[0]`` rows of ``values``, the next ``counts[1]`` and so on."""
    out = np.zeros((len(counts), values.shape[1]), np.float32)
    if len(values):
        some = counts > 0
        out[some] = np.add.reduceat(values, (np.cumsum(counts) - counts)[some], axis=0)
    return out


@dataclass
class FactorizationMachine:
    """Rows of ``table`` belong to the terms: weight, then vector. ``emphasis`` is 0 for terms never learnt.

    A text's terms count by their emphasis, scaled so that the squares add up to 1.
    """

    bias: float
    emphasis: np.ndarray
    table: np.ndarray

    def scale(self, term: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How much each term counts in its text."""
        value = self.emphasis[term][:, None]
        return value / np.repeat(np.sqrt(np.maximum(sums(value ** 2, counts), 1e-12)), counts, axis=0)

    def margins(self, term: np.ndarray, counts: np.ndarray) -> np.ndarray:
        part = self.table[term] * self.scale(term, counts)
        summed = sums(part, counts)
        own = sums(np.einsum("ij,ij->i", part[:, 1:], part[:, 1:])[:, None], counts)[:, 0]
        return self.bias + summed[:, 0] + 0.5 * ((summed[:, 1:] ** 2).sum(axis=1) - own)


def emphasis(term: np.ndarray, toxic: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each term of the sample 1, and more the further its shares of toxic and clean texts are apart, in standard errors."""
    seen = np.bincount(term, minlength=1 << BITS)
    with_toxic = np.bincount(term, toxic, minlength=1 << BITS)
    n = np.array([[(y == 0).sum()], [(y == 1).sum()]])
    part = (np.stack((seen - with_toxic, with_toxic)) + 0.5) / (n + 1)
    apart = np.abs(part[1] - part[0]) / np.sqrt((part * (1 - part) / n).sum(axis=0))
    return np.where(seen > 0, 1 + apart, 0).astype(np.float32)


def train(sample: pa.Table, epochs: int = EPOCHS, batch: int = 100, rate: float = RATE) -> FactorizationMachine | None:
    """Fit by adaptive gradient steps that touch only the terms of a batch; None without labelled texts of both classes."""
    sample = sample.sort_by("doc_id").combine_chunks()
    y, share = sample["label"].to_numpy().astype(np.float32), sample["share"].to_numpy().astype(np.float32)
    if len(np.unique(y)) < 2:
        return None
    found = [row_terms(block) for block in blocks(sample["text"].combine_chunks())]
    term, counts = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    rng = np.random.default_rng(7)
    model = FactorizationMachine(float(np.log((y * share).sum() / ((1 - y) * share).sum())), emphasis(term, np.repeat(y, counts), y),
                                 rng.normal(0, 0.01, (1 << BITS, 1 + FACTORS)).astype(np.float32))
    model.table[:, 0] = 0
    squares, bias_square, first = np.full_like(model.table, 1e-8), 1e-8, np.cumsum(counts) - counts
    parts = []
    for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
        terms = np.concatenate([term[first[r]:first[r] + counts[r]] for r in rows])
        used, column = np.unique(terms, return_inverse=True)
        parts.append((rows, used, column.astype(np.int32), model.scale(terms, counts[rows])[:, 0]))
    for _ in range(epochs):
        for i in rng.permutation(len(parts)):
            rows, used, column, value = parts[i]
            x = np.zeros((len(rows), len(used)), np.float32)
            x[np.repeat(np.arange(len(rows)), counts[rows]), column] = value
            table = model.table[used]
            summed = x @ table
            vectors, square = table[:, 1:], x * x
            margin = model.bias + summed[:, 0] + 0.5 * ((summed[:, 1:] ** 2).sum(axis=1) - square @ (vectors ** 2).sum(axis=1))
            error = share[rows] * (sigmoid(margin) - y[rows]) / share[rows].sum()
            summed[:, 0] = 1
            slope = x.T @ (error[:, None] * summed).astype(np.float32)
            slope[:, 1:] -= (error.astype(np.float32) @ square)[:, None] * vectors
            squares[used] += slope ** 2
            model.table[used] = table - rate * slope / np.sqrt(squares[used])
            bias_square += float(error.sum()) ** 2
    model.bias -= rate * float(error.sum()) / bias_square ** 0.5
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Probability that each document is toxic.

    ``docs`` needs doc_id and text, ``labels`` doc_id and label (1 toxic). NULL and empty texts
    have no terms and get the score of such a text. Repeated rows get equal scores. Without labels
    of both classes every score is 0. An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(class_sample(docs, labels, per_class).toArrow()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = model.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = sigmoid(machine.margins(*row_terms(block))).astype(np.float64) if machine else np.zeros(block.rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").where(fold(FOLDS) != HELD_OUT)
    scores = score_toxicity(read_documents(spark, source_dir), labels.select("doc_id", F.col("toxic").alias("label")))
    return scores.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
