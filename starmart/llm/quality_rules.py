"""Quality rules: counts that a text must satisfy, then a calibrated linear classifier.

The classifier is a logistic regression over hashed word and character n-grams, trained on
labelled documents and calibrated on a part of them that the training leaves out. Documents are
scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labelled import char_grams, class_sample, word_grams
from starmart.llm.textbytes import IS_SPACE, Block, RangeHash, Words, blocks, mix, read_documents, row_sums, window_hashes, words

MIN_WORDS = 50
MAX_REPEATED = 50            # percent of words in repeated three-word windows
KEEP_FROM = 0.3              # calibrated probability of good quality
SAMPLE_PER_CLASS = 2500      # labelled documents of each class that training reads at most
WORD_BITS, CHAR_BITS, CHAR_SIZE = 17, 16, 3
SYMBOLS = b"#*$%&|<>"
RULE_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, probability double, kept boolean")


def repeated(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether it occurs again in its row, and whether it did before."""
    key = mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    often, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    often[order], before[order] = same[1:] | same[:-1], same[:-1]
    return often, before


def text_counts(block: Block, found: Words) -> dict[str, np.ndarray]:
    data = block.data
    hashes = RangeHash(data)
    letters = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    breaks = np.union1d(np.flatnonzero(data == ord("\n")) + 1, block.offsets)
    start, end = breaks[:-1], breaks[1:]
    row = np.searchsorted(block.offsets, start, "right") - 1
    end = end - ((end > start) & (data[end - 1] == ord("\n"))) if len(end) else end
    full = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    _, before = repeated(row[full], hashes.of(start[full], end[full]))

    value = hashes.of(found.start, found.end)
    runs = window_hashes(value, 3)
    at = np.flatnonzero(found.row[:len(runs)] == found.row[2:]) if len(runs) else np.zeros(0, np.int64)
    often, _ = repeated(found.row[at], runs[at])
    covered = np.zeros(len(found), bool)
    for i in range(3):
        covered[at[often] + i] = True
    return {"n_words": found.counts, "word_chars": row_sums(letters, block.offsets), "n_symbols": row_sums(symbol[data], block.offsets),
            "n_dup_lines": np.bincount(row[full][before], minlength=block.rows), "n_repeat_words": row_sums(covered, found.first)}


def terms(block: Block, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word and character terms in one numbering, and the row of each."""
    word, word_row = word_grams(block, found, WORD_BITS)
    char, char_row = char_grams(block, CHAR_SIZE, CHAR_BITS, lower=False)
    return np.concatenate((word, char.astype(np.int64) + (1 << WORD_BITS))), np.concatenate((word_row, char_row))


@dataclass
class LinearModel:
    weights: np.ndarray   # float32, one for each term
    slope: float = 1.0    # calibration
    offset: float = 0.0

    def margins(self, block: Block, found: Words) -> np.ndarray:
        """Mean weight of the words and pairs plus that of the character grams."""
        out = np.zeros(block.rows)
        word, word_row = word_grams(block, found, WORD_BITS)
        char, char_row = char_grams(block, CHAR_SIZE, CHAR_BITS, lower=False)
        for term, row, first in ((word, word_row, 0), (char, char_row, 1 << WORD_BITS)):
            total = np.bincount(row, self.weights[first:][term], block.rows)
            out += total / np.maximum(1, np.bincount(row, minlength=block.rows))
        return out

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def sparse_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, value) of the sample; the values of a row's words, and of its grams, sum to 1."""
    rows, cols, values = [], [], []
    for block in blocks(texts):
        term, row = terms(block, words(block))
        key, count = np.unique(row.astype(np.int64) << 20 | term, return_counts=True)
        row, term = key >> 20, key & ((1 << 20) - 1)
        kind = row * 2 + (term >= 1 << WORD_BITS)
        rows.append(row + block.first)
        cols.append(term)
        values.append((count / np.bincount(kind, count)[kind]).astype(np.float32))
    return np.concatenate(rows), np.concatenate(cols), np.concatenate(values)


def fit_logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray, steps: int = 400) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton's method, slightly damped)."""
    design, beta = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(min(steps, 50)):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (share * (y - p)) - 1e-3 * beta
        hessian = (design * (share * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    return float(beta[0]), float(beta[1])


def train(sample: pa.Table, steps: int = 120, rate: float = 3.0) -> LinearModel | None:
    """Logistic regression on four fifths of the sample, calibrated on the rest.

    None if there are no labelled texts of both classes.
    """
    sample = sample.sort_by("doc_id").combine_chunks()
    y, share = sample["label"].to_numpy().astype(np.float64), sample["share"].to_numpy()
    if len(np.unique(y)) < 2:
        return None
    row, term, value = sparse_terms(sample["text"].combine_chunks())
    weights, squares = np.zeros((1 << WORD_BITS) + (1 << CHAR_BITS), np.float32), 1e-8
    learn = np.arange(len(y)) % 5 != 0
    balance = np.where(y == 1, 0.5 / max(1, (y * learn).sum()), 0.5 / max(1, ((1 - y) * learn).sum())) * learn
    for _ in range(steps):
        margin = np.bincount(row, weights[term] * value, len(y))
        error = balance * (y - 1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        gradient = np.bincount(term, error[row] * value, len(weights))
        squares = squares + gradient ** 2
        weights += (rate * gradient / np.sqrt(squares)).astype(np.float32)
    margin = np.bincount(row, weights[term] * value, len(y))
    return LinearModel(weights, *fit_logistic(margin[~learn], y[~learn], share[~learn]))


def apply_rules(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, rule result, probability of good quality and verdict for each document.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad). NULL and blank
    texts have no words and fail. Repeated rows get equal results. Without labels of both classes
    the counts alone decide and the probability is NULL. An empty table gives an empty result.
    """
    sample = class_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), per_class)
    model = docs.sparkSession.sparkContext.broadcast(train(sample.toArrow()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block)
                counts = text_counts(block, found)
                failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
                known = model.value is not None
                chance = model.value.probability(model.value.margins(block, found)) if known else np.ones(block.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), *[pa.array(v.astype(np.int64)) for v in counts.values()],
                     pa.array(failed), pa.array(chance, mask=np.full(block.rows, not known)), pa.array(~failed & (chance >= keep_from))],
                    [c.split()[0] for c in RULE_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, RULE_SCHEMA)


def quality_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its rule counts and whether it is good enough to keep."""
    return apply_rules(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))
