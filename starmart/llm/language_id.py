"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text forwards and backwards, labels every byte with a probability
for each language, and the document's probabilities are their mean. It is trained in numpy by
backpropagation through time on documents of known language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labelled import class_sample, fold
from starmart.llm.textbytes import Block, blocks, read_documents

STEPS = 48                  # bytes in a window
HIDDEN = 8
SAMPLE_PER_LANGUAGE = 400   # documents of each language that training reads at most
UNDETERMINED = "und"
FOLDS, HELD_OUT = 4, 2
WINDOWS = 1024              # windows that run through the network at once


def byte_windows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text in windows (windows x STEPS, 0 after its end), their lengths and rows."""
    size = np.diff(block.offsets)
    count = -(-size // STEPS)
    row = np.repeat(np.arange(block.rows), count)
    within = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STEPS
    length = np.minimum(STEPS, size[row] - within)
    data = np.concatenate((block.data, np.zeros(STEPS, np.uint8)))
    window = np.lib.stride_tricks.sliding_window_view(data, STEPS)[block.offsets[row] + within].copy()
    window[np.arange(STEPS) >= length[:, None]] = 0
    return window, length, row


def steps_first(window: np.ndarray) -> np.ndarray:
    """Windows turned to steps x windows, as positions in the input table."""
    return np.ascontiguousarray(window.T, np.intp)


@dataclass
class ByteNetwork:
    """Two gated recurrent layers, index 0 forwards and 1 backwards, and a shared output layer."""

    languages: list[str]
    parameters: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, rng: np.random.Generator) -> None:
        h, n = HIDDEN, len(self.languages)
        shapes = {"input": (2, 3 * h, 256), "state": (2, 3 * h, h), "output": (n, 2 * h), "bias": (n, 1)}
        self.parameters = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}

    def forward(self, by_step: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of all steps (steps x 2 HIDDEN x windows) for bytes of shape steps x windows.

        ``keep`` gathers what training needs. Windows lie along the last axis, so every operation
        runs over contiguous memory.
        """
        h, (steps, windows) = HIDDEN, by_step.shape
        states = np.empty((steps, 2 * h, windows), np.float32)
        half = np.float32(0.5)
        for way in (0, 1):
            table, inner = self.parameters["input"][way], self.parameters["state"][way]
            state = np.zeros((h, windows), np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                x, carried = np.take(table, by_step[t], axis=1, mode="clip"), inner @ state
                gates, new = x[:2 * h], x[2 * h:]
                gates += carried[:2 * h]
                gates *= half
                np.tanh(gates, out=gates)
                gates *= half
                gates += half
                stay, reset = gates[:h], gates[h:]
                new += reset * carried[2 * h:]
                np.tanh(new, out=new)
                if keep is not None:
                    keep.append((way, t, state, stay, reset, carried[2 * h:], new))
                state = state - new
                state *= stay
                state += new
                states[t, way * h:(way + 1) * h] = state
        return states

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """The probability of each language at each step (steps x languages x windows)."""
        out = self.parameters["output"] @ states
        out += self.parameters["bias"]
        out -= out.max(axis=1, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(axis=1, keepdims=True)
        return out

    def gradients(self, window: np.ndarray, length: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes, by backpropagation through time."""
        h, kept = HIDDEN, []
        by_step = steps_first(window)
        states = self.forward(by_step, kept)
        error = self.probabilities(states)
        error[:, label, np.arange(len(label))] -= 1
        error *= ((np.arange(len(by_step))[:, None] < length) / np.float32(length.sum())).astype(np.float32)[:, None]
        grads = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        grads["output"] = (error @ states.transpose(0, 2, 1)).sum(axis=0)
        grads["bias"] = error.sum(axis=(0, 2))[:, None]
        back = self.parameters["output"].T @ error
        flow = np.zeros((2, h, len(window)), np.float32)
        at_input = np.empty((2, 3 * h, *by_step.shape), np.float32)
        for way, t, before, stay, reset, carried, new in reversed(kept):
            d = flow[way] + back[t, way * h:(way + 1) * h]
            d_new = d * (1 - stay) * (1 - new * new)
            d_gates = np.concatenate((d * (before - new) * stay * (1 - stay), d_new * carried * reset * (1 - reset)))
            d_carried = np.concatenate((d_gates, d_new * reset))
            at_input[way, :2 * h, t], at_input[way, 2 * h:, t] = d_gates, d_new
            grads["state"][way] += d_carried @ before.T
            flow[way] = d * stay + self.parameters["state"][way].T @ d_carried
        seen = by_step.ravel()
        for way in (0, 1):
            for i, d in enumerate(at_input[way]):
                grads["input"][way, i] = np.bincount(seen, d.ravel(), 256)
        return grads

    def documents(self, block: Block) -> np.ndarray:
        """Mean probabilities of each row's bytes; zeros for an empty row."""
        window, length, row = byte_windows(block)
        total = np.zeros((block.rows, len(self.languages)))
        for at in range(0, len(row), WINDOWS):
            part = slice(at, at + WINDOWS)
            chance = self.probabilities(self.forward(steps_first(window[part])))
            chance *= (np.arange(STEPS)[:, None] < length[part])[:, None]
            for i, summed in enumerate(chance.sum(axis=0)):
                total[:, i] += np.bincount(row[part], summed, block.rows)
        return total / np.maximum(1, np.diff(block.offsets))[:, None]


def train(sample: pa.Table, steps: int = 500, batch: int = 384, rate: float = 0.02) -> ByteNetwork | None:
    """Train on equal numbers of windows of each language; None without any labelled text."""
    sample = sample.sort_by("doc_id").combine_chunks()
    languages = sorted(set(sample["label"].to_pylist()))
    network, rng = ByteNetwork(languages), np.random.default_rng(11)
    network.start(rng)
    label = np.array([languages.index(x) for x in sample["label"].to_pylist()])
    parts = [(b, *byte_windows(b)) for b in blocks(sample["text"].combine_chunks())] if len(label) else []
    if not parts or not sum(len(p[3]) for p in parts):
        return None
    window, length = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
    label = label[np.concatenate([p[3] + p[0].first for p in parts])]
    members = [np.flatnonzero(label == i) for i in np.unique(label)]
    mean = {k: np.zeros_like(v) for k, v in network.parameters.items()}
    square = {k: np.zeros_like(v) for k, v in network.parameters.items()}
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(m, -(-batch // len(members))) for m in members])
        for k, g in network.gradients(window[rows], length[rows], label[rows]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            network.parameters[k] -= (size * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def without_letters(block: Block) -> np.ndarray:
    """Rows that have no letter of any script."""
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123)]] = True
    seen = np.concatenate(([0], np.cumsum(letter[block.data])))[block.offsets]
    out = seen[1:] == seen[:-1]
    for row in np.flatnonzero(out):
        text = block.data[block.offsets[row]:block.offsets[row + 1]].tobytes().decode()
        out[row] = not any(c.isalpha() for c in text)
    return out


def identify_languages(docs: DataFrame, known: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """The language of each document and its probability.

    ``docs`` needs doc_id and text, ``known`` doc_id, text and label (NULL labels are ignored). NULL texts and
    those without a letter get ``und`` and score 0, as do all if nothing is known. Repeated rows get
    equal results. An empty table gives an empty result.
    """
    sample = class_sample(known, known.select("doc_id", "label"), per_language)
    network = docs.sparkSession.sparkContext.broadcast(train(sample.toArrow()))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, block.rows)
                unknown = without_letters(block) if network.value else np.ones(block.rows, bool)
                chance = network.value.documents(block) if network.value else np.zeros((block.rows, 1))
                names = np.array(network.value.languages if network.value else [UNDETERMINED], object)
                best = np.where(unknown, UNDETERMINED, names[chance.argmax(axis=1)])
                score = np.where(unknown, 0.0, np.clip(chance.max(axis=1), 0, 1))
                yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def clear_language(known: DataFrame, least: float, per_language: int = SAMPLE_PER_LANGUAGE) -> Callable[[str], Column]:
    """A function of a text column: whether a text has letters and a language of probability ``least`` or more.

    ``known`` is as for ``identify_languages``. If nothing is known, letters suffice.
    """
    sample = class_sample(known, known.select("doc_id", "label"), per_language)
    network = known.sparkSession.sparkContext.broadcast(train(sample.toArrow()))

    def clear(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, bool)]
        for block in blocks(texts):
            told = network.value.documents(block).max(axis=1) >= least if network.value else True
            found.append(~without_letters(block) & told)
        return pa.array(np.concatenate(found))

    return F.arrow_udf(clear, "boolean")


def known_languages(docs: DataFrame) -> DataFrame:
    """Documents that may be learnt from: those with a language, outside the held-out fold."""
    return docs.where(fold(FOLDS) != HELD_OUT).select("doc_id", "text", F.col("lang").alias("label"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from documents outside the held-out fold."""
    docs = read_documents(spark, source_dir)
    found = identify_languages(docs, known_languages(docs))
    return found.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
