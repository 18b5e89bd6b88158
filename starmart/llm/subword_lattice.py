"""Likelihood of texts under a subword model, summed over all segmentations.

The pieces come from an existing vocabulary. Its order gives their first scores; one pass of
expectation over the training words turns these into probabilities. A word's probability is the sum
over all ways to cut it into pieces, by forward recursion in log space, and a text's is the product
over its words and its end.

Words are scored once each, not once per occurrence. Frequent words are broadcast, and each
document adds up theirs where it is read; only its rare words are joined with the table of all words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labelled import fold
from starmart.llm.textbytes import LOWER, RangeHash, blocks, read_documents, words
from starmart.sources.workspace import fresh_dir

FREQUENT = 1 << 18      # words with at least this part of all training tokens are broadcast
FIRST_RANK = 100        # flattens the first scores of the vocabulary's leading pieces
TABLE_BITS = 20
FOLDS, HELD_OUT = 7, 2
LN10 = np.log(10)
CELLS = 4 << 20         # lattice cells held at once


class Pieces:
    """The vocabulary's pieces as bytes, found by their hash; a space marks the start of a word."""

    def __init__(self, model: str):
        import sentencepiece
        vocab = sentencepiece.SentencePieceProcessor(model_file=model)
        scores: dict[bytes, float] = {bytes([b]): -1e5 for b in range(256)}   # every byte is a piece
        for i in range(vocab.get_piece_size()):
            if not (vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_byte(i)):
                scores[vocab.id_to_piece(i).replace("▁", " ").encode()] = vocab.get_score(i)
        self.names = [p for p in sorted(scores) if b" " not in p[1:]]
        weight = 1 / (FIRST_RANK - np.array([scores[p] for p in self.names]))
        self.first = np.log(weight / weight.sum())
        size = np.array([len(p) for p in self.names])
        end = np.cumsum(size)
        self.hash = RangeHash(np.frombuffer(b"".join(self.names), np.uint8)).of(end - size, end)
        self.lengths = np.unique(size).tolist()
        order = np.argsort(self.hash)
        self.sorted, self.ids = self.hash[order], order
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[self.hash >> np.uint64(64 - TABLE_BITS)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each hash, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.sorted, hashes[some]), len(self.sorted) - 1)
        out[some] = np.where(self.sorted[at] == hashes[some], self.ids[at], -1)
        return out


@lru_cache(maxsize=1)
def pieces(model: str) -> Pieces:
    return Pieces(model)


class Lattice:
    """All segmentations of words whose lengths, sorted, are much the same."""

    def __init__(self, found: Pieces, hashes: RangeHash, start: np.ndarray, size: np.ndarray):
        self.size, self.edges = size, []   # (end, length, which words, pieces)
        for end in range(1, int(size.max()) + 1):
            live = np.searchsorted(-size, -end, "right")   # longest first
            for length in found.lengths:
                if length > end:
                    break
                at = start[:live] + end
                piece = found.find(hashes.of(at - length, at))
                some = np.flatnonzero(piece >= 0)
                if len(some):
                    self.edges.append((end, length, some, piece[some]))

    def forward(self, score: np.ndarray) -> np.ndarray:
        """Log probability of all ways to reach each place of each word."""
        reach = np.full((int(self.size.max()) + 1, len(self.size)), -np.inf)
        reach[0] = 0
        for end, length, which, piece in self.edges:
            reach[end, which] = np.logaddexp(reach[end, which], reach[end - length, which] + score[piece])
        return reach

    def totals(self, reach: np.ndarray) -> np.ndarray:
        return reach[self.size, np.arange(len(self.size))]

    def expected(self, score: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words that occur ``times`` times."""
        reach = self.forward(score)
        total, rest = self.totals(reach), np.full_like(reach, -np.inf)
        rest[self.size, np.arange(len(self.size))] = 0
        uses = np.zeros(len(score))
        for end, length, which, piece in reversed(self.edges):
            after = score[piece] + rest[end, which]
            rest[end - length, which] = np.logaddexp(rest[end - length, which], after)
            share = np.exp(reach[end - length, which] + after - total[which])
            uses += np.bincount(piece, share * times[which], len(score))
        return uses


def lattices(found: Pieces, column: pa.Array) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of a column of words (a space in front is added), with the rows of each."""
    for block in blocks(column):
        size = np.diff(block.offsets) + 1
        data = np.insert(block.data, block.offsets[:-1], ord(" "))
        hashes, start = RangeHash(data), np.cumsum(size) - size
        order = np.argsort(-size, kind="stable")
        at = 0
        while at < len(order):
            end = at + max(1, min(len(order) - at, CELLS // int(size[order[at]])))
            rows = order[at:end]
            yield block.first + rows, Lattice(found, hashes, start[rows], size[rows])
            at = end


def distinct_words(docs: DataFrame, learn: Column) -> DataFrame:
    """Each distinct word (A-Z in lower case) with its number of uses in training documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch.column(1).to_numpy(zero_copy_only=False)
            found_hash, found_times, texts, ends = [], [], [], []
            for block in blocks(batch.column(0)):
                data, found = LOWER[block.data], words(block)
                value = RangeHash(data).of(found.start, found.end)
                unique, first, inverse = np.unique(value, return_index=True, return_inverse=True)
                found_hash.append(unique)
                found_times.append(np.bincount(inverse, learns[block.first + found.row], len(unique)).astype(np.int64))
                size = found.end[first] - found.start[first]
                at = np.arange(size.sum()) + np.repeat(found.start[first] - (np.cumsum(size) - size), size)
                texts.append(data[at])
                ends.append(size)
            if not texts:
                continue
            size = np.concatenate(ends)
            names = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(np.concatenate(([0], np.cumsum(size))).astype(np.int64)),
                                                     pa.py_buffer(np.concatenate(texts)))
            unique, first, inverse = np.unique(np.concatenate(found_hash), return_index=True, return_inverse=True)
            times = np.bincount(inverse, np.concatenate(found_times), len(unique)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(first)).cast(pa.string()), pa.array(times)], ["word", "times"])

    return (docs.select("text", learn.alias("learn")).mapInArrow(count, "word string, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def score_texts(docs: DataFrame, learn: Column, model: str) -> DataFrame:
    """Log10 probability of each text under the subword model and under a model of whole words.

    ``docs`` needs doc_id (unique) and text; ``learn`` says which documents to learn from, and
    ``model`` is a sentencepiece vocabulary. One row per document: doc_id, n_tokens (words and the
    end), n_known, train_tokens, base_score (whole words, one added to each count) and score. NULL
    counts as empty, which is an end alone. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "lattice")
    distinct_words(docs, learn).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pieces(model)
        uses = np.zeros(len(found.names))
        for batch in batches:
            times = batch.column(1).to_numpy()
            for rows, lattice in lattices(found, batch.column(0)):
                uses += lattice.expected(found.first, times[rows])
        some = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(uses[some])], ["piece", "uses"])

    uses = counted.where("times > 0").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    texts = docs.where(learn).count()
    tokens, kinds = counted.where("times > 0").agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, kinds = tokens + texts, kinds + (texts > 0)
    weight = np.full(len(pieces(model).names) + 1, 0.1)   # the last is the end of a text
    weight[uses["piece"].to_numpy()] += uses["uses"].to_numpy()
    weight[-1] += texts
    scores = spark.sparkContext.broadcast(np.log(weight / weight.sum()))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pieces(model)
        for batch in batches:
            out = np.zeros(batch.num_rows)
            hashes = [RangeHash(b.data).of(b.offsets[:-1], b.offsets[1:]) for b in blocks(batch.column(0))]
            for rows, lattice in lattices(found, batch.column(0)):
                out[rows] = lattice.totals(lattice.forward(scores.value)) / LN10
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), batch.column(1), pa.array(out)], ["word", "times", "score"])

    counted.mapInArrow(rate, "word long, times long, score double").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    frequent = scored.where(F.col("times") * F.lit(FREQUENT) >= F.lit(tokens)).toArrow().sort_by("word")  # FREQUENT rows at most
    known = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("word", "times", "score")])
    log_total = float(np.log10(tokens + kinds + 1))
    end_base, end_score = float(np.log10(texts + 1)) - log_total, float(scores.value[-1] / LN10)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, times, score = known.value
        gain = np.log10(times + 1) - log_total
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                found = words(block)
                value = RangeHash(block.data, lower=True).of(found.start, found.end).view(np.int64)
                at = np.minimum(np.searchsorted(word, value), max(0, len(word) - 1))
                hit = word[at] == value if len(word) else np.zeros(len(value), bool)
                row, at, n = found.row[hit], at[hit], block.rows
                own = np.bincount(row, minlength=n)
                rest_row, rest = found.row[~hit], value[~hit]
                rows = np.concatenate((np.arange(n), rest_row))
                blank = np.zeros(len(rest))
                columns = [pa.array(ids[block.first + rows]),
                           pa.array(np.concatenate((np.zeros(n, np.int64), rest)), mask=np.arange(len(rows)) < n),
                           pa.array(np.concatenate((found.counts + 1, blank)).astype(np.int64)),
                           pa.array(np.concatenate((own + (texts > 0), blank)).astype(np.int64)),
                           pa.array(np.concatenate((np.bincount(row, gain[at], n) + end_base, blank))),
                           pa.array(np.concatenate((np.bincount(row, score[at], n) + end_score, blank)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "n_tokens", "n_known", "base_score", "score"])

    schema = "doc_id long, word long, n_tokens long, n_known long, base_score double, score double"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add_up, schema).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    rare = parts.where("word is not null").groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n")).join(scored, "word").select(
        "doc_id", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("times") > 0, F.col("n")).otherwise(0).alias("n_known"),
        (F.col("n") * (F.log10(F.col("times") + 1) - F.lit(log_total))).alias("base_score"), (F.col("n") * F.col("score")).alias("score"))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return (parts.where("word is null").drop("word").union(rare).groupBy("doc_id").agg(*sums)
            .withColumn("train_tokens", F.lit(tokens).cast("long")))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likelihood of every document, learnt from documents outside the held-out fold."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = score_texts(read_documents(spark, source_dir), fold(FOLDS) != HELD_OUT, model)
    return scores.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
