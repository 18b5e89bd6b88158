"""Folds and bounded samples of labelled documents, and hashed text terms for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.textbytes import LOWER, Block, RangeHash, Words


def fold(parts: int, doc_id: str = "doc_id") -> Column:
    """A stable part of 0 to ``parts - 1`` for each document."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def class_sample(docs: DataFrame, classes: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each class, picked by a hash of doc_id.

    ``classes`` has doc_id and label; NULL labels are left out. Returns doc_id, text, label and
    share, the number of documents of the class for each one sampled.
    """
    known = classes.where("label is not null")
    totals = known.groupBy("label").agg(F.count(F.lit(1)).alias("_all"))
    order = F.xxhash64("doc_id")
    place = order.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)  # of a hash among all, from 0 to 1
    # The first hashes of a class lie near 0, so only about twice the rows wanted are ranked.
    near = known.join(F.broadcast(totals), "label").where(place * F.col("_all") <= 2.0 * per_class + 100.0)
    ranked = near.withColumn("_rank", F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id")))
    picked = ranked.where(F.col("_rank") <= per_class).withColumn(
        "share", F.greatest(F.lit(1.0), F.col("_all") / F.lit(float(per_class)))).drop("_rank", "_all")
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # per_class rows a class


def char_grams(block: Block, size: int, bits: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of ``bits`` bits for all runs of ``size`` bytes, and the row of each.

    Runs that cross into the next row are left out.
    """
    data = (LOWER[block.data] if lower else block.data).astype(np.uint32)
    n = max(0, len(data) - size + 1)
    term = np.zeros(n, np.uint32)
    for i in range(size):
        term = (term + data[i:i + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        term ^= term >> np.uint32(15)
    inside = np.ones(n, bool)
    for i in range(1, size):
        cut = block.offsets[1:-1] - i
        inside[cut[(cut >= 0) & (cut < n)]] = False
    row = np.repeat(np.arange(block.rows, dtype=np.int32), np.diff(block.offsets))[:n]
    return (term >> np.uint32(32 - bits))[inside], row[inside]


def word_grams(block: Block, found: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms for all words and pairs of neighbouring words, and the row of each.

    In a pair, a word that repeats the one before it is written as "again", so that repetition
    is one term whatever the word.
    """
    value = RangeHash(block.data).of(found.start, found.end)
    same_row = found.row[1:] == found.row[:-1]
    again = value[1:] == value[:-1]
    pair = np.where(again, np.uint64(1 << 63), (value[:-1] * np.uint64(3)) ^ value[1:])[same_row]
    terms = np.concatenate((value, pair)) >> np.uint64(64 - bits)
    return terms.astype(np.int64), np.concatenate((found.row, found.row[1:][same_row]))
