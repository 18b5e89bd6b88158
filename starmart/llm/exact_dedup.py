"""Exact duplicates through a cuckoo-filter index of live text digests.

The index is a table with one row per bucket of digests. A bucket holds a cuckoo filter of
16-bit fingerprints, which supports insertion and deletion, and the full digests it stands
for. A digest that misses the filter is new; a hit is verified against the stored digests.
A filter that overflows is rebuilt at twice the size from the stored digests.

Before the index sees them, equal texts are combined where they are read, so a text that
makes up a third of the corpus reaches its bucket as a few rows per task. The bucket's filter and
digests merge the rows of different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.textbytes import read_documents

BUCKET_KEYS = 50_000   # distinct digests a bucket is planned for
SLOTS = 4              # fingerprints per filter cell
HELD_ROWS = 1 << 17    # rows a task combines at once
MAX_KICKS = 200        # moves before an insertion counts as overflow
INDEX_SCHEMA = "bucket int, buckets int, cells binary, digests binary, keep_ids binary, copies binary"


class CuckooFilter:
    """Set of 32-byte digests as 16-bit fingerprints in two candidate cells each."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells                      # uint16, cells x SLOTS; 0 is a free slot
        self.mask = len(cells) - 1

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        size = 1 << max(4, int(np.ceil(np.log2(max(n, 1) / (SLOTS * 0.85)))))
        return cls(np.zeros((size, SLOTS), np.uint16))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        cell = int.from_bytes(digest[10:18], "little") & self.mask
        return mark, cell, self._other(cell, mark)

    def _other(self, cell: int, mark: int) -> int:
        return (cell ^ (mark * 0x5BD1E995)) & self.mask

    def __contains__(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        return bool((self.cells[one] == mark).any() or (self.cells[two] == mark).any())

    def _put(self, cell: int, mark: int) -> bool:
        free = np.flatnonzero(self.cells[cell] == 0)
        if len(free):
            self.cells[cell, free[0]] = mark
        return bool(len(free))

    def insert(self, digest: bytes) -> bool:
        """False if no free slot was found; the filter must then be rebuilt larger."""
        mark, one, two = self._places(digest)
        if self._put(one, mark) or self._put(two, mark):
            return True
        cell = two
        for kick in range(MAX_KICKS):
            slot = (kick + mark) % SLOTS
            mark, self.cells[cell, slot] = int(self.cells[cell, slot]), mark
            cell = self._other(cell, mark)
            if self._put(cell, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove one fingerprint of a digest that is known to be stored."""
        mark, *places = self._places(digest)
        for cell in places:
            found = np.flatnonzero(self.cells[cell] == mark)
            if len(found):
                self.cells[cell, found[0]] = 0
                return


class Bucket:
    """The live digests of one bucket: filter, and for each digest its kept id and copies."""

    def __init__(self, stored: pd.DataFrame | None, expected: int):
        self.keys: dict[bytes, list[int]] = {}
        if stored is not None and len(stored):
            row = stored.iloc[0]
            ids, copies = np.frombuffer(row.keep_ids, np.int64), np.frombuffer(row.copies, np.int64)
            self.keys = {row.digests[32 * i:32 * i + 32]: [int(ids[i]), int(copies[i])] for i in range(len(ids))}
            self.filter = CuckooFilter(np.frombuffer(row.cells, np.uint16).reshape(-1, SLOTS).copy())
        else:
            self.filter = CuckooFilter.for_keys(expected)

    def add(self, digest: bytes, doc_id: int, copies: int) -> None:
        if digest in self.filter and (entry := self.keys.get(digest)) is not None:
            entry[0] = min(entry[0], doc_id)
            entry[1] += copies
            return
        self.keys[digest] = [doc_id, copies]
        if not self.filter.insert(digest):
            self.resize()

    def drop(self, digest: bytes) -> None:
        if digest in self.filter and digest in self.keys:
            self.filter.delete(digest)
            del self.keys[digest]

    def resize(self) -> None:
        size = len(self.filter.cells)
        while True:
            size *= 2
            self.filter = CuckooFilter(np.zeros((size, SLOTS), np.uint16))
            if all(self.filter.insert(k) for k in self.keys):
                return

    def row(self, bucket: int, buckets: int) -> pd.DataFrame:
        entries = list(self.keys.values())
        return pd.DataFrame({"bucket": [bucket], "buckets": [buckets], "cells": [self.filter.cells.tobytes()],
                             "digests": [b"".join(self.keys)],
                             "keep_ids": [np.array([e[0] for e in entries], np.int64).tobytes()],
                             "copies": [np.array([e[1] for e in entries], np.int64).tobytes()]})


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def bucket_of(digest: Column, buckets: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def bucket_count(rows: int) -> int:
    return max(1, -(-rows // BUCKET_KEYS))


def combine_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (digest, doc_id, copies) with those of equal digests combined, as far as a task holds them at once."""
    def merged(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by("digest").aggregate([("doc_id", "min"), ("copies", "sum")])
        return sums.select(["digest", "doc_id_min", "copies_sum"]).rename_columns(["digest", "doc_id", "copies"])

    held, rows = [], 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        rows += batch.num_rows
        if rows >= HELD_ROWS:
            held = [merged(held)]
            rows = held[0].num_rows
            if rows > HELD_ROWS // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from merged(held).to_batches()


def insert_digests(digests: DataFrame, buckets: int, index: DataFrame | None = None) -> DataFrame:
    """The index after adding rows of (digest, doc_id); ``index`` is the state before, if any.

    ``buckets`` must be the number the index was made with.
    """
    rows = digests.select(F.unhex("digest").alias("digest"), F.col("doc_id").cast("long"), F.lit(1).cast("long").alias("copies"))
    combined = rows.mapInArrow(combine_copies, "digest binary, doc_id long, copies long")
    changes = combined.withColumn("bucket", bucket_of(F.hex("digest"), buckets))

    def add(key: tuple, stored: pd.DataFrame | None, new: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket(stored, len(new))
        for digest, doc_id, copies in zip(new.digest, new.doc_id, new.copies, strict=True):
            bucket.add(digest, int(doc_id), int(copies))
        return bucket.row(key[0], buckets)

    if index is None:
        return changes.groupBy("bucket").applyInPandas(lambda key, new: add(key, None, new), INDEX_SCHEMA)
    return index.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInPandas(add, INDEX_SCHEMA)


def delete_digests(digests: DataFrame, buckets: int, index: DataFrame) -> DataFrame:
    """The index without the given digests; their texts count as new when they come again.

    Digests that the index does not hold are ignored.
    """
    gone = digests.select("digest").distinct().select(
        bucket_of(F.col("digest"), buckets).alias("bucket"), F.unhex("digest").alias("digest"))

    def remove(key: tuple, stored: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket(stored, 0)
        for digest in old.digest:
            bucket.drop(digest)
        return bucket.row(key[0], buckets)

    return index.groupBy("bucket").cogroup(gone.groupBy("bucket")).applyInPandas(remove, INDEX_SCHEMA)


def live_digests(index: DataFrame) -> DataFrame:
    """The digests an index holds, with the smallest doc_id and the number of copies."""
    def unpack(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.keep_ids, np.int64)
                yield pd.DataFrame({"digest": [row.digests[32 * i:32 * i + 32].hex() for i in range(len(ids))],
                                    "keep_id": ids, "group_size": np.frombuffer(row.copies, np.int64)})

    return index.mapInPandas(unpack, "digest string, keep_id long, group_size long")


def mark_duplicates(docs: DataFrame, index: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
    """Which document of each group of equal texts stays: that with the smallest doc_id.

    ``docs`` needs doc_id and text. One row per input row: doc_id, keep_id, group_size, kept,
    text_sha256. NULL equals the empty text. Rows repeated with the same doc_id are copies of
    each other and are all kept or all dropped. An empty table gives an empty result.

    ``index`` holds texts seen before, in as many buckets as it was made with; ``buckets`` is for a new one.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    made_with = index.agg(F.max("buckets")).first()[0] if index is not None else None
    if made_with and buckets and buckets != made_with:
        raise ValueError(f"the index has {made_with} buckets, not {buckets}")
    buckets = made_with or buckets or bucket_count(docs.count())
    groups = live_digests(insert_digests(digests, buckets, index))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return mark_duplicates(read_documents(spark, source_dir))
