"""Removal of long repeated passages, exact to the byte.

A window is any run of ``length`` bytes within a text. Suffixes are ordered by their first
``length`` bytes only, by passes from the most significant digit on; the groups left after the
last pass are exactly the repeated windows. Groups of one drop out after each pass.

The first digit is the smallest of the hashes of the window's 16-byte grams. Equal windows have it
in common, and so have most neighbours, so windows travel in runs of about forty. Equal runs are
settled by one hash. Only runs that agree in part are sent on with their bytes, for the remaining
passes over digits of eight bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.textbytes import BLOCK_BYTES, RangeHash, blocks, read_documents
from starmart.sources.workspace import fresh_dir

WINDOW = 100
GRAM = 16
BUCKET_BYTES = 24 << 20   # text whose runs one bucket receives on average
HOT_RUNS = 20_000         # different runs with one first digit, beyond which windows go on one by one
PLACE = np.uint64((1 << 24) - 1)
RUNS = "digit long, content long, doc_id long, start int, windows int"


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values, by doubling."""
    wanted, width, out = len(values) - size + 1, 1, values
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    return np.minimum(out[:wanted], out[size - width:size - width + wanted])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest gram: first digit, hash of all bytes, first, count."""
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = RangeHash(data)
    at = np.arange(n - GRAM + 1)
    gram = hashes.of(at, at + GRAM)
    place = sliding_min((gram & ~PLACE) | at.astype(np.uint64), length - GRAM + 1) & PLACE
    crossing = np.zeros(n + 1, np.int32)
    np.add.at(crossing, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    inside = np.cumsum(crossing)[:len(place)] == 0
    same = np.zeros(len(place) + 1, bool)
    same[1:-1] = inside[1:] & inside[:-1] & (place[1:] == place[:-1])
    first, last = np.flatnonzero(inside & ~same[:-1]), np.flatnonzero(inside & ~same[1:])
    return gram[place[first].astype(np.int64)], hashes.of(first, last + length), first, last - first + 1


def text_pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, first byte, data, offsets); a very long text comes in overlapping pieces."""
    for block in blocks(texts):
        for start in range(0, max(1, len(block.data) - length + 1), BLOCK_BYTES) if block.rows == 1 else (0,):
            if block.rows == 1:
                data = block.data[start:start + BLOCK_BYTES + length - 1]
                yield block.first, start, data, np.array([0, len(data)])
            else:
                yield block.first, 0, block.data, block.offsets


def first_of_equals(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys, first key first, and whether each row so ordered is new in all but the last two."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys[:-2]], axis=0)
    return order, new


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs; of equal runs that one batch holds, the later ones come as removed (content NULL)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = []
            for row, base, data, offsets in text_pieces(batch.column(1), length):
                digit, content, first, count = window_runs(data, offsets, length)
                at = np.searchsorted(offsets, first, "right") - 1
                parts.append((digit, content, ids[row + at], first - offsets[at] + base, count))
            if not parts:
                continue
            digit, content, doc, start, count = (np.concatenate(x) for x in zip(*parts, strict=True))
            order, new = first_of_equals(content, doc, start)
            kept, gone = order[new], order[~new]
            gone = gone[np.lexsort((start[gone], doc[gone]))]
            doc_g, start_g, end_g = merge_runs(doc[gone], start[gone], count[gone])
            yield run_batch(np.concatenate((digit[kept].view(np.int64), doc_g)), content[kept].view(np.int64),
                            np.concatenate((doc[kept], doc_g)), np.concatenate((start[kept], start_g)),
                            np.concatenate((count[kept], end_g - start_g)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RUNS)


def merge_runs(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs, sorted by document and start, that follow each other without a gap."""
    if not len(doc):
        return doc, start, start
    end = start + count
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != end[:-1])))
    return doc[new], start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)]


def run_batch(digit, content, doc, start, windows) -> pa.RecordBatch:
    """Rows of runs; those beyond the length of ``content`` get NULL there."""
    hidden = np.arange(len(doc)) >= len(content)
    content = np.concatenate((content, np.zeros(len(doc) - len(content), np.int64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(digit), pa.array(content, mask=hidden), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
        ["digit", "content", "doc_id", "start", "windows"])


def settle_runs(runs: DataFrame, buckets: int) -> DataFrame:
    """Removed runs (content NULL), and runs that differ from others with the same first digit.

    For the latter, content counts the different runs with that digit.
    """
    def settle(table: pa.Table) -> pa.Table:
        gone = table.filter(table["content"].is_null()).select(["digit", "content", "doc_id", "start", "windows"])
        runs = table.filter(table["content"].is_valid())
        digit, content, doc, start, windows = (runs[c].to_numpy() for c in ("digit", "content", "doc_id", "start", "windows"))
        order, new = first_of_equals(digit, content, doc, start)
        firsts, copies = order[new], order[~new]
        edge = np.flatnonzero(np.concatenate(([True], digit[firsts][1:] != digit[firsts][:-1]))) if len(firsts) else np.zeros(0, int)
        kinds = np.diff(np.append(edge, len(firsts)))
        kinds = np.repeat(kinds, kinds)
        part = firsts[kinds > 1]
        at = np.concatenate((part, copies))
        found = run_batch(digit[at], kinds[kinds > 1], doc[at], start[at], windows[at])
        return pa.concat_tables([gone, pa.Table.from_batches([found])])

    bucket = F.pmod(F.col("digit"), F.lit(buckets)).cast("int")
    return runs.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(settle, RUNS)


def radix_groups(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur more than once: their indices, and the group of equals of each.

    ``group`` separates windows that are known to differ.
    """
    live = np.arange(len(start))
    for at in [*range(0, length - 8, 8), length - 8]:
        digit = np.lib.stride_tricks.sliding_window_view(data, 8)[start[live] + at].copy().view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((digit, group))
        digit, group, live = digit[order], group[order], live[order]
        new = np.ones(len(live) + 1, bool)
        new[1:-1] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        several = ~(new[:-1] & new[1:])
        group, live = np.cumsum(new[:-1])[several], live[several]
        if not len(live):
            break
    return live, group


def partial_matches(settled: DataFrame, docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Removed windows among runs that agree in part, found on their bytes."""
    spots = settled.where("content is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("digit", "content", "start", "windows")).alias("runs"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(spots, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_buffer()
                runs = batch.column("runs")[row].values
                digit, kinds, start, windows = (runs.field(i).to_numpy() for i in range(4))
                hot = kinds > HOT_RUNS
                if hot.any():  # windows one by one, dealt by their own content
                    single = np.concatenate([np.arange(s, s + w) for s, w in zip(start[hot], windows[hot], strict=True)])
                    own = RangeHash(np.frombuffer(text, np.uint8)).of(single, single + length).view(np.int64)
                    digit, start = np.concatenate((digit[~hot], own)), np.concatenate((start[~hot], single))
                    windows = np.concatenate((windows[~hot], np.ones(len(single), np.int32)))
                raw = memoryview(text)
                pieces = [bytes(raw[s:s + w + length - 1]) for s, w in zip(start.tolist(), windows.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digit), pa.repeat(batch.column("doc_id")[row], len(start)), pa.array(start.astype(np.int32)),
                     pa.array(pieces, pa.binary())], ["digit", "doc_id", "start", "bytes"])

    def match(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        raw = table["bytes"].combine_chunks().cast(pa.large_binary())
        edge = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2], np.uint8)
        count = np.diff(edge) - length + 1
        row = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        digit, doc, start = (table[c].to_numpy() for c in ("digit", "doc_id", "start"))
        live, group = radix_groups(data, edge[row] + within, digit[row], length)
        doc, start = doc[row[live]], start[row[live]] + within[live]
        order, new = first_of_equals(group, doc, start)
        gone = order[~new]
        gone = gone[np.lexsort((start[gone], doc[gone]))]
        doc, start, end = merge_runs(doc[gone], start[gone].astype(np.int64), np.ones(len(gone), np.int64))
        return pa.table({"doc_id": doc, "start": start.astype(np.int32), "windows": (end - start).astype(np.int32)})

    return (texts.select("doc_id", "text", "runs").mapInArrow(cut, "digit long, doc_id long, start int, bytes binary")
            .withColumn("bucket", F.pmod(F.col("digit"), F.lit(buckets)).cast("int"))
            .groupBy("bucket").applyInArrow(match, "doc_id long, start int, windows int"))


def remove_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Texts without the bytes of windows that also start earlier.

    ``docs`` needs doc_id (unique) and text. Earlier means a smaller doc_id, or the same document
    and an earlier start. One row per document: doc_id, n_bytes, n_removed, n_spans, spans
    (the removed ranges as start and end) and kept (the other bytes). NULL counts as empty, and texts
    shorter than ``length`` stay whole. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "repeats")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    settle_runs(find_runs(docs, length), buckets).write.parquet(f"{folder}/runs")
    settled = spark.read.parquet(f"{folder}/runs")
    removed = settled.where("content is null").select("doc_id", "start", "windows").union(
        partial_matches(settled, docs, length, buckets))
    spans = removed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("removed"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                yield cut_spans(batch.slice(row, 256), length)

    return (docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").select("doc_id", "text", "removed")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                "spans array<struct<start:int,end:int>>, kept binary"))


def cut_spans(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    n_bytes, n_removed, all_spans, kept = [], [], [], []
    for text, removed in zip(batch.column("text"), batch.column("removed"), strict=True):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        spans, parts, at = [], [], 0
        if removed.is_valid:
            start, windows = (removed.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate((start + windows + length - 1)[order])
            new = np.concatenate(([True], start[1:] > end[:-1]))
            spans = list(zip(start[new].tolist(), end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)].tolist(), strict=True))
        for start, end in spans:
            parts.append(data[at:start])
            at = end
        parts.append(data[at:])
        kept.append(b"".join(parts))
        n_bytes.append(len(data))
        n_removed.append(len(data) - len(kept[-1]))
        all_spans.append([{"start": s, "end": e} for s, e in spans])
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
         pa.array([len(s) for s in all_spans], pa.int64()), pa.array(all_spans, span_type), pa.array(kept, pa.binary())],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, what repeated passages take up and a digest of what is left."""
    return remove_repeats(read_documents(spark, source_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
