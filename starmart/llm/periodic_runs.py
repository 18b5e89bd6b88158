"""Periodic runs of words: stretches that repeat one passage over and over.

A run has its smallest period q (words q apart are equal), spans at least three periods and cannot be
extended. Periods are searched by octave. In each octave, boundaries lie so close that every run
contains one. At a boundary, two Z-functions tell for all periods at once how far words agree
with those one period later, to the right and to the left.

Documents are exploded into overlapping tiles around the boundaries, with more words in the octaves of
longer periods. Tiles are solved anywhere in the cluster, each on its own, and only those tiles
travel in which some words occur again at a fitting distance. The fragments found meet by document and
period, where those that touch are stitched into whole runs. So neither a very long document nor a long run
is the work of one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.textbytes import SMALL_BLOCK, Block, RangeHash, Words, blocks, mix, window_hashes, words
from starmart.sources.workspace import fresh_dir

MIN_WORDS = 24
MIN_REPEATS = 3
TILE_WORDS = 1024    # boundaries of so many words share a tile, in octaves of short periods
TASK_TILES = 4096    # tiles are few bytes but much work, so tasks are sized by their number

DOCUMENT = "row long, doc_id long, text string, collapsed string, collapsed_sha256 string"
TILE = "octave int, at long, boundaries array<int>, ids array<int>"


def octaves(longest: int, min_words: int, repeats: int) -> Iterator[tuple[int, int]]:
    """(shortest period, distance of boundaries) of each octave that has room in a text of ``longest`` words.

    Words of a run agree with those one period later in at least as many places as the distance
    says, so one of these places is a boundary.
    """
    low = 1
    while repeats * low <= longest:
        yield low, max(min_words - 2 * low + 1, (repeats - 1) * low)
        low *= 2


def likely_boundaries(block: Block, found: Words, min_words: int, repeats: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(shortest period, distance, boundaries) of each octave, for boundaries that a run may contain.

    Around a boundary in a run, half as many words as boundaries are apart agree on one side at
    least. A hash of the first of these words shows it, so no run is missed.
    """
    grid = list(octaves(int(found.counts.max(initial=0)), min_words, repeats))
    if not grid:
        return
    size = min(8, *(-(-step // 2) for _, step in grid))
    own = RangeHash(block.data).of(found.start, found.end) + mix(found.row.astype(np.uint64) + np.uint64(1))
    grams = window_hashes(own, size)
    for low, step in grid:
        places = np.arange(0, len(found), step)
        padded = np.concatenate((grams, np.zeros(2 * low + size + step, np.uint64)))
        later = sliding_window_view(padded, low)
        hit = np.zeros(len(places), bool)
        for first in (places, places - size):   # to the right, to the left
            inside = np.flatnonzero((first >= 0) & (first < len(grams)))
            if len(inside):
                at = slice(first[inside[0]], first[inside[-1]] + 1, step)
                hit[inside] |= (later[low:][at] == grams[at, None]).any(axis=1)
        yield low, step, places[hit]


def tiles(block: Block, min_words: int, repeats: int) -> dict[int, list[tuple]]:
    """For each row of the block that may have runs: (octave, first word, boundaries, word ids) of its tiles."""
    found = words(block)
    out: dict[int, list[tuple]] = {}
    ids: dict[int, np.ndarray] = {}
    for low, step, places in likely_boundaries(block, found, min_words, repeats):
        cells = found.row[places], (places - found.first[found.row[places]]) // max(TILE_WORDS, 4 * step)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(cells[0]) != 0) | (np.diff(cells[1]) != 0)))) if len(places) else []
        for part in np.split(places, new[1:]) if len(places) else []:
            row = int(found.row[part[0]])
            if row not in ids:
                seen: dict[bytes, int] = {}
                text = block.data[block.offsets[row]:block.offsets[row + 1]].tobytes()
                ids[row] = np.array([seen.setdefault(w, len(seen)) for w in text.split()], np.int32)
            first = found.first[row]
            start = max(0, int(part[0] - first) - step)
            end = int(part[-1] - first) + step + 2 * low
            out.setdefault(row, []).append((low, start, (part - first - start).astype(np.int32), ids[row][start:end]))
    return out


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those at the beginning."""
    n, left, right = len(values), 0, 0
    z = [0] * n
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def agreement(ids: list[int], at: int, step: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words left and right of a boundary equal those p later, for p from 0 to ``longest``, up to ``step``."""
    right = np.zeros(longest + 1, np.int64)
    ahead = z_function(ids[at:at + step + longest])[:longest + 1]
    right[1:len(ahead)] = np.minimum(ahead[1:], step)
    before = ids[max(0, at - step):at][::-1]
    end = min(at + longest, len(ids))
    back = z_function([*before, -1, *ids[max(0, at - step):end][::-1]])[len(before) + 1:]
    left = np.zeros(longest + 1, np.int64)
    left[1:end - at + 1] = back[:end - at][::-1]
    return left, right


def fragments(low: int, start: int, boundaries: list[int], ids: list[int], step: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, end) of the places in a tile that equal those one period later.

    Only smallest periods count: a period goes if a divisor of it holds for a whole period there.
    """
    held: dict[int, tuple[int, int]] = {}
    for at in boundaries:
        left, right = agreement(ids, at, step, 2 * low - 1)
        period = np.arange(2 * low)
        begin, end = at - left, at + right + period
        good = (left + right >= step) & (period >= low)
        for q in np.flatnonzero((end - begin >= low) & (period > 0)):
            if not good.any():
                break
            multiples = np.arange(q * max(2, -(-low // q)), 2 * low, q)
            overlap = np.minimum(end[multiples], end[q]) - np.maximum(begin[multiples], begin[q])
            good[multiples[overlap >= multiples]] = False
        for p in np.flatnonzero(good).tolist():
            first, last = int(begin[p]), int(end[p]) - p
            if p in held and first <= held[p][1]:
                held[p] = held[p][0], max(last, held[p][1])
            else:
                if p in held:
                    yield p, start + held[p][0], start + held[p][1]
                held[p] = first, last
    for p, (first, last) in held.items():
        yield p, start + first, start + last


def without_repeats(text: str, runs: list[dict]) -> bytes:
    """The words of a text, joined by single spaces, with one period of each run left."""
    kept = text.encode().split()
    drop = np.zeros(len(kept) + 1, np.int64)
    for run in runs:
        drop[run["start"] + run["period"]] += 1
        drop[run["start"] + run["length"]] -= 1
    return b" ".join(w for w, covered in zip(kept, np.cumsum(drop).tolist(), strict=False) if not covered)


def _scan(docs: DataFrame, min_words: int, repeats: int, keep_text: bool) -> DataFrame:
    """A row for each document and one for each of its tiles. Documents without tiles are finished here."""
    names = [c.split()[0] for c in f"{DOCUMENT}, {TILE}".split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch.column(1), SMALL_BLOCK):
                cut = tiles(block, min_words, repeats)
                rows: list[tuple] = []
                for i, doc_id in enumerate(batch.column(0).slice(block.first, block.rows).to_pylist()):
                    text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes()
                    if i in cut:
                        rows.append((key, doc_id, text.decode(), *[None] * 6))
                    else:
                        plain = b" ".join(text.split())
                        rows.append((key, doc_id, None, plain.decode() if keep_text else None, hashlib.sha256(plain).hexdigest(), *[None] * 4))
                    for tile in cut.get(i, ()):
                        rows.append((key, *[None] * 4, *tile))
                        if len(rows) >= 1024:
                            yield batch_of(rows)
                            rows = []
                    key += 1
                if rows:
                    yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"{DOCUMENT}, {TILE}")


def _solve(tiled: DataFrame, min_words: int, repeats: int) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                row, low, start, boundaries, ids = (c[i].as_py() for c in batch.columns)
                step = max(min_words - 2 * low + 1, (repeats - 1) * low)
                out += [(row, *fragment) for fragment in fragments(low, start, boundaries, ids, step)]
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "period", "first", "end"])

    return tiled.mapInArrow(solve, "row long, period long, first long, end long")


def stitched(found: DataFrame) -> DataFrame:
    """Fragments of one document and period that touch or overlap, as one."""
    order = Window.partitionBy("row", "period").orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("_new", F.when(F.col("first") <= reached, 0).otherwise(1))
    parts = parts.withColumn("_run", F.sum("_new").over(order))
    return parts.groupBy("row", "period", "_run").agg(F.min("first").alias("start"), F.max("end").alias("end")).drop("_run")


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS, keep_text: bool = True) -> DataFrame:
    """All periodic runs of each document, and its text with the repeats taken out.

    ``docs`` needs doc_id and text. One row per row: doc_id, runs (an array of start, period and length
    in words, in this order, words numbered from 0), collapsed (the words joined by single spaces,
    without those that a run has after its first period) and collapsed_sha256. With ``keep_text=False``
    collapsed is NULL, and texts without runs are not stored on the way.

    NULL, empty and blank texts have no runs and collapse to the empty text. Repeated rows and rows without doc_id are
    kept, each with its runs. Other columns are ignored. An empty table gives an empty result.
    """
    if min_repeats < 3:
        raise ValueError("a run has at least three periods")
    spark = docs.sparkSession
    folder = fresh_dir(spark, "periodic_runs")
    _scan(docs, min_words, min_repeats, keep_text).write.parquet(f"{folder}/scanned")
    scanned = spark.read.parquet(f"{folder}/scanned")
    tiled = scanned.where("octave is not null").select("row", "octave", "at", "boundaries", "ids")
    tiled = tiled.repartition(1 + tiled.count() // TASK_TILES, "row", "octave", "at")
    length = F.col("end") - F.col("start") + F.col("period")
    runs = (stitched(_solve(tiled, min_words, min_repeats)).withColumn("length", length)
            .where(F.col("length") >= F.greatest(F.lit(min_words), min_repeats * F.col("period")))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_repeats(text, runs) for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([t.decode() if keep_text else None for t in texts], pa.string()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["doc_id", "runs", "collapsed", "collapsed_sha256"])

    none = F.expr("cast(array() as array<struct<start:long,period:long,length:long>>)")
    documents = scanned.where("octave is null")
    clean = documents.where("text is null").select("doc_id", none.alias("runs"), "collapsed", "collapsed_sha256")
    suspects = documents.where("text is not null").join(runs, "row", "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    schema = "doc_id long, runs array<struct<start:long,period:long,length:long>>, collapsed string, collapsed_sha256 string"
    return clean.union(suspects.mapInArrow(collapse, schema))


def most_repetitive(runs: str) -> Column:
    """The run with the most periods, the first of equals; NULL if there is none."""
    def order(x: Column, y: Column) -> Column:
        more = y["length"] * x["period"] - x["length"] * y["period"]
        place = F.when(more != 0, more).when(x["start"] != y["start"], x["start"] - y["start"]).otherwise(x["period"] - y["period"])
        return F.signum(place).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the most repetitive one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, keep_text=False).withColumn("_best", most_repetitive("runs"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
                        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), "collapsed_sha256")
