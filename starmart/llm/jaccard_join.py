"""Exact similarity join of word shingle sets: size-aware, heavy and light.

Small (light) sets list all their subsets of the size that a partner of each size must share;
two sets with a common subset are similar, and nothing is left to verify. Large (heavy) sets
would have too many subsets. They go into inverted lists under the first few of their
shingles in a global order, and sets that meet in a list are verified on their texts. The
boundary between the two is where listing subsets starts to cost more than reading lists.

Documents with equal sets are one set throughout. A list of near copies is not expanded into
pairs: its members are first compared with the most typical one, and pairs are only formed
between members that are then still in different components. The later a shingle comes in a set, the
smaller its partners in that list must be. So texts from one template that are not quite similar share
lists, but form no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.textbytes import SMALL_BLOCK, Block, RangeHash, blocks, mix, read_documents, release_memory, window_hashes, words
from starmart.operators.components import connected_components
from starmart.sources.workspace import fresh_dir

SHINGLE_WORDS = 4
PERCENT = 85              # links need 100 * intersection >= PERCENT * union
LIST_COST = 8             # cost of one entry in an inverted list, in listed subsets
COMMON_SHINGLES = 200_000  # shingles known as common, at most; they only set the order
COMMON_BYTES = 16 << 20   # text over which a task counts shingles before it reports them
LOCAL_COPIES = 4          # documents there that make a shingle common

PARITY_LONGS = 8          # 64-bit words of each set's parity bitmap
RESIDUES = 1 << 18        # bound on the rows broadcast to leave out texts without a candidate

HASH_BITS, LENGTH_BITS = 44, 7
COMMON = np.uint64(1 << (HASH_BITS + LENGTH_BITS))
ROW_SHIFT = np.uint64(HASH_BITS + LENGTH_BITS + 1)
VALUE = np.uint64((1 << (HASH_BITS + LENGTH_BITS + 1)) - 1)


def needed_overlap(n: int, m: int, percent: int = PERCENT) -> int:
    """Shingles that sets of n and m must share to link."""
    return -(-percent * (n + m) // (100 + percent))


def subset_partners(n: int, largest: int, percent: int = PERCENT) -> list[tuple[int, int]]:
    """(size of partner, shared shingles) for each size up to ``largest`` that can link to n."""
    sizes = range(-(-percent * n // 100), min(largest, 100 * n // percent) + 1)
    return [(m, needed_overlap(n, m, percent)) for m in sizes if needed_overlap(n, m, percent) <= min(n, m)]


def prefix_length(n, percent: int = PERCENT):
    """Leading shingles of a set of n of which any partner must have one."""
    return n + (-percent * n // 100) + 1


def reach(percent: int = PERCENT) -> str:
    """The largest set to which a set of n can link if the first shingle they share is at ``place``.

    They share n - place shingles at most. A set that reaches its own size can be the smaller of a pair.
    """
    return f"(n - place) * {100 + percent} div {percent} - n"


def light_boundary(percent: int = PERCENT) -> int:
    """Largest set size for which listing subsets costs no more than inverted lists."""
    n = 1
    while sum(comb(n + 1, c) for _, c in subset_partners(n + 1, n + 1, percent)) <= LIST_COST * prefix_length(n + 1, percent):
        n += 1
    return n


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, and where each row's begin.

    A shingle is a 51-bit value: its length, longest first, then a hash. Values carry their row
    above these bits, so one sort brings them into order. A row with fewer words than ``size``
    has its whole sequence as its one shingle.
    """
    found = words(block)
    value = RangeHash(block.data, lower=True).of(found.start, found.end)
    counts = found.counts
    runs = window_hashes(value, size)
    at = np.flatnonzero(found.row[:len(runs)] == found.row[size - 1:]) if len(runs) else np.zeros(0, np.int64)
    length = np.concatenate(([0], np.cumsum(found.end - found.start)))
    hashes, lengths, rows = runs[at], length[at + size] - length[at], found.row[at]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            first = found.first[short]
            whole = np.full(len(short), n, np.uint64)
            for i in range(n):
                whole = mix(whole + value[first + i]) + np.uint64(i + 1)
            hashes = np.concatenate((hashes, whole))
            lengths = np.concatenate((lengths, length[first + n] - length[first]))
            rows = np.concatenate((rows, short))
    rank = (127 - np.minimum(lengths, 127)).astype(np.uint64) << np.uint64(HASH_BITS)
    keys = (rows.astype(np.uint64) << ROW_SHIFT) | rank | (hashes >> np.uint64(64 - HASH_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return keys, row_edges(keys, block.rows)


def row_edges(keys: np.ndarray, rows: int) -> np.ndarray:
    """Where the sorted keys of each row begin, and the end of the last row."""
    return np.append(np.searchsorted(keys, np.arange(rows, dtype=np.uint64) << ROW_SHIFT), len(keys))


def common_shingles(docs: DataFrame, size: int = SHINGLE_WORDS, counted: int = COMMON_BYTES) -> np.ndarray:
    """Shingles that many documents share, such as those of a licence or a page footer.

    Their lists would be long, so the global order puts them last. The result of the join does
    not depend on them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0

        def report() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
            starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
            copies = np.diff(np.append(starts, len(values)))
            often = copies >= LOCAL_COPIES
            return pa.RecordBatch.from_arrays([pa.array(values[starts[often]].astype(np.int64)), pa.array(copies[often])],
                                              ["shingle", "copies"])

        for batch in batches:
            for block in blocks(batch.column(0), SMALL_BLOCK):
                held.append(shingle_sets(block, size)[0] & VALUE)
                held_bytes += len(block.data)
                if held_bytes >= counted:
                    yield report()
                    held, held_bytes = [], 0
        yield report()
        release_memory()

    counts = docs.select("text").mapInArrow(count, "shingle long, copies long")
    top = (counts.groupBy("shingle").agg(F.sum("copies").alias("copies"))
           .orderBy(F.desc("copies"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow())
    return np.sort(top.column(0).to_numpy().astype(np.uint64))


SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>, subsets array<long>, parity array<long>, wide array<long>"


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, counted: int = COMMON_BYTES) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, and the keys under which it is listed."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size, counted))
    light = light_boundary(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), SMALL_BLOCK):
                keys, first = shingle_sets(block, size)
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, *listing(keys, first, common.value, light, percent)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "prefix", "subsets", "parity", "wide"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH_SCHEMA)


def listing(keys: np.ndarray, first: np.ndarray, common: np.ndarray, light: int, percent: int) -> list[pa.Array]:
    counts = np.diff(first)
    value = keys & VALUE
    sums = []
    for salt in (1, 2):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(value * np.uint64(2) + np.uint64(salt << 60)))))
        sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    if len(common) and len(keys):
        at = np.minimum(np.searchsorted(common, value), len(common) - 1)
        ordered = np.where(common[at] == value, keys | COMMON, keys)
        ordered.sort()
    else:
        ordered = keys
    ordered = (ordered & VALUE & ~COMMON).view(np.int64)
    listed = np.where(100 * counts >= percent * (light + 1), prefix_length(counts, percent), 0)
    listed = np.where(counts > 0, listed, 0)
    ends = np.concatenate(([0], np.cumsum(listed)))
    take = np.arange(ends[-1]) - np.repeat(ends[:-1] - first[:-1], listed)
    subsets = [subset_keys(value[first[r]:first[r + 1]], light, percent) if 0 < counts[r] <= light else [] for r in range(len(counts))]
    return [pa.array(counts.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ordered[take])),
            pa.array(subsets, pa.list_(pa.int64())), parity_bitmaps(value, counts), wide_bitmaps(value, counts)]


def parity_bitmaps(value: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its shingles falls into each of some cells.

    Where two bitmaps differ, at least one shingle is in one set only, so the number of such
    bits never exceeds the number of shingles that the sets do not share.
    """
    cells = 64 * PARITY_LONGS
    cell = np.repeat(np.arange(len(counts)) * cells, counts) + (mix(value) % np.uint64(cells)).astype(np.int64)
    odd = (np.bincount(cell, minlength=len(counts) * cells) & 1).astype(bool)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * PARITY_LONGS),
                                    pa.array(np.packbits(odd, bitorder="little").view(np.int64)))


def wide_bitmaps(value: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Parity bitmaps as wide as the sets are large; empty for sets that :func:`parity_bitmaps` tells apart.

    The number of cells is a power of two, so the halves of a bitmap, combined by exclusive or, are the narrower one.
    """
    cells = np.where(counts > 64 * PARITY_LONGS, 1 << np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64), 0)
    first = np.concatenate(([0], np.cumsum(cells)))
    large = np.repeat(cells > 0, counts)
    within = mix(value[large]) & (np.repeat(cells, counts)[large] - 1).astype(np.uint64)
    odd = np.bincount(np.repeat(first[:-1], counts)[large] + within.astype(np.int64), minlength=first[-1]) & 1
    return pa.ListArray.from_arrays(pa.array((first // 64).astype(np.int32)),
                                    pa.array(np.packbits(odd.astype(bool), bitorder="little").view(np.int64)))


def not_apart(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that wide bitmaps of ``sets`` allow to link; never leaves out a pair that does.

    Long texts of one kind share lists without being similar. This drops them before their texts are moved.
    """
    wide = sets.where("size(wide) > 0")
    sides = [wide.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("wide").alias(f"wide_{x}")) for x in "ab"]
    half = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (p, q) -> p ^ q)"
    one, two = (f"if(size(wide_{x}) > size(wide_{y}), {half.format(f'wide_{x}')}, wide_{x})" for x, y in ("ab", "ba"))
    differ = f"aggregate(zip_with({one}, {two}, (p, q) -> bit_count(p ^ q)), 0, (total, bits) -> total + bits)"
    apart = f"n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent})"
    return (pairs.join(sides[0], "a", "left").join(sides[1], "b", "left")
            .where(f"coalesce({differ} <= {apart}, true)").select("a", "b"))


def may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes, places in a shared list and parity bitmaps allow a link; never wrongly false."""
    apart = f"({x}.n + {y}.n - 2 * ceil({percent} * ({x}.n + {y}.n) / {100 + percent}))"
    differ = " + ".join(f"bit_count({x}.parity[{i}] ^ {y}.parity[{i}])" for i in range(PARITY_LONGS))
    return F.expr(f"100 * least({x}.n, {y}.n) >= {percent} * greatest({x}.n, {y}.n) "
                  f"and {x}.place + {y}.place <= {apart} and {differ} <= {apart}")


def subset_keys(values: np.ndarray, light: int, percent: int) -> list[int]:
    """A key for each subset by which a light set can link to another light set.

    Odd keys are for partners of another size; two sets of one size may share one without a link.
    """
    n, out = len(values), []
    for m, shared in subset_partners(n, light, percent):
        sizes = np.uint64((min(n, m) << 32) | (max(n, m) << 16) | shared)
        chosen = np.array(list(combinations(range(n), shared)))
        key = mix(mix(values)[chosen].sum(axis=1, dtype=np.uint64) + mix(np.array([sizes])))
        out.append(key & ~np.uint64(1) | np.uint64(n != m))
    return np.concatenate(out).view(np.int64).tolist() if out else []


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    residue = F.pmod(F.xxhash64("_id"), F.lit(RESIDUES))
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("_id")).select(residue.alias("_residue")).distinct())
    texts = (docs.select(F.col("doc_id").cast("long").alias("_id"), "text").withColumn("_residue", residue)
             .join(F.broadcast(wanted), "_residue", "left_semi").drop("_residue"))
    both = (pairs.join(texts.withColumnsRenamed({"_id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"_id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), SMALL_BLOCK):
                part = batch.slice(block.first, block.rows)
                keep = np.array(similar(part.column(2), part.column(3), size, percent))
                yield pa.RecordBatch.from_arrays([part.column(i).filter(pa.array(keep)) for i in (0, 1)], ["a", "b"])
            release_memory()

    return both.mapInArrow(compare, "a long, b long")


def similar(one: pa.Array, two: pa.Array, size: int, percent: int) -> np.ndarray:
    sets = []
    for texts in (one, two):
        parts = [(shingle_sets(b, size), b) for b in blocks(texts, SMALL_BLOCK)]
        keys = np.concatenate([k + (np.uint64(b.first) << ROW_SHIFT) for (k, _), b in parts])
        sets.append(keys)
    n = len(one)
    both = np.sort(np.concatenate(sets))
    shared = both[1:][both[1:] == both[:-1]]
    shared = np.diff(row_edges(shared, n))
    total = np.diff(row_edges(both, n))
    return 100 * shared >= percent * (total - shared)


def shared_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists of sets (doc_id, n_shingles, prefix) that have more than one member."""
    lists = sets.select("doc_id", F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    lists = lists.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("members > 1").drop("members")
    return lists.withColumn("reach", F.expr(reach(percent)))


def candidates(lists: DataFrame) -> DataFrame:
    """Pairs of entries x and y of one list that can link if its shingle is the first that they share.

    Only sets that reach their own size can be the smaller one, so most lists of common shingles have none.
    """
    return lists.alias("x").join(lists.where("reach >= n").alias("y"), "shingle").where(
        F.expr("x.doc_id <> y.doc_id and x.reach >= y.n and y.reach >= x.n"))


def stored_rows(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def link_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, counted: int = COMMON_BYTES) -> DataFrame:
    """The component of each document in the graph of all similar pairs.

    ``docs`` needs doc_id (unique) and text. One row per document: doc_id, n_shingles,
    component_id (the smallest doc_id that links reach). NULL, empty and blank texts have no
    shingles and stay alone. An empty table gives an empty result.

    ``counted`` is the text in bytes over which a task counts common shingles. Less takes less memory, but
    more pairs are compared; the result is the same.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "jaccard")
    sketches(docs, size, percent, counted).write.parquet(f"{folder}/sketches")
    stored = spark.read.parquet(f"{folder}/sketches")
    sets = (stored.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min_by(F.struct("doc_id", "n_shingles", "prefix"), "doc_id").alias("s"))
            .select("s.doc_id", "s.n_shingles", "s.prefix"))
    lists = shared_lists(sets, percent)
    lists.write.parquet(f"{folder}/shared")
    lists = spark.read.parquet(f"{folder}/shared")
    # The most typical member of a list has the largest part of its own lists in common with others.
    typical = lists.groupBy("doc_id").agg((F.count(F.lit(1)) / F.first("n")).alias("typical"))
    lists.join(typical, "doc_id").join(stored.select("doc_id", "parity"), "doc_id").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    keys = stored.where(F.size("subsets") > 0).select("doc_id", "n_shingles", F.explode("subsets").alias("key"))
    # All sets of one size link to all of the other, so joining them to the first keeps the component.
    linked = (keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
              .where("key % 2 = 0 or low < high").select("key", "a"))
    light = keys.join(linked, "key").where("a <> doc_id").select("a", F.col("doc_id").alias("b"))

    centre = F.max_by(F.struct("doc_id", "n", "place", "parity"), F.struct("typical", "doc_id")).alias("c")
    stars = lists.alias("x").join(lists.groupBy("shingle").agg(centre), "shingle").where(
        (F.col("c.doc_id") != F.col("x.doc_id")) & may_link("c", "x", percent))
    (stars.select(F.least("c.doc_id", "x.doc_id").alias("a"), F.greatest("c.doc_id", "x.doc_id").alias("b")).distinct()
     .write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    near = stored_rows(not_apart(pairs, stored, percent), f"{folder}/near_pairs")
    verified(near, docs, size, percent).union(light.distinct()).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    found = connected_components(links)
    placed = lists.join(found, lists.doc_id == found.node, "left").select(
        "shingle", "doc_id", "n", "place", "reach", "parity", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_lists = placed.join(split.select("shingle"), "shingle", "left_semi")
    rest = (candidates(open_lists).where(F.expr("x.component <> y.component") & may_link("x", "y", percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
            .distinct().join(pairs, ["a", "b"], "left_anti"))
    more_pairs = stored_rows(not_apart(rest, stored, percent), f"{folder}/more_pairs")
    verified(more_pairs, docs, size, percent).write.parquet(f"{folder}/more_links")
    more = spark.read.parquet(f"{folder}/more_links")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    firsts = (stored.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
              .join(found, F.col("first") == F.col("node"), "left")
              .select("set_a", "set_b", F.coalesce("component", "first").alias("component_id")))
    return (stored.join(firsts, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by similar four-word shingle sets."""
    return link_components(read_documents(spark, source_dir))
