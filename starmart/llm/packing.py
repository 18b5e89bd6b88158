"""Packing token sequences under several limits at once.

A training sequence has room for a number of tokens, of segments and of tokens that bear
loss. Examples are placed by the dot-product heuristic of vector bin packing: of the waiting
examples that fit, the one whose needs point most along the room that is left goes in. If
none fits whole, one that may be cut fills the sequence. A sequence that another limit or the end
of the examples keeps short is cut at powers of two, so that every sequence is full at its own length.

Each task packs what it reads, holding a bounded number of waiting examples.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.textbytes import read_documents, release_memory

SEQUENCE_TOKENS = 2048
MAX_SEGMENTS = 64       # documents or parts of documents in one sequence
END_OF_TEXT = 1
WAITING = 1024          # examples a task holds while it looks for the best fit
CACHED_CHUNKS = 100_000
END_MARK = "<|endoftext|>"   # one id of its own wherever it stands in a text
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
                "loss_tokens long")


class ChunkTokens(dict):
    """Token ids, as little-endian 32-bit integers, of text chunks that begin at a space.

    The vocabulary never joins a word to the space after it, so a text may be cut before any
    single space between two words. Most chunks repeat and are looked up.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        self.path = vocabulary
        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        vocab = content["model"]["vocab"]
        letters = {c: b for b, c in byte_letters().items()}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if all(c in letters for c in piece)}
        marks = {mark["content"].encode(): mark["id"] for mark in content["added_tokens"]}
        self.token_bytes = np.zeros(max([*vocab.values(), *marks.values()]) + 1, np.int64)
        for piece, i in [*ranks.items(), *marks.items()]:
            self.token_bytes[i] = len(piece)
        self.fast = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self):
        """Loaded only where a text needs it, since it takes more memory than the rest."""
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.path)

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() or max(chunk) < "ɐ":
            ids = self.fast.encode_ordinary(chunk)
        else:  # scripts whose letters the two libraries might class differently
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(self) < CACHED_CHUNKS and len(chunk) < 64:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if END_MARK in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = text.split(" ")
        if "" in parts or any(p[0].isspace() or p[-1].isspace() for p in parts):
            parts = _rejoin(parts)
        return b"".join(map(self.__getitem__, [parts[0], *[" " + p for p in parts[1:]]]))


def loss_flags(text: str, spans: list[dict], ids: np.ndarray, token_bytes: np.ndarray) -> np.ndarray:
    """Which ids of a document bear loss: those with a character in a span, and the end id after a span that reaches the end."""
    ends = np.cumsum(token_bytes[ids[:-1]])
    starts = np.concatenate(([0], ends[:-1]))[:len(ends)]
    flags = np.zeros(len(ids), bool)
    for start, end in (span.values() for span in spans):
        if start < end:
            first, last = len(text[:start].encode()), len(text[:end].encode())
            flags[np.searchsorted(ends, first, "right"):np.searchsorted(starts, last, "left")] = True
            flags[-1] |= end >= len(text)
    return flags


def _rejoin(parts: list[str]) -> list[str]:
    """Undo the cuts at spaces that lie next to other white space or at an end of the text."""
    out = [parts[0]]
    for part in parts[1:]:
        before = out[-1]
        if before and part and not before[-1].isspace() and not part[0].isspace():
            out.append(part)
        else:
            out[-1] = before + " " + part
    return out


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def chunk_tokens(vocabulary: str) -> ChunkTokens:
    return ChunkTokens(vocabulary)


class Packer:
    """Places examples into sequences and yields finished pieces."""

    def __init__(self, tokens: int, segments: int, loss: int, first_sequence: int):
        self.limits = np.array([tokens, segments, loss], np.float64)
        self.sequence = first_sequence
        self.size = np.zeros((WAITING, 3))
        self.items: list = [None] * WAITING     # (doc_id, start, ids, loss flags or None, doc_tokens)
        self.free = list(range(WAITING))

    def add(self, doc_id: int, ids: np.ndarray, loss: np.ndarray | None) -> Iterator[tuple]:
        """Queue one document; full sequences come out as the queue fills up."""
        whole, start = int(self.limits[0]), 0
        total = len(ids)
        while total - start >= whole and (whole if loss is None else loss[start:start + whole].sum()) <= self.limits[2]:
            yield from self._emit([(doc_id, start, ids[start:start + whole], None if loss is None else loss[start:start + whole], total)])
            start += whole
        if start < total:
            while not self.free:  # a long example may be cut and wait again
                yield from self._close(self._choose())
            self._wait((doc_id, start, ids[start:], None if loss is None else loss[start:], total))

    def _wait(self, item: tuple) -> None:
        slot = self.free.pop()
        self.items[slot] = item
        self.size[slot] = len(item[2]), 1, len(item[2]) if item[3] is None else item[3].sum()

    def _take(self, slot: int) -> tuple:
        item, self.items[slot] = self.items[slot], None
        self.size[slot] = 0
        self.free.append(slot)
        return item

    def _choose(self) -> list[tuple]:
        """The examples of the next sequence."""
        room, chosen = self.limits.copy(), []
        while room[0] >= 1 and room[1] >= 1:
            waits = self.size[:, 1] > 0
            if not waits.any():
                break
            match = (self.size / self.limits) @ (room / self.limits)
            fits = waits & (self.size <= room).all(axis=1)
            slot = int(np.argmax(np.where(fits if fits.any() else waits, match, -1)))
            need = self.size[slot].copy()
            item = self._take(slot)
            if not fits.any():
                item, rest = self._cut(item, room)
                if rest:
                    self._wait(rest)
                if item is None:
                    break
                need = np.array([len(item[2]), 1, len(item[2]) if item[3] is None else item[3].sum()])
            chosen.append(item)
            room -= need
        return chosen

    @staticmethod
    def _cut(item: tuple, room: np.ndarray) -> tuple:
        doc_id, start, ids, loss, total = item
        at = int(min(room[0], len(ids)))
        if loss is None:
            at = int(min(at, room[2]))
        else:
            at = min(at, int(np.searchsorted(np.cumsum(loss), room[2], "right")))
        if at == 0:
            return None, item
        rest = (doc_id, start + at, ids[at:], None if loss is None else loss[at:], total)
        return (doc_id, start, ids[:at], None if loss is None else loss[:at], total), rest if at < len(ids) else None

    def _emit(self, items: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, loss, total in items:
            yield (doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset,
                   len(ids) if loss is None else int(loss.sum()))
            offset += len(ids)
        self.sequence += bool(items)

    def _close(self, items: list[tuple]) -> Iterator[tuple]:
        """Emit the examples of one sequence; if it stays short, it is cut at powers of two."""
        filled = sum(len(i[2]) for i in items)
        for size in [int(self.limits[0])] if filled == self.limits[0] else binary_parts(filled):
            part, room = [], size
            while room:
                taken, rest = self._cut(items.pop(0), np.array([room, 1, np.inf]))
                part.append(taken)
                room -= len(taken[2])
                if rest:
                    items.insert(0, rest)
            yield from self._emit(part)

    def finish(self) -> Iterator[tuple]:
        """Pack what waits."""
        while len(self.free) < WAITING:
            items = self._choose()
            if not items:
                raise ValueError("the limits leave no room for any token")
            yield from self._close(items)


def binary_parts(n: int) -> list[int]:
    """The powers of two that add up to n, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack_documents(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS,
                   segments: int = MAX_SEGMENTS, end_id: int = END_OF_TEXT, loss_limit: int | None = None,
                   loss_spans: str | None = None) -> DataFrame:
    """Token sequences of at most ``tokens`` ids made of the given documents.

    ``docs`` needs doc_id and text. Each document is its token ids and then ``end_id``; NULL
    and empty texts are that id alone. One row per piece: where it lies in its document
    (start, length), its ids (little-endian 32-bit), and where it lies in its sequence.
    Every id of every row is in exactly one piece, repeated rows included. An empty table
    gives an empty result.

    A sequence has at most ``loss_limit`` ids that bear loss, if that is given. ``loss_spans`` names a
    column with the parts of each text that bear loss, an array of (start, end) in characters from 0,
    end excluded. Without it, or where it is NULL, all ids bear loss.
    """
    if loss_limit is not None and loss_limit < 1:
        raise ValueError("a sequence needs room for a token that bears loss")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_tokens(vocabulary)
        encode = known.encode
        packer = Packer(tokens, segments, loss_limit or tokens, TaskContext.get().partitionId() << 40)
        out: list[tuple] = []
        for batch in batches:
            spans = batch.column(2) if loss_spans else repeat(None, batch.num_rows)
            for doc_id, text, bearing in zip(batch.column(0).to_pylist(), batch.column(1), spans, strict=True):
                text, bearing = text.as_py(), None if bearing is None else bearing.as_py()
                ids = np.frombuffer((encode(text) if text else b"") + end, "<u4")
                loss = None if bearing is None else loss_flags(text or "", bearing, ids, known.token_bytes)
                out.extend(packer.add(doc_id, ids, loss))
                if len(out) >= 2048:
                    yield piece_batch(out)
                    out = []
        for piece in packer.finish():
            out.append(piece)
            if len(out) >= 2048:
                yield piece_batch(out)
                out = []
        yield piece_batch(out)
        known.clear()
        release_memory()

    spans = [F.col(loss_spans).cast("array<struct<start:long,end:long>>")] if loss_spans else []
    return docs.select(F.col("doc_id").cast("long"), "text", *spans).mapInArrow(pack, PIECE_SCHEMA)


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 8
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(columns, names, strict=True)], names)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(read_documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
