"""How many tokens each text has, without keeping the tokens.

Whole batches of texts are encoded in one call, and only lengths leave the function. A batch is
bounded by its bytes, not by its rows, so that a few long texts take no more memory than
many short ones. A text longer than a batch is first cut at safe boundaries: single spaces,
across which the vocabulary joins nothing. Its parts have as many tokens as the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.textbytes import read_documents

BATCH_BYTES = 1 << 18
CONTEXT_TOKENS = 4096
SPACE = "▁"   # stands for a space in the vocabulary
SAFE_CUT = re.compile(f"(?<=[^ {SPACE}]) (?=[^ {SPACE}])")


@lru_cache(maxsize=1)
def load_model(path: str):
    """The model, and whether texts may be cut at single spaces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return model, not any(SPACE in piece.lstrip(SPACE) for piece in pieces)


def safe_parts(text: str, size: int) -> list[str]:
    """Parts of at least ``size`` characters, the last aside, cut at single spaces, which are left out.

    The encoder puts a space before every text, and so gives each part the one it lost.
    """
    parts, start = [], 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def byte_batches(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows that hold about ``limit`` bytes together; a longer row is alone."""
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        before = ends[row] - sizes[row]
        end = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield row, end
        row = end


def token_lengths(texts: list[str], model, cuttable: bool, limit: int) -> list[int]:
    """Token counts of one batch of texts."""
    if cuttable and len(texts) == 1 and len(texts[0]) > limit:
        return [sum(len(model.encode(part)) for part in safe_parts(texts[0], limit))]
    return [len(ids) for ids in model.encode(texts, num_threads=1)]


def count_tokens(docs: DataFrame, model_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs``, which needs doc_id and text.

    Tokens are those of the sentencepiece model, without begin or end marks. Text that looks like
    such a mark is ordinary text. NULL and empty texts have 0 bytes and 0 tokens. Repeated rows and rows
    without doc_id are counted like others, other columns are ignored, and an empty table gives
    an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cuttable = load_model(model_path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            tokens: list[int] = []
            for start, end in byte_batches(sizes, batch_bytes):
                tokens += token_lengths(texts.slice(start, end - start).to_pylist(), model, cuttable, batch_bytes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context of the model to be trained."""
    counts = count_tokens(read_documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
