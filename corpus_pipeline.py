"""A training corpus from raw documents: from language filter to packed sequences.

Each stage works on all documents that the stage before it kept. Its result is stored and
read again before the next stage starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from starmart.llm.textbytes import read_documents
from starmart.sources.workspace import fresh_dir


MIN_LANGUAGE_SCORE = 0.3   # below this no language stands out


def id_from_digest(digest: Column) -> Column:
    """A document id above 2**62, so that ids which came with the documents are smaller."""
    return F.lit(1 << 62) + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go.

    If no document outside the held-out fold has a language, none can be learnt, and all texts with
    letters stay. A document without doc_id gets an id made from its text.
    """
    own_id = F.coalesce(F.col("doc_id").cast("long"), id_from_digest(exact_dedup.text_digest(F.col("text"))))
    clear = language_id.clear_language(language_id.known_languages(docs), MIN_LANGUAGE_SCORE)
    return docs.where(clear("text")).withColumn("doc_id", own_id)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each text, that of the smallest doc_id, however often it was delivered.

    Later stages tell documents apart by doc_id. So if several texts share one, the first by digest
    keeps it and the others get an id made from their text. NULL counts as the empty text.
    """
    keyed = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("_digest"), F.struct("*").alias("_row"))
    index = exact_dedup.insert_digests(keyed.select("doc_id", F.col("_digest").alias("digest")), exact_dedup.bucket_count(docs.count()))
    kept = exact_dedup.live_digests(index).select(F.col("keep_id").alias("doc_id"), F.col("digest").alias("_digest"))
    kept = kept.withColumn("_first", F.min("_digest").over(Window.partitionBy("doc_id")))
    own_id = F.when(F.col("_digest") == F.col("_first"), F.col("doc_id")).otherwise(id_from_digest(F.col("_digest")))
    # Repeated rows are combined where they are read, before any join.
    rows = keyed.dropDuplicates(["doc_id", "_digest"]).join(kept, ["doc_id", "_digest"])
    return rows.select(F.col("_row").withField("doc_id", own_id).alias("_row")).select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more.

    The smallest doc_id of a group stays. Texts without words are near copies of nothing and all stay.
    """
    groups = jaccard_join.link_components(docs, size=5, percent=80, counted=4 << 20)  # workers hold other stages' models too
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, repeats included.

    Documents without a source are a source of their own. Those without words weigh nothing and are taken once.
    """
    mix = mixing.mix_sources(docs).where("repeats > 0").select(F.col("doc_id").alias("_id"), "repeats")
    rows = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_row")).join(mix, "_id")
    return rows.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))).select("_row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids; a document that comes several times is packed each time."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences.

    Any column but doc_id and text may be NULL, and columns of any other name pass through. No documents
    give no sequences.
    """
    docs = read_documents(spark, sf_dir)
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
