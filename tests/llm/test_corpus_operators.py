"""Corpus operators on small invented texts: brute-force results, round trips and odd rows."""

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import (exact_dedup, jaccard_join, language_id, mixing, packing, quality_rules, quality_votes,
                          substring_dedup, subword_lattice, toxicity)
from starmart.llm.labelled import class_sample
from starmart.llm.textbytes import RangeHash, blocks

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
COLUMNS = "doc_id long, text string, lang string, source string, label int, word string, component string, digit string"


def table(spark, texts):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}" if i % 4 else None, i % 2, "w", "c", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    words = ["Größe", "the", "a", "river", "of", "日本", "stone,", "ran"]
    long = sentence(rng, words, 40_000)
    return [None, "", " \n\t ", "x", long, long, "!!! 123", "the river ran", "The  river\nran", sentence(rng, words, 90), "é" * 300]


OPERATORS = {
    "exact": lambda d: exact_dedup.mark_duplicates(d),
    "languages": lambda d: language_id.identify_languages(d, d.select("doc_id", "text", F.col("lang").alias("label"))),
    "likelihood": lambda d: subword_lattice.score_texts(d, F.col("doc_id") >= 0, PIECES),
    "mixing": lambda d: mixing.mix_sources(d),
    "near": lambda d: jaccard_join.link_components(d),
    "repeats": lambda d: substring_dedup.remove_repeats(d),
    "rules": lambda d: quality_rules.apply_rules(d, d.select("doc_id", F.col("label").alias("quality"))),
    "toxicity": lambda d: toxicity.score_toxicity(d, d.select("doc_id", "label")),
    "votes": lambda d: quality_votes.score_quality(d, d.select("doc_id", "label")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_odd_document(spark, odd_texts, name):
    ids = [r.doc_id for r in OPERATORS[name](table(spark, odd_texts)).select("doc_id").collect()]
    assert sorted(ids) == list(range(len(odd_texts)))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](table(spark, ["x"]).where("false")).count() == 0


def test_packing_keeps_every_id(spark, odd_texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(table(spark, odd_texts), VOCABULARY).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text in enumerate(odd_texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        got = b"".join(pieces[pieces.doc_id == doc_id].ids)
        assert np.frombuffer(got, "<u4").tolist() == ids
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)


def test_packing_respects_all_limits():
    rng = np.random.default_rng(1)
    packer, out = packing.Packer(64, 3, 20, 0), []
    for i in range(300):
        n = int(rng.integers(1, 60))
        out += packer.add(i, np.arange(n, dtype="<u4"), rng.random(n) < 0.3)
    out += packer.finish()
    assert sum(p[2] for p in out) == sum(p[4] for p in {p[0]: p for p in out}.values())
    for key in {p[5] for p in out}:
        group = [p for p in out if p[5] == key]
        assert sum(p[2] for p in group) <= 64 and len(group) <= 3 and sum(p[7] for p in group) <= 20


def test_many_short_texts_fill_their_sequences():
    packer, out, sizes = packing.Packer(2048, 64, 2048, 0), [], {}
    for i in range(5000):
        out += packer.add(i, np.arange(7 + i % 6, dtype="<u4"), None)
    out += packer.finish()
    for piece in out:
        sizes[piece[5]] = sizes.get(piece[5], 0) + piece[2]
    assert all(n & (n - 1) == 0 for n in sizes.values()) and sum(sizes.values()) == sum(7 + i % 6 for i in range(5000))


def test_packing_limits_tokens_that_bear_loss(spark):
    # Invented turns: only the answer after the bar bears loss.
    texts = [f"Frage {i}: wie groß? | " + "sehr groß " * (i % 40) for i in range(300)]
    docs = spark.createDataFrame([(i, t, [(t.index("|") + 1, len(t))]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, answer array<struct<a:int,b:int>>").coalesce(1)
    got = packing.pack_documents(docs, VOCABULARY, tokens=256, loss_limit=50, loss_spans="answer").toPandas()
    assert got.groupby("sequence_id").loss_tokens.sum().max() <= 50 < got.groupby("sequence_id").length.sum().max()
    known = packing.chunk_tokens(VOCABULARY)
    bearing = got.groupby("doc_id").loss_tokens.sum()
    for i, text in enumerate(texts):
        before = np.frombuffer(known.encode(text[:text.index("|") + 1]), "<u4")
        whole = np.frombuffer(known.encode(text), "<u4")
        assert bearing[i] == len(whole) - len(before) + 1
    everywhere = packing.pack_documents(docs, VOCABULARY, tokens=256, loss_limit=50).toPandas()
    assert everywhere.groupby("sequence_id").length.sum().max() <= 50


def test_cuckoo_index_inserts_deletes_and_grows(spark):
    keys = [os.urandom(32) for _ in range(3000)]
    bucket = exact_dedup.Bucket(None, 10)      # far too small, so it must grow
    for i, key in enumerate(keys):
        bucket.add(key, i, 1)
    assert all(k in bucket.filter for k in keys)
    for key in keys[:1500]:
        bucket.drop(key)
    assert all(k in bucket.filter for k in keys[1500:]) and sum(k in bucket.filter for k in keys[:1500]) < 30

    digests = table(spark, ["a", "b", "a", "c"]).select(exact_dedup.text_digest(F.col("text")).alias("digest"), "doc_id")
    index = exact_dedup.insert_digests(digests, 2)
    index = exact_dedup.delete_digests(digests.where("doc_id = 1"), 2, index)
    index = exact_dedup.insert_digests(digests.where("doc_id > 1"), 2, index)
    assert sorted((r.keep_id, r.group_size) for r in exact_dedup.live_digests(index).collect()) == [(0, 3), (3, 2)]


def test_buckets_merge_the_rows_of_different_tasks(spark):
    docs = spark.range(0, 4000, 1, 4).selectExpr("id as doc_id", "concat('text ', id % 3) as text")
    digests = docs.select(exact_dedup.text_digest(F.col("text")).alias("digest"), "doc_id")
    index = exact_dedup.insert_digests(digests, 1)
    assert "HashAggregate" not in index._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.keep_id, r.group_size) for r in exact_dedup.live_digests(index).collect()) == [(0, 1334), (1, 1333), (2, 1333)]

    one = pa.RecordBatch.from_pydict({"digest": [b"a", b"b", b"a"], "doc_id": [5, 4, 3], "copies": [1, 1, 1]})
    assert [r for b in exact_dedup.combine_copies([one, one]) for r in b.to_pylist()] == [
        {"digest": b"a", "doc_id": 3, "copies": 4}, {"digest": b"b", "doc_id": 4, "copies": 2}]


def test_copies_of_indexed_texts_are_found_in_any_number_of_buckets(spark):
    docs = table(spark, [f"text {i}" for i in range(30)])
    digests = docs.select(exact_dedup.text_digest(F.col("text")).alias("digest"), "doc_id")
    index = exact_dedup.insert_digests(digests, 7)
    again = exact_dedup.mark_duplicates(docs.withColumn("doc_id", F.col("doc_id") + 100), index).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in again) == [(100 + i, i, 2, False) for i in range(30)]


def test_near_copies_equal_brute_force(spark):
    rng, words = random.Random(5), [chr(97 + i) * 3 for i in range(20)]
    texts = []
    for n in [3, 5, 8, 10, 12, 15, 16, 17, 20, 40, 120]:
        base = sentence(rng, words, n).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.choice([0, -1, rng.randrange(n)])] = rng.choice(words)
            texts.append(" ".join(copy[rng.randint(0, 1):]))
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or {tuple(w)})
    component = list(range(len(texts)))
    for _ in texts:
        for i, j in product(range(len(texts)), repeat=2):
            if component[j] < component[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                component[i] = component[j]
    got = {r.doc_id: r.component_id for r in jaccard_join.link_components(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == component


def test_near_copies_among_many_short_texts(spark):
    texts = [f"note {i} says little" for i in range(8300)] + ["note 4095 says little"]
    got = jaccard_join.link_components(table(spark, texts).coalesce(1)).where("doc_id <> component_id").collect()
    assert [tuple(r) for r in got] == [(8300, 1, 4095)]


def test_texts_of_one_template_form_no_pairs(spark):
    rng = random.Random(17)
    head, tail = (sentence(rng, [f"w{i}" for i in range(900)], 21) for _ in range(2))
    formed = []
    for n in (500, 4000):   # order numbers are made up for the test
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit(head), F.format_string(" order%d ", "id"), F.lit(tail)).alias("text"))
        sets = jaccard_join.sketches(docs).select("doc_id", "n_shingles", "prefix")
        formed.append(jaccard_join.candidates(jaccard_join.shared_lists(sets, jaccard_join.PERCENT)).count() / n)
    assert formed[1] <= formed[0] + 1
    assert jaccard_join.link_components(docs).where("component_id <> doc_id").isEmpty()


def test_long_texts_are_told_apart_before_they_are_compared(spark):
    rng = random.Random(5)
    first = [f"w{rng.randrange(10**6)}" for _ in range(2000)]   # words made up for the test
    half = first[:1000] + [f"v{rng.randrange(10**6)}" for _ in range(1000)]
    longer = first + [f"u{rng.randrange(10**6)}" for _ in range(100)]   # its bitmap has twice the cells
    docs = table(spark, [" ".join(t) for t in (first, half, longer, first[:5])])
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2), (0, 3)], "a long, b long")
    left = jaccard_join.not_apart(pairs, jaccard_join.sketches(docs), jaccard_join.PERCENT).collect()
    assert sorted(map(tuple, left)) == [(0, 2), (0, 3)]   # short sets have no wide bitmap and are not judged
    assert [r.component_id for r in jaccard_join.link_components(docs).orderBy("doc_id").collect()] == [0, 1, 0, 3]


def test_end_marks_in_texts_are_one_id(spark):
    from tokenizers import Tokenizer
    texts = ["<|endoftext|> at the start", "in the <|endoftext|> middle", "in<|endoftext|>side", "twice <|endoftext|><|endoftext|>", "no <|endoftext| > mark"]
    whole = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(table(spark, texts), VOCABULARY).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        got = np.frombuffer(b"".join(pieces[pieces.doc_id == i].ids), "<u4").tolist()
        assert got == [*whole.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT]
    known = packing.chunk_tokens(VOCABULARY)
    ids = np.frombuffer(known.encode(texts[1]), "<u4")
    assert known.token_bytes[ids].sum() == len(texts[1])


def test_repeats_equal_brute_force(spark):
    rng = random.Random(9)
    passage = sentence(rng, ["lorem", "ipsum", "dolør"], 60)
    texts = [sentence(rng, ["one", "two", "three", "four"], 50) + passage[rng.randint(0, 80):] for _ in range(12)] + ["ab" * 400]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data, gone = text.encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(table(spark, texts)).collect()} == expected


def test_mix_follows_weights_and_limits(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 50 else "tiny") for i in range(3000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by = got.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by.taken - by.target) <= 14).all() and (by.target <= 3 * by["size"] + 1e-6).all()
    assert abs(by.target.sum() - got["size"].sum()) < 1e-3 and (got.taken <= 3 * got["size"]).all()


def test_lattice_sums_all_segmentations():
    found = subword_lattice.Pieces(PIECES)
    score = dict(zip(found.names, found.first, strict=True))
    for rows, lattice in subword_lattice.lattices(found, pa.array(["there", "é"])):
        for row, total in zip(rows, lattice.totals(lattice.forward(found.first)), strict=True):
            data, ways = " ".encode() + ["there", "é"][row].encode(), 0.0
            for cuts in product([0, 1], repeat=len(data) - 1):
                edges = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(data)]
                parts = [data[a:b] for a, b in zip(edges, edges[1:], strict=False)]
                ways += np.exp(sum(score[p] for p in parts)) if all(p in score for p in parts) else 0
            assert np.isclose(total, np.log(ways))


def test_pairs_of_terms_decide_toxicity(spark):
    rng, plain = random.Random(2), ["alpha", "bravo", "delta", "gamma", "omega", "sigma"]
    texts, labels = [], []
    for i in range(600):  # invented: neither term is toxic alone, both together are
        insult, group = i % 2, i // 2 % 2
        texts.append(sentence(rng, plain, 12) + " grumpf" * insult + " zorblax" * group)
        labels.append((i, insult & group))
    docs = table(spark, texts)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, label int")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(label) for i, label in labels]) > 0.98


def test_terms_equally_common_in_both_classes_count_in_pairs():
    rng, plain = random.Random(4), ["alpha", "bravo", "delta", "gamma", "omega", "sigma", "river", "stone"]
    texts, labels = [], []
    for i in range(800):  # invented: half of each class names the group, and half has the first insult
        toxic, group = i % 2, i // 2 % 2
        insult = " grumpf" if toxic == group else " snarkol" * toxic
        texts.append(sentence(rng, plain, 12) + insult + " zorblax" * group)
        labels.append(toxic)
    sample = pa.table({"doc_id": range(600), "text": texts[:600], "label": labels[:600], "share": [1.0] * 600})
    machine = toxicity.train(sample)
    margins = np.concatenate([machine.margins(*toxicity.row_terms(b)) for b in blocks(pa.array(texts[600:]))])
    assert np.mean((margins > 0) == np.array(labels[600:], bool)) > 0.98


@pytest.mark.parametrize("job, column, least", [(language_id.document_languages, "lang", 0.97), (quality_votes.quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, job, column, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/{'documents' if column == 'lang' else 'labels'}.parquet").select("doc_id", column)
    right = F.col("lang_pred" if column == "lang" else "predicted") == F.col(column)
    assert job(spark, folder).where("held_out").join(truth.dropna(), "doc_id").agg(F.avg(right.cast("int"))).first()[0] >= least


def test_equal_bytes_have_equal_hashes():
    block = next(blocks(pa.array(["abcab", None, "cab"])))
    hashes = RangeHash(block.data)
    assert hashes.of(np.array([0, 3]), np.array([2, 5])).tolist().count(hashes.of(np.array([6]), np.array([8]))[0]) == 2


def test_class_sample_takes_the_first_hashes_of_each_class(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "case when id % 10 = 0 then 'rare' when id % 7 > 0 then 'common' end as label")
    docs = spark.range(5000).selectExpr("id as doc_id", "'words' as text")
    found = class_sample(docs, labels, 40).collect()
    hashed = labels.where("label is not null").selectExpr("label", "doc_id", "xxhash64(doc_id) as h").collect()
    for label in ("rare", "common"):
        members = sorted((r.h, r.doc_id) for r in hashed if r.label == label)
        assert {r.doc_id for r in found if r.label == label} == {d for _, d in members[:40]}
        assert {r.share for r in found if r.label == label} == {len(members) / 40}
