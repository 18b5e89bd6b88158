"""The corpus pipeline and its stages on small invented documents."""

import numpy as np
import pyarrow as pa

import corpus_pipeline as pipeline
from starmart.llm.textbytes import blocks

COLUMNS = "doc_id long, text string, lang string, source string"


def test_rows_delivered_several_times_stay_once(spark):
    words = [f"note {i} tells of river number {i * i} and its {i + 7} old stone bridges" for i in range(40)]
    rows = [(i, text, "en", "ab"[i % 2]) for i, text in enumerate(words)]
    rows += [rows[3]] * 9 + [(90, words[5], "en", "a")] * 2 + [(7, "another text under a doc_id that is taken", "en", "b")] * 2
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    once = pipeline.drop_copies(spark, docs, "").checkpoint()
    found = once.collect()
    assert sorted(r.text for r in found) == sorted({r[1] for r in rows})
    assert len({r.doc_id for r in found}) == len(found) and {r.doc_id for r in found} >= set(range(40))

    mixed = pipeline.mix_by_source(spark, once, "").groupBy("text").count().collect()
    assert max(r["count"] for r in mixed) <= 3


def test_documents_without_language_or_id_stay(spark):
    texts = ["the river ran past old stones", "日本の川", "123 !!", None, "", "Größe"]
    raw = spark.createDataFrame([(None if i % 2 else i, t, None, "a") for i, t in enumerate(texts)], COLUMNS)
    found = pipeline.keep_known_languages(spark, raw, "").collect()
    assert {r.text for r in found} == {texts[0], texts[1], texts[5]}
    assert all(r.doc_id is not None for r in found) and len({r.doc_id for r in found}) == 3

    known = spark.createDataFrame([(i, f"the river ran past {i} stones", "en", "a") for i in range(30)], COLUMNS)
    found = pipeline.keep_known_languages(spark, known.union(raw.where("doc_id is null")), "").collect()
    assert texts[1] in {r.text for r in found} and len(found) == 32


WORDS = "river stone bridge valley winter market harbour letter garden engine window captain copper meadow".split()


def story(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)} {rng.integers(1000)}" for _ in range(n))


def stored(spark, tmp_path, rows, columns):
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_run_keeps_each_clean_text(spark, tmp_path):
    """All are of one source, so the mix takes each; columns bear names that the stages could want for themselves."""
    texts = {i: story(i) for i in range(40)}
    near = texts[3].replace(texts[3].split()[60], "changed", 1)
    odd = [(100, None), (101, ""), (102, "123 !!"), (103, texts[5]), (104, near), (105, texts[6]), (105, texts[6])]
    rows = [(i, t, "en", None, 4, "d", 1, "r") for i, t in [*texts.items(), *odd]]
    source = stored(spark, tmp_path, rows, "doc_id long, text string, lang string, source string, repeats int, _digest string, _id int, _row string")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, spark.read.parquet(f"{source}/documents.parquet"), source)
        assert kept.columns == ["doc_id", "text", "lang", "source", "repeats", "_digest", "_id", "_row"], name
        assert {tuple(r)[4:] for r in kept.collect()} == {(4, "d", 1, "r")}, name
    pieces = pipeline.run(spark, source).toPandas()
    assert set(pieces.doc_id) == set(texts)
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_run_on_an_empty_table(spark, tmp_path):
    source = stored(spark, tmp_path, [], "doc_id long, text string, lang string, source string")
    assert pipeline.run(spark, source).count() == 0


def test_texts_of_a_batch_are_not_copied():
    texts = pa.array(["one text", "", "another"], pa.large_string())
    block = next(blocks(texts))
    assert block.data.ctypes.data == texts.buffers()[2].address
    assert next(blocks(pa.array(["a", None, "b"]))).data.tobytes() == b"ab"
