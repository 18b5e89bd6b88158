"""Token counts against the encoder's own, whole text by whole text."""

import os
import random

import sentencepiece

from starmart.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_those_of_whole_texts(spark):
    rng = random.Random(5)
    words = ["river", "Größe", "日本語", "a", "  ", "\n", "▁x", " ▁", "<s>", "</s>", "<unk>", "<0x0A>", "é́", "x" * 70, "\t", "", "ﬁn", "🙂"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(400))) for _ in range(150)]
    texts += [None, "", " ", "x" * 5000, " " * 3000, "日" * 2000, texts[0]]
    rows = [(i if i % 9 else None, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = sorted((i or -1, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in rows)
    for batch_bytes in (200, 1 << 18):   # the smaller one cuts most of these texts
        found = count_tokens(docs, MODEL, batch_bytes).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in found) == expected


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
