"""Periodic runs against a search of every period at every place."""

import hashlib
import random

import pytest

from starmart.llm import periodic_runs
from starmart.llm.periodic_runs import run_summary

COLUMNS = "doc_id long, text string, row long, period string"


def every_run(words, min_words, repeats):
    """(start, period, length) of each run, by trying all periods."""
    runs = []
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - p:
            start = i
            while i < len(words) - p and words[i] == words[i + p]:
                i += 1
            run = words[start:i + p]
            smaller = any(p % q == 0 and run[q:] == run[:-q] for q in range(1, p))
            if i > start and len(run) >= max(min_words, repeats * p) and not smaller:
                runs.append((start, p, len(run)))
            i += i == start
    return sorted(runs)


def thue_morse(n):
    return [str(i.bit_count() % 2) for i in range(n)]


def fibonacci(n):
    a, b = ["x"], ["x", "y"]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    out = [None, "", " \n ", "one two", "ha " * 700, "\tno no\n" * 40, " ".join(thue_morse(900)), " ".join(fibonacci(900))]
    for _ in range(250):
        words, letters = [], rng.choice([1, 2, 3, 60])
        while len(words) < rng.choice([20, 90, 400]):
            passage = [f"é{rng.randrange(letters)}" for _ in range(rng.randrange(1, 50))]
            words += passage * rng.choice([1, 1, 3, 7]) + passage[:rng.randrange(len(passage))]
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return [*out, out[-1]]


@pytest.mark.parametrize(("tile_words", "min_words", "repeats"), [(1024, 24, 3), (16, 24, 3), (64, 5, 4)])
def test_finds_every_run(spark, texts, monkeypatch, tile_words, min_words, repeats):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile_words)
    docs = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)], COLUMNS).repartition(5)
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs, min_words, repeats).collect()}
    assert sorted(found) == list(range(len(texts)))
    total = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = every_run(words, min_words, repeats)
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs
        dropped = {j for start, p, length in runs for j in range(start + p, start + length)}
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
        total += len(runs)
    assert total > 100


def test_summary_names_the_most_repetitive_run(spark):
    text = "a b " * 15 + "end " + "c d e " * 10 + "stop " + "f " * 30 + "g " * 30
    docs = spark.createDataFrame([(1, text, 1, "p"), (None, "plain", 1, "p"), (None, None, 1, "p")], COLUMNS)
    found = {r.n_runs: r for r in run_summary(docs).collect()}
    lines = "0,30,2\n31,30,3\n62,30,1\n92,30,1\n"
    assert (found[4].start, found[4].length, found[4].period, found[4].exponent_milli) == (62, 30, 1, 30_000)
    assert found[4].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert found[4].collapsed_sha256 == hashlib.sha256(b"a b end c d e stop f g").hexdigest()
    assert found[0].period is None and found[0].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert run_summary(spark.createDataFrame([], COLUMNS)).count() == 0
