"""Stored state survives a merge that stops before its end."""

import pytest

from starmart.operators import history


def feed(spark, *rows):
    return spark.createDataFrame(rows, "title_id string, exported_at long, votes long")


def test_stopped_merge_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS state_tests")
    table, path = "state_tests.current", f"{tmp_path}/current"
    first = feed(spark, *[(f"t{i}", 1, i) for i in range(40)])
    second = feed(spark, ("t1", 2, 100), ("t2", 0, 100), ("new", 1, 7), ("newer", 1, 8))
    history.upsert_latest(first, table, path, buckets=8)
    switch = history.switch_partitions

    def half(spark, table, folder, columns, new):
        switch(spark, table, folder, columns, set(sorted(new)[:1]))
        raise OSError("stopped")

    monkeypatch.setattr(history, "switch_partitions", half)
    with pytest.raises(OSError, match="stopped"):
        history.upsert_latest(second, table, path, buckets=8)
    kept = [r.title_id for r in spark.table(table).collect()]
    assert len(kept) == len(set(kept)) and {f"t{i}" for i in range(40)} <= set(kept)

    monkeypatch.undo()
    got = {r.title_id: r.votes for r in history.upsert_latest(second, table, path, buckets=8).collect()}
    assert got == {f"t{i}": i for i in range(40)} | {"t1": 100, "new": 7, "newer": 8}
    assert spark.table(table).count() == 42


def test_other_number_of_buckets_is_refused(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS state_tests")
    history.upsert_latest(feed(spark, ("a", 1, 1)), "state_tests.fixed", f"{tmp_path}/fixed", buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        history.upsert_latest(feed(spark, ("a", 1, 1)), "state_tests.fixed", f"{tmp_path}/fixed", buckets=8)
