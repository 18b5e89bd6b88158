"""Each job with a DuckDB statement returns exactly that statement's rows."""

import pytest

from starmart.plans import audits, io, reports
from starmart.plans.compare import differences, duckdb_result
from starmart.plans.oracles import natural_key_sql, oracle_sql

SQL = oracle_sql()


def job(name):
    name = {"warehouse_load": "warehouse_load_job"}.get(name, name)
    for module in (reports, audits, io):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    source_dir = request.getfixturevalue(tables)
    got = job(name)(spark, source_dir).toPandas()
    want = duckdb_result(source_dir, SQL[name])
    assert differences(got, want) == []


def test_every_statement_has_a_job():
    for name in SQL:
        assert callable(job(name))


KEY_SQL = natural_key_sql()
ID_COLUMNS = {"genre_id", "country_id", "rating_id", "role_id"}


@pytest.mark.parametrize("name", sorted(KEY_SQL))
def test_id_bearing_job_matches_sql_without_ids(spark, odd, name):
    df = job(name)(spark, odd)
    got = df.select(*[c for c in df.columns if c not in ID_COLUMNS]).toPandas()
    want = duckdb_result(odd, KEY_SQL[name])
    assert differences(got, want) == []
