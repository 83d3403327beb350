"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb

from routelens.operators.rules import DEFAULT_RULES_SQL
from routelens.plans import  traffic


def _duck(data_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql)


def _dirs(data_dir):
    return [data_dir, os.path.join(os.environ["TEST_DATA_DIR"], "odd")]


def test_default_rules_equal_sql(spark, data_dir):
    for d in _dirs(data_dir):
        want = sorted(tuple(r) for r in _duck(d, DEFAULT_RULES_SQL, ["rule_lines"]).fetchall())
        got = sorted(tuple(r) for r in traffic.default_rules(spark, d).collect())
        assert got == want
