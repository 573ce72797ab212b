"""Tests of the mart: unique keys, keys that are there, references that lead somewhere.

Every test gives its failing rows.  They are stored together, replacing those of
the run before, and the report counts them, so what it names can be looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.plans import mart
from matchmart.session import new_run_dir, saved

KEYS = {"dim_player": "player_id", "dim_team": "team_id", "dim_gameweek": "gameweek_id", "dim_fixture": "fixture_id"}
FACT = "fct_player_fixture"
FACT_KEY = ("player_id", "team_id", "fixture_id")
#: (table, column, dimension that the column refers to)
REFERENCES = (
    (FACT, "player_id", "dim_player"),
    (FACT, "team_id", "dim_team"),
    (FACT, "fixture_id", "dim_fixture"),
    (FACT, "gameweek_id", "dim_gameweek"),
    ("dim_fixture", "gameweek_id", "dim_gameweek"),
    ("dim_fixture", "home_team_id", "dim_team"),
    ("dim_fixture", "away_team_id", "dim_team"),
)


def failing_rows(tables: dict[str, DataFrame]) -> dict[tuple[str, str, str], DataFrame]:
    """The rows that fail each test, by (table, columns, test); of repeated keys one row each."""
    found = {}
    for name, key in [*((name, (key,)) for name, key in KEYS.items()), (FACT, FACT_KEY)]:
        repeated = tables[name].dropna(subset=list(key)).groupBy(*key).count().where("count > 1")
        found[name, ",".join(key), "unique"] = repeated
        for column in key:
            found[name, column, "not_null"] = tables[name].where(F.col(column).isNull())
    for name, column, dimension in REFERENCES:
        known = tables[dimension].select(F.col(KEYS[dimension]).alias(column)).distinct()
        found[name, column, "relationships"] = tables[name].where(F.col(column).isNotNull()).join(known, column, "left_anti")
    return found


def mart_tests(spark: SparkSession, tables: dict[str, DataFrame], failures_path: str) -> DataFrame:
    """Run all tests, store their failing rows as JSON at ``failures_path``, and count them: one row per test."""
    failing = failing_rows(tables)
    stored = [
        rows.select(*[F.lit(x).alias(name) for x, name in zip(test, _TEST, strict=True)], F.to_json(F.struct(*rows.columns)).alias("failing_row"))
        for test, rows in failing.items()
    ]
    reduce(DataFrame.union, stored).write.mode("overwrite").parquet(failures_path)
    counts = spark.read.schema("table_name string, column_name string, test string, failing_row string").parquet(failures_path).groupBy(*_TEST).count()
    tests = spark.createDataFrame(list(failing), "table_name string, column_name string, test string")
    failures = F.coalesce("count", F.lit(0)).alias("failures")
    return tests.join(F.broadcast(counts), list(_TEST), "left").select(*_TEST, failures, (failures == 0).alias("passed"))


_TEST = ("table_name", "column_name", "test")


def mart_tests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test the mart built from the newest snapshots."""
    tables = {
        "dim_player": mart.dim_player_from_tables(spark, tables_dir),
        "dim_team": mart.dim_team_from_tables(spark, tables_dir),
        "dim_gameweek": mart.dim_gameweek_from_tables(spark, tables_dir),
        "dim_fixture": mart.dim_fixture_from_tables(spark, tables_dir),
        FACT: saved(mart.fct_player_fixture_from_tables(spark, tables_dir), "tested-fact"),
    }
    return mart_tests(spark, tables, new_run_dir(spark, "mart-tests"))


def _mart_tests_sql() -> str:
    tests = []
    for name, key in [*((name, (key,)) for name, key in KEYS.items()), (FACT, FACT_KEY)]:
        columns, filled = ", ".join(key), " AND ".join(f"{column} IS NOT NULL" for column in key)
        tests.append((name, ",".join(key), "unique", f"SELECT {columns} FROM {name} WHERE {filled} GROUP BY {columns} HAVING count(*) > 1"))
        tests += [(name, column, "not_null", f"SELECT * FROM {name} WHERE {column} IS NULL") for column in key]
    for name, column, dimension in REFERENCES:
        known = f"SELECT 1 FROM {dimension} d WHERE d.{KEYS[dimension]} = t.{column}"
        tests.append((name, column, "relationships", f"SELECT * FROM {name} t WHERE {column} IS NOT NULL AND NOT EXISTS ({known})"))
    models = {
        "dim_player": mart.PLAYER_DIMENSION_SQL, "dim_team": mart.TEAM_DIMENSION_SQL, "dim_gameweek": mart.GAMEWEEK_DIMENSION_SQL,
        "dim_fixture": mart.FIXTURE_DIMENSION_SQL, FACT: mart.PLAYER_FIXTURE_FACT_SQL,
    }
    counted = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{kind}' AS test, (SELECT count(*) FROM ({sql})) AS failures" for t, c, kind, sql in tests)
    return f"WITH {', '.join(f'{name} AS ({sql})' for name, sql in models.items())}\nSELECT *, failures = 0 AS passed FROM ({counted})"


MART_TESTS_SQL = _mart_tests_sql()
