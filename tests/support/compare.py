import math
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal in any order, counting duplicates and comparing floats with a tolerance."""
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value:.5g}" for value in values if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _values_match(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
