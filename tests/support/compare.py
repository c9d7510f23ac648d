"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb

from wakeline.sources.tables import SCHEMAS


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    if isinstance(value, list | tuple):
        return tuple(_to_hashable(item) for item in value)
    return value


def row_multiset(df, *columns):
    """Collect a DataFrame into a Counter of tuples, optionally selecting SQL expressions first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return Counter(_to_hashable(row) for row in rows)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(df, sql, data_dir):
    actual = Counter(map(_to_hashable, df.toArrow().to_pylist()))
    expected = Counter(map(_to_hashable, run_sql(sql, data_dir)))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:3]}\nmissing: {missing[:3]}"
