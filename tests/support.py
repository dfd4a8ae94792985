"""Helpers for building input folders and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from salescast.operators.dimensions import CODES
from salescast.plans.preparation_sql import REQUEST_TABLE, TRAINING_TABLE
from salescast.sources.folders import TABLES
from salescast.sources.schemas import SALES, to_ddl
from salescast.sources.workspace import create_local_df

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _build_arrow_table(rows, schema) -> pa.Table:
    arrow_schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()]
    )
    return pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)


def write_table(folder, name, rows, schema=None, file_name=None):
    """Write rows as a single-file Parquet table, or as a part file if ``file_name`` is given."""
    path = Path(folder) / f"{name}.parquet" / (file_name or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(rows, schema or TABLES[name]), path)


def make_sales_df(spark, rows):
    return create_local_df(spark, rows, to_ddl(SALES))


def run_duckdb(folder, sql) -> pa.Table:
    """Run SQL in DuckDB over the tables of an input folder."""
    with duckdb.connect() as connection:
        for name, schema in TABLES.items():
            path = Path(folder) / f"{name}.parquet"
            parts = [
                str(part)
                for part in ([path] if path.is_file() else path.glob("*.parquet"))
            ]
            if parts:
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet({parts})")
            else:
                connection.register(name, _build_arrow_table([], schema))
        return connection.sql(sql).to_arrow_table()


def load_training_pdf(folder) -> pd.DataFrame:
    """Return the training rows in fold order, computed in DuckDB independently of Spark."""
    training_pdf = run_duckdb(
        folder, f"FROM ({TRAINING_TABLE}) ORDER BY 1, 2, 3"
    ).to_pandas()
    return training_pdf.fillna(dict.fromkeys(CODES, -1))


def load_request_pdf(folder) -> pd.DataFrame:
    return (
        run_duckdb(folder, REQUEST_TABLE).to_pandas().fillna(dict.fromkeys(CODES, -1))
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def _to_arrow(table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def to_sorted_tuples(table) -> list[tuple]:
    """Return the rows of a Spark DataFrame or Arrow table as sorted tuples, nulls last."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow(table).columns)), key=_sort_key
    )


def _sort_key(value):
    if value is None:
        return (1, 0)
    if isinstance(value, (list, tuple)):
        return (0, [_sort_key(element) for element in value])
    return (0, round(value, 6) if isinstance(value, float) else value)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that two Spark or Arrow tables match within float tolerance, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not all(map(_values_match, a, b))
    ]
    assert mismatches[:3] == []


@contextmanager
def settings(spark, values):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
