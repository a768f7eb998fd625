"""Helpers for building small test inputs and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockwatch import schemas
from dockwatch.queries.sql import load_equivalent_sql

EXPORTED_TABLES = (
    schemas.FEED_REGISTRY,
    schemas.CITY_CODES,
    schemas.FEED_RESPONSES,
    schemas.SNAPSHOT_MESSAGES,
    schemas.STATION_READINGS,
    schemas.STATION_HOURS,
    schemas.STATION_DAYS,
    schemas.STATION_STATE,
    schemas.FORECAST_RESPONSES,
    schemas.WEATHER,
    schemas.WEATHER_HISTORY,
)


def at(time_of_day, day=15):
    """Return a naive UTC datetime on the given day of January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02} {time_of_day}")


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, spec, rows):
    """Create a DataFrame from tuples in the column order of a table spec or struct. Naive timestamps are UTC."""
    schema = getattr(spec, "schema", spec)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder, **rows):
    """Write the exported tables to ``folder`` as Parquet from tuples. Omitted tables are written empty."""
    for spec in EXPORTED_TABLES:
        pq.write_table(
            _to_arrow_table(spec.schema, rows.pop(spec.name, [])),
            Path(folder) / f"{spec.name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def normalize_arrow_table(table):
    """Cast an Arrow table to naive UTC timestamps and regular strings so results compare across engines."""
    type_map = {pa.large_string(): pa.string()}
    fields = [
        (
            field.name,
            (
                pa.timestamp("us")
                if pa.types.is_timestamp(field.type)
                else type_map.get(field.type, field.type)
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def run_sql(folder, name, outer_query="SELECT * FROM result"):
    """Run one of the library's SQL files in DuckDB, optionally applying ``outer_query`` to its ``result`` view."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for spec in EXPORTED_TABLES:
            conn.read_parquet(f"{folder}/{spec.name}.parquet").create_view(spec.name)
        conn.sql(load_equivalent_sql(name)).create_view("result")
        return normalize_arrow_table(conn.sql(outer_query).to_arrow_table())


def collect_tuples(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, in a deterministic order."""
    table = (
        result
        if isinstance(result, pa.Table)
        else normalize_arrow_table(result.toArrow())
    )
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows):
    """Sort rows with nulls first. Float columns are compared last so rounding errors don't reorder rows."""
    rows = [tuple(row) for row in rows]
    float_indexes = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    sort_indexes = sorted(
        range(len(rows[0]) if rows else 0), key=float_indexes.__contains__
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indexes
        ],
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_rows(result, expected):
    """Assert that a result contains exactly the expected tuples, in any order and within floating-point tolerance."""
    actual = sort_rows(result) if isinstance(result, list) else collect_tuples(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            _is_close(*pair) for pair in zip(got, wanted, strict=True)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, folder, name):
    """Assert that a result's schema and rows match the output of the named SQL file."""
    actual = normalize_arrow_table(result.toArrow())
    expected = run_sql(folder, name)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- instead of --\n{expected.schema}"
    assert_rows(actual, collect_tuples(expected))
