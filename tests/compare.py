"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _arrow_to_tuples(connect(data_dir).sql(sql).to_arrow_table())


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a relative tolerance."""

    def normalize_and_sort(rows: Iterable[tuple]) -> list[tuple]:
        normalized_rows = (
            tuple(
                value.isoformat() if hasattr(value, "isoformat") else value
                for value in row
            )
            for row in rows
        )
        return sorted(normalized_rows, key=_sort_key)

    actual = normalize_and_sort(
        collect_rows(result) if isinstance(result, DataFrame) else result
    )
    expected = normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, column types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, which avoids starting Python workers on every action."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in sorted(
            collect_rows(input_df.select("position", function(input_df["value"])))
        )
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
