"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from recolake.definitions import load_definition
from recolake.sources.folders import Folder
from recolake.sources.schemas import TABLE_SCHEMAS
from recolake.sources.table import Table

Record = tuple | dict


def make_arrow_table(schema: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading columns. Omitted columns are null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, records: Iterable[Record]) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), records)
    )


def add_files(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Append a Parquet file to each named input table. Other tables are created empty if absent."""
    for name, schema in TABLE_SCHEMAS.items():
        folder = data_dir / f"{name}.parquet"
        if name in tables or not folder.exists():
            folder.mkdir(parents=True, exist_ok=True)
            path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(schema, tables.get(name, [])), path)
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected_rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def written(spark: SparkSession, path: Path) -> DataFrame:
    """Read an output table as a downstream job would."""
    return Table(Folder(spark, str(path))).read()


def read_part_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under a folder, in path order."""
    parts = sorted(folder.rglob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the mtime of each part file under a folder, to check that nothing was rewritten."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def at(minute: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(minutes=minute)


def make_saved_file(
    file_id: int, kind: str, text: str | None, path: str = "file"
) -> tuple:
    """Build a ``saved_files`` row."""
    return file_id, kind, path, at(file_id), text


def response(results: object) -> str:
    """Build a successful catalog API response containing ``results``."""
    return json.dumps({"error": "OK", "status_code": 1, "results": results})


def make_request(
    request_id: int, endpoint: str, minute: int | None = None, **fields: object
) -> dict:
    """Build a ``site_requests`` row timestamped at ``minute``, which defaults to ``request_id``."""
    requested_at = at(request_id if minute is None else minute)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "endpoint": endpoint,
        **fields,
    }


def post(
    request_id: int, user_id: int | None, game_id: int, rating: int, **kwargs: int
) -> dict:
    return make_request(
        request_id, "rate", user_id=user_id, game_id=game_id, rating=rating, **kwargs
    )


def library(request_id: int, user_id: int | None, *games: tuple, **kwargs: int) -> dict:
    """Build a library import request from ``(app_id, playtime)`` pairs."""
    owned_games = [
        {"appid": app_id, "playtime_forever": minutes} for app_id, minutes in games
    ]
    payload = json.dumps(
        {"response": {"game_count": len(owned_games), "games": owned_games}}
    )
    return make_request(
        request_id, "library", user_id=user_id, library_json=payload, **kwargs
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the named SQL definition run on the tables in ``data_dir``."""
    assert_same_rows(
        result.toArrow(),
        connect_duckdb(data_dir).sql(load_definition(name)).to_arrow_table(),
    )
