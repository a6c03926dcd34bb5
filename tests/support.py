"""Test helpers for order-independent result comparison and fault injection."""

import importlib.util
import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flagpost.operators.layout import ROWS_PER_KEY_SETTING
from flagpost.schemas import TABLES
from flagpost.sources.store import Folder

# Force small inputs through the code paths for large datasets, in a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    ROWS_PER_KEY_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/St_Johns",
}


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_at_commit(number: int):
    """Allow ``number`` directory commits, then raise ``Crash`` on every later one."""
    original_rename = Folder.rename_to
    commit_counter = itertools.count()

    def rename_or_crash(folder, target):
        if next(commit_counter) >= number:
            raise Crash("provoked crash")
        original_rename(folder, target)

    with patch.object(Folder, "rename_to", rename_or_crash):
        yield


def run_with_simulated_crashes(job) -> None:
    """Retry ``job`` until it completes, injecting a crash before the first commit and between commits."""
    for attempt in range(60):
        try:
            with crash_at_commit(min(attempt, 1)):
                job()
            return
        except Exception as error:
            if "provoked crash" not in str(error):
                raise
    raise AssertionError("the job makes no progress between crashes")


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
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


def list_visible_parquet_files(directory) -> set[Path]:
    """List Parquet files recursively, skipping the underscore-prefixed paths that readers ignore."""
    return {
        path
        for path in Path(directory).rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(directory)}"
    }


def get_reference_sql(plan) -> str | None:
    """Return the reference SQL from the plan's companion ``_sql`` module, or None if there is none."""
    module_name = f"{plan.__module__}_sql"
    module = (
        importlib.import_module(module_name)
        if importlib.util.find_spec(module_name)
        else None
    )
    return getattr(module, plan.__name__.upper(), None)


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sort_key(row: tuple):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6f}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as timezone-aware datetimes."""
    table = _to_utc_table(result.select(list(columns)) if columns else result)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _alike(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicate counts but ignoring row order."""
    actual = _to_utc_table(actual)
    expected = _to_utc_table(expected)
    assert actual.schema == expected.schema
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_alike, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``result`` matches the SQL output, comparing only the columns the query returns."""
    expected = run_sql(sql, data_dir)
    assert_results_equal(result.select(*expected.column_names), expected)
