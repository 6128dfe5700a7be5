"""Test helpers for comparing results and reading the sample tables without Spark."""

import datetime
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType
from pytest import MonkeyPatch

from bindloom.schemas import TABLE_SCHEMAS


def sample_dir(name: str) -> str:
    """Return the path of a sample data directory, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write the given rows as Parquet tables in ``data_dir``; all other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        row_type = to_arrow_type(StructType.fromDDL(schema))
        rows = pa.array(list(rows_by_table.get(name, [])), row_type)
        pq.write_table(pa.Table.from_struct_array(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any named ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        non_floats = [
            _normalize_value(value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), floats

    return sorted(map(tuple, rows), key=sort_key)


def _normalize_value(value: object) -> object:
    return value.timestamp() if isinstance(value, datetime.datetime) else value


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    expected_dtypes = [
        (c.name, from_arrow_type(c.type).simpleString()) for c in expected.schema
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows(actual, collect_sorted_rows(expected))


def pairwise_auroc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUROC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.sign(margins).mean() + 1) / 2 if margins.size else None


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_ids = df.select(spark_partition_id(), "*").toArrow().column(0).to_numpy()
    return np.bincount(partition_ids).max() / len(partition_ids)


def list_data_files(directory: str | Path) -> list[Path]:
    """List the part files that Spark wrote to a directory, in partition order."""
    return sorted(Path(directory).glob("part-*"))


def inject_failure_once(
    monkeypatch: MonkeyPatch, cls: type, method_name: str, fail_after_call: bool
) -> None:
    """Patch a method so that its next call raises, either before or after running the original."""
    original = getattr(cls, method_name)

    def fail_once(*args: object) -> None:
        monkeypatch.setattr(cls, method_name, original)
        if fail_after_call:
            original(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(cls, method_name, fail_once)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without adaptive query execution (AQE) changes."""
    return df._jdf.queryExecution().executedPlan().toString()
