"""Helpers to run queries on a history dataset and compare the results with DuckDB."""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from tillhouse.queries import (
    gold,
    landing,
    learning,
    live,
    operations,
    quality,
    reports,
    silver,
    summaries,
)

QUERIES = {
    name: query
    for module in (
        landing,
        silver,
        gold,
        summaries,
        operations,
        quality,
        reports,
        live,
        learning,
    )
    for name, query in vars(module).items()
    if inspect.getmodule(query) is module and not name.startswith("_")
}


@contextmanager
def started(
    spark: SparkSession, history: Path, names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Yield futures by query name. Queries run concurrently because small jobs are mostly idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, str(history)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


def connect(history: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with all history tables loaded."""
    conn = duckdb.connect()
    for pattern in ("bronze_*", "landing_lines.*", "rollback_requests.*"):
        for path in history.glob(pattern):
            conn.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
    return conn


def assert_same_rows(actual: pa.Table, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that rows match on all columns of ``actual``, ignoring row order.

    Doubles are compared to 12 significant digits.
    """

    def to_multiset(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_rows = to_multiset(zip(*actual.to_pydict().values()))
    expected_rows = to_multiset(expected.select(*actual.column_names).fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"
