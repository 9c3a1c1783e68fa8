"""Test helpers for building small DataFrames and files, and for comparing results."""

from __future__ import annotations

import os
from calendar import timegm
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import Lakehouse
from tillhouse.entities import Entity
from tillhouse.plans.silver import clean

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))


def sample_history(scale_factor: str) -> Path:
    """Return the sample history directory for a scale factor such as ``sf0.01``."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts (missing columns are null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(schema: StructType | str, *rows: tuple | dict) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def bronze(entity: Entity, *rows: dict) -> DataFrame:
    """Build a bronze DataFrame, defaulting to a single source file and a January load date."""
    return create_df(
        entity.bronze_schema,
        *({"source_file": "a", "load_date": JAN} | r for r in rows),
    )


def silver(entity: Entity, *rows: dict, run_no: int = 0) -> DataFrame:
    return clean(entity, bronze(entity, *rows), run_no=run_no)


def append_to_silver(lake: Lakehouse, entity: Entity, *rows: dict) -> None:
    """Append rows to a silver table, simulating its next cleaning run."""
    run_no = lake.silver(entity).version()
    lake.silver(entity).append(silver(entity, *rows, run_no=run_no), f"run-{run_no}")


def customer(customer_id: str | None, load_date: date = JAN, **values: object) -> dict:
    """Build a valid customer record. All personal data in the tests is synthetic."""
    return {
        "customer_id": customer_id,
        "email": "a@shop.example",
        "load_date": load_date,
    } | values


def store(store_id: str | None, load_date: date = JAN, **values: object) -> dict:
    return {"store_id": store_id, "load_date": load_date} | values


def product(product_id: str | None, load_date: date = JAN, **values: object) -> dict:
    return {"product_id": product_id, "price": 1, "load_date": load_date} | values


def sale(transaction_id: str | None, load_date: date = JAN, **values: object) -> dict:
    """Build a sales header record, defaulting to customer C1 and store S1."""
    ids = {"transaction_id": transaction_id, "customer_id": "C1", "store_id": "S1"}
    return ids | {"total_amount": 10, "load_date": load_date} | values


def line_item(
    line_item_id: int | None, load_date: date = JAN, **values: object
) -> dict:
    """Build a line item record, defaulting to one unit of product P1 in transaction T1."""
    ids = {"line_item_id": line_item_id, "transaction_id": "T1", "product_id": "P1"}
    return ids | {"quantity": 1, "price": 10, "load_date": load_date} | values


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset of tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def evaluate_expression(expression: Column, inputs: Iterable[str | None]) -> dict:
    """Evaluate an expression over the ``text`` column and map each input to its result."""
    return dict(
        create_df("text string", *zip(inputs)).select("text", expression).collect()
    )


def write_landing_file(
    root: str | Path, relative_path: str, content: str, arrival_date: date = JAN
) -> None:
    """Write a file to the landing zone and set its modification time to ``arrival_date``."""
    path = Path(root, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    os.utime(path, (timegm(arrival_date.timetuple()),) * 2)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
