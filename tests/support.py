"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ripplefeed.schemas import CHANGE_EVENT, INPUT_TABLES

ORDER_DATE = date(2025, 9, 1)


class Event(NamedTuple):
    order_id: int
    customer: str | None
    region: str | None
    amount: Decimal | None
    order_date: date | None
    change_type: str | None
    version: int
    committed_at: datetime


def commit_time(version):
    return datetime(2025, 9, 20, 2, 30) + version * timedelta(
        hours=36, microseconds=250_001
    )


def make_order(order_id, amount="10.00", customer="Ada", region="North"):
    return (order_id, customer, region, amount and Decimal(amount), ORDER_DATE)


def make_event(order_id, change_type, version, amount="10.00", **overrides):
    return Event(
        *make_order(order_id, amount, **overrides),
        change_type,
        version,
        commit_time(version),
    )


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_dataframe(spark, rows, schema=CHANGE_EVENT):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(directory, tables):
    """Append the given rows as one Parquet file to each named input table in `directory`."""
    for name, rows in tables.items():
        table_path = Path(directory) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(rows, INPUT_TABLES[name]),
            table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
        )
    return str(directory)


def to_multiset(rows):
    """Return rows as a multiset, rounding floats to 8 significant digits for comparison across engines."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.8g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def collect_sorted_column(df, column):
    return sorted(row[column] for row in df.select(column).collect())


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, unexpected {list(actual - expected)[:3]}"


def get_latest_events(events):
    """Return the latest event per order by brute force, ignoring preimages and null change types."""
    effective_events = [
        e for e in events if e.change_type not in (None, "update_preimage")
    ]
    sorted_events = sorted(
        effective_events,
        key=lambda e: (e.version, e.change_type != "delete", e.change_type),
    )
    return {e.order_id: e for e in sorted_events}


def live_orders(events):
    return [
        e[:5] for e in get_latest_events(events).values() if e.change_type != "delete"
    ]


def made_up_fault(*args, **kwargs):
    raise OSError("made-up fault")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
