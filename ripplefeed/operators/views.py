"""Definitions of the tables derived from orders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.functions.events import is_delete, is_effective
from ripplefeed.functions.money import (
    split_amount_evenly,
    count_required_parts,
    with_tax,
)
from ripplefeed.schemas import (
    ENRICHED_ORDER,
    INT,
    ORDER,
    ORDER_LINE,
    ORDER_VALUE_COLUMNS,
    schema_of,
)

LINES_PER_ORDER = 2
VARIABLE_LINE_AMOUNT = 100
MAX_VARIABLE_LINES = 12


@dataclass(frozen=True)
class ViewDefinition:
    """Definition of a table derived from a source table. The first column in `keys` is the source's integer key.

    `derive` receives that key, the source columns listed in `inputs` and the event's type and version, and adds the
    remaining columns. It is also applied to deletes so that they propagate to every key derived from the source row.
    An event replaces all stored rows with matching `keys`.
    """

    schema: StructType
    keys: tuple[str, ...]
    inputs: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]
    rows_per_order: int | None = None

    @property
    def source_key(self) -> str:
        """The key column that links each derived row to its source row."""
        return self.keys[0]

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.schema.names if name not in self.keys]

    def changes(self, events: DataFrame) -> DataFrame:
        """Transform batch or streaming source events into change events for this table."""
        return self.derive(events.filter(is_effective()))


def add_tax(orders: DataFrame) -> DataFrame:
    """Add the `amount_with_tax` column."""
    return orders.withColumn("amount_with_tax", with_tax(F.col("amount")))


def split_into_lines(orders: DataFrame, line_count: Column) -> DataFrame:
    """Explode each order into lines numbered 1 to `line_count`, each with an equal share of the amount."""
    return orders.select(
        "*",
        F.explode(F.sequence(F.lit(1), line_count)).alias("line_number"),
        split_amount_evenly(F.col("amount"), line_count).alias("line_amount"),
    )


def split_by_amount(events: DataFrame) -> DataFrame:
    """Split each event into lines based on its amount. A delete needs only one row, as it replaces all of the lines."""
    required_lines = count_required_parts(
        F.col("amount"), VARIABLE_LINE_AMOUNT, MAX_VARIABLE_LINES
    )
    with_line_count = events.withColumn(
        "line_count", F.when(is_delete(), 1).otherwise(required_lines)
    )
    return split_into_lines(with_line_count, F.col("line_count"))


ORDER_COPY = ViewDefinition(
    ORDER,
    ("order_id",),
    ORDER_VALUE_COLUMNS,
    derive=lambda orders: orders,
    rows_per_order=1,
)

ENRICHED_ORDERS = ViewDefinition(
    ENRICHED_ORDER, ("order_id",), ORDER_VALUE_COLUMNS, derive=add_tax, rows_per_order=1
)

ORDER_LINES = ViewDefinition(
    ORDER_LINE,
    keys=("order_id", "line_number"),
    inputs=("customer", "region", "amount"),
    derive=lambda orders: split_into_lines(orders, F.lit(LINES_PER_ORDER)),
    rows_per_order=LINES_PER_ORDER,
)

# Keyed by order_id only, so a lower amount removes the surplus lines without needing the previous amount.
VARIABLE_LINES = ViewDefinition(
    schema_of(*ORDER_LINE, line_count=INT),
    keys=("order_id",),
    inputs=("customer", "region", "amount"),
    derive=split_by_amount,
)

CONSUMER_VIEWS = {"a": ENRICHED_ORDERS, "b": ORDER_LINES}
