"""Parse and validate user-supplied lists of comma-separated order IDs."""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripplefeed.schemas import BIGINT

MAX_TOKENS = 100
MAX_ORDER_ID = 10**12

OK = "ok"
MISSING = "missing"
MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"

# Match ASCII only. Possessive quantifiers reject long invalid lists without backtracking.
_TOKEN = r"[ \t\n\x0B\f\r]*+[0-9]++[ \t\n\x0B\f\r]*+"
_LIST = rf"{_TOKEN}(?:,{_TOKEN}){{0,{MAX_TOKENS - 1}}}"


def checked_key_list(text: Column, max_id: int = MAX_ORDER_ID) -> Column:
    """Validate an ID list and return a struct of its `verdict` and sorted, distinct `order_ids` (null unless 'ok')."""
    parsed_ids = F.transform(
        F.regexp_extract_all(text, F.lit("[0-9]+"), 0),
        lambda digits: digits.try_cast(BIGINT),
    )

    def build_result(status: str, order_ids: Column | None = None) -> Column:
        return F.struct(
            F.lit(status).alias("verdict"),
            F.lit(order_ids).cast("array<bigint>").alias("order_ids"),
        )

    return (
        F.when(text.isNull(), build_result(MISSING))
        .when(~text.rlike(rf"\A{_LIST}\z"), build_result(MALFORMED))
        .when(
            F.exists(parsed_ids, lambda x: x.isNull() | ~x.between(1, max_id)),
            build_result(OUT_OF_RANGE),
        )
        .otherwise(build_result(OK, F.sort_array(F.array_distinct(parsed_ids))))
    )


def parse_key_list(text: str | None, max_id: int = MAX_ORDER_ID) -> list[int]:
    """Parse an ID list on the driver, before any job starts, using the same validation rules as `checked_key_list`."""
    if text is None:
        raise ValueError(f"{MISSING}: no order ids were given")
    if not re.fullmatch(_LIST, text):
        raise ValueError(
            f"{MALFORMED}: expected 1 to {MAX_TOKENS} whole numbers separated by commas"
        )
    # Unlike `int`, `Decimal` accepts any number of digits.
    order_ids = {Decimal(token) for token in text.split(",")}
    if not all(1 <= order_id <= max_id for order_id in order_ids):
        raise ValueError(f"{OUT_OF_RANGE}: order ids go from 1 to {max_id}")
    return sorted(map(int, order_ids))


def comma_separated(numbers: Column) -> Column:
    """Join an array of numbers into a comma-separated string. Return null for a null array."""
    return F.array_join(numbers.cast("array<string>"), ",")
