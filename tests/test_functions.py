from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ripplefeed.functions.key_lists import checked_key_list, parse_key_list
from ripplefeed.functions.money import (
    split_amount_evenly,
    count_required_parts,
    with_tax,
)
from ripplefeed.functions.payloads import (
    parse_json_object,
    to_json_payload,
    cast_json_field,
)
from ripplefeed.functions.times import (
    epoch_micros,
    timestamp_ntz_literal,
    whole_days_between,
    whole_seconds_between,
)
from ripplefeed.schemas import BIGINT
from tests.odd_tables import EDGE_CASE_KEY_LISTS
from tests.support import create_dataframe


def evaluate_expression(spark, column_func, inputs, data_type):
    result_df = create_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    ).select(column_func(F.col("value")))
    return [row[0] for row in result_df.collect()]


def to_decimals(*values):
    return [value and Decimal(value) for value in values]


def test_tax_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    amounts = to_decimals(
        "0.15", "-0.05", "35.17", "9090909090.90", "9090909090.91", None
    )
    expected = to_decimals("0.17", "-0.06", "38.69", "9999999999.99", None, None)
    assert evaluate_expression(spark, with_tax, amounts, "decimal(12,2)") == expected


def test_split_amount_rounds_half_away_from_zero(spark):
    actual = evaluate_expression(
        spark,
        lambda x: split_amount_evenly(x, F.lit(2)),
        to_decimals("20.37", "-0.01", None),
        "decimal(12,2)",
    )
    assert actual == to_decimals("10.19", "-0.01", None)


def test_required_part_count_is_clamped_to_bounds(spark):
    amounts = to_decimals(None, "-500", "0", "100", "100.01", "1200", "9999999999.99")
    assert evaluate_expression(
        spark, lambda x: count_required_parts(x, 100, 12), amounts, "decimal(12,2)"
    ) == [1, 1, 1, 1, 2, 12, 12]


def test_time_arithmetic_ignores_dst_and_rounds_down(spark):
    sydney_dst_gap_time = datetime(2025, 10, 5, 2, 30)
    start = timestamp_ntz_literal(sydney_dst_gap_time)
    end_times = [
        datetime(2025, 10, 5, 3, 30, 0, 999_999),
        datetime(2025, 10, 5, 2, 29, 59, 999_999),
    ]
    assert evaluate_expression(
        spark, lambda end: whole_seconds_between(start, end), end_times, "timestamp_ntz"
    ) == [3600, -1]
    assert evaluate_expression(
        spark, lambda end: whole_days_between(start, end), end_times, "timestamp_ntz"
    ) == [0, -1]
    assert evaluate_expression(
        spark, epoch_micros, [sydney_dst_gap_time], "timestamp_ntz"
    ) == [1_759_631_400_000_000]


def test_parse_key_list_returns_sorted_distinct_ids():
    assert parse_key_list(" 43,042,\t42\n") == [42, 43]


# The last case simulates a SQL injection attempt.
@pytest.mark.parametrize(
    "text", [None, "", "0", "1001", "42,", ",".join(["1"] * 101), "7 OR true"]
)
def test_parse_key_list_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parse_key_list(text, max_id=1000)


def test_spark_and_python_key_list_parsers_match(spark):
    def parse_with_status(text):
        try:
            return "ok", parse_key_list(text)
        except ValueError as error:
            return str(error).partition(":")[0], None

    key_lists = [*EDGE_CASE_KEY_LISTS, "1," * 50_000, "9" * 5000, "0" * 5000 + "1"]
    assert [
        tuple(row)
        for row in evaluate_expression(spark, checked_key_list, key_lists, "string")
    ] == list(map(parse_with_status, key_lists))


def test_json_parser_accepts_only_a_single_valid_object(spark):
    # Synthetic payloads, most of them intentionally malformed.
    validity_by_payload = {
        ' {"n": 1} ': True,
        "{}": True,
        '{"n":1,"n":1}': True,
        '{"n":1},{"n":2}': False,
        '{"n":1}]}': False,
        '{"n":1} x': False,
        '{"n":NaN}': False,
        '{"n":1,}': False,
        "null": False,
        "": False,
    }
    actual = evaluate_expression(
        spark,
        lambda payload: parse_json_object(payload, ["n"]).isNotNull(),
        validity_by_payload,
        "string",
    )
    assert dict(zip(validity_by_payload, actual, strict=True)) == validity_by_payload


def test_json_fields_are_not_coerced(spark):
    payloads = [
        f'{{"n":{value}}}'
        for value in ("7", '"7"', "7.0", "true", "[7]", "null", 2**63)
    ]
    actual = evaluate_expression(
        spark,
        lambda payload: cast_json_field(parse_json_object(payload, ["n"])["n"], BIGINT),
        payloads,
        "string",
    )
    assert actual == [7, *[None] * 6]


def test_json_payload_is_compact_and_omits_nulls(spark):
    df = create_dataframe(
        spark,
        [("Zoë", None, Decimal("5"))],
        "customer string, region string, amount decimal(12,2)",
    )
    assert (
        df.select(to_json_payload(*df.columns)).first()[0]
        == '{"customer":"Zoë","amount":5.00}'
    )
