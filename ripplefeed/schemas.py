"""Column names and declared schemas of the tables that the library reads."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
TEXT = StringType()
UTC_TIME = TimestampNTZType()

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
COMMIT_TIME = "_commit_timestamp"

# Deduplication key: feed or ledger rows that match on these columns are duplicates of the same event.
EVENT_KEY = ("order_id", VERSION, CHANGE_TYPE)

ORDER_VALUE_COLUMNS = ("customer", "region", "amount", "order_date")


def schema_of(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by a nullable field for each of `columns`."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


ORDER = schema_of(
    order_id=BIGINT, customer=TEXT, region=TEXT, amount=MONEY, order_date=DATE
)

SEQUENCING = schema_of(_change_type=TEXT, _commit_version=BIGINT)

CHANGE_EVENT = schema_of(*ORDER, *SEQUENCING, _commit_timestamp=UTC_TIME)

ENRICHED_ORDER = schema_of(*ORDER, amount_with_tax=MONEY)

ORDER_LINE = schema_of(
    order_id=BIGINT, line_number=INT, customer=TEXT, region=TEXT, line_amount=MONEY
)

BASELINE = schema_of(baseline_version=BIGINT, master_rows=BIGINT, reset_at=UTC_TIME)

KEY_REQUEST = schema_of(
    request_id=BIGINT, requested_at=UTC_TIME, request_kind=TEXT, id_list=TEXT
)

INPUT_TABLES = {
    "order_feed": CHANGE_EVENT,
    "ledger_a": CHANGE_EVENT,
    "ledger_b": CHANGE_EVENT,
    "target_a": ENRICHED_ORDER,
    "target_b": ORDER_LINE,
    "master_orders": ORDER,
    "order_updates": schema_of(*ORDER, update_id=BIGINT, submitted_at=UTC_TIME),
    "key_requests": KEY_REQUEST,
    "observation_log": schema_of(
        entry_id=BIGINT,
        check_id=BIGINT,
        stage=TEXT,
        observed_at=UTC_TIME,
        section_name=TEXT,
        payload=TEXT,
    ),
    "source_commits": schema_of(
        commit_version=BIGINT, committed_at=UTC_TIME, commit_kind=TEXT
    ),
    "reset_baseline": BASELINE,
    "consumer_runs": schema_of(
        run_id=BIGINT,
        job_name=TEXT,
        consumer=TEXT,
        started_at=UTC_TIME,
        ended_at=UTC_TIME,
        outcome=TEXT,
        end_version=BIGINT,
        message=TEXT,
    ),
}
