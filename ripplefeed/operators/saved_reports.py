"""Parsing and validation of state reports saved as JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from ripplefeed.functions.key_lists import comma_separated
from ripplefeed.functions.payloads import (
    parse_json_integers,
    parse_json_object,
    cast_json_field,
)
from ripplefeed.operators.combine import all_of, any_of, explode_cases
from ripplefeed.operators.observation import METRICS
from ripplefeed.operators.stage_rules import STAGES, build_stage_rules
from ripplefeed.schemas import BIGINT, MONEY, TEXT, schema_of

# Payload schemas, keyed by the report sections that use them.
PAYLOAD_SCHEMAS = {
    ("metrics",): schema_of(**dict.fromkeys(METRICS, BIGINT)),
    ("records",): schema_of(
        order_id=BIGINT,
        customer=TEXT,
        region=TEXT,
        amount=MONEY,
        source_present=BooleanType(),
        a_present=BooleanType(),
        b_lines=BIGINT,
    ),
    ("ledger_a", "ledger_b"): schema_of(
        version=BIGINT, change=TEXT, events=BIGINT, sample_ids=ArrayType(BIGINT)
    ),
}


def decode_entries(log: DataFrame) -> DataFrame:
    """Parse each log entry into a typed row. A field of the wrong type becomes null without affecting other fields."""
    field_names = [name for schema in PAYLOAD_SCHEMAS.values() for name in schema.names]
    entries = log.select("entry_id", "section_name", "payload").distinct()
    parsed = entries.withColumn(
        "object", parse_json_object(F.col("payload"), field_names)
    )
    fields = {
        field.name: F.when(
            F.col("section_name").isin(*sections),
            cast_json_field(F.col("object")[field.name], field.dataType),
        )
        for sections, schema in PAYLOAD_SCHEMAS.items()
        for field in schema
    }
    return (
        parsed.withColumns({"readable": F.col("object").isNotNull(), **fields})
        .withColumn("sample_ids", comma_separated(F.col("sample_ids")))
        .withColumnsRenamed({"version": "commit_version", "change": "change_type"})
        .drop("payload", "object")
    )


def evaluate_checks(log: DataFrame) -> DataFrame:
    """Evaluate each stage of every saved check as 'pass', 'fail', or 'unknown' if a required metric is missing."""

    def get_latest_metrics(stage: str) -> Column:
        is_stage_metrics = (F.col("section_name") == "metrics") & (
            F.col("stage") == stage
        )
        return F.max_by("payload", F.when(is_stage_metrics, F.col("entry_id")))

    def get_metric(stage: str, metric: str) -> Column:
        return F.col(stage)[metric]

    verdicts = {}
    for stage, rules in build_stage_rules().items():
        conditions = [
            get_metric(stage, metric) == expected.value(get_metric)
            for metric, expected in rules.items()
        ]
        has_missing_metric = any_of(condition.isNull() for condition in conditions)
        verdicts[stage] = {
            "verdict": F.when(has_missing_metric, "unknown")
            .when(all_of(conditions), "pass")
            .otherwise("fail")
        }
    return (
        log.groupBy("check_id")
        .agg(*(get_latest_metrics(stage).alias(stage) for stage in STAGES))
        .select(
            "check_id",
            *(
                parse_json_integers(F.col(stage), METRICS).alias(stage)
                for stage in STAGES
            )
        )
        .select("check_id", explode_cases("stage", verdicts))
    )
