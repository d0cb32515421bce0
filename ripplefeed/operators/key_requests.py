"""Parse and validate requests that contain a user-entered list of order ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.key_lists import checked_key_list

DELETE_REQUEST = "delete"
INSPECT_REQUEST = "inspect"


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests whose `request_kind` exactly matches `kind`."""
    return requests.filter(F.col("request_kind") == kind)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's validation result (`verdict`) and, if it is 'ok', the parsed `order_ids` array."""
    return requests.select("*", F.inline(F.array(checked_key_list(F.col("id_list")))))


def explode_order_ids(validated_requests: DataFrame) -> DataFrame:
    """Return one row per request and order id. A rejected list yields no rows, even if some tokens are valid."""
    return validated_requests.select(
        "request_id", "requested_at", F.explode("order_ids").alias("order_id")
    )
