"""Jobs that create and modify the source table without affecting ledgers or targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.functions.key_lists import OK, comma_separated
from ripplefeed.installation import Installation, resolve_namespace_path
from ripplefeed.operators.combine import union_all
from ripplefeed.operators.history import OUTLIER_FACTOR, find_delete_commits
from ripplefeed.operators.mutations import get_latest_updates
from ripplefeed.plans.working_copies import create_installation_from_feed
from ripplefeed.schemas import BIGINT, COMMIT_TIME, INT
from ripplefeed.sources.seed import SEED_SIZES, generate_seed_orders
from ripplefeed.sources.tables import InputTables
from ripplefeed.streaming.request_desk import RequestRegistry
from ripplefeed.workspace import get_work_folder


def initialize_source(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    catalog: str = "main",
    schema: str = "orders",
) -> DataFrame:
    """Create a source with as many seed orders as there are master orders, and return its change events.

    Also records the initial baseline. The job is idempotent: a rerun adds no events.
    """
    namespace_path = resolve_namespace_path(
        get_work_folder(spark, work_dir), catalog, schema
    )
    seed_size = InputTables(spark, data_dir).read("master_orders").count()
    allowed_sizes = range(
        min(seed_size, SEED_SIZES.start), max(seed_size + 1, SEED_SIZES.stop)
    )
    seed_df = generate_seed_orders(spark, seed_size, allowed_sizes)
    source = Installation(namespace_path).source
    source.create()
    source.restore(seed_df)
    return source.changes(first_version=1).drop(COMMIT_TIME)


def restore_missing_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the missing master orders in one commit, advance the baseline, and return the insert events.

    This is the source side of a reset. Live orders and history are preserved, so consumers see only regular
    inserts. A rerun inserts nothing.
    """
    tables = InputTables(spark, data_dir)
    return (
        _at_last_commit(tables, work_dir)
        .source.restore(tables.read("master_orders"))
        .drop(COMMIT_TIME)
    )


def undo_mass_deletes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Restore mass-deleted orders that are still missing in one commit, and return the insert events.

    A mass delete removes more than `factor` times as many orders as the median delete commit. Unlike a reset, this
    restores each order's last known values and includes orders that are not in `master_orders`.
    """
    tables = InputTables(spark, data_dir)
    mass_deletes_df = find_delete_commits(tables.feed(), factor).filter("unusual")
    return (
        _at_last_commit(tables, work_dir)
        .source.undelete(mass_deletes_df)
        .drop(COMMIT_TIME)
    )


def roll_back_source(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Roll the source back to `version` (default: the baseline) in one new commit, and return its events.

    Unlike a reset, which only restores missing orders, this also reverts updates and deletes orders inserted later.
    History is preserved, so consumers need no full refresh. With neither a version nor a baseline, this is a no-op.
    """
    tables = InputTables(spark, data_dir)
    source = _at_last_commit(tables, work_dir).source
    if version is None:
        version = tables.baseline_version()
    return source.roll_back(source.version() if version is None else version).drop(
        COMMIT_TIME
    )


def delete_orders_by_request(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply all valid delete requests to live orders in one commit, and return its events with the old values.

    Rejected requests are written, with the reason, to `delete_requests/rejected` in the work directory.
    """
    tables = InputTables(spark, data_dir)
    return (
        _at_last_commit(tables, work_dir)
        .desk.delete(tables.read("key_requests"))
        .drop(COMMIT_TIME)
    )


def update_source_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply each live order's latest pending update in one commit, and return the preimage/postimage pairs.

    An update replaces the full row, so nulls overwrite existing values. Updates to orders that are not live are
    skipped. Retries are idempotent. If the files of `order_updates` change, the whole table is reapplied, so it
    should contain only pending updates.
    """
    tables = InputTables(spark, data_dir)
    source = _at_last_commit(tables, work_dir).source
    updates_df = get_latest_updates(tables.read("order_updates"))
    return source.update(updates_df, label=tables.edition("order_updates")).drop(
        COMMIT_TIME
    )


def record_baseline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Advance the baseline to the latest source version; return both baselines and the event count between them.

    Reports count new events since the baseline, so this resets their counters to zero without modifying any
    data.
    """
    tables = InputTables(spark, data_dir)
    source = _at_last_commit(tables, work_dir).source
    source.record_baseline(tables.read("master_orders").count())
    previous_version = tables.baseline_version()
    return source.baseline_table().select(
        "baseline_version",
        "master_rows",
        F.lit(previous_version).cast(BIGINT).alias("previous_version"),
        source.feed.since(previous_version)
        .agg(F.count("*"))
        .scalar()
        .alias("closed_round_events"),
    )


def validate_key_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate user-entered key lists, write accepted keys and rejected requests, and return a status per request.

    A list is 'ok' if it has 1 to 100 comma-separated integers from 1 to 10^12; otherwise it is 'missing',
    'malformed' or 'out_of_range'. One invalid token rejects the whole list, so that a typo deletes nothing.
    """
    registry = RequestRegistry(get_work_folder(spark, work_dir) / "checked_requests")
    registry.record(InputTables(spark, data_dir).read("key_requests"))
    # An accepted list has at most 100 keys, which bounds the size of each collect_list array.
    accepted_df = (
        registry.accepted.read()
        .groupBy("request_id")
        .agg(
            F.lit(OK).alias("verdict"),
            comma_separated(F.sort_array(F.collect_list("order_id"))).alias(
                "order_ids"
            ),
            F.count("*").cast(INT).alias("key_count"),
        )
    )
    return union_all(
        [accepted_df, registry.rejected.read().select("request_id", "verdict")]
    )


def stream_delete_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the stream of delete requests, and report whether each requested order was deleted or not found.

    Each micro-batch becomes one commit. Retried requests are deduplicated, and rejected requests are stored with
    the rejection reason.
    """
    tables = InputTables(spark, data_dir)
    request_processor = create_installation_from_feed(tables, work_dir).desk
    request_processor.run(tables.stream("key_requests"))
    return request_processor.outcomes()


def _at_last_commit(tables: InputTables, work_dir: str | None) -> Installation:
    """Create an installation whose source resumes the stored feed from the last commit, which may have no events."""
    return create_installation_from_feed(tables, work_dir, tables.last_commit_version())
