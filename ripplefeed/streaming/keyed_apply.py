"""Upsert the latest row per key from a change stream with an arbitrary schema."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.folder import Folder
from ripplefeed.operators.combine import named, create_empty_df
from ripplefeed.operators.key_set import KeySet
from ripplefeed.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ripplefeed.streaming.runner import StreamJob

_KEY_COLUMNS = ["key_hash", "key"]
_RULES_FILE = "rules.json"


class KeyedUpsertJob(StreamJob):
    """Maintains the latest row by `sequence_by` for each value of `keys`, unless that row matches `delete_when`.

    Keys may have any simple type, and null is a valid key. Null sequence values sort first. On a tie, an upsert takes
    precedence over a delete, with a hash of the values as the final tiebreaker. `delete_when` is a SQL predicate, and
    a null result counts as false. The table has the keys followed by all other `schema` columns not in `leave_out`.

    Deletes are stored as tombstones with their sequence values, so out-of-order and duplicate rows are harmless.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        sequence_by: Sequence[str],
        delete_when: str = "false",
        leave_out: Sequence[str] = (),
    ):
        super().__init__(folder)
        if missing_columns := {*keys, *sequence_by, *leave_out} - set(schema.names):
            raise ValueError(
                f"the changes have no column {', '.join(sorted(missing_columns))}"
            )
        if not keys or not sequence_by or set(keys) & set(leave_out):
            raise ValueError(
                "there must be a key and a sequence column, and no key can be left out"
            )
        self.keys = list(keys)
        self.sequence_by = list(sequence_by)
        self.delete_when = delete_when
        self.values = [name for name in schema.names if name not in (*keys, *leave_out)]
        try:
            storage_schema = self._winners(
                create_empty_df(folder.spark, schema)
            ).schema.toNullable()
        except AnalysisException as error:
            raise ValueError(
                f"the rules do not fit the changes: {error.getMessage()}"
            ) from error
        self.table = KeyedTable(
            folder / "entries", storage_schema, _KEY_COLUMNS, sort_by=["key_hash"]
        )

        self._rules = {
            "keys": self.keys,
            "sequence": self.sequence_by,
            "delete": delete_when,
            "values": self.values,
        }
        if (folder / _RULES_FILE).exists() and (
            stored_rules := (folder / _RULES_FILE).read_json()
        ) != self._rules:
            raise ValueError(
                f"the table in {folder.path} was started with other rules: {stored_rules}"
            )

    def apply(self, changes: DataFrame, label: str) -> None:
        """Merge the batch's latest change per key if the key is new or the change is newer than the stored row."""
        if self.table.has(label):
            return
        if not (self.folder / _RULES_FILE).exists():
            self.folder.publish_json(_RULES_FILE, self._rules)
        latest = self._winners(changes)
        if self.table.layers():
            stored = self.table.entries(
                KeySet.measured(self._entries(changes), ["key_hash"]).narrow
            )
            stored_sort_keys = stored.select(
                *_KEY_COLUMNS, F.col("place").alias("stored_place")
            )
            latest = latest.join(stored_sort_keys, _KEY_COLUMNS, "left").filter(
                "stored_place IS NULL OR place > stored_place"
            )
        self.table.merge(
            latest.withColumn(TOMBSTONE_COLUMN, ~F.col("place.keeps_row")), label
        )

    def rows(self) -> DataFrame:
        """Return the table's current rows."""
        return self.table.read().select(
            "key.*", *(F.col("row")[name].alias(name) for name in self.values)
        )

    def _entries(self, changes: DataFrame) -> DataFrame:
        """Nest the input columns in structs to avoid name collisions with internal columns."""
        key = F.struct(*map(named, self.keys))
        # A struct needs at least one field, so fall back to the keys if there are no value columns.
        row = F.struct(*map(named, self.values or self.keys))
        is_upsert = (
            F.when(F.expr(self.delete_when), False).otherwise(True).alias("keeps_row")
        )
        sequence = F.struct(*map(named, self.sequence_by)).alias("sequence")
        sort_key = F.struct(
            sequence,
            is_upsert,
            F.xxhash64(F.to_json(row, {"timeZone": "UTC"})).alias("tie"),
        )
        columns = {
            "key_hash": F.xxhash64(key),
            "key": key,
            "place": sort_key,
            "row": row,
        }
        return changes.select([column.alias(name) for name, column in columns.items()])

    def _winners(self, changes: DataFrame) -> DataFrame:
        by_key = self._entries(changes).groupBy(*_KEY_COLUMNS)
        return by_key.agg(
            F.max("place").alias("place"), F.max_by("row", "place").alias("row")
        )

    def _compact(self) -> None:
        self.table.compact()
