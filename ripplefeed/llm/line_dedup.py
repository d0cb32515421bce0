"""Incremental, reversible line-level deduplication across documents.

Lines are normalized by stripping ASCII whitespace and lowercasing A-Z, then keyed by a 128-bit digest. A line that
meets the length and document frequency thresholds is a *duplicate*. It is removed from every document except the one
with the largest id, its `keeper`. The index stores no text and never modifies documents in place. After a deletion,
cleaning the remaining documents again restores lines that are no longer duplicates or whose keeper was deleted.

Null or empty text counts as one empty line and is left unchanged. There is no limit on text or line length. Rows that
share a `doc_id` count as one document but are cleaned independently. Rows with a null id are neither counted nor
changed. Empty input produces empty output, and other columns are ignored regardless of their names.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.llm.distributed import block_count, look_up
from ripplefeed.llm.documents import (
    count_code_points,
    make_utf8_mapper,
    map_texts,
    row_key,
    unwrap_documents,
    wrap_documents,
)
from ripplefeed.llm.line_filters import (
    FILTERS_SCHEMA,
    build_filters,
    probe_filters,
    update_filters,
)
from ripplefeed.workspace import materialize, get_work_folder

DIGEST_COLUMNS = ["high", "low"]
SCHEMAS = {
    "references": "high long, low long, doc_id long, delta int",
    "counts": "high long, low long, n_docs long, n_docs_before long, keeper long, change int",
    "filters": f"{FILTERS_SCHEMA}, change int",
}
MIN_SHARDS = 16
CHANGE_DIR_PREFIX = "change-"
SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class LineIndex:
    """Index from line digests to documents. Each change adds a subfolder, committed with a single rename, containing:

    - `references`: +1 or -1 for each digest added to or removed from a document;
    - `counts`: the exact document count and keeper of each affected digest;
    - `filters`: the cuckoo filter of duplicate digests for each affected shard.

    The filters prune most lines before the join with the counts, and the exact counts make filter deletions safe.
    """

    folder: Folder
    min_chars: int = 20
    min_docs: int = 3
    keys_per_shard: int = 500_000

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of `docs`. Inserts are idempotent; to replace a document, delete it first."""
        self._insert(docs, self._lines(docs))

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by `doc_id`. Text is not required, and unknown ids are ignored."""
        if changes := self._changes():
            self._commit(
                changes,
                self._references(changes, docs.select("doc_id").distinct()),
                delta=-1,
            )

    def compact(self) -> list[str]:
        """Compact all changes into one new subfolder that contains no records of deleted documents.

        No files are deleted. Returns the paths of obsolete subfolders, safe to delete once in-flight reads finish.
        """
        if len(changes := self._changes()) > 1:
            change_id = changes[-1]["change"] + 1
            tables = {
                "references": _get_active_references(
                    self._read("references", changes)
                ).withColumn("delta", F.lit(1)),
                "counts": _latest(self._read("counts", changes), DIGEST_COLUMNS).filter(
                    "n_docs > 0"
                ),
                "filters": self._filters(changes).withColumn(
                    "change", F.lit(change_id)
                ),
            }
            with self.folder.draft() as staging_dir:
                for name, df in tables.items():
                    materialize(df, staging_dir / name)
                self._publish(
                    staging_dir, {**changes[-1], "change": change_id, "base": change_id}
                )
        base_id = min((change["change"] for change in self._changes()), default=0)
        return [
            folder.path
            for folder in map(self._subfolder, range(base_id))
            if folder.exists()
        ]

    def counts(self) -> DataFrame:
        """Return `n_docs` and `keeper` for each digest (`high`, `low`) that occurs in at least one document."""
        return self._counts(self._changes()).filter("n_docs > 0")

    def clean(self, docs: DataFrame, insert: bool = False) -> DataFrame:
        """Return `doc_id`, deduplicated `text`, `n_lines` (before deduplication) and `n_dropped` for each row.

        If `insert` is set, the documents are indexed first, and line digests are computed once for both steps.
        """
        return self._cleaned(docs, insert).select(
            "doc_id", "text", "n_lines", "n_dropped"
        )

    def rewrite(self, docs: DataFrame, insert: bool = False) -> DataFrame:
        """Deduplicate lines like `clean`, but return the original columns of `docs`."""
        return unwrap_documents(self._cleaned(docs, insert), docs.columns)

    def _insert(self, docs: DataFrame, digests: DataFrame) -> None:
        changes = self._changes()
        new_refs = digests.select(*DIGEST_COLUMNS, "row_key.doc_id").distinct()
        if changes:
            existing_refs = self._references(
                changes, wrap_documents(docs).select("doc_id").distinct()
            )
            new_refs = new_refs.join(
                existing_refs, [*DIGEST_COLUMNS, "doc_id"], "left_anti"
            )
        self._commit(changes, new_refs, delta=1)

    def _cleaned(self, docs: DataFrame, insert: bool) -> DataFrame:
        digests = materialize(self._lines(docs))
        if insert:
            self._insert(docs, digests)
        changes = self._changes()
        shards = changes[-1]["shards"] if changes else MIN_SHARDS
        candidates = probe_filters(digests, self._filters(changes), shards)
        counts = self._counts(
            changes,
            candidates.select(DIGEST_COLUMNS).distinct() if len(changes) > 1 else None,
        )
        duplicates = counts.filter(F.col("n_docs") >= self.min_docs).select(
            *DIGEST_COLUMNS, "keeper"
        )
        dropped_lines = materialize(
            look_up(candidates, duplicates, DIGEST_COLUMNS, "row_key")
            .filter("row_key.doc_id != keeper")
            .groupBy("row_key")
            .agg(F.collect_set("line").alias("dropped"))
        )
        joined = (
            wrap_documents(docs)
            .withColumn("row_key", row_key())
            .join(dropped_lines, "row_key", "left")
        )
        lines = F.col("lines")
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        deduped_text = F.array_join(
            F.transform(retained_indices, lambda line_idx: lines[line_idx]), "\n"
        )
        return joined.withColumn(
            "lines", F.split(F.coalesce("text", F.lit("")), "\n", -1)
        ).withColumns(
            {
                "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                    deduped_text
                ),
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
            }
        )

    def _commit(
        self, changes: Sequence[dict], references: DataFrame, delta: int
    ) -> None:
        last_summary = (
            changes[-1]
            if changes
            else {"change": -1, "repeated": 0, "shards": 0, "rule": self._rule}
        )
        change_id = last_summary["change"] + 1
        is_duplicate = F.col("n_docs") >= self.min_docs
        was_duplicate = F.col("n_docs_before") >= self.min_docs
        with self.folder.draft() as staging_dir:
            references = materialize(
                references.withColumn("delta", F.lit(delta)), staging_dir / "references"
            )
            counts = self._counts_after(changes, references, delta).withColumn(
                "change", F.lit(change_id)
            )
            counts = materialize(counts, staging_dir / "counts")
            filter_updates = counts.filter(is_duplicate != was_duplicate).withColumn(
                "joins", is_duplicate
            )
            n_added, n_removed = filter_updates.agg(
                F.count_if("joins"), F.count_if(~F.col("joins"))
            ).first()
            n_duplicates = last_summary["repeated"] + n_added - n_removed

            members = (
                _latest(
                    self._read("counts", changes).unionByName(counts), DIGEST_COLUMNS
                )
                if changes
                else counts
            )
            members = members.filter(is_duplicate)
            shards, required_shards = last_summary["shards"], block_count(
                n_duplicates, self.keys_per_shard
            )
            if required_shards <= shards:
                filters = update_filters(
                    self._filters(changes), filter_updates, members, shards
                )
            else:
                shards = max(2 * required_shards, MIN_SHARDS)
                filters = build_filters(members, shards)
            materialize(
                filters.withColumn("change", F.lit(change_id)), staging_dir / "filters"
            )
            self._publish(
                staging_dir,
                {
                    **last_summary,
                    "change": change_id,
                    "shards": shards,
                    "repeated": n_duplicates,
                },
            )

    def _publish(self, staging_dir: Folder, summary: dict) -> None:
        (staging_dir / SUMMARY_FILE).write_json(summary)
        staging_dir.publish_as(self._subfolder(summary["change"]))

    def _counts_after(
        self, changes: Sequence[dict], references: DataFrame, delta: int
    ) -> DataFrame:
        net_deltas = references.groupBy(DIGEST_COLUMNS).agg(
            F.sum("delta").alias("net"), F.max("doc_id").alias("largest")
        )
        counts = net_deltas.join(
            self._counts(changes, net_deltas.select(DIGEST_COLUMNS)),
            DIGEST_COLUMNS,
            "left",
        )
        keeper_id = F.greatest("keeper", "largest")
        if delta < 0:
            orphaned_digests = counts.filter("keeper = largest").select(DIGEST_COLUMNS)
            remaining_refs = self._references(changes, orphaned_digests).join(
                references, [*DIGEST_COLUMNS, "doc_id"], "left_anti"
            )
            counts = counts.join(
                remaining_refs.groupBy(DIGEST_COLUMNS).agg(
                    F.max("doc_id").alias("heir")
                ),
                DIGEST_COLUMNS,
                "left",
            )
            keeper_id = F.when(
                F.col("keeper") == F.col("largest"), F.col("heir")
            ).otherwise(F.col("keeper"))
        previous_count = F.coalesce("n_docs", F.lit(0))
        return counts.select(
            *DIGEST_COLUMNS,
            (previous_count + F.col("net")).alias("n_docs"),
            previous_count.alias("n_docs_before"),
            keeper_id.alias("keeper"),
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        min_chars = self.min_chars

        def create_mapper():
            return make_utf8_mapper(
                lambda text: (compute_line_digests(text, min_chars),)
            )

        keyed_docs = (
            wrap_documents(docs)
            .filter("doc_id IS NOT NULL")
            .withColumn("row_key", row_key())
        )
        digests = map_texts(
            keyed_docs,
            create_mapper,
            "lines array<struct<line int, high long, low long>>",
            ["row_key"],
        )
        return digests.select("row_key", F.inline("lines"))

    def _references(self, changes: Sequence[dict], lookup_keys: DataFrame) -> DataFrame:
        """Return the active (digest, document) pairs that match a row of `lookup_keys`."""
        salt_by = "low" if "doc_id" in lookup_keys.columns else "doc_id"
        return _get_active_references(
            look_up(
                self._read("references", changes),
                lookup_keys,
                lookup_keys.columns,
                salt_by,
            )
        )

    def _counts(
        self, changes: Sequence[dict], digests: DataFrame | None = None
    ) -> DataFrame:
        counts = self._read("counts", changes)
        if changes and digests is not None:
            counts = counts.join(materialize(digests), DIGEST_COLUMNS, "left_semi")
        return (_latest(counts, DIGEST_COLUMNS) if len(changes) > 1 else counts).select(
            *DIGEST_COLUMNS, "n_docs", "keeper"
        )

    def _filters(self, changes: Sequence[dict]) -> DataFrame:
        compatible_changes = [
            change for change in changes if change["shards"] == changes[-1]["shards"]
        ]
        filters = self._read("filters", compatible_changes)
        return (
            _latest(filters, ["shard"]) if len(compatible_changes) > 1 else filters
        ).drop("change")

    def _read(self, table: str, changes: Sequence[dict]) -> DataFrame:
        paths = [(self._subfolder(change["change"]) / table).path for change in changes]
        df = self.folder.spark.read.schema(SCHEMAS[table]).parquet(*paths)
        return df if paths else df.limit(0)

    def _changes(self) -> list[dict]:
        """Return the summaries of the latest compaction and all subsequent changes, oldest first."""
        change_ids = [
            int(name.removeprefix(CHANGE_DIR_PREFIX))
            for name in self.folder.names()
            if name.startswith(CHANGE_DIR_PREFIX)
        ]
        if not change_ids:
            return []
        last = self._summary(max(change_ids))
        if last["rule"] != self._rule:
            raise ValueError(
                f"the index in {self.folder.path} was built with {last['rule']}"
            )
        return [*map(self._summary, range(last.get("base", 0), last["change"])), last]

    def _summary(self, change_id: int) -> dict:
        return (self._subfolder(change_id) / SUMMARY_FILE).read_json()

    def _subfolder(self, change_id: int) -> Folder:
        return self.folder / f"{CHANGE_DIR_PREFIX}{change_id:06d}"

    @property
    def _rule(self) -> dict[str, int]:
        return {"min_chars": self.min_chars, "min_docs": self.min_docs}


def build_line_index(docs: DataFrame, folder: Folder | None = None) -> LineIndex:
    """Index `docs` with the default thresholds. `folder` defaults to a new folder in the shared workspace."""
    index = LineIndex(folder or get_work_folder(docs.sparkSession))
    index.insert(docs)
    return index


def compute_line_digests(text: bytes, min_chars: int) -> list[tuple[int, int, int]]:
    """Return (line index, digest high, digest low) for each normalized line of at least `min_chars` code points."""
    digests = []
    for line_idx, line in enumerate(text.lower().split(b"\n")):
        normalized = line.strip()
        if (
            len(normalized) >= 4 * min_chars
            or count_code_points(normalized) >= min_chars
        ):
            digests.append(
                (line_idx, *struct.unpack(">qq", xxhash.xxh3_128_digest(normalized)))
            )
    return digests


def _get_active_references(references: DataFrame) -> DataFrame:
    return (
        references.groupBy(*DIGEST_COLUMNS, "doc_id")
        .agg(F.sum("delta").alias("net"))
        .filter("net > 0")
        .drop("net")
    )


def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, "change").alias("latest"))
        .select(*keys, "latest.*")
    )
