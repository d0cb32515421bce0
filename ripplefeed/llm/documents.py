"""The common document schema used by operators, and helpers for mapping Python functions over document text."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ripplefeed.operators.combine import named

SLICE_BYTES = 2**21

TextFunction = Callable[[pa.Array], Iterable[Sequence]]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting all columns except `text` in a `row` struct to avoid name collisions."""
    metadata_cols = [named(name) for name in docs.columns if name.lower() != "text"]
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(*metadata_cols).alias("row"),
    )


def unwrap_documents(wrapped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original `columns` of wrapped documents, using the current value of `text`."""
    output_cols = (
        F.col("text") if name.lower() == "text" else F.col("row")[name]
        for name in columns
    )
    return wrapped.select(*output_cols).toDF(*columns)


def row_key() -> Column:
    """Build a join key that distinguishes rows with a duplicate or null `doc_id`, unless their texts also match."""
    # Match the key's type after a Parquet round trip; otherwise a join would add an implicit cast and an extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id long, text_hash long>"
    )


def map_texts(
    docs: DataFrame,
    mapper_factory: Callable[[], TextFunction],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, followed by the `schema` columns computed from its `text`.

    Each task calls `mapper_factory` once and passes the resulting mapper batches of about 2 MB of complete texts.
    Nulls become empty strings and invalid UTF-8 bytes become U+FFFD. The mapper must return one tuple per text.
    Unlike a scalar UDF, it is evaluated only once per row even when followed by a filter.
    """
    result_schema = StructType.fromDDL(schema)
    result_type = pa.struct(list(to_arrow_schema(result_schema)))
    inputs = docs.select(
        *(named(name) for name in keep if name != "text"),
        F.make_valid_utf8("text").alias("text")
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in batches:
            for batch_slice in _slice_batch(batch):
                results = pa.array(
                    list(mapper(pc.fill_null(batch_slice["text"], ""))), result_type
                )
                columns = [*(batch_slice[name] for name in keep), *results.flatten()]
                yield pa.record_batch(columns, names=[*keep, *result_type.names])

    return inputs.mapInArrow(
        map_partition,
        StructType([*(inputs.schema[name] for name in keep), *result_schema]),
    )


def make_text_mapper(function: Callable[[str], Sequence]) -> TextFunction:
    """Return a mapper that applies `function` to each text in a batch."""
    return lambda texts: map(function, texts.to_pylist())


def make_utf8_mapper(function: Callable[[bytes], Sequence]) -> TextFunction:
    """Return a mapper that passes `function` each text as UTF-8 bytes (ASCII-only `split`, `strip` and `lower`)."""
    return lambda texts: map(function, texts.cast(pa.large_binary()).to_pylist())


def count_code_points(utf8: bytes) -> int:
    """Count the Unicode code points in UTF-8 encoded text."""
    return len(utf8) if utf8.isascii() else len(utf8.decode(errors="replace"))


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    _, offsets, counts = np.unique(
        np.cumsum(sizes) // SLICE_BYTES, return_index=True, return_counts=True
    )
    return map(batch.slice, offsets.tolist(), counts.tolist())
