"""Byte-level BPE tokenization using tiktoken and a local rank file.

Token ids are stored in `ids`, a binary column of little-endian unsigned 32-bit integers that a training data loader
can memory-map directly. Special tokens are treated as ordinary text. Decoding returns raw bytes, because a slice of
the ids may end in the middle of a character.

Null or empty text encodes to no ids, and null or empty ids decode to empty bytes. Texts are never truncated. Each
input row produces one output row, even if its `doc_id` is null or duplicated; other columns are ignored.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.llm.documents import make_text_mapper, map_texts, wrap_documents

# Pre-tokenization pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a character that always ends a SPLIT_PATTERN match, regardless of the surrounding text.
SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[A-Za-z](?=[!-@])|[0-9](?=[!-/:-~])")
CHUNK_CHARS = 16_384
ID_TYPE = np.dtype("<u4")


class ByteBpe:
    """BPE tokenizer built from a rank file with one base64-encoded token and its rank per line."""

    def __init__(self, rank_data: bytes, chunk_chars: int = CHUNK_CHARS):
        fields = rank_data.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._merging: tiktoken.Encoding | None = None
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. Chunking does not affect the result."""
        return b"".join(np.array(ids, ID_TYPE).tobytes() for ids in self._id_runs(text))

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token ids to bytes. Raises KeyError if an id is not in the rank file."""
        token_ids = np.frombuffer(ids, ID_TYPE)
        chunk_size = self._chunk_chars
        chunks = (
            token_ids[start : start + chunk_size].tolist()
            for start in range(0, len(token_ids), chunk_size)
        )
        return b"".join(map(self._splitting.decode_bytes, chunks))

    def _id_runs(self, text: str) -> Iterator[list[int]]:
        for chunk in split_into_chunks(text, self._chunk_chars):
            if len(chunk) <= 2 * self._chunk_chars:
                yield self._splitting.encode_ordinary(chunk)
            else:
                # Pre-tokenize in Python, because a very long match overflows the stack in tiktoken's regex engine.
                self._merging = self._merging or self._encoding(r"(?s).+")
                yield from (
                    self._merging.encode_ordinary(match[0])
                    for match in regex.finditer(SPLIT_PATTERN, chunk)
                )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_into_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Split text into chunks, each ending at the first safe boundary after `chunk_size` characters."""
    start = 0
    while start < len(text):
        boundary = SAFE_BOUNDARY.search(text, start + chunk_size - 1)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


def encode(
    docs: DataFrame, rank_path: str | Path, decode_again: bool = False
) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` per row. `decode_again` adds `decoded` for a same-pass round-trip check."""
    rank_data = Path(rank_path).read_bytes()

    def create_mapper():
        tokenizer = ByteBpe(rank_data)

        def encode_text(text: str) -> tuple[bytes, ...]:
            ids = tokenizer.encode(text)
            return (ids, tokenizer.decode(ids)) if decode_again else (ids,)

        return make_text_mapper(encode_text)

    encoded = map_texts(
        wrap_documents(docs),
        create_mapper,
        "ids binary, decoded binary" if decode_again else "ids binary",
    )
    return encoded.withColumn(
        "n_tokens", (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )


def count_bpe_tokens(
    docs: DataFrame, rank_path: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and `n_tokens` for each row. Token ids are discarded within the task."""
    rank_data = Path(rank_path).read_bytes()

    def create_mapper():
        tokenizer = ByteBpe(rank_data)
        return make_text_mapper(
            lambda text: (len(tokenizer.encode(text)) // ID_TYPE.itemsize,)
        )

    return map_texts(docs, create_mapper, "n_tokens long", keep)


def decode(encoded: DataFrame, rank_path: str | Path) -> DataFrame:
    """Decode `ids` to raw bytes in a `decoded` column, replacing any existing column of that name."""
    rank_data = Path(rank_path).read_bytes()

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteBpe(rank_data)
        for batch in batches:
            yield pa.array(
                [tokenizer.decode(ids.as_py() or b"") for ids in batch], pa.binary()
            )

    return encoded.withColumn("decoded", F.arrow_udf(decode_batches, "binary")("ids"))
