import base64
import struct
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplefeed.llm import plans
from ripplefeed.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode,
    encode,
    split_into_chunks,
)
from ripplefeed.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import make_documents_df, make_edge_case_documents, read_rows
from tests.support import to_multiset, create_dataframe


@pytest.fixture(scope="module")
def rank_path():
    return resolve_vocabulary_path(plans.RANK_FILE)


@pytest.fixture(scope="module")
def in_one_call(rank_path):
    lines = map(bytes.split, rank_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token) for token in encoding.encode_ordinary(text)
    )


def test_digests_match_unchunked_encoding(spark, any_corpus, in_one_call):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        ids = in_one_call(text or "")
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert to_multiset(plans.bpe_round_trip(spark, any_corpus)) == to_multiset(expected)


@settings(max_examples=1000)
@given(st.text(" \t\n\r\x1c\x85\xa0 'stlreA19٣.!_é漢"), st.integers(1, 5))
def test_chunking_preserves_split_pattern_matches(text, chunk_size):
    matches = [
        match
        for chunk in split_into_chunks(text, chunk_size)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_small_chunks_produce_same_token_ids(rank_path, in_one_call):
    codec = ByteBpe(rank_path.read_bytes(), chunk_chars=3)
    for _, text in make_edge_case_documents():
        assert codec.encode(text or "") == in_one_call(text or "")


@pytest.mark.parametrize("unit", [" ", "a", "漢", "\n"])
def test_long_text_without_boundaries_round_trips(rank_path, unit):
    codec = ByteBpe(rank_path.read_bytes())
    text = unit * 1_100_000 + "end"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_token_ids_decode_to_original_bytes(spark, rank_path):
    decoded_df = decode(
        encode(make_documents_df(spark, make_edge_case_documents()), rank_path),
        rank_path,
    ).select("doc_id", "decoded")
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_documents()
    )


def test_token_ids_truncated_mid_character_decode_to_raw_bytes(
    spark, rank_path, in_one_call
):
    df = create_dataframe(
        spark,
        [(in_one_call("😀")[:4], "old"), (None, "old")],
        "ids binary, decoded string",
    )
    assert [row.decoded for row in decode(df, rank_path).collect()] == [
        b"\xf0\x9f\x98",
        b"",
    ]
