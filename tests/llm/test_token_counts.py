import random
import re
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ripplefeed.llm import plans, token_counts
from ripplefeed.llm.token_counts import Trie, UnigramModel
from ripplefeed.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import read_rows
from tests.support import to_multiset


def viterbi_segment(model, word):
    """Return the best segmentation's score and token count for one pre-token, using a plain Viterbi search."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        pieces = [
            (start, model.scores.get(word[start:end]))
            for start in range(max(end - 16, 0), end)
        ]
        candidates = [
            (best[start][0] + score, best[start][1] + 1)
            for start, score in pieces
            if score is not None
        ]
        if word[end - 1] not in model.scores:
            candidates.append(
                (
                    best[-1][0] + model.unknown_score,
                    best[-1][1] + len(word[end - 1].encode()),
                )
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


def build_unigram_model_file(scores):
    """Serialize a SentencePiece unigram model with byte fallback from the given piece scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    normalizer_spec = encode_field(3, b"\x20\x00")
    return b"".join(
        [
            *special_pieces,
            *(encode_piece(text, score, 1) for text, score in scores.items()),
            trainer_spec,
            normalizer_spec,
        ]
    )


@pytest.fixture(params=[0, 2**20], ids=["by_level", "by_piece"])
def either_forward_step(request, monkeypatch):
    monkeypatch.setattr(token_counts, "WIDE_LEVEL", request.param)


def test_counts_match_reference_viterbi(spark, any_corpus):
    model = UnigramModel(resolve_vocabulary_path(plans.PIECE_FILE).read_bytes())
    segment = cache(lambda word: viterbi_segment(model, word))
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        words = (
            re.findall("\n|▁*[^▁\n]+|▁+", f" {text}".replace(" ", "▁")) if text else []
        )
        expected.append((doc_id, len(words), sum(segment(word)[1] for word in words)))
    assert to_multiset(
        plans.unigram_token_counts(spark, any_corpus).drop("log_probability")
    ) == to_multiset(expected)


def test_counts_match_sentencepiece_for_unigram_model(monkeypatch, either_forward_step):
    monkeypatch.setattr(token_counts, "NODES_PER_STEP", 50)
    rng = random.Random(0)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcé", k=rng.randint(1, 5)))
        for _ in range(150)
    }
    model_proto = build_unigram_model_file(
        {piece: -rng.uniform(1, 12) for piece in sorted(pieces - {"é"} | {"▁", "▁▁"})}
    )
    texts = [
        "".join(rng.choices("aaabbcé  \n漢", k=rng.randint(0, 80))) for _ in range(300)
    ]
    actual = [
        n_tokens for _, n_tokens, _ in UnigramModel(model_proto).count(pa.array(texts))
    ]
    assert actual == list(
        map(len, SentencePieceProcessor(model_proto=model_proto).encode(texts))
    )


@pytest.mark.parametrize("letters", ["a", "etaoinshr", "的一是不了𠀀"])
def test_counts_long_unspaced_texts_batched_with_short_words(letters):
    model = UnigramModel(resolve_vocabulary_path(plans.PIECE_FILE).read_bytes())
    rng = random.Random(0)
    unspaced_text = "".join(rng.choices(letters, k=3 * token_counts.NODES_PER_STEP))
    texts = [
        unspaced_text,
        f"{unspaced_text[:-9]}x",
        *("".join(rng.choices("etaoinshr", k=9)) for _ in range(4000)),
    ]
    expected = [(1, *reversed(viterbi_segment(model, f"▁{text}"))) for text in texts]
    assert model.count(pa.array(texts)) == expected


def test_tie_break_prefers_longer_last_piece(either_forward_step):
    model = UnigramModel(
        build_unigram_model_file({"▁": -0.5, "a": -1.5, "b": -1.5, "ab": -3.0})
    )
    assert model.count(pa.array(["ab", ""])) == [(1, 2, -3.5), (0, 0, 0)]
    assert model.count(pa.array([""])) == [(0, 0, 0)]


@given(st.sets(st.text("ab\x00😀", min_size=1, max_size=6)))
def test_trie_has_one_node_per_distinct_prefix(strings):
    trie = Trie(sorted(strings))
    prefixes = [""]
    for parent, code_point in zip(trie.parent[1:], trie.letter[1:]):
        prefixes.append(prefixes[parent] + chr(code_point))
    assert sorted(prefixes) == sorted(
        {""} | {string[: i + 1] for string in strings for i in range(len(string))}
    )
    assert [prefixes[node] for node in trie.terminals] == sorted(strings)
