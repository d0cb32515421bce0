"""Count tokens under a unigram model, using Viterbi segmentation over a prefix trie.

The best segmentation of a prefix does not depend on what follows it. A task therefore inserts the distinct pre-tokens
of each batch of texts into a trie, and computes the forward score of a node once for all pre-tokens that share its
prefix. Terminal nodes store the token counts, which are then summed per text. No shuffle is required.

A null or empty text has no tokens. Texts and pre-tokens are never truncated. Ties between segmentations are broken in
favour of the longer last piece. Every input row produces one output row, even if its `doc_id` is null or duplicated;
empty input produces empty output.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ripplefeed.llm.documents import map_texts

UNKNOWN_PENALTY = 10.0
CODE_POINT_BITS = 21
NODES_PER_STEP = 2**14
# Approximate minimum number of nodes per trie level at which vectorising a whole level pays off.
WIDE_LEVEL = 32
# SentencePiece encodes a space as ▁. No piece spans a line break or extends from a word into the next space.
PRE_TOKEN = re.compile("▁*+[^▁\n]+|▁+|\n")


class Trie:
    """An array-backed trie of sorted, distinct, non-empty strings. Nodes are in level order, with the root at index 0.

    `parent`, `letter` and `depth` describe each node, and `terminals` holds the node at which each string ends.
    """

    def __init__(self, strings: Sequence[str]):
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        positions = np.arange(len(code_points))
        first_position = np.repeat(np.cumsum(lengths) - lengths, lengths)
        offsets = positions - first_position

        # Each string reuses the nodes of its common prefix with the previous string, and adds nodes for the remainder.
        previous_length = np.repeat(np.r_[0, lengths][:-1], lengths)
        differs = (offsets >= previous_length) | (
            code_points != code_points[positions - previous_length]
        )
        adds_node = (
            np.maximum.accumulate(np.where(differs, positions, -1)) >= first_position
        )

        level_order = np.argsort(offsets, kind="stable")
        node_ids = np.empty_like(positions)
        node_ids[level_order] = np.cumsum(adds_node[level_order])
        node_positions = level_order[adds_node[level_order]]
        self.parent = np.r_[
            0, np.where(offsets[node_positions] > 0, node_ids[node_positions - 1], 0)
        ]
        self.letter = np.r_[0, code_points[node_positions]]
        self.depth = np.r_[0, offsets[node_positions] + 1]
        self.terminals = node_ids[np.cumsum(lengths) - 1]


class UnigramModel:
    """A unigram model loaded from a SentencePiece model file. `scores` maps each piece to its log-probability.

    Unigram files store log-probabilities directly. BPE files store only integer merge ranks, so probabilities are
    derived from each piece's position in the file using Zipf's law. An out-of-vocabulary character counts as one token
    per byte if the model has byte fallback, and as a single token otherwise.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        special_token_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        all_ids = list(range(processor.vocab_size()))
        piece_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_token_checks], axis=0)
        ).tolist()
        scores = processor.get_score(piece_ids)
        if all(score.is_integer() for score in scores):
            weights = 1 / np.arange(1, len(piece_ids) + 1)
            scores = np.log(weights / weights.sum()).tolist()
        self.scores = dict(zip(processor.id_to_piece(piece_ids), scores))
        self.unknown_score = min(scores) - UNKNOWN_PENALTY
        self._byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))

        # Pieces are matched backwards from their last character, using a trie of reversed pieces with sorted edges.
        reversed_pieces = sorted(piece[::-1] for piece in self.scores)
        reversed_trie = Trie(reversed_pieces)
        self._edges = (reversed_trie.parent << CODE_POINT_BITS | reversed_trie.letter)[
            1:
        ]
        self._ending_scores = np.full(len(reversed_trie.parent), -np.inf)
        self._ending_scores[reversed_trie.terminals] = [
            self.scores[piece[::-1]] for piece in reversed_pieces
        ]

    def pre_tokens(self, text: str) -> list[str]:
        """Normalise the text using the model's rules and split it into pre-tokens that are segmented independently."""
        return PRE_TOKEN.findall(self._processor.normalize(text))

    def count(self, texts: pa.Array) -> Iterable[tuple[int, int, float]]:
        """Return each text's pre-token count, and the token count and log-probability of its best segmentation."""
        pre_token_lists = pa.array(
            map(self.pre_tokens, texts.to_pylist()), pa.large_list(pa.large_string())
        )
        encoded = pre_token_lists.flatten().dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        trie = Trie(encoded.dictionary.take(order).to_pylist())
        forward_scores, token_counts = self.forward(trie)
        terminals = trie.terminals[np.argsort(order)][encoded.indices.to_numpy()]
        nodes_by_text = (
            terminals[start:end]
            for start, end in pairwise(pre_token_lists.offsets.to_pylist())
        )
        return [
            (len(nodes), token_counts[nodes].sum(), forward_scores[nodes].sum())
            for nodes in nodes_by_text
        ]

    def forward(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Compute the score and token count of the best segmentation of each node's prefix."""
        size = len(trie.parent)
        forward_scores = np.r_[0, np.full(size - 1, -np.inf)]
        token_counts = np.zeros(size, np.int64)
        for offset in range(1, size, NODES_PER_STEP):
            nodes = np.arange(offset, min(offset + NODES_PER_STEP, size))
            origins, scores, tokens = self._last_pieces(trie, nodes)
            level_starts = np.flatnonzero(
                np.diff(trie.depth[nodes], prepend=0)
            ).tolist()
            if len(nodes) < WIDE_LEVEL * len(level_starts):
                node_idx, piece_idx = np.nonzero(np.isfinite(scores.T))
                pieces = (
                    nodes[node_idx],
                    *(
                        values[piece_idx, node_idx]
                        for values in (origins, scores, tokens)
                    ),
                )
                _extend_by_piece(
                    memoryview(forward_scores),
                    memoryview(token_counts),
                    zip(*map(memoryview, pieces)),
                )
                continue
            for start, end in pairwise([*level_starts, len(nodes)]):
                totals = forward_scores[origins[:, start:end]] + scores[:, start:end]
                best = totals.argmax(axis=0), np.arange(start, end)
                forward_scores[offset + start : offset + end] = totals.max(axis=0)
                token_counts[offset + start : offset + end] = (
                    token_counts[origins[best]] + tokens[best]
                )
        return forward_scores, token_counts

    def _last_pieces(
        self, trie: Trie, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the origin node, score and token count of every piece ending at each node, longest piece first."""
        origins, scores = [], []
        active = np.arange(len(nodes))
        ancestors = nodes
        suffix_nodes = np.zeros_like(nodes)
        while len(active):
            edges = suffix_nodes << CODE_POINT_BITS | trie.letter[ancestors[active]]
            edge_idx = np.searchsorted(self._edges, edges)
            matched = (self._edges.take(edge_idx, mode="clip") == edges) & (
                ancestors[active] > 0
            )
            active = active[matched]
            ancestors = trie.parent[ancestors]
            suffix_nodes = edge_idx[matched] + 1
            origins.insert(0, ancestors)
            scores.insert(0, np.full(len(nodes), -np.inf))
            scores[0][active] = self._ending_scores[suffix_nodes]
        tokens = np.ones((len(origins), len(nodes)), np.int64)
        is_unknown = np.isinf(scores[-1])
        scores[-1][is_unknown] = self.unknown_score
        if self._byte_fallback:
            tokens[-1, is_unknown] = [
                len(chr(code_point).encode())
                for code_point in trie.letter[nodes[is_unknown]]
            ]
        return np.array(origins), np.array(scores), tokens


def count_tokens(
    docs: DataFrame, model_path: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns, `n_pre_tokens`, `n_tokens` and `log_probability`. Other columns are ignored."""
    model_proto = Path(model_path).read_bytes()
    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    return map_texts(docs, lambda: UnigramModel(model_proto).count, schema, keep)


def _extend_by_piece(
    scores: memoryview,
    counts: memoryview,
    pieces: Iterable[tuple[int, int, float, int]],
) -> None:
    """Run a scalar forward step for the deep, narrow branches of text without spaces. `pieces` must be in node order."""
    for node, origin, score, tokens in pieces:
        if (total := scores[origin] + score) > scores[node]:
            scores[node], counts[node] = total, counts[origin] + tokens
