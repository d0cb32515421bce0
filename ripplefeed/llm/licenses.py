"""Detect licenses and license notices in text.

An inverted index of winnowed template fingerprints finds candidate templates and their approximate positions. Each
candidate is verified with a banded word-level alignment that ignores case, punctuation, line breaks and comment
markers. Overlapping matches are resolved by alignment score, with ties going to the earlier template. A license can
also be detected from its prefix alone, but coverage and spans are always computed against its full text.

Texts are scanned in full without a shuffle. Null or empty text has no matches. Each input row produces one output row,
even if its `doc_id` is null or duplicated; empty input produces empty output. Other columns are ignored.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ripplefeed.llm.documents import make_utf8_mapper, map_texts, wrap_documents
from ripplefeed.llm.license_templates import LICENSE_PREFIXES, TEMPLATES
from ripplefeed.llm.winnowing import GRAM_SIZE, WINDOW_SIZE, WORD, align, winnow

MIN_COVERAGE = 0.75
MIN_FINGERPRINT_SHARE = 0.1
BAND_WORDS = 12
PREFILTER_BITS = 18
SPAN_FIELDS = "start long, end long"
MATCHES_TYPE = f"array<struct<license string, coverage double, {SPAN_FIELDS}, spans array<struct<{SPAN_FIELDS}>>>>"


class Match(NamedTuple):
    """`coverage` is the fraction of template words matched. `spans` are the contiguous matches, in code points."""

    license: str
    coverage: float
    start: int
    end: int
    spans: list[tuple[int, int]]


class TokenizedText:
    """The lowercased words of a text and their character offsets."""

    def __init__(self, text: str):
        self.words = [word.lower() for word in WORD.findall(text)]
        self.places = np.fromiter(
            (match.span() for match in WORD.finditer(text)),
            (np.int64, 2),
            len(self.words),
        )
        self._letters_through = np.cumsum(self.places[:, 1] - self.places[:, 0])

    def words_at(self, letter_positions: np.ndarray) -> list[int]:
        """Map positions returned by `winnow` to word indices."""
        return np.searchsorted(
            self._letters_through, letter_positions, side="right"
        ).tolist()


class Template(TokenizedText):
    """A tokenized license or notice template. `required` holds the word indices of each phrase in braces."""

    def __init__(self, license_id: str, text: str):
        super().__init__(text)
        self.license = license_id
        hashes, positions = winnow(text.encode())
        if not len(hashes):
            raise ValueError(
                f"a template of {license_id} has fewer than {GRAM_SIZE + WINDOW_SIZE - 1} letters and digits"
            )
        self.fingerprints = list(zip(hashes.tolist(), self.words_at(positions)))
        self.required = [
            range(*np.searchsorted(self.places[:, 0], m.span()))
            for m in re.finditer("{[^}]*}", text)
        ]
        self.required_words = {
            self.words[word_idx] for phrase in self.required for word_idx in phrase
        }

    def accepts(self, pairs: Sequence[tuple[int, int]], min_coverage: float) -> bool:
        """Check that an alignment meets `min_coverage` and matches every required phrase contiguously."""
        offsets = {
            template_pos: doc_pos - template_pos for template_pos, doc_pos in pairs
        }
        phrase_offsets = (
            {offsets.get(word_idx) for word_idx in phrase} for phrase in self.required
        )
        return len(pairs) >= min_coverage * len(self.words) and all(
            len(p) == 1 and None not in p for p in phrase_offsets
        )


class LicenseIndex:
    """Inverted index mapping each fingerprint to the templates and word positions where it occurs."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self._templates = [Template(*template) for template in templates]
        self._completions: dict[int, int] = {}
        for template_idx, (license_id, text) in enumerate(templates):
            if text in LICENSE_PREFIXES:
                self._completions[len(self._templates)] = template_idx
                self._templates.append(Template(license_id, LICENSE_PREFIXES[text]))
        self._min_coverage = min_coverage
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._screen = np.zeros(1 << PREFILTER_BITS, bool)
        for template_idx, template in enumerate(self._templates):
            for fingerprint, word_idx in template.fingerprints:
                self._postings.setdefault(fingerprint, []).append(
                    (template_idx, word_idx)
                )
                self._screen[fingerprint % len(self._screen)] = True
        self._known = np.array(sorted(self._postings), np.uint32)
        self._counts = np.zeros((len(self._known), len(self._templates)), np.int32)
        for template_idx, template in enumerate(self._templates):
            np.add.at(
                self._counts[:, template_idx],
                np.searchsorted(self._known, np.array(template.fingerprints)[:, 0]),
                1,
            )
        self._needed = MIN_FINGERPRINT_SHARE * self._counts.sum(axis=0)

    def scan(self, text: bytes) -> list[Match]:
        """Return the license matches in `text`, sorted by start offset."""
        hashes, positions = winnow(text)
        hits = np.flatnonzero(self._screen[hashes % len(self._screen)])
        entries = np.searchsorted(self._known, hashes[hits])
        is_indexed = self._known.take(entries, mode="clip") == hashes[hits]
        if not is_indexed.any():
            return []
        # Most English text shares a few fingerprints with a long license, so check hit counts before tokenizing.
        hits, (entries, hit_counts) = hits[is_indexed], np.unique(
            entries[is_indexed], return_counts=True
        )
        if not (hit_counts @ self._counts[entries] >= self._needed).any():
            return []
        doc = TokenizedText(text.decode(errors="replace"))
        alignments = []
        for template_idx, low, high in self._candidates(
            hashes[hits].tolist(), doc.words_at(positions[hits])
        ):
            template = self._templates[template_idx]
            if template.required_words.issubset(
                doc.words[max(low, 0) : high + len(template.words)]
            ):
                score, pairs = align(template.words, doc.words, low, high)
                if template.accepts(pairs, self._min_coverage):
                    full_template_idx = self._completions.get(
                        template_idx, template_idx
                    )
                    alignments.append((-score, full_template_idx, pairs))
                    if full_template_idx != template_idx:
                        full_words = self._templates[full_template_idx].words
                        score, full_pairs = align(
                            full_words, doc.words, low - BAND_WORDS, high + BAND_WORDS
                        )
                        if not set(pairs).isdisjoint(full_pairs):
                            alignments.append((-score, full_template_idx, full_pairs))

        matches = []
        is_covered = np.zeros(len(doc.words), bool)
        for _, template_idx, pairs in sorted(alignments):
            word_indices = np.array(pairs)[:, 1]
            if not is_covered[word_indices[0] : word_indices[-1] + 1].any():
                is_covered[word_indices[0] : word_indices[-1] + 1] = True
                matches.append(
                    _build_match(self._templates[template_idx], doc, word_indices)
                )
        return sorted(matches, key=lambda match: match.start)

    def _candidates(
        self, fingerprints: Sequence[int], word_indices: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the template index and band bounds for each cluster of diagonals with enough fingerprint hits."""
        diagonals_by_template = defaultdict(list)
        for fingerprint, word_idx in zip(fingerprints, word_indices):
            for template_idx, template_word_idx in self._postings[fingerprint]:
                diagonals_by_template[template_idx].append(word_idx - template_word_idx)
        for template_idx, diagonals in diagonals_by_template.items():
            # Back-to-back occurrences are one template length apart and must fall into separate clusters.
            template = self._templates[template_idx]
            diagonals = sorted(diagonals)
            start = 0
            width = len(template.words) // 2
            while start < len(diagonals):
                end = bisect_right(diagonals, diagonals[start] + width)
                if end - start >= MIN_FINGERPRINT_SHARE * len(template.fingerprints):
                    yield template_idx, diagonals[start] - min(
                        width, BAND_WORDS
                    ), diagonals[end - 1] + min(width, BAND_WORDS)
                start = end


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return `doc_id` and `matches`, an array of `Match`, for each row. `templates` are (license id, text) pairs."""
    index = LicenseIndex(templates, min_coverage)
    return map_texts(
        wrap_documents(docs),
        lambda: make_utf8_mapper(lambda text: (index.scan(text),)),
        f"matches {MATCHES_TYPE}",
    )


def _build_match(
    template: Template, doc: TokenizedText, word_indices: np.ndarray
) -> Match:
    runs = np.split(word_indices, np.flatnonzero(np.diff(word_indices) > 1) + 1)
    spans = [(int(doc.places[run[0], 0]), int(doc.places[run[-1], 1])) for run in runs]
    return Match(
        template.license,
        len(word_indices) / len(template.words),
        spans[0][0],
        spans[-1][1],
        spans,
    )
