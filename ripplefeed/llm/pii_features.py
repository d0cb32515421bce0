"""Candidate segment generation and span-level feature extraction for the PII CRF.

A candidate has at most `MAX_ENTITY_TOKENS` tokens, with no punctuation between them. It starts at a token containing a
digit, an @ or an access key pattern, shortly after a cue word, or at a token whose word shape the model has learned
from its labels. Tokens that no candidate covers cannot be part of an entity, so a line splits into token sequences
that are decoded independently, and a line with no candidate start is skipped.
"""

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache, partial
from itertools import takewhile

from ripplefeed.llm.pii_patterns import find_matching_kinds
from ripplefeed.llm.semi_crf import Lattice

MAX_ENTITY_TOKENS = 7
INNER_GAPS = {" ", ") "}
DIGITS_AS_NINES = str.maketrans("012345678", "9" * 9)

# Cue words that typically precede a credential or a person's name.
SECRET_CUES = "password passwd passphrase pwd passwort secret token apikey api_key api-key access_key bearer".split()
NAME_CUES = "mr mrs ms dr prof herr frau mme sr sra name dear".split()
# Published access key formats for some common services.
ACCESS_KEY = re.compile(
    "(?:AKIA|ASIA)[A-Z0-9]{16}|(?:AIza|gh[opsu]_|github_pat_|sk_live_|xox[abp]-)[A-Za-z0-9_-]{20,}"
)
STREET_WORDS = "street st avenue ave road rd lane drive boulevard blvd court".split()

_CUE = rf"(?i:(?:{'|'.join(SECRET_CUES)}|\b(?:{'|'.join(NAME_CUES)}))\b)"
CUE = re.compile(f"{_CUE}$", re.ASCII)
CANDIDATE_START = re.compile(rf"[0-9@]|\b(?:{ACCESS_KEY.pattern})", re.ASCII)
# Matches every line with a rule-based candidate start or a PII regex match. Also compatible with Arrow's regex engine.
PREFILTER_PATTERN = f"{CANDIDATE_START.pattern}|{_CUE}"

IPV6 = re.compile(r"(?:[0-9a-fA-F]{1,4}::?){3,7}[0-9a-fA-F]{1,4}\b")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
TOKEN = re.compile(
    IPV6.pattern + r"""|(?:[+(](?=[0-9]))?\w(?:[^\s=:,;&?"'<>\[\]{}]*\w)?"""
)


class TokenizedLine:
    """A line of text with its tokens and their word classes and shapes."""

    def __init__(self, text: str):
        self.text = text
        self.tokens = list(TOKEN.finditer(text))
        self._classes = [_word_class(token[0]) for token in self.tokens]
        # Both lists have one more entry than there are tokens: an empty word shape and the trailing text, respectively.
        self._outlines = _word_shape(
            "".join(f"{token[0]}\n" for token in self.tokens)
        ).split("\n")
        self._gaps = TOKEN.split(text)
        self._continuations = [
            gap + shape for gap, shape in zip(self._gaps, self._outlines, strict=True)
        ]

    def plain_tokens(self) -> dict[int, str]:
        """Map character offset to word shape for tokens that no pattern or cue word marks as a candidate start."""
        cued_indices = {
            i + offset
            for i, token in enumerate(self.tokens)
            if CUE.search(token[0])
            for offset in (1, 2)
        }
        return {
            token.start(): self._outlines[i]
            for i, token in enumerate(self.tokens)
            if i not in cued_indices and not CANDIDATE_START.search(token[0])
        }

    def lattices(
        self, start_shapes: Container[str] = ()
    ) -> Iterator[tuple[list[re.Match], Lattice]]:
        """Yield each token sequence covered by candidates, including the token after it, with its lattice."""
        skipped_offsets = {
            offset
            for offset, shape in self.plain_tokens().items()
            if shape not in start_shapes
        }
        max_lengths = [
            0 if token.start() in skipped_offsets else self._reach(i)
            for i, token in enumerate(self.tokens)
        ]
        sequences: list[range] = []
        for start, length in enumerate(max_lengths):
            if length:
                previous = (
                    sequences.pop()
                    if sequences and start in sequences[-1]
                    else range(start, start)
                )
                sequences.append(
                    range(previous.start, max(previous.stop, start + length + 1))
                )
        for seq in sequences:
            features = partial(self._features, seq.start)
            yield self.tokens[seq.start : seq.stop], Lattice(
                max_lengths[seq.start : seq.stop], features
            )

    def _reach(self, start: int) -> int:
        gaps = self._gaps[start + 1 : min(start + MAX_ENTITY_TOKENS, len(self.tokens))]
        return 1 + len(list(takewhile(INNER_GAPS.__contains__, gaps)))

    def _features(self, sequence_start: int, offset: int, length: int) -> list[str]:
        """Extract span and context features for the candidate starting `offset` tokens after `sequence_start`."""
        start = sequence_start + offset
        end = sequence_start + offset + length
        value = self.text[self.tokens[start].start() : self.tokens[end - 1].end()]
        prev2, prev1 = ["", "", *self._classes[max(start - 2, 0) : start]][-2:]
        cue = (
            prev1
            if prev1.startswith("<")
            else f"{prev2} {prev1}" if prev2.startswith("<") else ""
        )
        opening = self._gaps[start].strip(" ")[:1]
        n_adjacent_numbers = (self._outlines[start - 1] == "9") + (
            self._outlines[end] == "9"
        )

        validity = _detect_format(value)
        if length == 1:
            shape = validity or self._outlines[start]
            band = _entropy_band(value)
        else:
            shape = self._outlines[start] + "".join(
                self._continuations[start + 1 : end]
            )
            band = None
        return [
            *_shape_features(
                length,
                shape[:24],
                frozenset(shape),
                validity,
                band,
                cue,
                opening,
                n_adjacent_numbers,
            ),
            f"layout {value[:32].translate(DIGITS_AS_NINES)}",
            f"before {prev1}",
            f"last {self._classes[end - 1]} {shape[:12]}",
            f"edge {self._outlines[end - 1][:4]}|{self._continuations[end][:3]}",
        ]


@lru_cache(maxsize=4096)
def _shape_features(
    length: int,
    outline: str,
    symbols: frozenset,
    validity: str,
    band: int | None,
    cue: str,
    opening: str,
    numbers: int,
) -> tuple[str, ...]:
    """Build the features that do not depend on a candidate's exact text. Cached because many candidates share them."""
    char_classes = "".join(
        sorted({symbol if symbol in "Aa9 " else "#" for symbol in symbols})
    )
    return (
        "entity",
        f"tokens {length}",
        f"outline {outline}",
        f"valid {validity}",
        f"form {validity} {band} {char_classes}" if length == 1 else f"form {validity}",
        f"among numbers {numbers} {length > 1}",
        f"unannounced {not cue} {validity} {length > 1}",
        f"cue {cue}{opening} {min(length, 4)}",
        f"cue and mix {cue}{opening} {char_classes}",
        f"cue and outline {cue} {outline[:12]}",
    )


def _word_class(word: str) -> str:
    word = word.lower()
    if word.endswith(tuple(SECRET_CUES)):
        return "<secret>"
    return (
        "<street>"
        if word in STREET_WORDS
        else f"<{word}>" if word in NAME_CUES else word[:16]
    )


def _word_shape(value: str) -> str:
    """Collapse each run of uppercase letters to A, other letters to a, and digits to 9."""
    return re.sub(
        "[0-9]+", "9", re.sub(r"[^\W\d_A]+", "a", re.sub("[A-ZÀ-ÖØ-Þ]+", "A", value))
    )


def _entropy_band(value: str) -> int:
    """Bucket the value's total Shannon entropy, estimated from its character frequencies, into bands 0 to 4."""
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return min(int(entropy_bits / 16), 4)


def _detect_format(value: str) -> str:
    """Return the format that the entire value matches, validating any check digits, or an empty string if none."""
    if IBAN.fullmatch(value):
        rearranged = (value[4:] + value[:4]).replace(" ", "")
        return (
            "iban"
            if int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
            else ""
        )
    if IPV6.fullmatch(value):
        return "ip" if "::" in value or value.count(":") == 7 else ""
    return (
        "key" if ACCESS_KEY.fullmatch(value) else " ".join(find_matching_kinds(value))
    )
