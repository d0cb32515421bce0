"""Detect and redact PII using fixed patterns and a semi-Markov conditional random field (CRF).

Pattern matches form the base spans, which are always kept. The CRF adds entities that patterns cannot reliably detect:
credentials, names after a title, street addresses, account and ID numbers, and other phone number and network address
formats. Predictions already covered by base spans are discarded. Spans never cross a line break.

Texts are scanned in full, with no shuffle. Null and empty texts have no spans and are left unchanged. Spans with the
same start are ordered by `KINDS`. Each input row produces one output row, even if its `doc_id` is null or duplicated.
Empty input produces empty output. Other columns do not affect detection, regardless of their names.
"""

import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.llm.documents import map_texts, unwrap_documents, wrap_documents
from ripplefeed.llm.pii_examples import generate_synthetic_examples
from ripplefeed.llm.pii_features import (
    MAX_ENTITY_TOKENS,
    PREFILTER_PATTERN,
    TokenizedLine,
)
from ripplefeed.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from ripplefeed.llm.semi_crf import SemiCrf

KINDS = (*PATTERNS, "secret", "national_id", "iban", "address", "name")
SPANS_TYPE = "array<struct<kind string, start long, end long>>"
SAMPLE_ROWS = 2500


@dataclass(frozen=True)
class PiiModel(SemiCrf):
    """A CRF plus the shapes of the tokens that start labelled spans without a digit, @ or cue word."""

    start_outlines: frozenset[str] = frozenset()


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> PiiModel:
    """Train on a hash-based sample of up to `sample_rows` labelled rows, each with a short `text` and its `spans`."""
    sample = (
        labelled.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .limit(sample_rows)
    )
    return train(
        (text, [Span(*span) for span in spans]) for text, spans in sample.collect()
    )


def train(examples: Iterable[tuple[str, Sequence[Span]]]) -> PiiModel:
    """Train the CRF on (text, spans) examples. Candidate segments start at every token shaped like a labelled start.

    Labelled spans that still match no candidate segment are skipped with a warning.
    """
    lines = []
    start_shapes = set()
    unmatched_spans = set()
    for example_idx, (text, spans) in enumerate(examples):
        labels, offset = {
            (span.start, span.end): KINDS.index(span.kind) + 1 for span in spans
        }, 0
        starts = {start for start, _ in labels}
        unmatched_spans.update((example_idx, *bounds) for bounds in labels)
        for line in map(TokenizedLine, text.split("\n")):
            start_shapes.update(
                shape
                for token_start, shape in line.plain_tokens().items()
                if offset + token_start in starts
            )
            lines.append((example_idx, line, offset, labels))
            offset += len(line.text) + 1

    training_data = []
    for example_idx, line, offset, labels in lines:
        for tokens, lattice in line.lattices(start_shapes):
            segment_bounds = {
                segment: _segment_to_offsets(tokens, segment, offset)
                for segment in lattice.candidates()
            }
            training_data.append(
                (
                    lattice,
                    {
                        segment: labels[bounds]
                        for segment, bounds in segment_bounds.items()
                        if bounds in labels
                    },
                )
            )
            unmatched_spans.difference_update(
                (example_idx, *bounds) for bounds in segment_bounds.values()
            )
    if unmatched_spans:
        warnings.warn(
            f"{len(unmatched_spans)} labelled spans cannot be learned: a span must be 1 to {MAX_ENTITY_TOKENS} whole tokens "
            f"of one line without punctuation between them. The first (example, start, end): {sorted(unmatched_spans)[:5]}",
            stacklevel=2,
        )
    crf = SemiCrf.fit(training_data, len(KINDS) + 1)
    return PiiModel(crf.features, crf.weights, crf.transitions, frozenset(start_shapes))


@cache
def default_model() -> PiiModel:
    """Return the default model, trained on synthetic examples once per process."""
    return train(generate_synthetic_examples(SAMPLE_ROWS))


def detect_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return `doc_id`, `base_spans` and `spans` (base plus CRF) for each row. A span is (`kind`, `start`, `end`)."""
    model = model or default_model()
    return map_texts(
        wrap_documents(docs),
        lambda: lambda texts: scan(texts, model),
        f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def redact(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as [EMAIL], preserving other columns."""
    model = model or default_model()

    def mask_texts(texts: pa.Array) -> Iterator[tuple[str | None]]:
        for text, (_, spans) in zip(texts, scan(texts, model)):
            yield (mask_spans(text.as_py(), spans) if spans else None,)

    masked = map_texts(
        wrap_documents(docs), lambda: mask_texts, "masked string", keep=["row", "text"]
    )
    return unwrap_documents(
        masked.withColumn("text", F.coalesce("masked", "text")), docs.columns
    )


def scan(texts: pa.Array, model: PiiModel) -> list[tuple[list[Span], list[Span]]]:
    """Return (base spans, all spans) for each text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    first_line_indices = lines_by_text.offsets.to_numpy()
    line_starts = np.r_[0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1)]
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    results = [([], []) for _ in range(len(texts))]
    # Learned start shapes can occur in any line, so bypass the prefilter if the model has any.
    line_pattern = "." if model.start_outlines else PREFILTER_PATTERN
    for line_idx in pc.indices_nonzero(
        pc.match_substring_regex(lines, line_pattern)
    ).to_pylist():
        offset = int(
            line_starts[line_idx]
            - line_starts[first_line_indices[text_indices[line_idx]]]
        )
        for text_spans, line_spans in zip(
            results[text_indices[line_idx]],
            _scan_line(lines[line_idx].as_py(), offset, model),
        ):
            text_spans += line_spans
    return results


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder. `spans` must be sorted; overlapping spans share the first placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_line(
    line: str, offset: int, model: PiiModel
) -> tuple[list[Span], list[Span]]:
    base_spans = []
    crf_spans = []
    is_covered = np.zeros(len(line), bool)
    for kind, start, end in find_pattern_spans(line):
        base_spans.append(Span(kind, offset + start, offset + end))
        is_covered[start:end] = True
    for tokens, lattice in TokenizedLine(line).lattices(model.start_outlines):
        for segment, label in model.decode(lattice).items():
            if not is_covered[slice(*_segment_to_offsets(tokens, segment, 0))].all():
                crf_spans.append(
                    Span(
                        KINDS[label - 1], *_segment_to_offsets(tokens, segment, offset)
                    )
                )
    return base_spans, sorted(
        base_spans + crf_spans, key=lambda span: (span.start, KINDS.index(span.kind))
    )


def _segment_to_offsets(
    tokens: Sequence, segment: tuple[int, int], offset: int
) -> tuple[int, int]:
    start_idx, length = segment
    return (
        offset + tokens[start_idx].start(),
        offset + tokens[start_idx + length - 1].end(),
    )
