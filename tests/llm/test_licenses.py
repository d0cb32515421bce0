import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ripplefeed.llm import plans
from ripplefeed.llm.license_templates import LICENSE_TEXTS, LICENSE_PREFIXES, TEMPLATES
from ripplefeed.llm.licenses import LicenseIndex
from ripplefeed.llm.winnowing import (
    GAP,
    GRAM_SIZE,
    MATCH,
    MISMATCH,
    WINDOW_SIZE,
    align,
    winnow,
)
from tests.llm.corpus import generate_text, read_rows
from tests.support import to_multiset

NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}
INDEX = LicenseIndex()


def scan(text):
    return INDEX.scan(text.encode())


def test_detects_all_notices_and_emits_null_row_for_unmatched_documents(
    spark, any_corpus
):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        matches = re.finditer("|".join(NOTICES), text or "")
        rows = [
            (
                doc_id,
                NOTICES[match[0]],
                1.0,
                *match.span(),
                "{}:{}".format(*match.span()),
            )
            for match in matches
        ]
        expected += rows or [(doc_id, *[None] * 5)]
    assert to_multiset(plans.license_matches(spark, any_corpus)) == to_multiset(
        expected
    )


def test_distinguishes_similar_templates_regardless_of_formatting():
    for license_id, template in TEMPLATES:
        comment = textwrap.fill(
            re.sub("[{}]", "", template).upper(),
            40,
            initial_indent="# ",
            subsequent_indent="# ",
        )
        assert [
            match[:2]
            for match in scan(f"{generate_text(0)}\n{comment}\n{generate_text(1)}")
        ] == [(license_id, 1.0)]


def test_edits_reduce_coverage_and_split_spans():
    words = re.findall(r"\w+", TEMPLATES[0][1])
    fragments = [
        " ".join(words[:20]),
        " ".join(words[21:40] + words[45:60]),
        " ".join(words[60:]),
    ]
    text = f"😀 {generate_text(0)} {fragments[0]} changed {fragments[1]} three added words {fragments[2]} {generate_text(1)}"
    [match] = scan(text)
    assert (match.license, match.coverage) == ("MIT", (len(words) - 6) / len(words))
    assert [text[start:end] for start, end in match.spans] == fragments


@pytest.mark.parametrize("seed", range(20))
def test_banded_candidate_search_matches_full_alignment_coverage(seed):
    rng = random.Random(seed)
    words = re.findall(r"\w+", TEMPLATES[0][1].lower())
    edited = [
        token
        for word in words
        for token in rng.choices([[word], [], ["xx"], [word, "yy"]], [30, 1, 1, 2])[0]
    ]
    [match] = scan(" ".join([generate_text(seed), *edited, generate_text(seed + 1)]))
    assert match.coverage == len(align(words, edited, -1000, 1000)[1]) / len(words)


@pytest.mark.parametrize("license_id", LICENSE_TEXTS)
def test_span_covers_full_license_text(license_id):
    text = re.sub("[{}]", "", LICENSE_TEXTS[license_id]).rstrip(".>!")
    assert scan(f"{text}. {generate_text(0)}") == [
        (license_id, 1.0, 0, len(text), [(0, len(text))])
    ]


def test_partial_license_is_detected_with_coverage_relative_to_full_text():
    for license_id, text in LICENSE_TEXTS.items():
        words = re.findall("[A-Za-z0-9]+", text)
        for extra_words in (0, 20) if text in LICENSE_PREFIXES else ():
            num_words = (
                len(re.findall("[A-Za-z0-9]+", LICENSE_PREFIXES[text])) + extra_words
            )
            assert [match[:2] for match in scan(" ".join(words[:num_words]))] == [
                (license_id, num_words / len(words))
            ]


@pytest.mark.parametrize(
    ("license_id", "name", "other"),
    [
        ("GPL-3.0", "GNU General", "GNU Affero General"),
        ("CC-BY-SA-4.0", "Attribution-", "Attribution-NonCommercial-"),
    ],
)
def test_license_renamed_to_variant_does_not_match_original(license_id, name, other):
    # The renamed text is synthetic, not a real license.
    assert license_id not in [
        match.license for match in scan(LICENSE_TEXTS[license_id].replace(name, other))
    ]


def test_consecutive_notices_are_separate_matches():
    assert [match.start for match in scan("All rights reserved. " * 500)] == list(
        range(0, 21 * 500, 21)
    )


@pytest.mark.parametrize(
    "text",
    [
        "Released under the XYZ License",
        "Licensed under the Apache License, Version 1.1",
        "Some rights reserved",
        "MIT",
    ],
)
def test_similar_wording_does_not_match(text):
    assert scan(text) == []


@given(
    st.text("ab", min_size=GRAM_SIZE + WINDOW_SIZE - 1),
    st.text("ab -"),
    st.text("ab -"),
)
def test_sufficiently_long_substring_keeps_its_fingerprints(substring, prefix, suffix):
    fingerprints = set(winnow(substring.encode())[0])
    assert fingerprints and fingerprints <= set(
        winnow(f"{prefix}{substring.upper()}{suffix}".encode())[0]
    )


@given(
    st.text("abc", max_size=9),
    st.text("abc", max_size=9),
    st.integers(-9, 9),
    st.integers(0, 18),
)
def test_alignment_score_is_optimal_within_band(
    template, words, band_start, band_width
):
    scores = {}
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            if band_start <= j - i <= band_start + band_width:
                diagonal = scores.get((i - 1, j - 1), 0) + (
                    MATCH if word == template_word else MISMATCH
                )
                scores[i, j] = max(
                    0,
                    diagonal,
                    scores.get((i - 1, j), 0) + GAP,
                    scores.get((i, j - 1), 0) + GAP,
                )
    score, pairs = align(template, words, band_start, band_start + band_width)
    assert score == max(scores.values(), default=0)
    assert all(template[i] == words[j] for i, j in pairs)


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="fewer than"):
        LicenseIndex([("MIT", "MIT License")])
