import math
import random
from itertools import cycle, islice
from zlib import crc32

import numpy as np
import pytest

from ripplefeed.llm import plans, toxicity
from ripplefeed.llm.toxicity import ToxicityModel, log_count_ratios, hash_ngrams
from tests.llm.corpus import (
    make_document_rows,
    make_documents_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import to_multiset, create_dataframe

# Synthetic insult used only as test data.
INSULT = "wretchwit"


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


def make_synthetic_texts(count):
    return [
        (n, f"{generate_text(n)} {INSULT * (n % 5 == 0)} {generate_text(-n - 1000)}")
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def sample_model(spark, data_root):
    docs_df, labels_df = (
        plans.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    return ToxicityModel.fit(
        docs_df, labels_df.filter("crc32(CAST(doc_id AS string)) % 4 != 2")
    )


def test_every_row_has_probability_and_prediction(spark, any_corpus):
    rows = plans.toxicity_scores(spark, any_corpus).collect()
    ids = read_rows(any_corpus, "documents", "doc_id")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, is_held_out(doc_id)) for (doc_id,) in ids
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_precision_and_recall(spark, data_root):
    toxic_labels = dict(read_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    rows = (
        plans.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    y_true, y_pred = np.array(
        [
            (toxic_labels[row.doc_id], row.predicted)
            for row in rows
            if row.doc_id in toxic_labels
        ],
        bool,
    ).T
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    texts, results = make_synthetic_texts(80), []
    for flip_held_out in (False, True):
        labels = [
            (n, 1, int((n % 5 == 0) != (flip_held_out and is_held_out(n))))
            for n, _ in texts
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("labels"),
            documents=make_document_rows(texts),
            labels=labels,
        )
        results.append(to_multiset(plans.toxicity_scores(spark, data_dir)))
        random.Random(0).shuffle(texts)
    assert results[0] == results[1]


def test_model_fit_on_bounded_sample_detects_insult_regardless_of_case_or_position(
    spark,
):
    labels_df = create_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], "doc_id long, toxic int"
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, make_synthetic_texts(200)),
        labels_df,
        sample_rows=150,
        sample_values=800,
    )
    texts = [
        None,
        "",
        generate_text(5000),
        f"{INSULT.upper()}S!",
        f"{generate_text(5001, 400)} {INSULT}",
    ]
    scores = [
        row.score
        for row in model.score(make_documents_df(spark, enumerate(texts))).collect()
    ]
    assert scores[0] == scores[1] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert max(scores[:3]) < 0.3 < min(scores[3:])


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0.1), ([(1, 0), (2, None)], 0.05), ([(1, 0), (1, 1)], 0.55)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = make_documents_df(spark, make_synthetic_texts(3))
    model = ToxicityModel.fit(
        docs_df, create_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [share] * 3
    )


def test_fit_handles_null_and_empty_texts(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, "")])
    model = ToxicityModel.fit(
        docs_df, create_dataframe(spark, [(1, 0), (2, 1)], "doc_id long, toxic int")
    )
    assert all(0.3 < row.score < 0.5 for row in model.score(docs_df).collect())


def test_log_count_ratio_matches_naive_bayes_given_strong_evidence():
    ratios = log_count_ratios(
        np.array([90_000, 900, 0, 900]), np.array([80_000, 100, 1, 10]), toxic_share=0.1
    )
    assert ratios == pytest.approx([math.log(8), 0, 0, 0], abs=1e-3)


def test_ngrams_respect_word_boundaries_and_are_preserved_across_windows(monkeypatch):
    text = generate_text(0, 300)
    expected = sorted({bucket for word in text.split() for bucket in hash_ngrams(word)})
    monkeypatch.setattr(toxicity, "WINDOW_CHARS", 7)
    assert hash_ngrams(text).tolist() == expected


def test_long_documents_cause_no_false_negatives_or_false_positives(
    spark, data_root, sample_model
):
    toxic_labels = dict(read_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    rows = read_rows(data_root / "sf0.1", "documents", "doc_id", "text")
    held_out_text = " ".join(
        text
        for doc_id, text in rows
        if is_held_out(doc_id) and toxic_labels.get(doc_id) == 0
    )
    clean_words = list(islice(cycle(held_out_text.split()), 300_000))
    # Build synthetic toxic text by replacing every 60th word with an insult.
    insults = cycle(["idiot", "pathetic", "loser"])
    toxic_words = [
        word if index % 60 else next(insults) for index, word in enumerate(clean_words)
    ]
    mixed_docs = [
        clean_words[:offset] + toxic_words[:150] + clean_words[offset:]
        for offset in (0, 150_000, 300_000)
    ]
    docs_df = make_documents_df(
        spark, enumerate(map(" ".join, [clean_words, toxic_words, *mixed_docs]))
    )
    scores = [row.score for row in sorted(sample_model.score(docs_df).collect())]
    assert scores[0] < plans.TOXICITY_THRESHOLD < min(scores[1:])


def test_weights_are_non_negative(sample_model):
    assert sample_model.weights.min() >= 0


@pytest.mark.parametrize("chars", [7, 2**18])
@pytest.mark.parametrize("size", [0, 1, 256, 257, 700])
def test_windows_overlap_by_half_and_cover_every_word(monkeypatch, size, chars):
    words = generate_text(0, size).split()
    windows = (
        " ".join(words[start : start + 256])
        for start in range(0, max(size - 128, 1), 128)
    )
    expected = [
        (index, bucket)
        for index, window in enumerate(windows)
        for bucket in hash_ngrams(window)
    ]
    monkeypatch.setattr(toxicity, "WINDOW_CHARS", chars)
    actual = toxicity.WindowFeatures(
        ", ".join(words), np.arange(1 << toxicity.HASH_BITS)
    )
    assert (actual.words, list(zip(actual.numbers, actual.features))) == (
        size,
        expected,
    )


def test_allowance_is_capped_at_even_odds_when_toxic_text_is_mislabelled(spark):
    labels_df = create_dataframe(
        spark,
        [(n, int(n % 5 == 0 and n > 0)) for n in range(200)],
        "doc_id long, toxic int",
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, make_synthetic_texts(200)), labels_df
    )
    assert model.allowances.max() == pytest.approx(-model.bias)
