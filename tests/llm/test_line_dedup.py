import random
import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from ripplefeed.llm import distributed, line_filters, plans, plans_sql
from ripplefeed.llm.cuckoo import CuckooFilter
from ripplefeed.llm.line_dedup import LineIndex, build_line_index
from tests.llm.corpus import FOOTER, ascii_lower, make_documents_df
from tests.support import assert_matches_sql, made_up_fault


def reference_line_dedup(texts):
    """Deduplicate lines across documents by brute force and return the cleaned texts by document id."""

    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        )
        for doc_id, text in texts.items()
    }


def clean(index, texts):
    return dict(
        index.clean(make_documents_df(index.folder.spark, texts.items()))
        .select("doc_id", "text")
        .collect()
    )


def test_digests_match_reference_sql(spark, any_corpus):
    assert_matches_sql(
        plans.deduplicated_lines(spark, any_corpus),
        plans_sql.DEDUPLICATED_LINES,
        any_corpus,
    )


def test_result_is_unchanged_with_broadcast_disabled(spark, sample_corpus, monkeypatch):
    monkeypatch.setattr(distributed, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(line_filters, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(line_filters, "LINES_PER_PROBE", 100)
    assert_matches_sql(
        plans.deduplicated_lines(spark, sample_corpus),
        plans_sql.DEDUPLICATED_LINES,
        sample_corpus,
    )


def test_thresholds_count_code_points_and_distinct_documents(spark):
    short_line = "é" * 19
    long_line = "é" * 20
    rare_line = "only two documents have this line"
    texts = {
        1: f"{short_line}\n{long_line}\n{rare_line}\n{rare_line}",
        2: f"{long_line}\n{short_line}\n{rare_line}",
        3: f"{long_line}\n{short_line}\n {long_line}",
    }
    texts[0] = long_line.upper()
    expected = {
        **texts,
        1: f"{short_line}\n{rare_line}\n{rare_line}",
        2: f"{short_line}\n{rare_line}",
    }
    assert (
        clean(build_line_index(make_documents_df(spark, texts.items())), texts)
        == expected
    )


def test_new_batch_is_inserted_and_cleaned_in_one_call(spark):
    index = build_line_index(make_documents_df(spark, [(7, FOOTER)]))
    batch_df = make_documents_df(
        spark, [(1, f"first\n{FOOTER}"), (2, FOOTER), (7, FOOTER)]
    )
    assert dict(
        index.rewrite(batch_df, insert=True).select("doc_id", "text").collect()
    ) == {1: "first", 2: "", 7: FOOTER}
    assert index.counts().select("n_docs", "keeper").collect() == [(3, 7)]


def test_deleting_documents_restores_deduplicated_lines(spark, folder):
    texts = dict.fromkeys(range(4), FOOTER)
    index = build_line_index(make_documents_df(spark, texts.items()), folder)
    assert clean(index, texts) == {0: "", 1: "", 2: "", 3: FOOTER}
    index.delete(
        make_documents_df(spark, [(3, None), (3, None), (77, None), (None, None)])
    )
    assert clean(index, {0: FOOTER, 2: FOOTER}) == {0: "", 2: FOOTER}
    index.delete(make_documents_df(spark, [(1, None)]))
    assert clean(index, {0: FOOTER, 2: FOOTER}) == {0: FOOTER, 2: FOOTER}
    assert index.counts().select("n_docs", "keeper").collect() == [(2, 2)]


@pytest.mark.parametrize(
    "keys_per_shard", [4, 1000], ids=["shards multiply", "filters run full"]
)
def test_incremental_updates_match_full_recompute(spark, folder, keys_per_shard):
    rng = random.Random(1)
    lines = [f"made-up boilerplate number {i}" for i in range(300)]
    texts = {doc_id: "\n".join(rng.choices(lines, k=25)) for doc_id in range(60)}
    indexed = {}
    for is_insert, ids in [
        (True, range(12)),
        (True, range(8, 60)),
        (False, range(30, 60)),
        (True, range(50, 55)),
    ]:
        index, changed = LineIndex(folder, keys_per_shard=keys_per_shard), {
            doc_id: texts[doc_id] for doc_id in ids
        }
        (index.insert if is_insert else index.delete)(
            make_documents_df(spark, changed.items())
        )
        indexed = (
            indexed | changed
            if is_insert
            else {doc_id: texts[doc_id] for doc_id in indexed.keys() - changed}
        )
        assert clean(index, indexed) == reference_line_dedup(indexed)


def test_compacted_index_is_self_contained_and_supports_deletes_and_inserts(
    spark, folder, tmp_path
):
    texts = dict.fromkeys(range(4), FOOTER)
    assert LineIndex(folder / "index").compact() == []
    index = build_line_index(
        make_documents_df(spark, [*texts.items(), (9, f"{FOOTER}\n{FOOTER} again")]),
        folder / "index",
    )
    index.delete(make_documents_df(spark, [(9, None)]))
    assert [Path(path).name for path in index.compact()] == [
        "change-000000",
        "change-000001",
    ]
    assert len(index.compact()) == 2

    shutil.copytree(
        tmp_path / "index" / "change-000002", tmp_path / "copy" / "change-000002"
    )
    index = LineIndex(folder / "copy")
    assert index.counts().select("n_docs", "keeper").collect() == [(4, 3)]
    assert clean(index, texts) == reference_line_dedup(texts)
    index.delete(make_documents_df(spark, [(2, None), (3, None)]))
    assert clean(index, {0: FOOTER, 1: FOOTER}) == {0: FOOTER, 1: FOOTER}
    index.insert(make_documents_df(spark, [(1, FOOTER), (9, FOOTER)]))
    assert index.counts().select("n_docs", "keeper").collect() == [(3, 9)]
    assert clean(index, {1: FOOTER, 9: FOOTER}) == {1: "", 9: FOOTER}


def test_failed_update_leaves_index_unchanged(spark, folder, monkeypatch):
    texts = dict.fromkeys(range(3), FOOTER)
    assert clean(LineIndex(folder), texts) == texts
    index = build_line_index(make_documents_df(spark, texts.items()), folder)
    monkeypatch.setattr("ripplefeed.llm.line_dedup.update_filters", made_up_fault)
    with pytest.raises(OSError, match="made-up fault"):
        index.delete(make_documents_df(spark, [(2, None)]))
    assert clean(index, texts) == reference_line_dedup(texts)
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(folder, min_docs=2).counts()


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives_after_removals():
    members, removed, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 20_000)
    )
    cuckoo_filter = CuckooFilter.of(np.r_[members, removed])
    cuckoo_filter.remove(removed)
    reloaded = CuckooFilter(bytes(cuckoo_filter))
    assert reloaded.may_contain(members).all()
    assert reloaded.may_contain(np.r_[removed, non_members]).mean() < 0.001
    assert not CuckooFilter.of(members[:10]).insert(non_members)
