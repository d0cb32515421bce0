import re

import pytest

import corpus_pipeline
from ripplefeed.llm import plans
from tests.llm.corpus import FOOTER, make_document_rows, generate_text, write_corpus
from tests.support import (
    to_multiset,
    collect_sorted_column,
    made_up_fault,
    get_physical_plan,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_reads_previous_stage_output(spark, tmp_path):
    texts = {
        1: f"{generate_text(1)}\n{FOOTER}",
        2: f"{generate_text(2)}\n{FOOTER}",
        3: f"{FOOTER}\n{generate_text(3)}",
        4: generate_text(1),
        # Synthetic email address, not real PII.
        5: f"{generate_text(5)} ada@mail.example.com",
        6: generate_text(6, 3000),
        7: generate_text(6, 2999),
        9: f"{FOOTER}\n{'spam ' * 50}",
    }
    data_dir = write_corpus(tmp_path, documents=make_document_rows(texts.items()))
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "output"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "output" / name)) for name in STAGE_NAMES[:-1]
    ]

    assert [collect_sorted_column(df, "doc_id") for df in stage_dfs] == [
        [1, 2, 3, 4, 5, 6, 7]
    ] * 2 + [[1, 2, 3, 5, 6]] * 2
    expected_texts = {
        1: generate_text(1),
        2: generate_text(2),
        3: texts[3],
        5: f"{generate_text(5)} [EMAIL]",
        6: texts[6],
    }
    assert to_multiset(
        stage_dfs[-1].select("doc_id", "text", "n_chars")
    ) == to_multiset((*row, len(row[1])) for row in expected_texts.items())
    assert to_multiset(packed_df) == to_multiset(plans.pack_documents(stage_dfs[-1]))


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, odd_corpus):
    docs_df = plans.read_table(spark, odd_corpus, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, odd_corpus)
        assert result_df.dtypes == docs_df.dtypes
        assert (
            to_multiset([])
            < to_multiset(result_df.drop("text", "n_chars"))
            <= to_multiset(docs_df.drop("text", "n_chars"))
        )
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin", get_physical_plan(result_df)
        )
    assert to_multiset(
        corpus_pipeline.run(spark, odd_corpus).filter("doc_id = 40").select("copy")
    ) == to_multiset([(0,)])


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def fail_while_writing(spark, docs_df, data_dir):
        return docs_df.selectExpr(
            "CAST(raise_error('made-up fault') AS string) AS text"
        )

    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows([(1, generate_text(1)), (2, "too short")]),
    )
    output_dir = str(tmp_path / "output")
    first_stage, *_, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], fail_while_writing)]
    )
    with pytest.raises(Exception, match="made-up fault"):
        corpus_pipeline.run(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], made_up_fault), last_stage]
    )
    assert collect_sorted_column(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id"
    ) == [1]

    write_corpus(tmp_path, documents=make_document_rows([(3, generate_text(3, 200))]))
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, data_dir, output_dir)


def test_rejects_stage_directory_with_unknown_provenance(spark, empty_corpus, tmp_path):
    (tmp_path / "pii").mkdir()
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, empty_corpus, str(tmp_path))


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
