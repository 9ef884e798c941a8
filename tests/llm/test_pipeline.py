"""End-to-end tests for the corpus pipeline. All documents and the email address are synthetic."""

import corpus_pipeline
from activitymart.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def test_each_stage_applies_and_preserves_clean_documents(spark):
    footer = "all of this is the footer"
    clean_texts = {i: prose(i, 200) for i in range(10)}
    texts = {
        **{
            i: f"{text}\n{footer}" if i < 6 else text for i, text in clean_texts.items()
        },
        10: "### " * 50,
        11: clean_texts[7],
        12: f"{clean_texts[8]} and a few more words",
        13: f"{prose(13)} kim@example.invalid",
    }
    rows = [(i, text, "en", f"site {i}", len(text)) for i, text in texts.items()]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[9], (14, None), (15, "")]), "kept"
    )

    filtered = {i: text for i, text in texts.items() if i != 10}
    line_deduped = filtered | {i: clean_texts[i] for i in range(1, 6)}
    near_deduped = {i: text for i, text in line_deduped.items() if i not in (11, 12)}
    masked = near_deduped | {13: f"{prose(13)} [EMAIL]"}
    duplicate_row = (9, clean_texts[9])
    expected_by_stage = (
        [*filtered.items(), duplicate_row],
        [*line_deduped.items(), duplicate_row],
        near_deduped.items(),
        masked.items(),
    )
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, ""))
        assert_rows(
            docs, [(i, text, "en", f"site {i}", len(text)) for i, text in expected]
        )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert_rows(packed.filter("bin_id is not null").select("doc_id"), zip(masked))


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    rows = make_edge_case_rows([prose(1), prose(2, 30_000)])
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    stage_outputs = {
        name: stage(spark, docs, "") for name, stage in corpus_pipeline.STAGES
    }
    stage_outputs["best_fit_packing"] = stage_outputs["best_fit_packing"].filter(
        "token_start = 0"
    )
    assert {name: df.count() for name, df in stage_outputs.items()} == {
        "quality_rules": 4,
        "line_dedup": len(rows),
        "near_dedup": len(rows) - 2,
        "personal_data": len(rows),
        "best_fit_packing": len(rows),
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
