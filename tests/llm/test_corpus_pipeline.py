import corpus_pipeline
from placeweave.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
)


def test_each_stage_is_applied_and_preserves_clean_documents(spark):
    # The card number and low-quality text are synthetic.
    clean_rows = [(i, random_text(i, 60 + 5 * i, 20)) for i in range(30)] + [
        (30, random_text(30, 3000))
    ]
    passage = "\n".join(clean_rows[3][1].split("\n")[:3])
    rows = [
        *clean_rows,
        (None, random_text(40, 50), None, None),
        (41, random_text(41, 90).replace(" ", "### ")),
        (42, random_text(42, 30) + "\n" + passage),
        clean_rows[5],
        (43, clean_rows[30][1] + " more"),
        (44, random_text(44, 80) + " 4111111111111111"),
        *((100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:7])),
    ]
    extra_columns = make_colliding_columns(
        "kept", "others", "n_removed_lines", "pseudonyms", "fingerprint", "length"
    )
    docs, stage_outputs = make_documents(spark, rows, **extra_columns), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, ""))
        result = docs.collect()
        assert docs.dtypes == input_dtypes and extra_columns_preserved(
            result, extra_columns
        )
        assert all(row.n_chars == len(row.text) for row in result)
        stage_outputs.append({row.doc_id: row.text for row in result})
        assert dict(clean_rows).items() <= stage_outputs[-1].items()

    assert [set(texts) - set(dict(clean_rows)) for texts in stage_outputs] == [
        {None, 42, 43, 44}
    ] * 2 + [{None, 42, 44}] * 2
    assert (
        stage_outputs[1][42] == random_text(42, 30)
        and "4111111111111111" not in stage_outputs[3][44]
        and len(result) == len(stage_outputs[3])
    )
    assert {
        row.doc_id for row in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    } == set(stage_outputs[3])


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "sequence_id", "offset")
        .collect()
        == []
    )
