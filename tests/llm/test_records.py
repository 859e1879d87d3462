from placeweave.llm.records import wrap_records
from tests.llm.samples import make_documents


def test_keys_are_unique_ordered_by_id_and_independent_of_partitioning(spark):
    rows = [(7, "copy")] * 200 + [
        (7, "other"),
        (None, "a"),
        (None, "a"),
        (None, None),
        (-1, "x"),
        (9, None),
    ]
    df = make_documents(spark, rows)
    first, second = (
        wrap_records(input_df, "doc_id").orderBy("row_key").collect()
        for input_df in (df, df.repartition(3))
    )
    assert first == second
    assert len({row.row_key for row in first}) == len(rows)
    assert [row.record.doc_id for row in first] == [-1, *[7] * 201, 9, None, None, None]
