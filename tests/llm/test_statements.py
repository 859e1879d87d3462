"""Test that the corpus queries match their DuckDB SQL equivalents on full tables."""

import duckdb
import pytest

from placeweave.llm import queries, statements


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL, id="lines"
        ),
        pytest.param(
            queries.archived_pages, statements.ARCHIVED_PAGES_SQL, id="archive"
        ),
        pytest.param(
            queries.quality_verdicts,
            statements.BASE_QUALITY_STATISTICS_SQL,
            id="quality",
        ),
    ],
)
def test_query_matches_duckdb(spark, data_root, folder, query, statement):
    if not (data_root / folder).exists():
        pytest.skip(f"the test data has no folder {folder}")
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_root / folder / name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    result = (
        query(spark, str(data_root / folder)).select(*expected.column_names).toArrow()
    )
    sort_key = expected.column_names[0]
    assert (
        result.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
