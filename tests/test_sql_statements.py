"""Verify that each Spark query with a DuckDB equivalent returns the same results."""

from datetime import datetime

import duckdb
import pytest

from placeweave.queries import (
    areas,
    cells,
    declarations,
    loading,
    models,
    quality,
    searching,
    sql,
    streams,
)
from placeweave.sources.tables import SCHEMAS

MODULES = (areas, cells, declarations, loading, models, quality, searching, streams)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    dataset_dir = data_root / request.param
    if not dataset_dir.exists():
        pytest.skip(f"the test data has no folder {request.param}")
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'")
        yield str(dataset_dir), conn


def normalize_rows(table):
    """Return exact values and floats separately, sorting by exact values first so rounding cannot reorder rows."""
    records = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in record.values()
        ]
        for record in table.to_pylist()
    ]
    split_rows = [
        (
            repr([None if isinstance(value, float) else value for value in record]),
            [v for v in record if isinstance(v, float)],
        )
        for record in records
    ]
    return [exact for exact, _ in sorted(split_rows)], [
        value for _, floats in sorted(split_rows) for value in floats
    ]


@pytest.mark.parametrize("name", sorted(sql.load_statements()))
def test_spark_query_matches_duckdb(spark, tables, name):
    dataset_dir, conn = tables
    statement = sql.load_statements()[name]
    for relation, definition in sql.resolve_shared_relations(statement).items():
        conn.execute(f"CREATE TABLE IF NOT EXISTS {relation} AS {definition}")
    expected = conn.sql(statement).to_arrow_table()

    (query,) = (getattr(module, name) for module in MODULES if hasattr(module, name))
    result = query(spark, dataset_dir).toArrow()

    assert result.column_names == expected.column_names
    (exact, floats), (expected_exact, expected_floats) = normalize_rows(
        result
    ), normalize_rows(expected)
    assert exact == expected_exact
    assert floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-12)


def test_standalone_sql_includes_shared_relations(data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        assert conn.execute(sql.build_standalone_sql("merge_place_edits")).fetchall()
